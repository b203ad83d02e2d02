"""Text normalisation that Spark has no built-in for."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def normal_name(col: Column) -> Column:
    """Unicode NFC form, outer white space removed, then case-folded; NULL stays NULL.

    Spark has no Unicode normalisation, so this runs as an Arrow-batched
    pandas UDF.  Callers apply it to distinct values, not to every row.  The
    UDF is built here so that it is shipped to the workers by value.
    """

    def normal_form(names: pd.Series) -> pd.Series:
        import unicodedata

        return names.map(lambda s: unicodedata.normalize("NFC", s).strip().casefold(), na_action="ignore")

    return F.pandas_udf(normal_form, "string")(col)
