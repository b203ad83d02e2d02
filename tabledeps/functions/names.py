"""Resolving the column names of stated dependencies ("claims").

A claims table has ``claim_id, target, lhs array<string>, rhs array<string>``.
Names are matched against a table's columns, either by name (white space
trimmed, case ignored) or positionally (``columnN`` exactly, ``N`` in
``1..width``).  Repeated names are dropped, and right-side names found on the
left side are removed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "unknown_column"
EMPTY = "empty_side"
TRIVIAL = "trivial"


def _trim_ws(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def _in_schema_order(arr: Column, columns: Sequence[str]) -> Column:
    pos = F.create_map(*[x for i, c in enumerate(columns) for x in (F.lit(c), F.lit(i))])
    keyed = F.transform(arr, lambda c: F.struct(F.element_at(pos, c).alias("p"), c.alias("n")))
    return F.transform(F.array_sort(keyed), lambda s: s["n"])


def resolve_claims(
    claims: DataFrame,
    columns: Sequence[str],
    target: str | None = None,
    positional: bool = False,
) -> DataFrame:
    """Claims with resolved sides: ``claim_id, lhs, rhs, status``.

    ``status`` is ``unknown_column``, ``empty_side`` or ``trivial`` for claims
    that cannot be checked, and NULL otherwise; ``rhs`` then holds only the
    right-side columns not already on the left.  Both sides are in schema
    order.
    """
    columns = list(columns)
    if positional:
        lookup = F.create_map(*[x for c in columns for x in (F.lit(c), F.lit(c))])

        def resolve(x: Column) -> Column:
            return F.element_at(lookup, x)

    else:
        lookup = F.create_map(*[x for c in columns for x in (F.lit(c.lower()), F.lit(c))])

        def resolve(x: Column) -> Column:
            return F.element_at(lookup, F.lower(_trim_ws(x)))
    src = claims if target is None else claims.where(F.col("target") == F.lit(target))
    lhs_r = F.transform(F.coalesce(F.col("lhs"), F.array()), resolve)
    rhs_r = F.transform(F.coalesce(F.col("rhs"), F.array()), resolve)
    step = src.select(
        "claim_id",
        lhs_r.alias("_l"),
        rhs_r.alias("_r"),
        (F.exists(lhs_r, lambda x: x.isNull()) | F.exists(rhs_r, lambda x: x.isNull())).alias("_unknown"),
    )
    lhs = F.array_distinct("_l")
    rhs = F.array_except(F.array_distinct("_r"), lhs)
    status = (
        F.when(F.col("_unknown"), F.lit(UNKNOWN))
        .when((F.size("_l") == 0) | (F.size("_r") == 0), F.lit(EMPTY))
        .when(F.size(rhs) == 0, F.lit(TRIVIAL))
    )
    return step.select(
        "claim_id",
        F.when(~F.col("_unknown"), _in_schema_order(lhs, columns)).alias("lhs"),
        F.when(~F.col("_unknown"), _in_schema_order(rhs, columns)).alias("rhs"),
        status.alias("status"),
    )


def checkable(resolved: DataFrame) -> list[tuple[int, list[str], list[str]]]:
    """The claims to check on data, as ``(claim_id, lhs, rhs)``, for planning the checks."""
    rows = resolved.where(F.col("status").isNull()).orderBy("claim_id").collect()
    return [(int(r["claim_id"]), list(r["lhs"]), list(r["rhs"])) for r in rows]
