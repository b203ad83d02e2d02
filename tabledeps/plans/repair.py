"""Repairing a table so that stated dependencies hold in it."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabledeps.operators.validate import fd_check
from tabledeps.sources import report


def majority_values(df: DataFrame, key: str, column: str) -> DataFrame:
    """``key, old_value, n_rows, kept_value`` for each value of ``column`` and each non-NULL key.

    The kept value is the one on most rows of the key, on a tie the first in
    code-point order; it is NULL only where the key has no value at all.
    """
    counts = df.where(F.col(key).isNotNull()).groupBy(key, F.col(column).alias("old_value")).agg(F.count(F.lit(1)).alias("n_rows"))
    first = F.min(F.when(F.col("old_value").isNotNull(), F.struct(-F.col("n_rows"), "old_value")))
    kept = counts.groupBy(key).agg(first.alias("kept")).select(key, F.col("kept.old_value").alias("kept_value"))
    return counts.join(kept, key)


def repair_table(df: DataFrame, key: str, columns: Sequence[str], output: str) -> DataFrame:
    """Write ``df`` to the new folder ``output`` with one value of each column a key, and return all corrections.

    Other values of a key, NULL included, give way to its most frequent one.
    Rows without a key stay as they are.  The written table is checked before
    it is moved into place: ``key`` must determine every column.  Fails when
    ``output`` exists.

    Returns ``key, column_name, old_value, new_value, n_rows``.
    """
    spark = df.sparkSession
    if report.exists(spark, output):
        raise FileExistsError(f"output folder already exists: {output}")
    votes = {c: majority_values(df, key, c) for c in columns}
    repaired = df
    for c, counted in votes.items():
        kept = counted.select(F.col(key).alias("_key"), F.col("kept_value").alias("_kept")).distinct()
        repaired = repaired.join(kept, F.col(key) == F.col("_key"), "left").withColumn(c, F.coalesce("_kept", c)).drop("_key", "_kept")
    staging = f"{output.rstrip('/')}.staging-{uuid.uuid4().hex[:12]}"
    repaired.select(*df.columns).write.parquet(staging)
    written = spark.read.parquet(staging)
    broken = [c for c in columns if not fd_check(written.where(F.col(key).isNotNull()), [key], [c]).first()["holds"]]
    if broken or written.count() != df.count():
        report.delete_own(spark, staging)
        raise ValueError(f"the repaired table is wrong: {key} does not determine {broken}" if broken else "the repaired table lost rows")
    if not report.rename(spark, staging, output):
        raise OSError(f"could not move the repaired table into {output}")
    changes = [
        counted.where(~F.col("old_value").eqNullSafe(F.col("kept_value"))).select(
            key, F.lit(c).alias("column_name"), "old_value", F.col("kept_value").alias("new_value"), "n_rows"
        )
        for c, counted in votes.items()
    ]
    return reduce(DataFrame.unionByName, changes)
