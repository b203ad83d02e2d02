"""Helpers for exactly-once streaming profiles built on ``foreachBatch``.

A micro-batch may run again after a failure.  Every sink here writes to a
folder named by the batch id in overwrite mode, so a replayed batch replaces
its own output and never adds to it; readers take, per key, the row of the
latest batch.  Stateful aggregations emit the full current value of every
changed key (update mode), which makes "latest row per key" the current
state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabledeps.sources import report


def file_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files landing under ``path``.

    File streams read folders; a single existing file is read through a glob
    matching only that file.
    """
    src = path
    try:
        files = report.list_files(spark, path)
        if len(files) == 1 and files[0][0].rstrip("/").endswith(path.rstrip("/").rsplit("/", 1)[-1]):
            src = path[:-1] + f"[{path[-1]}]"
    except Exception:
        src = path
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(src)


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch={batch_id:010d}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows; a replay of the batch overwrites them."""
    df.write.mode("overwrite").parquet(batch_folder(root, batch_id))


def read_batches(spark: SparkSession, root: str, schema) -> DataFrame:
    """All batch outputs under ``root`` with their ``batch`` number."""
    if not report.exists(spark, root):
        return spark.createDataFrame([], schema).withColumn("batch", F.lit(0).cast("int"))
    return spark.read.schema(schema).option("basePath", root).parquet(root)


def latest_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """The row of the newest batch for every key."""
    w = Window.partitionBy(*keys).orderBy(F.col("batch").desc())
    return df.select("*", F.row_number().over(w).alias("_rn")).where("_rn = 1").drop("_rn", "batch")


def run_to_end(query) -> None:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
