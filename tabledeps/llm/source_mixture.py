"""Mixing sources to target weights by Poisson replication.

Each document is repeated a Poisson-distributed number of times.  The mean is
the rate at which its source must repeat to reach its share of the mixture.
The number comes from a hash of the document, by inverting the distribution, so
a run can be repeated and a lost task gives the same rows again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_SOURCES = 10_000
SOURCE_PARTS = 64


def balanced_weights(docs: DataFrame, exponent: float = 0.5, source_col: str = "source") -> DataFrame:
    """Target weight of every source: its number of documents to the power ``exponent``.

    One keeps the mixture as it is; zero gives every source the same share.
    """
    sizes = docs.groupBy(F.col(source_col).alias("source")).agg(F.count(F.lit(1)).alias("n"))
    return sizes.select("source", F.pow(F.col("n").cast("double"), exponent).alias("weight"))


def poisson_count(mean: Column, chance: Column) -> Column:
    """The number of ``k`` with P(count <= k) at most ``chance``, which is Poisson-distributed for a uniform ``chance``."""
    last = F.ceil(mean + 12 * F.sqrt(mean) + 30).cast("int")
    start = F.struct((-mean).alias("log_p"), F.exp(-mean).alias("sum"), (F.exp(-mean) <= chance).cast("int").alias("count"))

    def step(state: Column, k: Column) -> Column:
        log_p = state["log_p"] + F.log(mean) - F.log(k.cast("double"))
        total = state["sum"] + F.exp(log_p)
        return F.struct(log_p.alias("log_p"), total.alias("sum"), (state["count"] + (total <= chance).cast("int")).alias("count"))

    return F.aggregate(F.sequence(F.lit(1), last), start, step, lambda state: state["count"])


def repetition_rates(docs: DataFrame, weights: DataFrame, size: float | None = None, source_col: str = "source") -> DataFrame:
    """Mean repetitions of a document by source: ``source, mean``.

    ``weights`` holds ``source, weight``.  ``size`` is the expected number of
    rows of the mixture, by default that of ``docs``.  Sources without a
    positive weight are left out.
    """
    counts = docs.groupBy(F.col(source_col).alias("source")).agg(F.count(F.lit(1)).alias("n"))
    wanted = weights.where("weight > 0").groupBy("source").agg(F.sum("weight").alias("weight"))
    known = counts.join(wanted, counts["source"].eqNullSafe(wanted["source"])).select(counts["source"], "n", "weight")
    totals = known.agg(F.sum("weight").alias("all_weight")).first()
    size = docs.count() if size is None else size
    mean = F.col("weight") / F.lit(float(totals["all_weight"] or 1)) * F.lit(float(size)) / F.col("n")
    return known.select("source", mean.alias("mean"))


def mix_sources(
    docs: DataFrame, weights: DataFrame, size: float | None = None, seed: int = 0,
    id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
) -> DataFrame:
    """The columns of ``docs`` and ``copy`` (from 1), rows in random order over all partitions.

    A null source is a source like any other.  Rows with equal id and text
    repeat equally often.  An empty table gives an empty mixture.  A column
    ``copy`` of ``docs`` is replaced.
    """
    rates = repetition_rates(docs, weights, size, source_col).select(F.col("source").alias("_source"), F.col("mean").alias("_mean"))
    key = F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col))
    rows = docs.drop("copy").withColumn("_key", key)
    same = rows[source_col].eqNullSafe(rates["_source"])
    if rates.limit(BROADCAST_SOURCES + 1).count() <= BROADCAST_SOURCES:
        rows = rows.join(F.broadcast(rates), same)
    else:
        # Documents of a large source go to several tasks, each with a copy of its rate.
        rates = rates.withColumn("_copy_part", F.explode(F.sequence(F.lit(0), F.lit(SOURCE_PARTS - 1))))
        rows = rows.withColumn("_part", F.pmod("_key", F.lit(SOURCE_PARTS)).cast("int"))
        rows = rows.join(rates, same & (F.col("_part") == F.col("_copy_part"))).drop("_part", "_copy_part")
    chance = F.shiftrightunsigned("_key", 11) / F.lit(float(1 << 53))
    repeated = rows.withColumn("_count", poisson_count(F.col("_mean"), chance)).where("_count > 0").drop("_mean", "_source")
    repeated = repeated.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("_count")))).drop("_count")
    order = F.xxhash64("_key", "copy")
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return repeated.withColumn("_key", order).repartition(partitions, "_key").sortWithinPartitions("_key").drop("_key")


def documents_mixed(spark, folder: str) -> DataFrame:
    """Training mixture of all documents in which large sources weigh as the root of their size."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return mix_sources(docs, balanced_weights(docs))
