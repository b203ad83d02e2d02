"""Exact duplicates, found with counting quotient filters.

A 64-bit fingerprint of each text is split into a quotient (its top bits) and a
remainder.  Every partition builds one filter: for each quotient the sorted
distinct remainders with their counts.  Filters merge without loss, quotient by
quotient.  Texts whose fingerprint counts one are unique; all others are
grouped by their bytes, so that equal fingerprints of different texts do no harm.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabledeps.llm.workspace import save

QUOTIENT_BITS = 16
_RUN = "quotient int, remainders array<long>, counts array<long>"
_RUN_ARROW = pa.schema([("quotient", pa.int32()), ("remainders", pa.list_(pa.int64())), ("counts", pa.list_(pa.int64()))])
_FREE = np.uint64(64 - QUOTIENT_BITS)


def _runs(prints: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """Runs of the filter from distinct sorted fingerprints and their counts."""
    quotients = (prints >> _FREE).astype(np.int32)
    used, starts = np.unique(quotients, return_index=True)
    offsets = pa.array(np.append(starts, len(prints)), pa.int32())
    remainders = (prints & ((np.uint64(1) << _FREE) - np.uint64(1))).astype(np.int64)
    lists = [pa.ListArray.from_arrays(offsets, pa.array(v, pa.int64())) for v in (remainders, counts)]
    return pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), *lists], schema=_RUN_ARROW)


def _add(prints: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distinct, back = np.unique(prints, return_inverse=True)
    return distinct, np.bincount(back, weights=counts, minlength=len(distinct)).astype(np.int64)


def _filter_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    prints, counts = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    for batch in batches:
        new = batch.column(0).to_numpy().view(np.uint64)
        prints, counts = _add(np.concatenate([prints, new]), np.concatenate([counts, np.ones(len(new), dtype=np.int64)]))
    if len(prints):
        yield _runs(prints, counts)


def _merge_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the runs of each quotient; rows arrive sorted by quotient, so only the last one stays open."""
    prints, counts = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    for batch in batches:
        quotients, remainders, more = batch.columns
        lengths = pa.compute.list_value_length(remainders).to_numpy()
        top = np.repeat(quotients.to_numpy().astype(np.uint64) << _FREE, lengths)
        new = top | remainders.flatten().to_numpy().view(np.uint64)
        prints, counts = _add(np.concatenate([prints, new]), np.concatenate([counts, more.flatten().to_numpy()]))
        done = int(np.searchsorted(prints, (prints[-1] >> _FREE) << _FREE)) if len(prints) else 0
        if done:
            yield _runs(prints[:done], counts[:done])
            prints, counts = prints[done:], counts[done:]
    if len(prints):
        yield _runs(prints, counts)


def count_fingerprints(texts: DataFrame, fingerprint: Column) -> DataFrame:
    """Merged counting quotient filter of all rows: ``quotient, remainders, counts``."""
    filters = texts.select(fingerprint.alias("fingerprint")).mapInArrow(_filter_partition, _RUN)
    return filters.repartition("quotient").sortWithinPartitions("quotient").mapInArrow(_merge_runs, _RUN)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row of ``docs`` with ``text_sha256``, ``keep_id``, ``group_size`` and ``kept``.

    Texts are equal when their characters are; null counts as empty.  One row
    of each group stays, one with the largest id.  A row without an id stays
    only if no equal text has one.  Columns of ``docs`` with the
    names of results are replaced.  An empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    merged = count_fingerprints(docs, F.xxhash64(text))
    repeated = merged.select("quotient", F.explode(F.arrays_zip("remainders", "counts")).alias("entry"))
    repeated = repeated.where("entry.counts > 1").select(
        F.shiftleft(F.col("quotient").cast("long"), 64 - QUOTIENT_BITS).bitwiseOR(F.col("entry.remainders")).alias("fingerprint")
    )
    groups = (
        docs.select(F.col(id_col).alias("id"), text.alias("value"), F.xxhash64(text).alias("fingerprint"))
        .join(repeated, "fingerprint", "left_semi")
        .groupBy("value", "id")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("value")
        .agg(F.max(F.struct("id", "n")).alias("top"), F.sum("n").alias("group_size"))
        .select(F.sha2("value", 256).alias("text_sha256"), F.col("top.id").alias("keep_id"), "group_size", F.col("top.n").alias("_ties"))
    )
    groups = save(groups, "groups")
    rows = docs.drop("keep_id", "group_size", "kept", "text_sha256").withColumn("text_sha256", F.sha2(text, 256))
    first = F.lit(True)
    if not groups.where("_ties > 1").isEmpty():
        same = Window.partitionBy("text_sha256", id_col).orderBy("text_sha256")
        rows, first = rows.withColumn("_turn", F.row_number().over(same)), F.col("_turn") == 1
    joined = rows.join(groups, "text_sha256", "left")
    alone = F.col("group_size").isNull()
    marked = joined.withColumns(
        {
            "keep_id": F.when(alone, F.col(id_col)).otherwise(F.col("keep_id")),
            "group_size": F.coalesce("group_size", F.lit(1).cast("long")),
            "kept": F.when(alone, True).otherwise(F.col("keep_id").eqNullSafe(F.col(id_col)) & first),
        }
    )
    return marked.drop("_ties", "_turn")


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay when each text is kept once, with the columns of ``docs``."""
    return exact_duplicates(docs, id_col, text_col).where("kept").select(*docs.columns)


def documents_by_text(spark, folder: str) -> DataFrame:
    """Which documents have the same text, and which one of each group stays."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return exact_duplicates(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
