"""From raw documents to packed training sequences, in five stages.

Every stage reads what the one before it wrote, so a failed run can start again
at any stage.  All stages but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabledeps.llm.exact_duplicates import drop_exact_duplicates
from tabledeps.llm.near_duplicates import near_duplicates
from tabledeps.llm.quality_rules import score_quality, train_on_labels
from tabledeps.llm.sequence_packing import pack_sequences
from tabledeps.llm.source_mixture import balanced_weights, mix_sources
from tabledeps.llm.workspace import save


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts; it learns from the labels in ``folder``."""
    return score_quality(docs, train_on_labels(spark, folder)).where("predicted = 1").select(*docs.columns)


def keep_one_of_each_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group with the same text."""
    return drop_exact_duplicates(docs)


def keep_one_of_similar_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares most runs of five words."""
    dropped = near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def balance_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """A mixture as large as ``docs`` in which large sources weigh as the root of their size."""
    return mix_sources(docs, balanced_weights(docs)).select(*docs.columns)


def pack_for_training(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every document in sequences of 1024 tokens."""
    return pack_sequences(docs)


STAGES = [
    ("quality", keep_good_text),
    ("exact duplicates", keep_one_of_each_text),
    ("near duplicates", keep_one_of_similar_texts),
    ("source mixture", balance_sources),
    ("packing", pack_for_training),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
