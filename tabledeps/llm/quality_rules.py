"""A text quality classifier made of a few rules over text statistics.

Small decision trees on random parts of a labelled sample propose rules: each
path from the root is a conjunction of thresholds.  A logistic regression with
a lasso penalty keeps the few that matter and weighs them.  The rules are compiled into
one Spark column expression over the statistics.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabledeps.llm.words import in_chunks, mix, split_words

SAMPLE_ROWS = 20_000
TREES = 40
DEPTH = 3
PENALTY = 2e-3
ACCEPT = 0.3

Rule = tuple[tuple[str, bool, float], ...]


def _class(members: str, lead_bytes: tuple[int, ...] = ()) -> np.ndarray:
    """Table of bytes that count for a statistic: ASCII characters, and first bytes of longer ones."""
    table = np.zeros(256, dtype=bool)
    table[[ord(c) for c in members]] = True
    table[list(lead_bytes)] = True
    return table


_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_SYMBOL_LEADS = (0xC2, 0xE2, 0xF0)
_SHARES = {
    "letters": _class(_CAPITALS + _CAPITALS.lower(), tuple(b for b in range(0xC3, 0xF5) if b not in _SYMBOL_LEADS)),
    "capitals": _class(_CAPITALS),
    "digits": _class("0123456789"),
    "symbols": _class("#$%&*+/<=>@[\\]^_`{|}~", _SYMBOL_LEADS),
    "loud_marks": _class("!?"),
}
STATISTICS = ("log_size", *_SHARES, "word_size", "same_word_again", "distinct_words")


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Statistics of whole texts; a null text counts as empty."""
    words = split_words(texts)

    def per_text(flags: np.ndarray, first: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags)])[first])

    size = per_text((words.data & 0xC0) != 0x80, words.offsets)
    count = np.diff(words.first)
    of = np.repeat(np.arange(len(count)), count)
    again = np.zeros(len(of), dtype=bool)
    again[1:] = (words.hashes[1:] == words.hashes[:-1]) & (of[1:] == of[:-1])
    distinct = np.unique(mix(words.hashes + of.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True)[1]
    out = {name: per_text(table[words.data], words.offsets) / np.maximum(size, 1) for name, table in _SHARES.items()}
    return out | {
        "log_size": np.log1p(size),
        "word_size": size / np.maximum(count, 1),
        "same_word_again": per_text(again, words.first) / np.maximum(count, 1),
        "distinct_words": np.bincount(of[distinct], minlength=len(count)) / np.maximum(count, 1),
    }


def with_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``row`` (a struct of all columns) and the statistics of its text."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_chunks(batches):
            found = text_statistics(batch.column(0).field(text_col))
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(found[n], pa.float64()) for n in STATISTICS)], names=["row", *STATISTICS])

    rows = docs.select(F.struct(*docs.columns).alias("row"))
    fields = [T.StructField(name, T.DoubleType()) for name in STATISTICS]
    return rows.mapInArrow(measure, T.StructType([rows.schema["row"], *fields]))


def _grow(x: np.ndarray, y: np.ndarray, names: list[str], cuts: list[np.ndarray], depth: int, path: Rule, rules: set) -> None:
    """Split on the threshold with the lowest Gini impurity, and note the path to every node."""
    if path:
        rules.add(tuple(sorted(path)))
    if depth == 0 or len(y) < 10 or y.min() == y.max():
        return
    best = (2 * y.mean() * (1 - y.mean()) - 1e-9, None, None)
    for j, values in enumerate(cuts):
        low = x[:, j, None] <= values
        n = low.sum(0)
        ones = (low * y[:, None]).sum(0)
        rest, rest_ones = len(y) - n, y.sum() - ones
        ok = (n > 2) & (rest > 2)
        n, rest = np.maximum(n, 1), np.maximum(rest, 1)
        gini = np.where(ok, 2 * (ones * (1 - ones / n) + rest_ones * (1 - rest_ones / rest)) / len(y), 2)
        if len(gini) and gini.min() < best[0]:
            best = (gini.min(), j, values[gini.argmin()])
    _, j, value = best
    if j is None:
        return
    low = x[:, j] <= value
    _grow(x[low], y[low], names, cuts, depth - 1, (*path, (names[j], True, float(value))), rules)
    _grow(x[~low], y[~low], names, cuts, depth - 1, (*path, (names[j], False, float(value))), rules)


def _lasso_logistic(x: np.ndarray, y: np.ndarray, penalty: float, steps: int = 400) -> tuple[float, np.ndarray]:
    """Accelerated proximal gradient; the intercept is not penalised."""
    x = np.column_stack([np.ones(len(x)), x])
    rate = 4 * len(x) / np.linalg.norm(x, 2) ** 2
    weights = ahead = np.zeros(x.shape[1])
    momentum = 1.0
    shrink = np.full(x.shape[1], rate * penalty)
    shrink[0] = 0
    for _ in range(steps):
        gradient = x.T @ (1 / (1 + np.exp(-(x @ ahead))) - y) / len(x)
        new = ahead - rate * gradient
        new = np.sign(new) * np.maximum(np.abs(new) - shrink, 0)
        after = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead = new + (momentum - 1) / after * (new - weights)
        weights, momentum = new, after
    return float(weights[0]), weights[1:]


@dataclass
class RuleModel:
    """Weighted rules; a rule is a set of ``(statistic, at most?, threshold)``."""

    intercept: float
    rules: list[tuple[Rule, float]]

    def score(self) -> Column:
        """Probability of label 1 from columns named like the statistics."""
        total = F.lit(self.intercept)
        for rule, weight in self.rules:
            holds = F.lit(True)
            for name, at_most, value in rule:
                holds = holds & (F.col(name) <= value if at_most else F.col(name) > value)
            total = total + F.when(holds, weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def fit_rules(sample: dict[str, np.ndarray], label: np.ndarray, seed: int = 0) -> RuleModel:
    """Fit a model to statistics and 0/1 labels.  Without both labels it is the share of ones, 0.5 without rows."""
    y = label.astype(float)
    if not len(y) or y.min() == y.max():
        share = (y.sum() + 0.5) / (len(y) + 1)
        return RuleModel(float(np.log(share / (1 - share))), [])
    names = sorted(sample)
    x = np.column_stack([sample[n] for n in names])
    random, found = np.random.default_rng(seed), set()
    for _ in range(TREES):
        rows = random.choice(len(y), max(1, min(len(y) // 2, 4000)), replace=False)
        some = random.choice(len(names), max(2, len(names) // 2), replace=False)
        part = x[np.ix_(rows, some)]
        cuts = [np.unique(np.quantile(part[:, j], np.linspace(0.02, 0.98, 33))) for j in range(len(some))]
        _grow(part, y[rows], [names[i] for i in some], cuts, DEPTH, (), found)
    rules = sorted(found)
    fires = np.empty((len(y), len(rules)))
    for i, rule in enumerate(rules):
        fires[:, i] = np.logical_and.reduce([(sample[n] <= v) == at_most for n, at_most, v in rule])
    intercept, weights = _lasso_logistic(fires, y, PENALTY)
    return RuleModel(intercept, [(r, float(w)) for r, w in zip(rules, weights) if w])


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> RuleModel:
    """Learn from at most ``sample_rows`` labelled documents (``doc_id, quality``), chosen by a hash of their ids."""
    chosen = labels.where("quality is not null and doc_id is not null").select("doc_id", "quality")
    chosen = F.broadcast(chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    rows = with_statistics(docs.select("doc_id", "text").join(chosen, "doc_id")).select("row.quality", *STATISTICS).toPandas()
    return fit_rules({n: rows[n].to_numpy() for n in STATISTICS}, rows["quality"].to_numpy())


def score_quality(docs: DataFrame, model: RuleModel) -> DataFrame:
    """Every row of ``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from 0.3 on).

    Null texts count as empty.  Ids are not read, so null and repeated ones
    are scored like others.  Columns of these names in ``docs`` are replaced.
    """
    scored = with_statistics(docs.drop("score", "predicted")).select("row.*", model.score().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPT).cast("int"))


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, which no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def train_on_labels(spark, folder: str) -> RuleModel:
    """The quality model of a folder of tables, from its labelled documents that are not held out."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out(F.col("doc_id")))
    return train(spark.read.parquet(f"{folder}/documents.parquet"), labels)


def documents_by_quality(spark, folder: str) -> DataFrame:
    """Quality score of every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    scored = score_quality(docs, train_on_labels(spark, folder))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
