"""Whole-lattice operators for narrow column lists: agree sets and approximate FDs.

Both need the row counts of every subset of a short column list.  The rows are
combined to their distinct tuples with counts, and dealt to tasks once per
column, from the one whose most frequent value has the fewest rows to the one
with the most.  Every subset that holds the dealt column has its groups whole
within the tasks, which count all these subsets at once; then the column is
dropped and the tuples are combined again.  No pair of rows is ever
materialised, and the rows are shuffled once or twice per column, not once per
subset.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabledeps.functions.encode import EncodedTable, encode
from tabledeps.functions.masks import bit, bit_col, names_of
from tabledeps.operators.fdsets import fd_minimize
from tabledeps.operators.passes import ROWS_PER_TASK, small_codes

# g3 errors of 2^n column sets are counted.
MAX_LATTICE_COLUMNS = 12

# Column sets whose pairs of rows a task hands over together.
_SETS_PER_JOB = 1024


def _check(cols: Sequence[str]) -> None:
    if len(cols) > MAX_LATTICE_COLUMNS:
        raise ValueError(f"lattice operators take at most {MAX_LATTICE_COLUMNS} columns, got {len(cols)}")


def _subsets(codes: dict[int, np.ndarray], order: Sequence[int], mask: int, groups: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """``mask`` with every subset of the columns ``order``, and the group of each row under it."""
    yield mask, groups
    for k, j in enumerate(order):
        finer = pd.factorize(groups * (codes[j].max() + 1) + codes[j])[0]
        yield from _subsets(codes, order[k + 1 :], mask | bit(j), finer)


def _within_tasks(fields: dict[int, list[str]], count: Callable[[dict, np.ndarray, pa.Table], Iterator[pa.RecordBatch]]) -> Callable:
    """A task that counts the subsets of its tuples, whose rows are in ``_n``."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if b.num_rows]
        if batches:
            table = pa.Table.from_batches(batches)
            codes = {j: small_codes(table, of_column) for j, of_column in fields.items()}
            yield from count(codes, table["_n"].to_numpy(), table)

    return work


def _sums(groups: np.ndarray, n: np.ndarray) -> np.ndarray:
    out = np.zeros(groups.max() + 1, dtype=np.int64)
    np.add.at(out, groups, n)
    return out


def _dealt(enc: EncodedTable, tuples: DataFrame) -> Iterator[tuple[list[int], DataFrame, DataFrame]]:
    """The columns still in use, their tuples, and these dealt by the first of the columns, once per column.

    ``_n`` is the sum of ``_n`` over the rows of a tuple, ``_m`` the most rows
    that one value of the column dropped last has within the tuple.
    """
    order = sorted(range(len(enc.columns)), key=lambda j: (enc.largest[j], -enc.n_distinct[j], j))
    kept: list[DataFrame] = []
    for k in range(len(order)):
        keys = [f for j in order[k:] for f in enc.fields[j]]
        tuples = tuples.groupBy(*keys).agg(F.sum("_n").alias("_n"), F.max("_n").alias("_m")).persist(StorageLevel.MEMORY_AND_DISK)
        tasks = max(1, -(-tuples.count() // ROWS_PER_TASK))
        kept.append(tuples)
        if len(kept) > 2:
            kept.pop(0).unpersist()
        yield order[k:], tuples, tuples.drop("_m").repartition(tasks, *enc.fields[order[k]])
    for tuples in kept:
        tuples.unpersist()


def _equal_pairs(order: Sequence[int], at_once: int) -> Callable:
    """Ordered pairs of rows that agree on every set with column ``order[0]``, ``at_once`` sets a batch."""

    def count(codes: dict[int, np.ndarray], n_rows: np.ndarray, _: pa.Table) -> Iterator[pa.RecordBatch]:
        sets = _subsets(codes, order[1:], bit(order[0]), codes[order[0]])
        pairs = ((mask, int((g * (g - 1)).sum())) for mask, groups in sets for g in [_sums(groups, n_rows)])
        while some := list(islice(pairs, at_once)):
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*some)], names=["mask", "pairs"])

    return count


def agree_sets(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """The distinct agree sets of all pairs of rows that differ on ``cols``.

    ``N(S)``, the ordered pairs of distinct rows equal on every column of
    ``S``, is the sum of ``g (g - 1)`` over the groups of ``S``.  The pairs
    equal on exactly ``S`` are then ``E(S) = sum over T ⊇ S of
    (-1)^{|T|-|S|} N(T)`` (Möbius inversion), and ``S`` is an agree set iff
    ``E(S) > 0``.  Group counts are summed as decimals, so no count overflows.

    All ``2^n`` column sets are counted, so every further column doubles the
    work of the tasks.
    """
    names = list(cols)
    n = len(names)
    pairs = np.zeros(1 << n, dtype=object)
    enc = encode(df.select(*[F.col(c).alias(f"_c{i}") for i, c in enumerate(names)]), reread=False)
    try:
        distinct = enc.df.distinct().withColumn("_n", F.lit(1).cast("long"))
        for order, tuples, dealt in _dealt(enc, distinct):
            if not pairs[0]:
                d = int(tuples.agg(F.sum("_n")).collect()[0][0] or 0)
                pairs[0] = d * (d - 1)

            counted = dealt.mapInArrow(_within_tasks({j: enc.fields[j] for j in order}, _equal_pairs(order, _SETS_PER_JOB)), "mask long, pairs long")
            for r in counted.groupBy("mask").agg(F.sum(F.col("pairs").cast("decimal(38,0)")).alias("pairs")).collect():
                pairs[r["mask"]] = int(r["pairs"])
    finally:
        enc.release()
    for i in range(n):
        halves = pairs.reshape(-1, 2, 1 << i)
        halves[:, 0] -= halves[:, 1]
    out = [(names_of(int(s), names),) for s in np.flatnonzero(pairs > 0)]
    return df.sparkSession.createDataFrame(out, "attrs array<string>")


def _removed_within(order: Sequence[int]) -> Callable:
    """Rows to remove for every left side with column ``order[0]`` and right side among the others."""

    def count(codes: dict[int, np.ndarray], n_rows: np.ndarray, _: pa.Table) -> Iterator[pa.RecordBatch]:
        total = int(n_rows.sum())
        found = []
        for mask, groups in _subsets(codes, order[1:], bit(order[0]), codes[order[0]]):
            for a in order[1:]:
                if not mask & bit(a):
                    found.append((mask, a, total - int(_most(groups, codes[a], n_rows)[0].sum())))
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*found)], names=["lhs_mask", "a", "n_removed"])

    return count


def _most(groups: np.ndarray, values: np.ndarray, n_rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per group, the rows of its most frequent value, and all its rows."""
    pairs, keys = pd.factorize(groups * (values.max() + 1) + values)
    n = _sums(pairs, n_rows)
    most = np.zeros(groups.max() + 1, dtype=np.int64)
    np.maximum.at(most, keys // (values.max() + 1), n)
    return most, _sums(groups, n_rows)


def _most_frequent(order: Sequence[int], fields: dict[int, list[str]]) -> Callable:
    """For every left side among ``order[1:]``, per value of it, its rows and those of the most frequent ``order[0]``.

    A value of ``order[0]`` has all its rows in one task; a value of the left side may occur in many.
    """
    keys = [f for j in order[1:] for f in fields[j]]

    def count(codes: dict[int, np.ndarray], n_rows: np.ndarray, table: pa.Table) -> Iterator[pa.RecordBatch]:
        every = np.zeros(len(n_rows), dtype=np.int64)
        for mask, groups in _subsets(codes, order[1:], 0, every):
            if mask:
                most, rows = _most(groups, codes[order[0]], n_rows)
                first = np.unique(groups, return_index=True)[1]
                held = {f for j in order[1:] if mask & bit(j) for f in fields[j]}
                values = [table[f].to_numpy()[first] if f in held else np.zeros(len(first), dtype=np.int64) for f in keys]
                arrays = [np.full(len(first), mask, dtype=np.int64), *values, most, rows]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in arrays], names=["lhs_mask", *keys, "_m", "_s"])

    return count


def g3_lattice(df: DataFrame, cols: Sequence[str], max_error: float | None = None) -> tuple[DataFrame, int]:
    """g3 error of every candidate ``X -> A`` over ``cols``.

    Returns ``(lhs_mask, a, n_removed)`` and the row count.  With
    ``max_error``, left sides may be missing whose error is above it: where
    all coarser columns together leave too many rows to remove for ``A``, so
    does every left side among them.
    """
    _check(cols)
    schema = "lhs_mask long, a int, n_removed long"
    enc = encode(df.select(*[F.col(c).alias(f"_c{i}") for i, c in enumerate(cols)]), reread=False)
    found: list[tuple[int, int, int]] = []
    dropped = None
    try:
        for order, tuples, dealt in _dealt(enc, enc.df.withColumn("_n", F.lit(1).cast("long"))):
            fields = {j: enc.fields[j] for j in order}
            if dropped is not None:
                a, finer, of_finer = dropped
                least = tuples.agg(F.sum(F.col("_n") - F.col("_m"))).collect()[0][0] or 0
                if max_error is None or least <= max_error * enc.n_rows:
                    found += _removed_across(finer, of_finer, enc, a)
            if len(order) > 1:
                counted = dealt.mapInArrow(_within_tasks(fields, _removed_within(order)), "lhs_mask long, a long, n_removed long")
                found += [tuple(r) for r in counted.groupBy("lhs_mask", "a").agg(F.sum("n_removed")).collect()]
            dropped = order[0], order, dealt
    finally:
        enc.release()
    return df.sparkSession.createDataFrame(found, schema), enc.n_rows


def _removed_across(order: Sequence[int], dealt: DataFrame, enc: EncodedTable, a: int) -> list[tuple[int, int, int]]:
    fields = {j: enc.fields[j] for j in order}
    keys = ["lhs_mask", *[f for j in order[1:] for f in fields[j]]]
    schema = ", ".join(f"{c} long" for c in (*keys, "_m", "_s"))
    per_value = dealt.mapInArrow(_within_tasks(fields, _most_frequent(order, fields)), schema).groupBy(*keys).agg(F.max("_m").alias("_m"), F.sum("_s").alias("_s"))
    return [(r[0], a, r[1]) for r in per_value.groupBy("lhs_mask").agg(F.sum(F.col("_s") - F.col("_m"))).collect()]


def approx_fd_discover(df: DataFrame, cols: Sequence[str], max_error: float = 0.01) -> DataFrame:
    """Minimal approximate FDs: g3 at most ``max_error`` and no subset qualifying.

    Repeated rows count.  Exact FDs appear with g3 0.
    """
    cols = list(cols)
    g3, total = g3_lattice(df, cols, max_error)
    names = F.array(*[F.lit(c) for c in cols])
    # removed / total <= max_error, compared on integers where possible.
    scale = 1_000_000
    limit = F.lit(str(int(round(max_error * scale)) * total)).cast("decimal(38,0)")
    qualifying = g3.where(F.col("n_removed").cast("decimal(20,0)") * F.lit(scale).cast("decimal(10,0)") <= limit)
    lhs = F.filter(
        F.transform(F.sequence(F.lit(0), F.lit(len(cols) - 1)),
                    lambda i: F.when(F.col("lhs_mask").bitwiseAND(bit_col(i)) != 0,
                                     F.element_at(names, i + 1))),
        lambda x: x.isNotNull(),
    )
    named = qualifying.select(lhs.alias("lhs"), F.element_at(names, F.col("a") + 1).alias("rhs"), "n_removed")
    minimal = fd_minimize(named.select("lhs", "rhs"), cols)
    return minimal.join(named, ["lhs", "rhs"]).select(
        "lhs", "rhs", (F.col("n_removed") / F.lit(total) if total else F.lit(0.0)).cast("double").alias("g3")
    )
