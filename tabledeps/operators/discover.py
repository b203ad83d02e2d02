"""Dependency discovery on a DataFrame: minimal, valid, refuted and maximal.

All functions take a DataFrame whose rows are the data; equality is Spark's
grouping equality (NULL equals NULL, NaN equals NaN, 0.0 equals -0.0, text
exact), and repeated rows change nothing.  Left sides are never empty, and
transitive dependencies stay in the result.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabledeps.functions.encode import encode
from tabledeps.functions.masks import bit, bit_col, check_width, full_mask, names_of, not_bits, positions
from tabledeps.operators.passes import minimal_within, small_codes
from tabledeps.operators.search import Lattice, SearchResult, run_search
from tabledeps.sources import report

FD_SCHEMA = T.StructType(
    [
        T.StructField("lhs", T.ArrayType(T.StringType(), False), False),
        T.StructField("rhs", T.StringType(), False),
    ]
)

# More left sides than this are not enumerated; pass a column subset or
# max_lhs instead.
MAX_ENUMERATED_SETS = 1 << 24

# Slices of a table with more rows than this are not searched within one task.
SLICE_ROWS = 1_000_000


def _spark(df: DataFrame) -> SparkSession:
    return df.sparkSession


def fds_frame(spark: SparkSession, pairs, columns: Sequence[str]) -> DataFrame:
    rows = [(names_of(x, columns), columns[a]) for x, a in pairs]
    return spark.createDataFrame(rows, FD_SCHEMA)


def fd_discover(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    max_lhs: int | None = None,
) -> DataFrame:
    """All minimal non-trivial FDs ``lhs -> rhs`` of ``df``.

    ``columns`` limits the search to a column subset (schema order is kept);
    ``max_lhs`` keeps only left sides of at most that many columns, which
    never changes which of those small dependencies are minimal.
    """
    columns = list(columns) if columns is not None else list(df.columns)
    res = run_search(df, columns, max_lhs=max_lhs)
    return fds_frame(_spark(df), res.fds(), columns)


def fd_discover_by_slice(df: DataFrame, columns: Sequence[str], slice_col: str) -> DataFrame:
    """Minimal FDs among the rows of each value of ``slice_col``: that column, ``lhs``, and ``rhs`` with all columns that ``lhs`` determines minimally.

    Slices of up to ``SLICE_ROWS`` rows are searched side by side, each in one
    task.  Every larger one gets a search of its own, spread over all tasks.
    """
    columns, n = list(columns), len(columns)
    check_width(n)
    enc = encode(df, columns, slice_cols=[slice_col], reread=False)
    order = sorted(range(n), key=lambda j: (enc.largest[j], -enc.n_distinct[j], j))
    fields = enc.fields
    kind = df.schema[slice_col].dataType
    schema = T.StructType([T.StructField("slice", kind), T.StructField("lhs", T.LongType()), T.StructField("rhs", T.LongType())])

    def search_slice(rows: pa.Table) -> pa.Table:
        codes = {j: small_codes(rows, fields[j]) for j in range(n)}
        lattice = Lattice(n, range(n), full_mask(n), None)
        minimal_within(codes, lattice, order)
        found = _by_lhs((x, a) for a in lattice.rhs for x in lattice.cands[a])
        slices = pa.chunked_array([rows["_s0"].slice(0, 1).combine_chunks().take(pa.array([0] * len(found)))])
        return pa.table({"slice": slices, "lhs": pa.array(found, pa.int64()), "rhs": pa.array(found.values(), pa.int64())})

    try:
        sizes = enc.df.groupBy("_s0").agg(F.count(F.lit(1)).alias("_n"))
        large = [r["_s0"] for r in sizes.where(F.col("_n") > SLICE_ROWS).collect()]
        is_large = reduce(Column.__or__, [F.col("_s0").eqNullSafe(F.lit(v)) for v in large], F.lit(False))
        tasks = max(1, sizes.count() - len(large))
        small = enc.df.where(~is_large).repartition(tasks, "_s0").groupBy("_s0").applyInArrow(search_slice, schema)
        path = f"{report.scratch_dir(df.sparkSession, 'slices')}/found"
        small.write.parquet(path)
        out = df.sparkSession.read.schema(schema).parquet(path)
        coded = enc.df.select("_s0", *[F.struct(*f).alias(c) if len(f) > 1 else F.col(f[0]).alias(c) for c, f in zip(columns, fields)])
        for value in large:
            found = _by_lhs(run_search(coded.where(F.col("_s0").eqNullSafe(F.lit(value))), columns).fds())
            out = out.unionByName(df.sparkSession.createDataFrame([(value, x, r) for x, r in found.items()], schema))
    finally:
        enc.release()
    names = F.array(*[F.lit(c) for c in columns])
    held = lambda mask: F.filter(names, lambda _, i: F.col(mask).bitwiseAND(bit_col(i)) != 0)
    return out.select(F.col("slice").alias(slice_col), held("lhs").alias("lhs"), held("rhs").alias("rhs"))


def _by_lhs(pairs) -> dict[int, int]:
    """The right sides of each left side, as a mask."""
    out: dict[int, int] = {}
    for x, a in pairs:
        out[x] = out.get(x, 0) | bit(a)
    return out


def fd_determinants(df: DataFrame, target: str, columns: Sequence[str] | None = None) -> DataFrame:
    """The minimal column sets that determine ``target``."""
    columns = list(columns) if columns is not None else list(df.columns)
    if target not in columns:
        raise ValueError(f"unknown target column {target!r}")
    res = run_search(df, columns, rhs=[target])
    return fds_frame(_spark(df), res.fds(), columns)


def search_fds(df: DataFrame, columns: Sequence[str] | None = None, max_lhs: int | None = None) -> SearchResult:
    """The raw search result, for callers that need the refuting masks too."""
    columns = list(columns) if columns is not None else list(df.columns)
    return run_search(df, columns, max_lhs=max_lhs)


def _small_sets(spark: SparkSession, n: int, limit: int) -> DataFrame:
    """Masks ``m`` of the sets of at most ``limit`` of ``n`` columns, each built from a smaller one."""
    level = spark.range(n).select(bit_col(F.col("id")).alias("m"), F.col("id").alias("last"))
    out = level
    for _ in range(limit - 1):
        level = level.where(F.col("last") < n - 1).select(
            "m", F.explode(F.sequence(F.col("last") + 1, F.lit(n - 1).cast("long"))).alias("last")
        )
        level = level.select(F.col("m").bitwiseOR(bit_col(F.col("last"))).alias("m"), "last")
        out = out.unionByName(level)
    return out.select("m")


def _candidates(spark: SparkSession, n: int, max_lhs: int | None) -> DataFrame:
    """Every candidate ``(lhs mask, rhs index)``: rhs outside lhs, lhs non-empty."""
    check_width(n)
    limit = n if max_lhs is None else min(max_lhs, n)
    if sum(math.comb(n, k) for k in range(1, limit + 1)) > MAX_ENUMERATED_SETS:
        raise ValueError(f"{n} columns have too many left sides to enumerate; pass fewer columns or a smaller max_lhs")
    if 1 << n <= 2 * MAX_ENUMERATED_SETS:
        lhs = spark.range(1, 1 << n).withColumnRenamed("id", "m").where(F.bit_count("m") <= limit)
    else:
        lhs = _small_sets(spark, n, limit)
    return (
        lhs.select("m", F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("a"))
        .where(F.col("m").bitwiseAND(bit_col(F.col("a"))) == 0)
    )


def _negative_frame(spark: SparkSession, res: SearchResult, key: tuple = ()) -> DataFrame:
    lat = res.lattices[key]
    rows = [(m, a) for a in lat.rhs for m in lat.neg[a] if m]
    schema = T.StructType([T.StructField("g", T.LongType()), T.StructField("a", T.IntegerType())])
    return spark.createDataFrame(rows, schema)


def _covered(cands: DataFrame, neg: DataFrame, how: str) -> DataFrame:
    cond = (cands["a"] == neg["a"]) & (cands["m"].bitwiseAND(not_bits(neg["g"])) == 0)
    return cands.join(F.broadcast(neg), cond, how)


def _named(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    names = F.array(*[F.lit(c) for c in columns])
    lhs = F.filter(
        F.transform(
            F.sequence(F.lit(0), F.lit(len(columns) - 1)),
            lambda i: F.when(
                F.col("m").bitwiseAND(bit_col(i)) != 0,
                F.element_at(names, i + 1),
            ),
        ),
        lambda x: x.isNotNull(),
    )
    return df.select(lhs.alias("lhs"), F.element_at(names, F.col("a") + 1).alias("rhs"))


def fd_refuted_from(res: SearchResult, spark: SparkSession, key: tuple = ()) -> DataFrame:
    n = len(res.columns)
    cands = _candidates(spark, n, res.max_lhs)
    return _named(_covered(cands, _negative_frame(spark, res, key), "left_semi"), res.columns)


def fd_all_from(res: SearchResult, spark: SparkSession, key: tuple = ()) -> DataFrame:
    n = len(res.columns)
    cands = _candidates(spark, n, res.max_lhs)
    return _named(_covered(cands, _negative_frame(spark, res, key), "left_anti"), res.columns)


def fd_refuted(df: DataFrame, columns: Sequence[str] | None = None, max_lhs: int | None = None) -> DataFrame:
    """Every candidate ``X -> A`` that some pair of rows breaks.

    A failure of ``X -> A`` also refutes ``Y -> A`` for each non-empty ``Y``
    inside ``X``; the result is closed under that rule.
    """
    res = search_fds(df, columns, max_lhs)
    return fd_refuted_from(res, _spark(df))


def fd_all(df: DataFrame, columns: Sequence[str] | None = None, max_lhs: int | None = None) -> DataFrame:
    """All valid non-trivial FDs, minimal or not: the candidates not refuted."""
    res = search_fds(df, columns, max_lhs)
    return fd_all_from(res, _spark(df))


def maximal_non_fds(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per column ``A``, the largest column sets that still fail to determine it."""
    columns = list(columns) if columns is not None else list(df.columns)
    res = run_search(df, columns)
    lat = res.lattices[()]
    pairs = sorted((m, a) for a in lat.rhs for m in lat.neg[a] if m)
    return fds_frame(_spark(df), pairs, columns)


def candidate_keys(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """The minimal column sets on which no two distinct rows agree.

    Exact repeats count once.  When only the set of all columns is unique, it
    is the one key returned.
    """
    columns = list(columns) if columns is not None else list(df.columns)
    n = len(columns)
    # Two distinct rows differ on some column, whose refuting masks hold all
    # they agree on.  A key is a set that none of these masks holds.
    refuting = run_search(df, columns).lattices[()].neg
    keyed = Lattice(n + 1, [n], full_mask(n), None)
    keyed.add_masks(g for masks in refuting.values() for g in masks)
    keys = sorted(keyed.cands[n])
    schema = T.StructType(
        [T.StructField("attrs", T.ArrayType(T.StringType(), False), False), T.StructField("n_columns", T.IntegerType(), False)]
    )
    rows = [(names_of(x, columns), len(positions(x))) for x in keys]
    return _spark(df).createDataFrame(rows, schema)


def fds_broken_in(df: DataFrame, other: DataFrame) -> DataFrame:
    """The minimal FDs of ``df`` that fail in ``other``, a table with the same columns."""
    columns = list(df.columns)
    found = run_search(df, columns).fds()
    refuting = run_search(other, columns).lattices[()].neg
    broken = [(x, a) for x, a in found if any(x & ~g == 0 for g in refuting[a])]
    return fds_frame(_spark(df), broken, columns)


def conditional_fds(df: DataFrame, condition: str) -> DataFrame:
    """Minimal FDs that hold among rows with equal ``condition`` but not over all rows.

    ``X -> A`` holds within every such group iff ``X`` and the condition
    together determine ``A``, so one search over the table answers both.
    """
    columns = list(df.columns)
    on = bit(columns.index(condition))
    refuting = run_search(df, columns).lattices[()].neg
    rhs = [a for a in range(len(columns)) if bit(a) != on]
    found = []
    for a in rhs:
        within = Lattice(len(columns), [a], full_mask(len(columns)) & ~on, None)
        within.add_masks(g for g in refuting[a] if g & on)
        found += [(x, a) for x in within.cands[a] if any(x & ~g == 0 for g in refuting[a])]
    return fds_frame(_spark(df), sorted(found), columns)


__all__ = [
    "FD_SCHEMA",
    "candidate_keys",
    "conditional_fds",
    "fd_all",
    "fd_all_from",
    "fd_determinants",
    "fd_discover",
    "fd_discover_by_slice",
    "fd_refuted",
    "fd_refuted_from",
    "fds_broken_in",
    "fds_frame",
    "full_mask",
    "maximal_non_fds",
    "search_fds",
]
