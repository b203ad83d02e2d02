"""Counts behind every dependency verdict: projections, classes, cardinalities.

Equality is Spark's grouping equality throughout: NULL is a value equal to
itself, NaN equals NaN, 0.0 equals -0.0 and text is compared exactly.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabledeps.functions.encode import GROUPING_BITS, value_code
from tabledeps.functions.masks import check_width
from tabledeps.sources import report

# HyperLogLog sketches use 2^14 buckets: a relative standard error near 0.8%,
# so a 5% bound on a screening estimate is about six standard errors away.
# The sketches are opaque aggregation buffers (DataSketches), so many of them
# in one pass stay cheap.
HLL_LG_K = 14

# Tables of so few distinct rows are not worth another job to reduce them.
ROLL_UP_ROWS = 100_000

# Rows that a task counts for many column sets at once.
ROWS_PER_TASK = 150_000


def resolve_columns(df: DataFrame, cols: Sequence[str | int]) -> list[str]:
    """Column names from names or 0-based positions, in the given order."""
    out = []
    for c in cols:
        if isinstance(c, int):
            if not 0 <= c < len(df.columns):
                raise ValueError(f"column position {c} outside 0..{len(df.columns) - 1}")
            out.append(df.columns[c])
        else:
            if c not in df.columns:
                raise ValueError(f"unknown column {c!r}")
            out.append(c)
    return out


def project_attributes(df: DataFrame, cols: Sequence[str | int]) -> DataFrame:
    """The listed columns (names or 0-based positions) in the listed order; all rows kept."""
    return df.select(*resolve_columns(df, cols))


def distinct_count(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Exact number of distinct value tuples on ``cols``; one row ``n_classes``.

    Grouping keeps tuples holding NULLs, unlike ``count(DISTINCT a, b)``.
    """
    return df.select(*cols).distinct().agg(F.count(F.lit(1)).alias("n_classes"))


def equivalence_classes(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Each distinct value tuple on ``cols`` with its row count ``n_rows``."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n_rows"))


def equivalence_class_sizes(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """How many classes of each size the left side ``cols`` has."""
    return (
        equivalence_classes(df, cols)
        .groupBy(F.col("n_rows").alias("class_size"))
        .agg(F.count(F.lit(1)).alias("n_classes"))
    )


def largest_classes(df: DataFrame, cols: Sequence[str], k: int = 10) -> DataFrame:
    """The ``k`` largest classes of ``cols`` with their share of all rows.

    Ordered by size descending, then by the key ascending with NULL last.  The
    ordering runs as a distributed top-k; only ``k`` rows are ranked.
    """
    total = df.count()
    classes = equivalence_classes(df, cols)
    order = [F.col("n_rows").desc()] + [F.col(c).asc_nulls_last() for c in cols]
    top = classes.orderBy(*order).limit(k)
    rank = F.row_number().over(_window(order))
    return top.select(
        rank.cast("int").alias("rank"),
        *cols,
        "n_rows",
        (F.col("n_rows") / F.lit(total) if total else F.lit(None).cast("double")).alias("share"),
    )


def _window(order):
    from pyspark.sql import Window

    return Window.orderBy(*order)


def distinct_per_column(df: DataFrame, cols: Sequence[str]) -> dict[str, int]:
    """Exact distinct values of each column (NULL one value), in one pass per 64 columns."""
    out: dict[str, int] = {}
    for start in range(0, len(cols), GROUPING_BITS):
        chunk = list(cols[start : start + GROUPING_BITS])
        width = len(chunk)
        gid_of = {g: c for k, c in enumerate(chunk) for g in [((1 << width) - 1) & ~(1 << (width - 1 - k))]}
        counts = (
            df.select(*chunk)
            .groupingSets([[c] for c in chunk], *chunk)
            .agg(F.grouping_id().alias("_g"))
            .groupBy("_g")
            .count()
            .collect()
        )
        for r in counts:
            out[gid_of[int(r["_g"])]] = int(r["count"])
        for c in chunk:
            out.setdefault(c, 0)
    return out


def column_profile(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Per column: position, rows, NULLs, distinct values and uniqueness."""
    cols = list(cols) if cols is not None else list(df.columns)
    spark = df.sparkSession
    nulls = df.agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.sum(F.col(c).isNull().cast("long")).alias(f"_z{i}") for i, c in enumerate(cols)],
    ).collect()[0]
    n_rows = int(nulls["_n"])
    distinct = distinct_per_column(df, cols)
    positions = {c: i + 1 for i, c in enumerate(df.columns)}
    rows = [
        (c, positions[c], n_rows, int(nulls[f"_z{i}"] or 0), distinct[c], distinct[c] == n_rows)
        for i, c in enumerate(cols)
    ]
    schema = "column_name string, col_pos int, n_rows bigint, n_null bigint, n_distinct bigint, is_unique boolean"
    return spark.createDataFrame(rows, schema)


def _normal_floats(col: Column, dt: T.DataType) -> Column:
    if isinstance(dt, (T.FloatType, T.DoubleType)):
        return F.when(F.isnan(col), F.lit(float("nan")).cast(dt)).when(col == 0, F.lit(0.0).cast(dt)).otherwise(col)
    return col


def approx_column_cardinality(df: DataFrame, cols: Sequence[str] | None = None, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct non-NULL values per column (HyperLogLog), exact NULL counts.

    One pass with one sketch per column, fed with 64-bit value codes (NaN
    one value, 0.0 equal to -0.0); an estimate is for planning and never
    confirms a dependency or a key.
    """
    cols = list(cols) if cols is not None else list(df.columns)
    types = {f.name: f.dataType for f in df.schema.fields}
    codes = [F.when(F.col(c).isNotNull(), F.xxhash64(_normal_floats(F.col(c), types[c]))) for c in cols]
    row = df.agg(
        *[F.hll_sketch_estimate(F.hll_sketch_agg(code, lg_k)).alias(f"_e{i}") for i, code in enumerate(codes)],
        *[F.sum(F.col(c).isNull().cast("long")).alias(f"_z{i}") for i, c in enumerate(cols)],
    ).collect()[0]
    rows = [(c, float(row[f"_e{i}"] or 0), int(row[f"_z{i}"] or 0)) for i, c in enumerate(cols)]
    return df.sparkSession.createDataFrame(rows, "column_name string, est_distinct double, n_null bigint")


def subsets(cols: Sequence[str], max_size: int | None = None) -> list[list[str]]:
    """Every non-empty subset of ``cols`` (schema order kept), smallest first."""
    limit = len(cols) if max_size is None else max_size
    return [list(c) for k in range(1, limit + 1) for c in itertools.combinations(cols, k)]


def subset_cardinalities(
    df: DataFrame,
    cols: Sequence[str],
    sets: Sequence[Sequence[str]] | None = None,
    max_size: int | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Exact distinct tuple counts for many column sets.

    One grouping set per column set; ``grouping_id`` tells the sets apart,
    so NULL values never mix with absent columns.  A set given twice, in any
    order of its columns, is counted once.  ``by`` columns are part
    of every set, giving counts per ``by`` value.  Returns
    ``(*by, attrs array<string>, n_classes bigint)``; ``attrs`` follows the
    order of ``cols``.

    When one set holds all others, ``df`` is read for that set only: smaller
    sets are counted on its distinct rows, and those without its columns of
    most values on ever fewer distinct rows.  These are written under
    ``spark.checkpoint.dir``, where the result is read.
    """
    cols, by = list(cols), list(by)
    check_width(len(cols) + len(by))
    listed = sets if sets is not None else subsets(cols, max_size)
    distinct_sets = {frozenset(s): sorted(set(s), key=cols.index) for s in listed}
    sets = list(distinct_sets.values())
    if not sets:
        schema = [f"`{f.name}` {f.dataType.simpleString()}" for f in df.select(*by).schema.fields]
        return df.sparkSession.createDataFrame([], ", ".join([*schema, "attrs array<string>", "n_classes bigint"]))
    top = max(sets, key=len)
    if len(sets) == 1:
        return _count_sets(df, sets, by)
    if any(not set(s) <= set(top) for s in sets):
        # A task holds the distinct tuples of all sets, so it gets a bounded number of rows.
        used = df.select(*by, *[c for c in cols if c not in by and any(c in s for s in sets)])
        return _count_sets(used.repartition(max(1, -(-df.count() // ROWS_PER_TASK))), sets, by)
    return reduce(DataFrame.unionByName, [_count_sets(table, part, by) for table, part in _roll_up(df, top, sets, by)])


def _roll_up(df: DataFrame, top: list[str], sets: list[list[str]], by: list[str]) -> Iterator[tuple[DataFrame, list[list[str]]]]:
    """Tables of distinct rows, each with the sets to count on it.

    Each table lacks the column that has the most values in the one before.
    """
    spark, folder = df.sparkSession, report.scratch_dir(df.sparkSession, "rollup")
    table = df
    while sets:
        path = f"{folder}/{len(top)}"
        table.select(*by, *top).distinct().write.parquet(path)
        table = spark.read.schema(table.select(*by, *top).schema).parquet(path)
        sizes = table.agg(F.count(F.lit(1)).alias("n"), *[F.approx_count_distinct(c).alias(f"c{i}") for i, c in enumerate(top)]).first()
        if sizes["n"] <= ROLL_UP_ROWS or len(top) == 1:
            yield table, sets
            return
        widest = top[max(range(len(top)), key=lambda i: sizes[f"c{i}"])]
        yield table, [s for s in sets if widest in s]
        top, sets = [c for c in top if c != widest], [s for s in sets if widest not in s]


def _count_sets(df: DataFrame, sets: Sequence[list[str]], by: list[str]) -> DataFrame:
    """``*by, attrs, n_classes`` for each of the different ``sets``, in one aggregation."""
    held = {c for s in sets for c in s}
    grouping = by + [c for c in df.columns if c in held and c not in by]
    width, pos = len(grouping), {c: k for k, c in enumerate(grouping)}
    set_of = {}
    for s in sets:
        present = {pos[c] for c in by + s}
        set_of[sum(1 << (width - 1 - p) for p in range(width) if p not in present)] = s
    # Spark computes a grouping set as often as it is listed.
    counts = (
        df.select(*grouping)
        .groupingSets([by + s for s in set_of.values()], *grouping)
        .agg(F.grouping_id().alias("_g"))
        .groupBy("_g", *by)
        .agg(F.count(F.lit(1)).alias("n_classes"))
    )
    lookup = F.broadcast(df.sparkSession.createDataFrame(list(set_of.items()), "_g bigint, attrs array<string>"))
    if by:
        return counts.join(lookup, "_g").select(*by, "attrs", F.col("n_classes").cast("long"))
    # Sets absent from the counts have no rows (an empty table).
    return lookup.join(counts, "_g", "left").select("attrs", F.coalesce(F.col("n_classes"), F.lit(0)).cast("long").alias("n_classes"))


def approx_subset_cardinalities(df: DataFrame, cols: Sequence[str], lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct tuple counts of every non-empty subset of ``cols``.

    One pass with one HyperLogLog sketch per subset, fed with a code of the
    tuple in which NULL has its own code.  Screening only.
    """
    cols = list(cols)
    codes = {c: value_code(F.col(c)) for c in cols}
    sets = subsets(cols)
    row = df.agg(
        *[F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64(*[codes[c] for c in s]), lg_k)).alias(f"_e{k}")
          for k, s in enumerate(sets)]
    ).collect()[0]
    rows = [(s, float(row[f"_e{k}"] or 0)) for k, s in enumerate(sets)]
    return df.sparkSession.createDataFrame(rows, "attrs array<string>, est_classes double")


def duplicate_rows(df: DataFrame, id_col: str | None = None) -> DataFrame:
    """Whole rows occurring more than once, with ``n_copies``.

    With ``id_col`` the output names each duplicated row by that column.
    """
    cols = list(df.columns)
    grouped = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n_copies")).where("n_copies > 1")
    if id_col is None:
        return grouped
    return grouped.select(id_col, "n_copies")


def key_check(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Whether ``key`` is a key once exact repeats are collapsed, with the counts that break it."""
    cols = list(df.columns)
    key = list(key)
    per_row = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_c"))
    per_key = per_row.groupBy(*key).agg(F.sum("_c").alias("_n"), F.count(F.lit(1)).alias("_d"))
    return per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce(F.sum("_d"), F.lit(0)).cast("long").alias("n_distinct_rows"),
        F.count(F.lit(1)).cast("long").alias("n_keys"),
        F.coalesce(F.sum((F.col("_n") > 1).cast("long")), F.lit(0)).alias("n_repeated_keys"),
        F.coalesce(F.sum((F.col("_d") > 1).cast("long")), F.lit(0)).alias("n_conflicting_keys"),
    ).select("*", (F.col("n_conflicting_keys") == 0).alias("is_key"))
