"""Exact 64-bit codes for column values.

Dependency checks only ever compare cells for equality, so every column is
replaced by a ``bigint`` code before a search.  Codes keep all aggregates on
fixed-width longs (hash aggregation with map-side combine, 8 bytes a cell in
the shuffle) instead of raw strings, which would force sort-based aggregation
and move long agent strings and paths around.

A hash alone could merge two different values, so the codes are *proven*
exact: one aggregation over all columns counts, for every column, the distinct
values that share a code.  Values in a shared code get an extra
disambiguating field (their rank inside the code), so equality of the code
fields is equality of the values under Spark's grouping rules: NULL equals
NULL, NaN equals NaN, 0.0 equals -0.0, text is compared exactly.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabledeps.sources import report

# Code used for NULL cells.  Any constant works: a non-NULL value that hashes
# to it is caught by the collision count like any other collision.
NULL_CODE = -7046029254386353131

# Grouping sets carry one bit per grouping column in a signed 64-bit id.
GROUPING_BITS = 62

# Collision tables and repeated-code lists of at most this many rows are
# broadcast; larger ones join by shuffle.
_BROADCAST_ROWS = 2_000_000

# A column gets a stripped copy of the table when at most this share of the
# rows hold a code that repeats; see ``EncodedTable.stripped``.
_STRIPPED_SHARE = 0.5

# The low-cardinality columns are pre-aggregated when their distinct tuples
# are estimated at most this share of the rows; see ``EncodedTable.base``.
_BASE_SHARE = 0.3


def unsupported_type(dt: T.DataType) -> bool:
    """Maps and variants cannot be grouped or compared for equality."""
    if isinstance(dt, T.MapType) or type(dt).__name__ == "VariantType":
        return True
    if isinstance(dt, T.ArrayType):
        return unsupported_type(dt.elementType)
    if isinstance(dt, T.StructType):
        return any(unsupported_type(f.dataType) for f in dt.fields)
    return False


def value_code(col: Column) -> Column:
    """A bigint code of a cell; equal values always get equal codes."""
    return F.when(col.isNull(), F.lit(NULL_CODE)).otherwise(F.xxhash64(col))


@dataclass
class EncodedTable:
    """A table whose columns are replaced by exact bigint code fields.

    ``fields[i]`` lists the physical fields that together encode logical
    column ``i``: its code, plus a rank field when some of its values share a
    code.  ``n_distinct[i]`` is the exact number of distinct values of column
    ``i``, NULL counted as one value.  ``largest[i]`` is the number of
    rows of its most frequent code.

    ``stripped[i]`` (for near-unique columns) holds only the rows whose code
    of column ``i`` occurs on more than one row.  A row whose value of ``i``
    is unique forms a group of one for every left side containing ``i``, and
    such a group can never show a varying column, so those left sides are
    checked on the stripped rows alone.  ``stripped_rows[i]`` is its size.

    ``base`` pre-aggregates the table by its low-cardinality columns
    ``base_cols``: one row per distinct tuple of them, with ``min`` and ``max``
    of every other field (``mn_<field>``, ``mx_<field>``).  Left sides inside
    ``base_cols`` are checked on it, since min and max combine exactly.
    """

    df: DataFrame
    columns: list[str]
    fields: list[list[str]]
    n_distinct: list[int]
    n_rows: int
    slice_cols: list[str] = field(default_factory=list)
    stripped: dict[int, DataFrame] = field(default_factory=dict)
    stripped_rows: dict[int, int] = field(default_factory=dict)
    base: DataFrame | None = None
    base_cols: int = 0
    base_rows: int = 0
    pair_stripped: dict[tuple[int, int], DataFrame] = field(default_factory=dict)
    pair_rows: dict[tuple[int, int], int] = field(default_factory=dict)
    pairs_tried: set[tuple[int, int]] = field(default_factory=set)
    _persisted: list[DataFrame] = field(default_factory=list)
    largest: list[int] = field(default_factory=list)
    _folder: str | None = None

    @property
    def physical(self) -> list[str]:
        return [f for fs in self.fields for f in fs]

    def strip_pair(self, i: int, j: int) -> None:
        """Build the stripped copy for the pair of columns ``(i, j)``.

        Like ``stripped`` for one column: only the rows whose pair of values
        occurs on more than one row.  It serves every left side containing
        both columns.  One aggregation on the two code fields finds the
        repeated pairs; the copy is kept only when it drops enough rows.
        """
        key = (min(i, j), max(i, j))
        if key in self.pairs_tried:
            return
        self.pairs_tried.add(key)
        keys = self.fields[key[0]] + self.fields[key[1]]
        repeated = self.df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
        repeated = repeated.persist(StorageLevel.MEMORY_AND_DISK)
        totals = repeated.agg(F.count(F.lit(1)).alias("codes"), F.sum("_n").alias("rows")).collect()[0]
        n_codes, n_rows = int(totals["codes"]), int(totals["rows"] or 0)
        if n_rows > _STRIPPED_SHARE * self.n_rows:
            repeated.unpersist()
            return
        right = repeated.select(*keys)
        right = F.broadcast(right) if n_codes <= _BROADCAST_ROWS else right
        part = self.df.join(right, keys, "left_semi").select(*self.df.columns)
        part = part.persist(StorageLevel.MEMORY_AND_DISK)
        part.count()
        repeated.unpersist()
        self._persisted.append(part)
        self.pair_stripped[key] = part
        self.pair_rows[key] = n_rows

    def release(self) -> None:
        for d in self._persisted:
            d.unpersist()
        self._persisted = []
        if self._folder is not None:
            report.delete_own(self.df.sparkSession, self._folder)
            self._folder = None


def _check_columns(df: DataFrame, columns: list[str]) -> None:
    if len(set(columns)) != len(columns):
        raise ValueError(f"column listed twice in {columns}")
    types = {f.name: f.dataType for f in df.schema.fields}
    for c in columns:
        if c not in types:
            raise ValueError(f"unknown column {c!r}; table has {df.columns}")
        if unsupported_type(types[c]):
            raise TypeError(
                f"column {c!r} of type {types[c].simpleString()} cannot be compared "
                "for equality (maps and variants are not supported)"
            )


# Types of at most 64 bits: ``xxhash64`` gives each of their values a code of its own.
_FIXED = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.BooleanType, T.DateType, T.TimestampType, T.TimestampNTZType)


def value_stats(coded: DataFrame, n: int) -> DataFrame:
    """Per column: distinct values and codes shared by several values.

    ``coded`` holds ``v0..v{n-1}`` (values) and ``h0..h{n-1}`` (codes).
    Returns ``(col, h, n_values, n_rows)`` for every code of every column.
    Cells of fixed width and text are counted in rows of one column each, so
    that a task holds no more than the cell itself for a distinct value.
    """
    kinds = {i: coded.schema[f"v{i}"].dataType for i in range(n)}
    cells = []
    for i, kind in kinds.items():
        fixed, text = isinstance(kind, _FIXED), kind == T.StringType()
        if fixed or text:
            value = F.when(F.col(f"v{i}").isNotNull(), F.xxhash64(f"v{i}")) if fixed else F.lit(None).cast("long")
            cells.append(
                F.struct(
                    F.lit(i).alias("col"), F.col(f"h{i}").alias("h"), value.alias("w"),
                    (F.col(f"v{i}") if text else F.lit(None).cast("string")).alias("t"),
                )
            )
    others = [i for i, kind in kinds.items() if not isinstance(kind, _FIXED) and kind != T.StringType()]
    if not cells:
        return _wide_value_stats(coded, others)
    each = coded.select(F.explode(F.array(*cells)).alias("c")).select("c.*")
    values = each.groupBy("col", "h", "w", "t").agg(F.count(F.lit(1)).alias("_n"))
    out = values.groupBy("col", "h").agg(F.count(F.lit(1)).alias("n_values"), F.sum("_n").alias("n_rows"))
    return out.unionByName(_wide_value_stats(coded, others)) if others else out


def _wide_value_stats(coded: DataFrame, columns: list[int]) -> DataFrame:
    """The same for columns of any type.

    One grouping-sets aggregation per chunk of columns finds the distinct
    (code, value) pairs of each column; a second counts values per code.
    """
    per_job = GROUPING_BITS // 2
    parts = []
    for start in range(0, len(columns), per_job):
        idx = columns[start : start + per_job]
        grouping = [f"h{i}" for i in idx] + [f"v{i}" for i in idx]
        width = len(grouping)
        sets = [[f"h{i}", f"v{i}"] for i in idx]
        gid_of = {}
        for k, i in enumerate(idx):
            present = {k, len(idx) + k}
            gid_of[i] = sum(1 << (width - 1 - p) for p in range(width) if p not in present)
        col_expr = F.lit(None).cast("int")
        for i, g in gid_of.items():
            col_expr = F.when(F.col("_g") == F.lit(g), F.lit(i)).otherwise(col_expr)
        pairs = (
            coded.select(*grouping)
            .groupingSets(sets, *grouping)
            .agg(F.grouping_id().alias("_g"), F.count(F.lit(1)).alias("_n"))
            .select(col_expr.alias("col"), F.coalesce(*[F.col(f"h{i}") for i in idx]).alias("h"), "_n")
        )
        parts.append(
            pairs.groupBy("col", "h").agg(
                F.count(F.lit(1)).alias("n_values"), F.sum("_n").alias("n_rows")
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def encode(
    df: DataFrame,
    columns: list[str] | None = None,
    slice_cols: list[str] | None = None,
    persist: bool = True,
    reread: bool = True,
) -> EncodedTable:
    """Encode ``columns`` of ``df`` as exact bigint code fields.

    ``slice_cols`` are carried through unchanged (as ``_s0``, ``_s1``, ...)
    so that a search can run separately per slice.  ``reread`` keeps the
    encoded table, its stripped copies and a pre-aggregate cached for many
    jobs; without it there is no pre-aggregate, and each read filters anew.
    """
    columns = list(columns) if columns is not None else list(df.columns)
    _check_columns(df, columns)
    slice_cols = list(slice_cols or [])
    n = len(columns)
    slices = [F.col(c).alias(f"_s{k}") for k, c in enumerate(slice_cols)]
    base = df.select(*slices, *[F.col(c).alias(f"v{i}") for i, c in enumerate(columns)])
    coded = base.select(
        *[f"_s{k}" for k in range(len(slice_cols))],
        *[F.col(f"v{i}") for i in range(n)],
        *[value_code(F.col(f"v{i}")).alias(f"h{i}") for i in range(n)],
    )
    n_distinct = [0] * n
    repeated_rows = [0] * n
    repeated_codes = [0] * n
    largest = [0] * n
    colliding: list[int] = []
    persisted: list[DataFrame] = []
    stats = None
    if n:
        stats = value_stats(coded, n).persist(StorageLevel.MEMORY_AND_DISK)
        persisted.append(stats)
        summary = (
            stats.groupBy("col")
            .agg(
                F.sum("n_values").alias("n_distinct"),
                F.sum(F.when(F.col("n_values") > 1, 1).otherwise(0)).alias("n_shared"),
                F.sum(F.when(F.col("n_rows") > 1, F.col("n_rows")).otherwise(0)).alias("rep_rows"),
                F.sum(F.when(F.col("n_rows") > 1, 1).otherwise(0)).alias("rep_codes"),
                F.max("n_rows").alias("largest"),
            )
            .collect()
        )
        for r in summary:
            i = int(r["col"])
            n_distinct[i] = int(r["n_distinct"])
            repeated_rows[i] = int(r["rep_rows"])
            repeated_codes[i] = int(r["rep_codes"])
            largest[i] = int(r["largest"])
            if r["n_shared"]:
                colliding.append(i)
    fields = [[f"h{i}"] for i in range(n)]
    out = coded
    for i in colliding:
        out = _disambiguate(out, i)
        fields[i].append(f"r{i}")
    keep = [f"_s{k}" for k in range(len(slice_cols))] + [f for fs in fields for f in fs]
    enc_df = out.select(*keep)
    folder = None
    if persist and enc_df.sparkSession.sparkContext.getCheckpointDir():
        # Every validation job reads the encoded table; a copy in the shared
        # folder means a lost executor re-reads its blocks instead of re-running
        # the scan, the statistics and the tie-break joins.
        folder = report.scratch_dir(enc_df.sparkSession, "encoded")
        enc_df.write.parquet(f"{folder}/table")
        enc_df = enc_df.sparkSession.read.schema(enc_df.schema).parquet(f"{folder}/table")
    if persist and (reread or folder is None):
        enc_df = enc_df.persist(StorageLevel.MEMORY_AND_DISK)
        persisted.append(enc_df)
    n_rows = enc_df.count()
    stripped: dict[int, DataFrame] = {}
    stripped_rows: dict[int, int] = {}
    for i in range(n):
        if stats is None or repeated_rows[i] > _STRIPPED_SHARE * n_rows:
            continue
        codes = stats.where((F.col("col") == i) & (F.col("n_rows") > 1)).select(F.col("h").alias(f"h{i}"))
        if repeated_codes[i] <= _BROADCAST_ROWS:
            codes = F.broadcast(codes)
        part = enc_df.join(codes, f"h{i}", "left_semi").select(*keep)
        if reread:
            # Many jobs read a stripped copy; cached, it is filtered from all rows once.
            part = part.persist(StorageLevel.MEMORY_AND_DISK)
            persisted.append(part)
        stripped[i] = part
        stripped_rows[i] = repeated_rows[i]
    base, base_cols, base_rows = None, 0, 0
    if reread:
        base, base_cols, base_rows = _base(enc_df, fields, n_distinct, stripped, n_rows, len(slice_cols))
    if base is not None:
        persisted.append(base)
    return EncodedTable(
        df=enc_df,
        columns=columns,
        fields=fields,
        n_distinct=n_distinct,
        n_rows=n_rows,
        slice_cols=[f"_s{k}" for k in range(len(slice_cols))],
        stripped=stripped,
        stripped_rows=stripped_rows,
        base=base,
        base_cols=base_cols,
        base_rows=base_rows,
        _persisted=persisted,
        largest=largest,
        _folder=folder,
    )


def _base(enc_df, fields, n_distinct, stripped, n_rows, n_slices):
    """Pre-aggregate by the largest low-cardinality prefix of columns.

    Columns are taken in order of distinct count; one pass estimates the
    distinct tuples of every prefix (HyperLogLog, used for planning only),
    and the longest prefix under ``_BASE_SHARE`` of the rows is kept.
    """
    order = [i for i in sorted(range(len(fields)), key=lambda i: n_distinct[i]) if i not in stripped]
    if len(order) < 2 or n_rows == 0:
        return None, 0, 0
    slices = [f"_s{k}" for k in range(n_slices)]
    prefix_fields: list[str] = list(slices)
    ests = []
    for i in order:
        prefix_fields = prefix_fields + fields[i]
        ests.append(F.approx_count_distinct(F.xxhash64(*prefix_fields), 0.05))
    row = enc_df.agg(*ests).collect()[0]
    chosen = 0
    for k in range(len(order)):
        if row[k] <= _BASE_SHARE * n_rows:
            chosen = k + 1
    if chosen < 2:
        return None, 0, 0
    cols = order[:chosen]
    mask = 0
    keys = list(slices)
    for i in cols:
        mask |= 1 << i
        keys += fields[i]
    others = [f for i in range(len(fields)) if i not in cols for f in fields[i]]
    aggs = [a for f in others for a in (F.min(f).alias(f"mn_{f}"), F.max(f).alias(f"mx_{f}"))]
    if not aggs:
        aggs = [F.count(F.lit(1)).alias("_n")]
    base = enc_df.groupBy(*keys).agg(*aggs).persist(StorageLevel.MEMORY_AND_DISK)
    return base, mask, base.count()


def _disambiguate(coded: DataFrame, i: int) -> DataFrame:
    """Add ``r{i}``: the rank of a value among the values sharing its code."""
    h, v = f"h{i}", f"v{i}"
    distinct_pairs = coded.select(h, v).distinct()
    shared = distinct_pairs.groupBy(h).agg(F.count(F.lit(1)).alias("_k")).where("_k > 1").select(h)
    ranked = (
        distinct_pairs.join(shared, h, "left_semi")
        .withColumn(f"r{i}", F.dense_rank().over(Window.partitionBy(h).orderBy(F.col(v).asc_nulls_first())))
        .withColumnRenamed(h, "_h").withColumnRenamed(v, "_v")
    )
    n_ranked = ranked.count()
    right = F.broadcast(ranked) if n_ranked <= _BROADCAST_ROWS else ranked
    joined = coded.join(
        right,
        (coded[h] == right["_h"]) & coded[v].eqNullSafe(right["_v"]),
        "left",
    )
    return joined.drop("_h", "_v").withColumn(f"r{i}", F.coalesce(F.col(f"r{i}"), F.lit(0)))
