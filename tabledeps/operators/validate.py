"""Deciding expected dependencies and showing what breaks them.

``X -> A`` holds when no two rows agree on every column of ``X`` and differ
on ``A``; equivalently ``card(X) = card(X ∪ {A})``.  A multi-column right
side holds iff each of its columns does.  NULL is a value equal to itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabledeps.functions.masks import mask_of
from tabledeps.operators.profile import subset_cardinalities
from tabledeps.operators.search import run_search


def fd_check(df: DataFrame, lhs: Sequence[str], rhs: Sequence[str]) -> DataFrame:
    """One row: ``lhs_classes``, ``joint_classes`` and ``holds``.

    Two aggregations: distinct ``(lhs, rhs)`` tuples, then their count per
    ``lhs`` tuple; both combine map-side, so a hot key costs one row per task.
    """
    lhs, rhs = list(lhs), [c for c in rhs if c not in lhs]
    joint = df.select(*lhs, *rhs).distinct()
    per_lhs = joint.groupBy(*lhs).agg(F.count(F.lit(1)).alias("_k"))
    return per_lhs.agg(
        F.count(F.lit(1)).cast("long").alias("lhs_classes"),
        F.coalesce(F.sum("_k"), F.lit(0)).cast("long").alias("joint_classes"),
    ).select("*", (F.col("lhs_classes") == F.col("joint_classes")).alias("holds"))


def determined_by(df: DataFrame, lhs_sets: Sequence[Sequence[str]], columns: Sequence[str] | None = None) -> dict[tuple, set[str]]:
    """For each left side, the columns it determines (its own included).

    One search among the columns of the left sides, no longer than the longest
    of them, refutes exactly those pairs that fail.
    """
    columns = list(columns) if columns is not None else list(df.columns)
    index = {c: i for i, c in enumerate(columns)}
    used = sorted({c for s in lhs_sets for c in s}, key=index.__getitem__)
    longest = max((len(set(s)) for s in lhs_sets), default=0)
    refuting = run_search(df, columns, max_lhs=longest, lhs_columns=used).lattices[()].neg if longest else {}
    constant: set[str] = set()
    if not all(lhs_sets):
        constant = {c for c in columns if df.select(c).distinct().limit(2).count() < 2}
    out = {}
    for s in lhs_sets:
        x = mask_of(index[c] for c in s)
        out[tuple(s)] = {c for c in columns if c in s or not any(x & ~g == 0 for g in refuting[index[c]])} if s else constant
    return out


def fd_dependents(df: DataFrame, lhs: Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    """For one left side, whether each other column is determined: ``(rhs, holds)``."""
    columns = list(columns) if columns is not None else list(df.columns)
    det = determined_by(df, [list(lhs)], columns)[tuple(lhs)]
    rows = [(c, c in det) for c in columns if c not in lhs]
    return df.sparkSession.createDataFrame(rows, "rhs string, holds boolean")


def fd_check_batch(df: DataFrame, candidates: Sequence[tuple[Sequence[str], str]] | None = None,
                   columns: Sequence[str] | None = None) -> DataFrame:
    """Decide many candidates at once; left sides are shared across right sides.

    Without ``candidates``, every single column against every other one.
    Returns ``(lhs, rhs, holds)`` with ``lhs`` joined by commas.
    """
    columns = list(columns) if columns is not None else list(df.columns)
    if candidates is None:
        candidates = [([a], b) for a in columns for b in columns if a != b]
    lhs_sets = sorted({tuple(x) for x, _ in candidates})
    det = determined_by(df, [list(s) for s in lhs_sets], columns)
    rows = [(",".join(x), a, a in det[tuple(x)]) for x, a in candidates]
    return df.sparkSession.createDataFrame(rows, "lhs string, rhs string, holds boolean")


def fd_check_by_shard(df: DataFrame, lhs: Sequence[str], rhs: Sequence[str], shard: Column) -> DataFrame:
    """The verdict of ``lhs -> rhs`` inside each shard, with its class counts.

    The AND over shards is the global verdict only when the shard is a
    function of ``lhs``.
    """
    lhs, rhs = list(lhs), [c for c in rhs if c not in lhs]
    keyed = df.select(shard.alias("shard"), *lhs, *rhs)
    joint = keyed.select("shard", *lhs, *rhs).distinct()
    per_lhs = joint.groupBy("shard", *lhs).agg(F.count(F.lit(1)).alias("_k"))
    return per_lhs.groupBy("shard").agg(
        F.count(F.lit(1)).cast("long").alias("lhs_classes"),
        F.sum("_k").cast("long").alias("joint_classes"),
    ).select("*", (F.col("lhs_classes") == F.col("joint_classes")).alias("holds"))


def fd_violations(df: DataFrame, lhs: Sequence[str], rhs: Sequence[str]) -> DataFrame:
    """The ``lhs`` values with more than one ``rhs`` value: ``*lhs, n_rhs_values, n_rows``.

    Distinct ``(lhs, rhs)`` tuples are combined before the shuffle, so a hot
    left-side value never sends its rows to one task.
    """
    lhs, rhs = list(lhs), list(rhs)
    per_pair = df.groupBy(*lhs, *rhs).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_pair.groupBy(*lhs)
        .agg(F.count(F.lit(1)).alias("n_rhs_values"), F.sum("_n").cast("long").alias("n_rows"))
        .where(F.col("n_rhs_values") > 1)
    )


def null_safe_semi(df: DataFrame, keys: DataFrame, cols: Sequence[str]) -> DataFrame:
    cond = None
    for c in cols:
        e = df[c].eqNullSafe(keys[c])
        cond = e if cond is None else cond & e
    return df.join(keys, cond, "left_semi")


def fd_violation_rows(df: DataFrame, lhs: Sequence[str], rhs: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """The rows whose ``lhs`` value breaks ``lhs -> rhs``, repeats kept."""
    bad = fd_violations(df, lhs, rhs).select(*lhs)
    return null_safe_semi(df, bad, lhs).select(*keep)


def fd_violations_topk(df: DataFrame, lhs: Sequence[str], rhs: Sequence[str], k: int = 20) -> DataFrame:
    """The ``k`` left-side values with the most distinct right-side values.

    Ordered by distinct values, then rows, descending, then the key
    ascending; ranked 1 to ``k`` after a distributed top-k.
    """
    from pyspark.sql import Window

    lhs = list(lhs)
    v = fd_violations(df, lhs, rhs)
    order = [F.col("n_rhs_values").desc(), F.col("n_rows").desc()] + [F.col(c).asc_nulls_last() for c in lhs]
    top = v.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *lhs, "n_rhs_values", "n_rows")


def fd_error_g3(df: DataFrame, claims: Sequence[tuple[object, Sequence[str], Sequence[str]]]) -> DataFrame:
    """g3 error of each claim ``(id, lhs, rhs)``: the least share of rows to delete.

    Per left-side value the rows of its most frequent right-side tuple are
    kept.  All claims share one grouping-sets aggregation (one shuffle of
    pre-combined group counts) and one regrouping per claim's left side.
    """
    spark = df.sparkSession
    claims = [(cid, list(x), [a for a in r if a not in x]) for cid, x, r in claims]
    if not claims:
        return spark.createDataFrame([], "claim_id bigint, n_rows bigint, n_removed bigint, g3 double")
    cols = sorted({c for _, x, r in claims for c in x + r}, key=list(df.columns).index)
    width = len(cols)
    pos = {c: k for k, c in enumerate(cols)}

    def gid(names):
        present = {pos[c] for c in names}
        return sum(1 << (width - 1 - p) for p in range(width) if p not in present)

    sets = {}
    for _, x, r in claims:
        sets.setdefault(gid(x + r), x + r)
    counts = (
        df.select(*cols)
        .groupingSets(list(sets.values()), *cols)
        .agg(F.grouping_id().alias("_g"), F.count(F.lit(1)).alias("_n"))
    )
    total = df.count()
    # Each count goes to the claims on its column set and is regrouped there by their left sides.
    of_set: dict[int, list[int]] = {}
    for k, (_, x, r) in enumerate(claims):
        of_set.setdefault(gid(x + r), []).append(k)
    ks = F.create_map(*[v for g, k in of_set.items() for v in (F.lit(g).cast("long"), F.array(*map(F.lit, k)))])
    tagged = counts.withColumn("_k", F.explode(F.element_at(ks, F.col("_g").cast("long"))))
    lhs = [F.when(F.col("_k").isin([k for k, (_, x, _) in enumerate(claims) if c in x]), F.col(c)).alias(f"_l{i}") for i, c in enumerate(cols)]
    removed = (
        tagged.select("_k", "_n", *lhs)
        .groupBy("_k", *[f"_l{i}" for i in range(width)])
        .agg(F.max("_n").alias("_m"), F.sum("_n").alias("_s"))
        .groupBy("_k")
        .agg(F.sum(F.col("_s") - F.col("_m")).alias("_r"))
    )
    ids = df.sparkSession.createDataFrame([(k, cid) for k, (cid, _, _) in enumerate(claims)], "_k int, claim_id bigint")
    out = F.broadcast(ids).join(removed, "_k", "left").select(
        "claim_id", F.coalesce("_r", F.lit(0)).cast("long").alias("n_removed")
    )
    return out.select(
        "claim_id",
        F.lit(total).cast("long").alias("n_rows"),
        "n_removed",
        (F.col("n_removed") / F.lit(total) if total else F.lit(0.0)).cast("double").alias("g3"),
    )


def set_cardinalities(df: DataFrame, sets: Sequence[Sequence[str]], by: Sequence[str] = ()) -> dict:
    """Exact ``card`` of each column set, optionally per ``by`` value; one job.

    Keys are ``(by values, frozenset of names)``.
    """
    sets = [list(s) for s in sets if s]
    if not sets:
        return {}
    cols = sorted({c for s in sets for c in s}, key=list(df.columns).index)
    by = list(by)
    rows = subset_cardinalities(df, cols, sets=sets, by=by).collect()
    return {(tuple(r[c] for c in by), frozenset(r["attrs"])): int(r["n_classes"]) for r in rows}
