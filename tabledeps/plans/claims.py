"""Checking stated dependencies ("claims") against data.

Claims are resolved on Spark (``functions.names``); the resolved list is
small and only plans the checks.  Every check treats all claims at once, in
one grouping-sets aggregation over the data or, for grades, one search.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabledeps.functions.masks import bit, not_bits
from tabledeps.functions.names import checkable, resolve_claims
from tabledeps.operators.fdsets import fd_minimize
from tabledeps.operators.profile import subset_cardinalities
from tabledeps.operators.validate import determined_by, fd_error_g3, set_cardinalities
from tabledeps.sources import report

VERDICT_SCHEMA = "claim_id bigint, status string, n_lhs_classes bigint, n_joint_classes bigint"


def check_claims(df: DataFrame, resolved: DataFrame) -> DataFrame:
    """Verdicts ``(claim_id, status, n_lhs_classes, n_joint_classes)`` for resolved claims.

    ``holds`` when ``card(lhs) = card(lhs ∪ rhs)``, else ``fails``; claims
    already given a status keep it with NULL counts.
    """
    spark = df.sparkSession
    todo = checkable(resolved)
    sets = [x for _, x, _ in todo] + [x + r for _, x, r in todo]
    card = set_cardinalities(df, sets)
    rows = []
    for cid, x, r in todo:
        a, b = card[((), frozenset(x))], card[((), frozenset(x + r))]
        rows.append((cid, "holds" if a == b else "fails", a, b))
    checked = spark.createDataFrame(rows, VERDICT_SCHEMA)
    fixed = resolved.where(F.col("status").isNotNull()).select(
        F.col("claim_id").cast("long"), "status",
        F.lit(None).cast("long").alias("n_lhs_classes"), F.lit(None).cast("long").alias("n_joint_classes"),
    )
    return fixed.unionByName(checked)


def grade_claims(df: DataFrame, resolved: DataFrame) -> DataFrame:
    """Per claim and right-side column: ``false``, ``minimal`` or ``non_minimal``.

    Validity is monotone in the left side, so a valid ``X -> A`` is minimal
    iff no ``X - {B}`` (non-empty) determines ``A``.
    """
    spark = df.sparkSession
    todo = checkable(resolved)
    smaller = [[c for c in x if c != b] for _, x, _ in todo if len(x) > 1 for b in x]
    used = {c for _, x, r in todo for c in x + r}
    determined = determined_by(df, [x for _, x, _ in todo] + smaller, [c for c in df.columns if c in used])

    def valid(x, a):
        return a in determined[tuple(x)]

    rows = []
    for cid, x, r in todo:
        for a in r:
            if not valid(x, a):
                grade = "false"
            elif len(x) > 1 and any(valid([c for c in x if c != b], a) for b in x):
                grade = "non_minimal"
            else:
                grade = "minimal"
            rows.append((cid, a, grade))
    return spark.createDataFrame(rows, "claim_id bigint, rhs string, grade string")


def daily_verdicts(df: DataFrame, resolved: DataFrame, day: Column) -> DataFrame:
    """Per claim and day: rows that day and whether the claim holds on them."""
    spark = df.sparkSession
    todo = checkable(resolved)
    if not todo:
        return spark.createDataFrame([], "claim_id bigint, day date, n_rows bigint, holds boolean")
    keyed = df.select("*", day.alias("_day"))
    order = list(df.columns).index
    sides = [(cid, sorted(set(s), key=order)) for cid, x, r in todo for s in (x, x + r)]
    cols = sorted({c for _, s in sides for c in s}, key=order)
    counts = subset_cardinalities(keyed, cols, sets=[s for _, s in sides], by=["_day"])
    wanted = spark.createDataFrame(sides, "claim_id bigint, attrs array<string>")
    verdicts = (
        counts.join(F.broadcast(wanted), "attrs")
        .groupBy("claim_id", "_day")
        .agg((F.min("n_classes") == F.max("n_classes")).alias("holds"))
    )
    per_day = keyed.groupBy(F.col("_day").alias("day")).agg(F.count(F.lit(1)).alias("n_rows"))
    return verdicts.join(per_day, F.col("_day").eqNullSafe(F.col("day"))).select("claim_id", "day", "n_rows", "holds")


def claims_g3(df: DataFrame, resolved: DataFrame) -> DataFrame:
    """g3 error of every checkable claim."""
    return fd_error_g3(df, checkable(resolved))


def claims_as_pairs(resolved: DataFrame) -> DataFrame:
    """One ``(lhs, rhs)`` pair per checkable claim and right-side column."""
    return resolved.where(F.col("status").isNull()).select("lhs", F.explode("rhs").alias("rhs"))


def minimize_claims(resolved: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Stated pairs whose left side has no smaller stated left side for the same right side."""
    return fd_minimize(claims_as_pairs(resolved), columns)


def implied_claims(resolved: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Whether each claim follows from the other claims by Armstrong's rules.

    The closure of a claim's left side under all other claims is grown on
    Spark, one join per step, until no closure changes.
    """
    columns = list(columns)
    idx = F.create_map(*[x for i, c in enumerate(columns) for x in (F.lit(c), F.lit(bit(i)).cast("long"))])

    def mask(arr):
        return F.aggregate(arr, F.lit(0).cast("long"), lambda acc, c: acc.bitwiseOR(F.element_at(idx, c)))

    claims = resolved.where(F.col("status").isNull()).select(
        F.col("claim_id").alias("cid"), mask(F.col("lhs")).alias("lm"), mask(F.col("rhs")).alias("rm")
    )
    n_claims = claims.count()
    others = claims.select(F.col("cid").alias("oid"), F.col("lm").alias("olm"), F.col("rm").alias("orm"))
    small = F.broadcast(others) if n_claims <= 100_000 else others
    closure = claims.select("cid", "rm", F.col("lm").alias("cl"))
    cond = (F.col("oid") != F.col("cid")) & (F.col("olm").bitwiseAND(not_bits(F.col("cl"))) == 0)
    for _ in range(len(columns) + 1):
        grown = (
            closure.join(small, cond, "left")
            .groupBy("cid", "rm", "cl")
            .agg(F.bit_or(F.coalesce(F.col("orm"), F.lit(0).cast("long"))).alias("_add"))
            .select(
                "cid",
                "rm",
                F.col("cl").bitwiseOR(F.col("_add")).alias("cl"),
                (F.col("_add").bitwiseAND(not_bits(F.col("cl"))) != 0).alias("_changed"),
            )
        )
        # The claim list is small; each step's closures are rebuilt from the
        # collected rows so the plan does not grow with the number of steps.
        rows = grown.collect()
        closure = closure.sparkSession.createDataFrame(
            [(r["cid"], r["rm"], r["cl"]) for r in rows], "cid bigint, rm bigint, cl bigint"
        )
        if not any(r["_changed"] for r in rows):
            break
    return closure.select(
        F.col("cid").alias("claim_id"), (F.col("rm").bitwiseAND(not_bits(F.col("cl"))) == 0).alias("implied")
    )


def upsert_verdicts(spark: SparkSession, verdicts: DataFrame, table: str, checked_at: _dt.datetime | None = None) -> DataFrame:
    """Merge verdicts into the versioned table ``table`` keyed by ``claim_id``.

    Each run writes a new version folder and then a commit file naming it;
    readers take the newest committed version.  Rows of claims not in
    ``verdicts`` are kept; rerunning on the same input leaves one row per
    claim.  Returns the new table contents.
    """
    checked_at = checked_at or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    fresh = verdicts.select("*", F.lit(checked_at).cast("timestamp_ntz").alias("checked_at"))
    current = read_versioned(spark, table)
    merged = fresh if current is None else current.join(fresh.select("claim_id"), "claim_id", "left_anti").unionByName(fresh)
    version = (latest_version(spark, table) or 0) + 1
    # A stopped attempt may have left its folder, so each has a name of its own.
    folder = f"{table.rstrip('/')}/v{version:08d}-{uuid.uuid4().hex[:12]}"
    merged.write.mode("errorifexists").parquet(folder)
    report.write_text_file(spark, f"{table.rstrip('/')}/_commits/{version:08d}", folder)
    return spark.read.parquet(folder)


def latest_version(spark: SparkSession, table: str) -> int | None:
    commits = f"{table.rstrip('/')}/_commits"
    if not report.exists(spark, commits):
        return None
    names = [p.rsplit("/", 1)[-1] for p, _, _ in report.list_files(spark, commits)]
    versions = [int(n) for n in names if n.isdigit()]
    return max(versions) if versions else None


def read_versioned(spark: SparkSession, table: str) -> DataFrame | None:
    v = latest_version(spark, table)
    if v is None:
        return None
    folder = report.read_text_file(spark, f"{table.rstrip('/')}/_commits/{v:08d}")
    return spark.read.parquet(folder.strip())


__all__ = [
    "check_claims",
    "claims_g3",
    "daily_verdicts",
    "grade_claims",
    "implied_claims",
    "minimize_claims",
    "read_versioned",
    "resolve_claims",
    "upsert_verdicts",
]

