"""Typed reading of text feeds by a declared layout.

A layout is a list of ``(name, declared_type, nullable)`` in field order,
usually read from a layout table with columns ``feed, col_pos, name,
declared_type, nullable``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabledeps.sources.delimited import n_fields, pieces, strip_cr

# Whole pieces only: "$" would also match before a last line end, and second 60 would become the next minute.
_TIMESTAMP = r"^\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:[0-5]\dZ| \d{2}:\d{2}:[0-5]\d)\z"
_INTEGER = r"^-?[0-9]+\z"

SPARK_TYPES = {"timestamp": "timestamp_ntz", "bigint": "bigint", "int": "int", "string": "string"}


@dataclass(frozen=True)
class Field:
    name: str
    declared_type: str
    nullable: bool


def layout(feed_columns: DataFrame, feed: str) -> list[Field]:
    """The fields of ``feed`` in position order (a handful of rows per feed)."""
    rows = (
        feed_columns.where(F.col("feed") == F.lit(feed))
        .select("col_pos", "name", "declared_type", "nullable")
        .distinct()
        .orderBy("col_pos")
        .collect()
    )
    if not rows:
        raise ValueError(f"feed {feed!r} has no declared columns")
    positions = [r["col_pos"] for r in rows]
    if positions != list(range(1, len(rows) + 1)):
        raise ValueError(f"feed {feed!r} declares positions {positions}, expected 1..{len(rows)}")
    for r in rows:
        if r["declared_type"] not in SPARK_TYPES:
            raise ValueError(f"feed {feed!r} declares unknown type {r['declared_type']!r}")
    return [Field(r["name"], r["declared_type"], bool(r["nullable"])) for r in rows]


def header_of(fields: Sequence[Field]) -> str:
    return ",".join(f.name for f in fields)


def convert(p: Column, declared_type: str) -> Column:
    """The typed value of a non-empty piece, or NULL when it does not convert."""
    if declared_type == "timestamp":
        return F.when(p.rlike(_TIMESTAMP), F.substring(p, 1, 19).try_cast("timestamp_ntz"))
    if declared_type in ("bigint", "int"):
        return F.when(p.rlike(_INTEGER), p.try_cast(SPARK_TYPES[declared_type]))
    return p


def _once(col: Column) -> Column:
    """``col`` as the output of a generator: computed once a row, where Spark would repeat a plain column in every use."""
    return F.explode(F.array(col))


def typed_scan(lines: DataFrame, fields: Sequence[Field], keep: Sequence[str] = ("line_id",)) -> tuple[DataFrame, DataFrame]:
    """Split lines into typed rows and rejected lines.

    A line is kept when it is not the header, has exactly one piece per field,
    and every piece converts by its declared type; an empty piece is NULL
    where the field is nullable and a rejection otherwise.  Non-empty pieces
    are never trimmed.  Returns ``(kept, rejected)``: ``kept`` has ``keep``
    then the fields by name and type; ``rejected`` has ``keep``, ``src_file``,
    ``line_no`` (when present), ``n_fields``, ``reason`` (``header``,
    ``short``, ``long`` or ``bad_value``) and ``field``, the first failing one.
    """
    width = len(fields)
    header = header_of(fields)
    t = strip_cr(F.col("line"))
    base = lines.select("*", t.alias("_t")).select("*", _once(pieces(F.col("_t"))).alias("_p"))
    values, failure = [], F.lit(None).cast("string")
    for i, f in reversed(list(enumerate(fields))):
        p, value = F.get(F.col("_p"), i), F.col("_v").getField(f"_{i}")
        bad = value.isNull() & ((p != F.lit("")) | F.lit(not f.nullable))
        failure = F.when(bad, F.lit(f.name)).otherwise(failure)
        values.insert(0, F.when(p != F.lit(""), convert(p, f.declared_type)).cast(SPARK_TYPES[f.declared_type]).alias(f"_{i}"))
    base = base.select("*", _once(F.struct(*values)).alias("_v"))
    typed = [F.col("_v").getField(f"_{i}").alias(f.name) for i, f in enumerate(fields)]
    n = F.size("_p")
    reason = (
        F.when(F.col("_t") == F.lit(header), F.lit("header"))
        .when(n < F.lit(width), F.lit("short"))
        .when(n > F.lit(width), F.lit("long"))
    )
    checked = base.select("*", reason.alias("_r")).select("*", F.when(F.col("_r").isNull(), failure).alias("_f"))
    kept = checked.where(F.col("_r").isNull() & F.col("_f").isNull()).select(*keep, *typed)
    extra = [c for c in ("src_file", "line_no") if c in lines.columns and c not in keep]
    rejected = checked.where(F.col("_r").isNotNull() | F.col("_f").isNotNull()).select(
        *keep,
        *extra,
        n.alias("n_fields"),
        F.coalesce(F.col("_r"), F.lit("bad_value")).alias("reason"),
        F.col("_f").alias("field"),
    )
    return kept, rejected


__all__ = ["Field", "convert", "header_of", "layout", "n_fields", "typed_scan"]
