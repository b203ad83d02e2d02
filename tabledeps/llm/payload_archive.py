"""A web archive that stores each payload once, by content.

An archive is a folder with two tables.  ``payloads`` holds the bytes of every
distinct payload under its SHA-256.  ``records`` holds the exact header bytes of
every WARC record and the digest of its payload.  A record is put together
again by joining the two; a payload whose bytes don't have its digest is an error.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabledeps.llm.workspace import folder

REVISIT_BYTES = 1000
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def digest(payload: Column) -> Column:
    """The key of a payload in the archive; null counts as empty."""
    return F.sha2(F.coalesce(payload, F.lit(b"")), 256)


def write_archive(records: DataFrame, payloads: DataFrame, path: str) -> None:
    """Write an archive at ``path``, which must not exist.

    ``records`` holds ``header`` (binary) and ``digest`` of every record,
    ``payloads`` the column ``payload`` (binary), where repeats are stored once.
    Other columns are ignored.
    """
    stored = payloads.select(digest(F.col("payload")).alias("digest"), F.coalesce("payload", F.lit(b"")).alias("payload"))
    stored = stored.groupBy("digest").agg(F.first("payload").alias("payload"))
    stored.write.option("compression", "zstd").parquet(f"{path}/payloads")
    records.select("header", "digest").write.parquet(f"{path}/records")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Records of an archive: ``header, payload, payload_bytes, payload_sha1``, the payload checked against its digest."""
    payloads = spark.read.schema("digest string, payload binary").parquet(f"{path}/payloads")
    sound = F.sha2("payload", 256) == F.col("digest")
    checked = F.when(sound, F.col("payload")).otherwise(F.raise_error(F.concat(F.lit("damaged payload "), "digest")).cast("binary"))
    payloads = payloads.select(
        "digest", checked.alias("payload"), F.length(checked).cast("long").alias("payload_bytes"), F.sha1(checked).alias("payload_sha1")
    )
    records = spark.read.schema("header binary, digest string").parquet(f"{path}/records")
    return records.join(payloads, "digest").drop("digest")


def record_bytes() -> Column:
    """The whole WARC record of a row of ``read_archive``; a revisit carries no payload of its own."""
    revisit = header_field("WARC-Type") == "revisit"
    return F.concat("header", F.when(revisit, F.lit(b"")).otherwise(F.col("payload")), F.lit(b"\r\n\r\n"))


def header_field(name: str) -> Column:
    """Value of a named field in the ``header`` of a record; empty if there is none."""
    return F.regexp_extract(F.decode("header", "UTF-8"), rf"(?i)\r\n{name}:[ \t]*([^\r\n]*)", 1)


def _page_uri(page: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))


def _page_payload() -> Column:
    return F.encode(F.coalesce("html", F.lit("")), "UTF-8")


def page_records(pages: DataFrame, captured: datetime | None = None) -> DataFrame:
    """A WARC record for every row of ``pages`` (``page_id, url, html``): ``header`` and payload ``digest``.

    ``captured`` is the time that the records name, by default the present.
    Of pages with the same payload of at least 1000 bytes the one with the
    largest id is a response and the others are revisits of it.  Null html is
    an empty payload, a null url an empty target.  A page without an id is a
    revisit if its payload has a page with one, else a response.
    """
    payload = _page_payload()
    rows = pages.select(
        "page_id", "url", digest(payload).alias("digest"), F.sha1(payload).alias("sha1"), F.length(payload).alias("size")
    )
    large = rows.where(F.col("size") >= REVISIT_BYTES).groupBy("digest")
    rows = rows.join(large.agg(F.max("page_id").alias("first_id")), "digest", "left")
    revisit = F.col("first_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    captured = (captured or datetime.now(timezone.utc)).astimezone(timezone.utc)
    fields = [
        ("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        ("WARC-Record-ID", _page_uri(F.col("page_id"))),
        ("WARC-Date", F.lit(captured.strftime("%Y-%m-%dT%H:%M:%SZ"))),
        ("WARC-Target-URI", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]+", "")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        ("WARC-Refers-To", F.when(revisit, _page_uri(F.col("first_id")))),
        ("WARC-Profile", F.when(revisit, _PROFILE)),
        ("Content-Type", F.when(~revisit, "text/html; charset=UTF-8")),
        ("Content-Length", F.when(revisit, F.lit(0)).otherwise(F.col("size")).cast("string")),
    ]
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in fields]
    header = F.concat(F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines), F.lit("\r\n\r\n"))
    return rows.select(F.encode(header, "UTF-8").alias("header"), "digest")


def pages_archived(spark: SparkSession, folder_of_tables: str) -> DataFrame:
    """Archive all pages, read the archive back, and tell how each page was recorded."""
    pages = spark.read.parquet(f"{folder_of_tables}/pages.parquet")
    path = f"{folder(spark)}/archive-{uuid.uuid4().hex}"
    write_archive(page_records(pages), pages.select(_page_payload().alias("payload")), path)
    page = lambda field: F.regexp_extract(header_field(field), r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
    return read_archive(spark, path).select(
        page("WARC-Record-ID").alias("page_id"),
        "payload_bytes",
        F.regexp_extract(header_field("WARC-Payload-Digest"), "^sha1:(.*)$", 1).alias("declared"),
        "payload_sha1",
        header_field("WARC-Type").alias("record_type"),
        page("WARC-Refers-To").alias("refers_to"),
    ).select(
        "page_id",
        "payload_bytes",
        F.when(F.col("declared") == F.col("payload_sha1"), F.col("payload_sha1"))
        .otherwise(F.raise_error(F.lit("a record's payload digest is wrong")).cast("string"))
        .alias("payload_digest"),
        "record_type",
        "refers_to",
    )
