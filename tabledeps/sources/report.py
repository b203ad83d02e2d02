"""Writing reports and small state files through the cluster file system.

Paths go through Hadoop's ``FileSystem`` of the session, so the same code
writes to a local folder, HDFS or an object store.  A report is written to a
staging folder next to its destination and renamed into place when
complete, so a reader never sees a partial report.
"""

from __future__ import annotations

import hashlib
import json
import uuid

from pyspark.sql import DataFrame, SparkSession


def _jvm(spark: SparkSession):
    return spark.sparkContext._jvm


def _path(spark: SparkSession, p: str):
    return _jvm(spark).org.apache.hadoop.fs.Path(p)


def _fs(spark: SparkSession, p: str):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return _path(spark, p).getFileSystem(conf)


def exists(spark: SparkSession, p: str) -> bool:
    return _fs(spark, p).exists(_path(spark, p))


def mkdirs(spark: SparkSession, p: str) -> None:
    _fs(spark, p).mkdirs(_path(spark, p))


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    return _fs(spark, src).rename(_path(spark, src), _path(spark, dst))


def delete_own(spark: SparkSession, p: str) -> None:
    """Remove a folder this process created in the same run (never an input)."""
    _fs(spark, p).delete(_path(spark, p), True)


def write_text_file(spark: SparkSession, p: str, text: str) -> None:
    """Write a small file atomically: to a hidden sibling, then rename."""
    tmp = f"{p}.{uuid.uuid4().hex}.tmp"
    fs = _fs(spark, p)
    out = fs.create(_path(spark, tmp), True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    # One step replaces the old file, so a stop never leaves neither of them.
    hadoop = _jvm(spark).org.apache.hadoop.fs
    rename = getattr(hadoop, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.valueOf("OVERWRITE")
    files = hadoop.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    files.rename(fs.makeQualified(_path(spark, tmp)), fs.makeQualified(_path(spark, p)), options)


def read_text_file(spark: SparkSession, p: str) -> str | None:
    if not exists(spark, p):
        return None
    fs = _fs(spark, p)
    stream = fs.open(_path(spark, p))
    try:
        reader = _jvm(spark).java.io.BufferedReader(_jvm(spark).java.io.InputStreamReader(stream, "UTF-8"))
        parts = []
        line = reader.readLine()
        while line is not None:
            parts.append(line)
            line = reader.readLine()
        return "\n".join(parts)
    finally:
        stream.close()


def list_files(spark: SparkSession, p: str) -> list[tuple[str, int, int]]:
    """Every file under ``p`` as ``(path, length, modification time)``, sorted."""
    fs = _fs(spark, p)
    it = fs.listFiles(_path(spark, p), True)
    out = []
    while it.hasNext():
        st = it.next()
        out.append((st.getPath().toString(), st.getLen(), st.getModificationTime()))
    return sorted(out)


def fingerprint(spark: SparkSession, paths: list[str], extra: str = "") -> str:
    """A digest of input files (names, sizes, times) and settings, to detect changed input."""
    h = hashlib.sha256(extra.encode("utf-8"))
    for p in paths:
        for f in list_files(spark, p):
            h.update(json.dumps(f).encode("utf-8"))
    return h.hexdigest()[:32]


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; an error when unset."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder shared by the cluster "
            "or pass an explicit state folder"
        )
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint root for this run."""
    p = f"{checkpoint_root(spark)}/tabledeps-{purpose}-{uuid.uuid4().hex[:12]}"
    mkdirs(spark, p)
    return p


INPUT_FILE = "_input"


def write_report(lines: DataFrame, path: str, input_fingerprint: str | None = None) -> None:
    """Write report lines as one sorted text file in the new folder ``path``.

    Fails when ``path`` exists.  The report goes to a staging folder beside
    ``path`` and is renamed into place once complete, together with the
    fingerprint of its input if one is given.
    """
    spark = lines.sparkSession
    if exists(spark, path):
        raise FileExistsError(f"output folder already exists: {path}")
    staging = f"{path.rstrip('/')}.staging-{uuid.uuid4().hex[:12]}"
    lines.select("line").repartition(1).sortWithinPartitions("line").write.mode("errorifexists").text(staging)
    if input_fingerprint is not None:
        write_text_file(spark, f"{staging}/{INPUT_FILE}", input_fingerprint)
    if exists(spark, path):
        delete_own(spark, staging)
        raise FileExistsError(f"output folder already exists: {path}")
    if not rename(spark, staging, path):
        raise OSError(f"could not move the report into {path}")


def read_report(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", "line")
