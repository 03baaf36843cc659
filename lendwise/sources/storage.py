"""Versioned Parquet tables under a warehouse folder.

Each write goes to a new version folder ``<root>/<table>/v<nanos>-<id>``. Spark
marks a folder complete with ``_SUCCESS`` only after the job commits, and
readers take the newest complete version. So a failed load never replaces a
table, readers never see half a write, and reruns are safe. Old versions are
kept for audit and rollback; nothing here deletes them.

Paths go through the Hadoop FileSystem of the session, so the same code works
on HDFS, object stores and local disk. One writer per table at a time.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_SUCCESS = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def list_children(spark: SparkSession, path: str) -> list[str]:
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(jpath))


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def current_version(spark: SparkSession, root: str, name: str) -> str | None:
    """Path of the newest complete version of a table, or None."""
    base = table_path(root, name)
    versions = [v for v in list_children(spark, base) if v.startswith("v")]
    for version in reversed(versions):
        if exists(spark, f"{base}/{version}/{_SUCCESS}"):
            return f"{base}/{version}"
    return None


def read_table(spark: SparkSession, root: str, name: str,
               schema: T.StructType | None = None) -> DataFrame | None:
    """The current content of a table; an empty frame of ``schema`` (or None) when absent."""
    path = current_version(spark, root, name)
    if path is None:
        return spark.createDataFrame([], schema) if schema is not None else None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def write_table(frame: DataFrame, root: str, name: str, partition_by: list[str] | None = None) -> str:
    """Write ``frame`` as the new current version of a table and return its path."""
    version = f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    path = f"{table_path(root, name)}/{version}"
    writer = frame.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_small_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a file that readers see whole or not at all: under a hidden name first, then renamed."""
    folder, _, name = path.rpartition("/")
    fs, hidden = _fs(spark, f"{folder}/.{name}")
    out = fs.create(hidden)
    out.write(bytearray(text.encode()))
    out.close()
    if not fs.rename(hidden, _fs(spark, path)[1]):
        raise OSError(f"could not publish {path}")


def read_small_file(spark: SparkSession, path: str) -> str:
    fs, jpath = _fs(spark, path)
    stream = fs.open(jpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_text_document(spark: SparkSession, frame: DataFrame, root: str, name: str) -> str:
    """Write a one-column string frame as text files of a new table version."""
    version = f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    path = f"{table_path(root, name)}/{version}"
    frame.coalesce(1).write.mode("errorifexists").option("encoding", "UTF-8").text(path)
    return path


def batch_version_name(batch_id: int) -> str:
    """Version folder name of a stream batch; a retried batch gets a new folder of the same rank."""
    return f"b{batch_id:020d}-{uuid.uuid4().hex[:8]}"


def latest_batch_version(spark: SparkSession, root: str, name: str, before: int | None = None) -> str | None:
    """Newest complete batch version, optionally only those of batches below ``before``."""
    base = table_path(root, name)
    versions = [v for v in list_children(spark, base) if v.startswith("b")]
    for version in reversed(versions):
        batch = int(version[1:21])
        if before is not None and batch >= before:
            continue
        if exists(spark, f"{base}/{version}/{_SUCCESS}"):
            return f"{base}/{version}"
    return None


def write_batch_version(frame: DataFrame, root: str, name: str, batch_id: int) -> str:
    path = f"{table_path(root, name)}/{batch_version_name(batch_id)}"
    frame.write.mode("errorifexists").parquet(path)
    return path


def stream_reader_for(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None = None):
    """A file-stream reader of ``path``: a folder of Parquet files, or one Parquet file.

    A single file is read through its folder with a file-name filter, since a
    file stream watches folders.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    fs, jpath = _fs(spark, path)
    if fs.exists(jpath) and fs.getFileStatus(jpath).isFile():
        return reader.option("pathGlobFilter", str(jpath.getName())).parquet(str(jpath.getParent()))
    return reader.parquet(path)
