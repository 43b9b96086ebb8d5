"""Existence checks and clean-up on the cluster file system.

Paths go through Hadoop's ``FileSystem`` of the session, so the same code
works on local disks, HDFS and object stores.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def create_exclusive(spark: SparkSession, path: str) -> bool:
    """Create an empty marker file; false when it already exists."""
    fs, p = _fs_path(spark, path)
    return bool(fs.createNewFile(p))


def remove_path(spark: SparkSession, path: str) -> None:
    """Delete a file or folder that the calling job created itself."""
    fs, p = _fs_path(spark, path)
    fs.delete(p, True)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder; none when it does not exist."""
    fs, p = _fs_path(spark, path)
    return [entry.getPath().getName() for entry in fs.listStatus(p)] if fs.exists(p) else []


def list_ages(spark: SparkSession, path: str) -> dict[str, float]:
    """Seconds since the last change of everything in a folder, by name."""
    fs, p = _fs_path(spark, path)
    entries = fs.listStatus(p) if fs.exists(p) else []
    return {entry.getPath().getName(): time.time() - entry.getModificationTime() / 1000 for entry in entries}


def renew(spark: SparkSession, path: str) -> None:
    """Set the time of a file's last change to now."""
    fs, p = _fs_path(spark, path)
    fs.setTimes(p, int(time.time() * 1000), -1)


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file so that readers see the old content or the new, never a part."""
    fs, p = _fs_path(spark, path)
    jvm = spark.sparkContext._jvm
    fresh = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex[:12]}")
    stream = fs.create(fresh, False)
    stream.write(bytearray(text.encode()))
    stream.close()
    rename = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    how = spark.sparkContext._gateway.new_array(rename, 1)
    how[0] = rename.OVERWRITE
    target = fs.makeQualified(p)
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), fs.getConf())
    context.rename(fs.makeQualified(fresh), target, how)


def read_text(spark: SparkSession, path: str) -> str | None:
    """Content of a small file; nothing when it does not exist."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
