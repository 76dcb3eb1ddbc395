"""File-system helpers over the Hadoop FileSystem API of the session.

They work on any file system Spark can read (local, HDFS, object stores),
list folders, and fingerprint source files so a run can tell whether its
inputs changed.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder; empty when it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def fingerprint(spark: SparkSession, path: str) -> tuple:
    """Size, file count and modification time of a file or folder (None when missing)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return (path, None)
    status = fs.getFileStatus(p)
    if status.isDirectory():
        summary = fs.getContentSummary(p)
        return (path, summary.getLength(), summary.getFileCount(), status.getModificationTime())
    return (path, status.getLen(), 1, status.getModificationTime())
