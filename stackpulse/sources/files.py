"""Small file-system helpers that go through Hadoop, so any shared store works."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_path(spark, path)
    return bool(fs.exists(jpath))


def children(spark: SparkSession, folder: str) -> list[str]:
    """Names directly below a folder; none if there is no such folder."""
    fs, jpath = _fs_path(spark, folder)
    return [item.getPath().getName() for item in fs.listStatus(jpath)] if fs.exists(jpath) else []


def size_and_files(spark: SparkSession, path: str) -> tuple[int, int]:
    """Total bytes and number of files below a path, summed by the file system."""
    fs, jpath = _fs_path(spark, path)
    summary = fs.getContentSummary(jpath)
    return summary.getLength(), summary.getFileCount()


def delete(spark: SparkSession, path: str) -> None:
    """Delete a folder; only for folders that the calling code made itself."""
    fs, jpath = _fs_path(spark, path)
    fs.delete(jpath, True)
