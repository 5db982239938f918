"""Hadoop FileSystem helpers for small files on any storage Spark can read: local, HDFS or an object store."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def get_total_size(spark: SparkSession, path: str) -> int | None:
    """Return the total bytes the file system reports for a file or folder, or ``None`` for a glob or missing path."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return (
        fs.getContentSummary(hadoop_path).getLength()
        if fs.exists(hadoop_path)
        else None
    )


def make_glob_filter(spark: SparkSession, pattern: str):
    """Return a Hadoop ``GlobFilter`` that accepts names matching ``pattern``."""
    return getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)


def list_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted names in ``folder`` that match a glob, or an empty list if the folder does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName()
        for status in fs.listStatus(hadoop_path, make_glob_filter(spark, pattern))
    )


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder within the same file system."""
    fs, source_path = resolve_hadoop_path(spark, source)
    if exists(spark, target) or not fs.rename(
        source_path, resolve_hadoop_path(spark, target)[1]
    ):
        raise OSError(f"could not rename {source} to {target}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_text(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Create a small file atomically by writing to a temporary path and renaming it."""
    fs, temp_path = resolve_hadoop_path(spark, f"{folder}/_draft-{uuid4().hex}")
    _, target_path = resolve_hadoop_path(spark, f"{folder}/{name}")
    stream = fs.create(temp_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if fs.exists(target_path) or not fs.rename(temp_path, target_path):
        raise FileExistsError(f"{folder}/{name} was created by another writer")
