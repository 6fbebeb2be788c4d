"""Path and small-file utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths matching a glob pattern, or an empty list if none match."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or folder matches a path or glob pattern."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a single existing file, rather than a folder or glob pattern."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def size_up_to(spark: SparkSession, path: str, max_files: int) -> int | None:
    """Return the total bytes at `path`, or None if it is missing or exceeds `max_files` files."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    file_statuses = fs.listFiles(hadoop_path, True)
    sizes = []
    while file_statuses.hasNext():
        if len(sizes) == max_files:
            return None
        sizes.append(file_statuses.next().getLen())
    return sum(sizes)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file into a string."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically write a small text file, failing if it already exists."""
    fs, temp_path = resolve_hadoop_path(spark, f"{path}.{uuid.uuid4().hex}.draft")
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(bytearray(text.encode()))
    if exists(spark, path) or not fs.rename(
        temp_path, resolve_hadoop_path(spark, path)[1]
    ):
        fs.delete(temp_path, False)
        raise FileExistsError(f"{path} was written by another job")


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete a file or folder. Use only on paths that the caller created."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)
