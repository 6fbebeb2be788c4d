"""Helpers for caching intermediate results or writing them to storage that survives executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from moodwire.concurrency import task_per_file
from moodwire.sources import files
from moodwire.sources.tables import write_table

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_SCRATCH_PROPERTY = "moodwire.scratch"


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in `spark.checkpoint.dir`.

    Only a session on a single machine may leave the setting out, and then uses that machine's
    temporary folder.
    """
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return tempfile.gettempdir()


def create_temp_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty subfolder of the shared folder that is deleted on application exit."""
    path = f"{get_shared_folder(spark)}/moodwire-{prefix}-{uuid.uuid4().hex}"
    fs, hadoop_path = files.resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def materialized(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to the shared folder and read it back to avoid recomputation."""
    spark = frame.sparkSession
    folder = spark.sparkContext.getLocalProperty(
        _SCRATCH_PROPERTY
    ) or create_temp_folder(spark, "table")
    return write_table(frame, folder, uuid.uuid4().hex)


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Delete data `materialized` in this context on context exit instead of application exit."""
    sc = spark.sparkContext
    folder = create_temp_folder(spark, "scratch")
    previous_folder = sc.getLocalProperty(_SCRATCH_PROPERTY)
    sc.setLocalProperty(_SCRATCH_PROPERTY, folder)
    try:
        yield
    finally:
        sc.setLocalProperty(_SCRATCH_PROPERTY, previous_folder)
        files.remove(spark, folder)


@contextmanager
def stored_by_task(frame: DataFrame) -> Iterator[DataFrame]:
    """Materialize a DataFrame to temporary files that are deleted on context exit.

    Within the context, each read task processes the output of at most one write task.
    """
    spark = frame.sparkSession
    folder = create_temp_folder(spark, "tasks")
    try:
        materialized_df = write_table(frame, folder, "rows")
        with task_per_file(spark):
            yield materialized_df
    finally:
        files.remove(spark, folder)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within the context, keeping lineage so lost partitions can be recomputed."""
    if frame.storageLevel != StorageLevel.NONE:
        yield frame
        return
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()
