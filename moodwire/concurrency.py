"""Helpers for running independent Spark jobs concurrently."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

CONCURRENT_JOBS_SETTING = "spark.moodwire.concurrentJobs"
DEFAULT_CONCURRENT_JOBS = 9

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_ADVISORY_PARTITION_SIZE_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_MAX_PARTITION_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"
_FILE_OPEN_COST_SETTING = "spark.sql.files.openCostInBytes"
_SETTINGS_LOCK = threading.RLock()


def map_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int | None = None,
) -> list[Result]:
    """Apply `func` to each item in a thread pool and return the results in input order.

    Concurrent jobs can use cluster capacity that a single job would leave idle.
    """
    limit = int(spark.conf.get(CONCURRENT_JOBS_SETTING, str(DEFAULT_CONCURRENT_JOBS)))
    with ThreadPoolExecutor(min(limit, max_workers or limit)) as pool:
        # Wrap once per item so each thread gets its own copy of the job group and scheduler pool.
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


@contextmanager
def wide_shuffles(
    spark: SparkSession, n_partitions: int, task_bytes: int
) -> Iterator[None]:
    """Use at least `n_partitions` shuffle partitions within the context.

    Unlike `repartition`, this preserves map-side partial aggregation. AQE still coalesces small
    partitions, up to a target size of `task_bytes`.
    The config is session-wide, so overrides are guarded by a lock and restored on exit.
    Nothing is changed if the session already has enough shuffle partitions.
    """
    with _SETTINGS_LOCK, ExitStack() as stack:
        if n_partitions > int(spark.conf.get(_SHUFFLE_PARTITIONS_SETTING)):
            _set_conf_temporarily(
                stack, spark, _SHUFFLE_PARTITIONS_SETTING, n_partitions
            )
            _set_conf_temporarily(
                stack, spark, _ADVISORY_PARTITION_SIZE_SETTING, task_bytes
            )
            yield
            return
    yield


@contextmanager
def task_per_file(spark: SparkSession) -> Iterator[None]:
    """Prevent file scans within the context from combining multiple files into one partition.

    Like `wide_shuffles`, this overrides a session-wide config and restores it on exit.
    """
    with _SETTINGS_LOCK, ExitStack() as stack:
        _set_conf_temporarily(
            stack,
            spark,
            _FILE_OPEN_COST_SETTING,
            spark.conf.get(_MAX_PARTITION_BYTES_SETTING),
        )
        yield


def _set_conf_temporarily(
    stack: ExitStack, spark: SparkSession, key: str, value: int | str
) -> None:
    if (previous_value := spark.conf.get(key, None)) is None:
        stack.callback(spark.conf.unset, key)
    else:
        stack.callback(spark.conf.set, key, previous_value)
    spark.conf.set(key, value)
