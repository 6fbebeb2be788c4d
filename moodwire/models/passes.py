"""Partitioning and caching of training data for iterative model fitting."""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField

from moodwire.concurrency import Item, Result, map_concurrently
from moodwire.workspace import cached

# Cache budget shared by concurrent fits, in bytes per cluster core.
FIT_CACHE_SETTING = "spark.moodwire.fitCacheBytesPerCore"
DEFAULT_FIT_CACHE_BYTES = 256 * 1024**2
MAX_TASK_BYTES = 128 * 1024**2
# A task that only aggregates streams through its rows, so it can read a larger partition.
MAX_SUMMED_BYTES = 512 * 1024**2
# N-grams take 10x the size of their source text when cached, and 30x while being counted.
MAX_TASK_TEXT_BYTES = 8 * 1024**2

_BYTES_PER_FIELD = 16
_BYTES_PER_ENTRY = 12
_COPIES_PER_BUNDLE = 100
# Above this total size, partial sums are combined on the executors before reaching the driver.
_MAX_COLLECTED_BYTES = 128 * 1024**2

# A batch of rows, stored as the NumPy arrays that a training pass operates on.
Block = tuple[np.ndarray, ...]


def estimate_size_in_bytes(rows: DataFrame, row_bytes: int | None = None) -> int:
    """Estimate the in-memory size of numeric, array and vector data, using `row_bytes` if given."""
    if row_bytes:
        return rows.count() * row_bytes
    return rows.agg(F.sum(_estimate_row_bytes(rows))).first()[0] or 0


def task_count(n_bytes: int, overhead_bytes: int) -> int:
    """Return the number of tasks per pass, given the per-task overhead in equivalent input bytes.

    Every task returns a full gradient, so more tasks speed up computation but slow down the reduce.
    The square root balances the two. Partition size is capped at `MAX_TASK_BYTES`.
    """
    return math.ceil(max(math.sqrt(n_bytes / overhead_bytes), n_bytes / MAX_TASK_BYTES))


def round_tasks_to_cores(n_tasks: int, n_bytes: int, cores: int) -> int:
    """Round down to a multiple of `cores`, unless a task would then exceed `MAX_TASK_BYTES`.

    This avoids ending every pass with a partial wave of tasks that leaves the other cores idle.
    """
    if n_tasks <= cores:
        return n_tasks
    return cores * max(n_tasks // cores, math.ceil(n_bytes / (cores * MAX_TASK_BYTES)))


def repartition_by_text_size(posts: DataFrame) -> DataFrame:
    """Repartition the posts if any partition holds more than `MAX_TASK_TEXT_BYTES` of `text`.

    Input splits are based on compressed size, which is a poor proxy for a partition's term count.
    """
    size = F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + _BYTES_PER_FIELD).alias(
        "size"
    )
    partition_sizes = posts.groupBy(F.spark_partition_id().alias("task")).agg(size)
    max_bytes, total_bytes = partition_sizes.agg(F.max("size"), F.sum("size")).first()
    if (max_bytes or 0) <= MAX_TASK_TEXT_BYTES:
        return posts
    return posts.repartition(math.ceil(total_bytes / MAX_TASK_TEXT_BYTES))


@contextmanager
def cached_for_passes(
    rows: DataFrame,
    overhead_bytes: int,
    repeatable: bool = False,
    row_bytes: int | None = None,
    whole_waves: bool = False,
) -> Iterator[DataFrame]:
    """Cache rows for an iterative fit in `task_count` partitions, regardless of cluster size.

    Seeded sampling depends on row order. With `repeatable`, that order depends only on row content.
    `row_bytes` is the size of a row during fitting, if that differs from its cached size.
    Fits that do not sample can set `whole_waves` to align the partition count with the core count.
    """
    with ExitStack() as output_cache, ExitStack() as input_cache:
        n_bytes = estimate_size_in_bytes(
            input_cache.enter_context(cached(rows)), row_bytes
        )
        if not n_bytes:
            raise ValueError("There are no rows to fit a model to")
        n_tasks = task_count(n_bytes, overhead_bytes)
        if whole_waves:
            cores = rows.sparkSession.sparkContext.defaultParallelism
            n_tasks = round_tasks_to_cores(n_tasks, n_bytes, cores)
        repartitioned = (
            _repartition_by_content(rows, n_tasks)
            if repeatable
            else rows.repartition(n_tasks)
        )
        output_cache.enter_context(cached(repartitioned)).count()
        input_cache.close()
        yield repartitioned


@contextmanager
def cached_for_sums(rows: DataFrame, overhead_bytes: int) -> Iterator[DataFrame]:
    """Cache rows for passes in which each task streams its partition into a large aggregate.

    Uses at most one task per core, unless tasks would exceed `MAX_SUMMED_BYTES`. Shuffles only on
    skew, when the largest partition is at least twice the target partition size.
    """
    with cached(rows):
        size = F.sum(_estimate_row_bytes(rows)).alias("size")
        partition_sizes = rows.groupBy(F.spark_partition_id().alias("task")).agg(size)
        max_bytes, n_bytes = partition_sizes.agg(F.max("size"), F.sum("size")).first()
        if not n_bytes:
            raise ValueError("There are no rows to fit a model to")
        cores = rows.sparkSession.sparkContext.defaultParallelism
        n_waves = math.ceil(n_bytes / (cores * MAX_SUMMED_BYTES))
        n_tasks = min(task_count(n_bytes, overhead_bytes), cores * n_waves)
        if max_bytes < 2 * n_bytes / n_tasks:
            yield rows.coalesce(n_tasks)
        else:
            with cached(rows.repartition(n_tasks)) as repartitioned:
                yield repartitioned


@contextmanager
def cached_blocks(
    rows: DataFrame, prepare: Callable[..., Iterable[Block]], merged: int = 1
) -> Iterator[RDD[Block]]:
    """Cache the blocks `prepare` builds from each partition's Arrow columns, decoding rows once.

    `rows` should come from `cached_for_passes`, which bounds partition size. If blocks are much
    smaller than the rows, set `merged` to coalesce by about that factor without idling any cores.
    """

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if columns := list(zip(*(batch.columns for batch in batches))):
            for block in prepare(*map(pa.concat_arrays, columns)):
                yield pa.record_batch({"block": [pickle.dumps(tuple(block))]})

    blocks = rows.mapInArrow(serialize_blocks, "block BINARY").rdd.map(
        lambda row: pickle.loads(row.block)
    )
    cores = blocks.context.defaultParallelism
    n_tasks = blocks.getNumPartitions()
    if (n_coalesced := cores * math.ceil(n_tasks / (cores * merged))) < n_tasks:
        blocks = blocks.coalesce(n_coalesced)
    try:
        yield blocks.persist(StorageLevel.MEMORY_AND_DISK)
    finally:
        blocks.unpersist()


def sum_over_blocks(
    blocks: RDD[Block],
    term: Callable[[Block, np.ndarray], np.ndarray],
    weights: np.ndarray,
    result_bytes: int | None = None,
) -> np.ndarray:
    """Sum `term` over all blocks in one pass. `result_bytes` defaults to the size of `weights`."""
    broadcast_weights = blocks.context.broadcast(weights)
    collected_bytes = blocks.getNumPartitions() * (result_bytes or weights.nbytes)
    depth = 1 if collected_bytes <= _MAX_COLLECTED_BYTES else 2
    try:
        return blocks.map(
            lambda block: term(block, broadcast_weights.value)
        ).treeReduce(add, depth)
    finally:
        broadcast_weights.destroy()


def fit_concurrently(
    rows: DataFrame,
    fit: Callable[[Item], Result],
    items: Sequence[Item],
    copies_per_fit: int = 1,
    row_bytes: int | None = None,
) -> list[Result]:
    """Call `fit` on each item, limiting concurrency to keep cached copies of `rows` in budget."""
    if len(items) == 1:
        return [fit(items[0])]
    spark = rows.sparkSession
    bytes_per_core = int(
        spark.conf.get(FIT_CACHE_SETTING, str(DEFAULT_FIT_CACHE_BYTES))
    )
    cache_budget = bytes_per_core * spark.sparkContext.defaultParallelism
    max_workers = max(
        cache_budget
        // max(copies_per_fit * estimate_size_in_bytes(rows, row_bytes), 1),
        1,
    )
    return map_concurrently(spark, fit, items, max_workers)


def _estimate_row_bytes(rows: DataFrame) -> Column:
    def count_entries(field: StructField) -> Column:
        if isinstance(field.dataType, VectorUDT):
            return F.size(F.unwrap_udt(field.name)["values"])
        return F.size(field.name) if isinstance(field.dataType, ArrayType) else F.lit(0)

    return sum(
        _BYTES_PER_FIELD + _BYTES_PER_ENTRY * count_entries(f) for f in rows.schema
    )


def _repartition_by_content(rows: DataFrame, n_tasks: int) -> DataFrame:
    """Partition and sort rows by content hash, salting duplicates in chunks to avoid skew."""
    chunk_offsets = F.sequence(F.lit(0), F.col("count") - 1, F.lit(_COPIES_PER_BUNDLE))
    chunks = (
        rows.groupBy(*rows.columns)
        .count()
        .withColumn("first", F.explode(chunk_offsets))
    )
    salted_hash = F.xxhash64(*rows.columns, "first")
    copies = F.sequence(
        F.lit(1), F.least(F.expr("count - first"), F.lit(_COPIES_PER_BUNDLE))
    )
    repartitioned = chunks.repartition(n_tasks, salted_hash).sortWithinPartitions(
        salted_hash
    )
    return repartitioned.withColumn("copy", F.explode(copies)).select(*rows.columns)
