"""Helpers for starting, configuring and awaiting streaming queries."""

from __future__ import annotations

import time
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from moodwire.sources.tables import table_path
from moodwire.workspace import is_local_mode

_POLL_SECONDS = 0.05
_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_STATE_STORE = "spark.sql.streaming.stateStore"
_ROCKSDB_STATE_STORE_CONF = {
    f"{_STATE_STORE}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
}


def start(
    writer: DataStreamWriter, checkpoint_dir: str, interval: str | None
) -> StreamingQuery:
    """Start a streaming query that checkpoints to, and resumes from, `checkpoint_dir`.

    With a trigger `interval` such as '1 minute', it runs until stopped. Otherwise it processes all
    available input and terminates.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()
    )


def append_to_table(
    df: DataFrame,
    folder: str,
    name: str,
    interval: str | None,
    rows_per_file: int | None = None,
) -> StreamingQuery:
    """Start a stream that appends `df` to table `name` under `folder`, exactly once."""
    writer = df.writeStream.format("parquet").option("path", table_path(folder, name))
    if rows_per_file:
        writer = writer.option("maxRecordsPerFile", rows_per_file)
    return start(writer, f"{folder}/{name}.progress", interval)


def await_queries(*queries: StreamingQuery) -> None:
    """Block until all queries terminate. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        # Polling in Python instead of blocking in the JVM lets an interrupt stop queries cleanly.
        while running:
            time.sleep(_POLL_SECONDS)
            for terminated in [query for query in running if not query.isActive]:
                terminated.awaitTermination()
                running.remove(terminated)
    finally:
        for query in queries:
            query.stop()


@contextmanager
def state_layout(
    spark: SparkSession, partitions: int | None = None, on_disk: bool = False
) -> Iterator[None]:
    """Configure the state store for streams started within this context.

    Every state partition writes files in every micro-batch, so use few `partitions` for small
    state. In local mode they are capped at the number of cores. For state that grows with the
    input, set `on_disk` to keep it in RocksDB rather than on the heap.
    """
    partitions = partitions or int(spark.conf.get(_SHUFFLE_PARTITIONS))
    if is_local_mode(spark):
        partitions = min(partitions, spark.sparkContext.defaultParallelism)
    overrides = {
        _SHUFFLE_PARTITIONS: str(partitions),
        **(_ROCKSDB_STATE_STORE_CONF if on_disk else {}),
    }
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
