"""Batch and streaming readers for raw lines.

A location is one of:

* a path ending in `.parquet`: recorded lines that already have a `line_id`;
* `kafka://host:port/topic`: a Kafka topic, streaming only (requires Spark's Kafka connector);
* any other path or glob pattern: plain or compressed text files.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from moodwire.sources import files
from moodwire.sources.tables import RECEIVED_LINES_SCHEMA, repartition_if_small

_KAFKA_PARTITION_BITS = 16


def is_parquet(location: str) -> bool:
    return location.rstrip("/").endswith(".parquet")


def read_lines(
    spark: SparkSession, location: str, schema: str = RECEIVED_LINES_SCHEMA
) -> DataFrame:
    """Read the lines at `location` into a DataFrame with the columns of `schema`.

    Lines from text files get a unique `line_id` that increases monotonically within each file,
    the `file_name`, and the file's modification time as `received_at`.
    """
    if is_parquet(location):
        lines = spark.read.schema(schema).parquet(location)
    else:
        lines = (
            _with_file_metadata(spark.read.text(location))
            .withColumn("line_id", F.monotonically_increasing_id())
            .select(*StructType.fromDDL(schema).names)
        )
    return repartition_if_small(lines, location)


def stream_lines(
    spark: SparkSession,
    location: str,
    per_batch: int | None = None,
    max_bytes: int | None = None,
) -> DataFrame:
    """Read `location` as a streaming DataFrame of `line_id`, `received_at` and `line`.

    `per_batch` caps the files or Kafka records per micro-batch, deferring the rest to later
    batches. If it is not set, `max_bytes` caps the total file size per micro-batch.

    Streamed text files have no line numbers, so their `line_id` is a hash of the file path and
    line position. Duplicate lines get distinct ids.
    """
    if location.startswith("kafka://"):
        options = kafka_options(location, per_batch)
        return kafka_lines(spark.readStream.format("kafka").options(**options).load())
    reader = spark.readStream
    if per_batch:
        reader = reader.option("maxFilesPerTrigger", per_batch)
    elif max_bytes:
        reader = reader.option("maxBytesPerTrigger", max_bytes)
    # The file source only accepts folders and globs, so convert a single file's path to a glob.
    is_single_file = files.is_file(spark, location)
    source_path = f"{location[:-1]}[{location[-1]}]" if is_single_file else location
    if is_parquet(location):
        lines = reader.schema(RECEIVED_LINES_SCHEMA).parquet(source_path)
    else:
        line_id = F.xxhash64("split", _line_number_in_split(F.col("split"))).alias(
            "line_id"
        )
        lines = _with_file_metadata(reader.text(source_path)).select(
            line_id, "received_at", "line"
        )
    return repartition_if_small(lines, location) if is_single_file else lines


def kafka_options(location: str, per_batch: int | None = None) -> dict[str, str]:
    """Build Spark's Kafka source options from `kafka://host:port[,host:port]/topic`."""
    url = urlsplit(location)
    options = {
        "kafka.bootstrap.servers": url.netloc,
        "subscribe": url.path.strip("/"),
        "startingOffsets": "earliest",
    }
    return {**options, "maxOffsetsPerTrigger": str(per_batch)} if per_batch else options


def kafka_lines(records: DataFrame) -> DataFrame:
    """Convert Kafka records to lines, with a replay-stable `line_id` from offset and partition."""
    return records.select(
        (F.shiftleft("offset", _KAFKA_PARTITION_BITS) + F.col("partition")).alias(
            "line_id"
        ),
        F.col("timestamp").alias("received_at"),
        F.col("value").cast("string").alias("line"),
    )


def _with_file_metadata(raw_lines: DataFrame) -> DataFrame:
    return raw_lines.select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.xxhash64("_metadata.file_path", "_metadata.file_block_start").alias("split"),
        F.col("value").alias("line"),
    )


def _line_number_in_split(split: Column) -> Column:
    """Number the lines in each file split. Relies on tasks reading splits sequentially."""

    @F.arrow_udf("BIGINT")
    def assign_line_numbers(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        last_split, last_line_number = None, -1
        for batch in batches:
            splits = batch.to_numpy()
            row_indices = np.arange(len(batch))
            is_split_start = np.append(
                splits[0] != last_split, splits[1:] != splits[:-1]
            )
            line_numbers = row_indices - np.maximum.accumulate(
                np.where(is_split_start, row_indices, -1 - last_line_number)
            )
            last_split = splits[-1]
            last_line_number = line_numbers[-1]
            yield pa.array(line_numbers)

    # The result depends on preceding rows, so mark it nondeterministic to block filter pushdown.
    return assign_line_numbers.asNondeterministic()(split)
