"""Append-only sentiment counts over one-minute windows, published when each window closes.

Every message ends up in exactly one of three tables: `closed_minutes`, `open_minutes` or
`untimely`. Each micro-batch writes its own partition of each table, so replays are idempotent.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodwire.concurrency import map_concurrently
from moodwire.frames import create_small_dataframe
from moodwire.functions.labels import (
    COUNT_COLUMNS,
    sentiment_counts,
    sum_sentiment_counts,
)
from moodwire.functions.times import minute_start
from moodwire.models.store import label_posts
from moodwire.sources import files
from moodwire.sources.tables import table_path
from moodwire.sources.wire import parse_wire_messages
from moodwire.streaming.running import start
from moodwire.workspace import cached

DEFAULT_GRACE_SECONDS = 600
CLOSED = "closed_minutes"
OPEN = "open_minutes"
UNTIMELY = "untimely"

_CLOSED_SCHEMA = ", ".join(
    ["minute_start TIMESTAMP", *(f"{col} BIGINT" for col in COUNT_COLUMNS)]
)
_OPEN_SCHEMA = f"{_CLOSED_SCHEMA}, last_event TIMESTAMP"


def close_minutes(
    lines: DataFrame,
    model: PipelineModel,
    folder: str,
    grace_seconds: int = DEFAULT_GRACE_SECONDS,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that appends each one-minute window to `closed_minutes` when it closes.

    A message is on time if it arrives within `grace_seconds` after its event time. A window closes
    when the watermark (the latest on-time event time minus `grace_seconds`) reaches its end.
    Future-dated messages therefore cannot close windows early, and for lines in arrival order the
    result does not depend on batch boundaries.

    Other messages go to `untimely` as 'timeless' (missing timestamp), 'early' or 'late'. An on-time
    message that is read after its window has closed also goes there, as 'overtaken'.
    """
    spark = lines.sparkSession

    def process_batch(posts: DataFrame, batch_id: int) -> None:
        prev_open = read_open_minutes(spark, folder, batch_id - 1)
        delay_micros = F.unix_micros("received_at") - F.unix_micros("event_time")
        reason = (
            F.when(delay_micros.isNull(), "timeless")
            .when(delay_micros < 0, "early")
            .when(delay_micros > grace_seconds * 1_000_000, "late")
            .when(
                _is_closed(minute_start("event_time"), prev_open, grace_seconds),
                "overtaken",
            )
        )
        validated = posts.withColumn("reason", reason)
        by_minute = validated.filter(F.col("reason").isNull()).groupBy(
            minute_start("event_time")
        )
        batch_counts = by_minute.agg(
            *sentiment_counts(), F.max("event_time").alias("last_event")
        )
        combined = batch_counts.union(prev_open).groupBy("minute_start")
        windows = combined.agg(
            *sum_sentiment_counts(), F.max("last_event").alias("last_event")
        )
        with cached(validated), cached(windows):
            is_closed = _is_closed(F.col("minute_start"), windows, grace_seconds)
            tables = {
                CLOSED: windows.filter(is_closed).drop("last_event"),
                OPEN: windows.filter(~is_closed),
                UNTIMELY: validated.dropna(subset="reason"),
            }

            def write(name: str) -> None:
                df = tables[name].hint("rebalance")
                df.write.parquet(
                    _batch_folder(folder, name, batch_id), mode="overwrite"
                )

            map_concurrently(spark, write, tables)

    writer = label_posts(parse_wire_messages(lines), model).writeStream.foreachBatch(
        process_batch
    )
    return start(writer, f"{folder}/{CLOSED}.progress", interval)


def read_closed_minutes(spark: SparkSession, folder: str) -> DataFrame:
    """Read the closed windows published so far."""
    if not files.exists(spark, table_path(folder, CLOSED)):
        return create_small_dataframe(spark, [], _CLOSED_SCHEMA)
    reader = spark.read.schema(_CLOSED_SCHEMA)
    return reader.parquet(table_path(folder, CLOSED), recursiveFileLookup=True)


def read_open_minutes(spark: SparkSession, folder: str, batch_id: int) -> DataFrame:
    """Read the partial counts of the windows that were still open after the given micro-batch."""
    if batch_id < 0:
        return create_small_dataframe(spark, [], _OPEN_SCHEMA)
    return spark.read.schema(_OPEN_SCHEMA).parquet(
        _batch_folder(folder, OPEN, batch_id)
    )


def _batch_folder(folder: str, name: str, batch_id: int) -> str:
    return f"{table_path(folder, name)}/batch={batch_id}"


def _is_closed(minute: Column, windows: DataFrame, grace_seconds: int) -> Column:
    """Return whether the watermark has reached the end of the window starting at `minute`.

    The latest on-time message's window is always open, so `windows` contains its event time.
    """
    (latest,) = windows.agg(F.max(F.unix_seconds("last_event"))).first()
    return (
        F.lit(False)
        if latest is None
        else F.unix_seconds(minute) + 60 + grace_seconds <= latest
    )
