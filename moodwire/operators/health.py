"""Latency metrics and completeness checks for the scorer, based on its micro-batch log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodwire.frames import quantile_columns
from moodwire.functions.labels import COUNT_COLUMN_BY_LABEL, sentiment_counts
from moodwire.functions.times import minute_start, parse_session_id
from moodwire.operators.joins import join_summaries
from moodwire.operators.running import POSITION, running_totals
from moodwire.sources.intake import is_accepted

LATENCY_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def latency() -> Column:
    """Return the seconds from a batch's earliest post to its log entry; null for an empty batch."""
    return (F.unix_seconds("written_at") - F.col("created_at_unix")).alias("latency")


def batch_log_from_arrivals(parsed: DataFrame) -> DataFrame:
    """Build the batch log of a recorded stream, treating each minute of arrivals as one batch."""
    per_minute = parsed.groupBy(minute_start("received_at")).agg(
        F.count_if(is_accepted()).alias("n_posts"),
        F.min(F.when(is_accepted(), F.unix_seconds("event_time"))).alias(
            "created_at_unix"
        ),
    )
    batch_id = F.row_number().over(Window.orderBy("minute_start")).cast("long") - 1
    written_at = F.timestamp_seconds(F.unix_seconds("minute_start") + 60)
    batch_log = per_minute.withColumns({"batch_id": batch_id, "written_at": written_at})
    return batch_log.select(
        "batch_id", "written_at", "n_posts", "created_at_unix", latency()
    )


def latency_series(batches: DataFrame) -> DataFrame:
    """Return each log row's latency and its session's running total of processed posts."""
    written_at_micros = F.unix_micros("written_at")
    measures = {"posts": F.sum("n_posts"), "count": F.count("*")}
    totals = running_totals(batches, ["session_id"], written_at_micros, measures)
    joined = join_summaries(
        batches.withColumn(POSITION, written_at_micros),
        totals,
        ["session_id", POSITION],
    )
    return joined.select(
        "session_id", "batch_id", "written_at", "posts_so_far", latency()
    )


def latency_quantiles(batches: DataFrame) -> DataFrame:
    """Compute each session's latency quantiles (from a mergeable sketch) and exact maximum."""
    latencies = batches.filter(F.col("created_at_unix").isNotNull()).select(
        "session_id", latency()
    )
    return latencies.groupBy("session_id").agg(
        F.count("*").alias("n_latencies"),
        *quantile_columns("latency", LATENCY_QUANTILES),
        F.max("latency").alias("max_latency"),
    )


def session_overview(posts: DataFrame, batches: DataFrame) -> DataFrame:
    """Return each session's event time range and reconcile its stored and logged post counts."""
    stored = posts.groupBy("session_id").agg(
        F.count("text").alias("n_stored"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
    )
    per_batch = batches.groupBy("session_id", "batch_id").agg(
        F.count("*").alias("n_entries"), F.sum("n_posts").alias("n_posts")
    )
    logged = per_batch.groupBy("session_id").agg(
        F.count("*").alias("n_batches"),
        F.count_if(F.col("n_entries") > 1).alias("n_replayed"),
        F.sum("n_posts").alias("n_logged"),
    )
    sessions = stored.join(logged, "session_id", "full").fillna(0)
    return sessions.select(
        "session_id",
        parse_session_id(F.col("session_id")).alias("started_at"),
        *sessions.columns[1:],
        (F.col("n_logged") - F.col("n_stored")).alias("n_missing"),
    )


def audit_session(posts: DataFrame, batches: DataFrame) -> DataFrame:
    """Return one row of counts for detecting data loss or duplicates in a streaming session.

    The audit passes if `n_stored`, `n_lines` and `n_logged` are equal and no batch is repeated.
    """
    stored = posts.agg(
        F.count_distinct("line_id").alias("n_lines"), *sentiment_counts()
    )
    per_batch = batches.groupBy("batch_id").agg(
        F.count("*").alias("n_entries"),
        F.sum("n_posts").alias("n_logged"),
        F.min("created_at_unix").alias("earliest_unix"),
    )
    logged = per_batch.agg(
        F.coalesce(F.sum("n_logged"), F.lit(0)).alias("n_logged"),
        F.min("earliest_unix").alias("earliest_unix"),
        F.count_if(F.col("n_entries") > 1).alias("n_repeated_batches"),
    )
    stored = stored.select(
        F.col("n_posts").alias("n_stored"), "n_lines", *COUNT_COLUMN_BY_LABEL.values()
    )
    combined = stored.unionByName(logged, allowMissingColumns=True)
    return combined.agg(*(F.max(name).alias(name) for name in combined.columns))
