"""Session volume and sentiment, in total and per minute.

Posts are aggregated per minute before any window function runs, so window partitions grow with the
time range rather than with post volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodwire.frames import explode_variants
from moodwire.functions.labels import (
    COUNT_COLUMNS,
    COUNT_COLUMN_BY_LABEL,
    SENTIMENT_NAMES,
    sentiment_counts,
    sum_sentiment_counts,
)
from moodwire.functions.times import minute_start
from moodwire.operators.health import latency


def sentiment_totals(posts: DataFrame) -> DataFrame:
    """Return the total and per-sentiment post counts for each session."""
    return posts.groupBy("session_id").agg(*sentiment_counts())


def sentiment_per_minute(posts: DataFrame, *keys: str) -> DataFrame:
    """Return sentiment counts per group and minute, excluding posts with a null `event_time`."""
    timestamped = posts.filter(F.col("event_time").isNotNull())
    return timestamped.groupBy(*keys, minute_start("event_time")).agg(
        *sentiment_counts()
    )


def cumulative_count(count_col: str, *keys: str) -> Column:
    """Return each group's running total of `count_col`. Expects one row per group and minute."""
    window = Window.partitionBy(*keys).orderBy("minute_start")
    return F.sum(count_col).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def as_percentages(counts: DataFrame) -> DataFrame:
    """Replace each sentiment count with `percent_<sentiment>`, its percentage of `n_posts`."""
    percentages = {
        f"percent_{name}": 100 * F.col(COUNT_COLUMN_BY_LABEL[label]) / F.col("n_posts")
        for label, name in SENTIMENT_NAMES.items()
    }
    return counts.withColumns(percentages).drop(*COUNT_COLUMN_BY_LABEL.values())


def activity_per_minute(posts: DataFrame) -> DataFrame:
    """Return the post count and running total for each session and minute."""
    total = cumulative_count("n_posts", "session_id").alias("total_posts")
    minute_counts = sentiment_per_minute(posts, "session_id")
    return minute_counts.select("session_id", "minute_start", "n_posts", total)


def sentiment_river(posts: DataFrame) -> DataFrame:
    """Return one row per session, minute and label with its count, percentage and running total."""
    minute_counts = sentiment_per_minute(
        posts.filter(F.col("label").isin(*COUNT_COLUMN_BY_LABEL)), "session_id"
    )
    totals = {
        f"total_{count_col}": cumulative_count(count_col, "session_id")
        for count_col in COUNT_COLUMN_BY_LABEL.values()
    }
    label_rows = (
        {
            "label": F.lit(label),
            "n_posts": F.col(count_col),
            "percent_of_minute": 100 * F.col(count_col) / F.col("n_posts"),
            "total_posts": F.col(f"total_{count_col}"),
        }
        for label, count_col in COUNT_COLUMN_BY_LABEL.items()
    )
    return minute_counts.withColumns(totals).select(
        "session_id", "minute_start", explode_variants(label_rows)
    )


def session_timeline(posts: DataFrame, batches: DataFrame) -> DataFrame:
    """Return counts, running total and max latency for each minute with a post or logged batch."""
    latencies = batches.groupBy("session_id", minute_start("written_at")).agg(
        F.max(latency()).alias("latency")
    )
    combined = sentiment_per_minute(posts, "session_id").unionByName(
        latencies, allowMissingColumns=True
    )
    minute_stats = combined.groupBy("session_id", "minute_start").agg(
        *sum_sentiment_counts(), F.max("latency").alias("max_latency")
    )
    total = cumulative_count("n_posts", "session_id").alias("total_posts")
    return minute_stats.select(
        "session_id", "minute_start", *COUNT_COLUMNS, total, "max_latency"
    )
