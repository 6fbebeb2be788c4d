"""Report definitions for live tables. All accept labelled posts, so they can share one stream."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwire.frames import map_lookup
from moodwire.functions.geo import is_located
from moodwire.functions.labels import COUNT_COLUMNS, NEGATIVE, sentiment_counts
from moodwire.functions.times import hour_start, minute_start
from moodwire.models.subjects import NO_SUBJECT, top_terms
from moodwire.operators.mentions import keyword_mentions
from moodwire.operators.places import grid_cell, filter_by_cities
from moodwire.operators.selections import SavedViews
from moodwire.operators.timeline import (
    as_percentages,
    sentiment_per_minute,
    cumulative_count,
)
from moodwire.streaming.live_table import Report

COUNT_MERGE_FUNCTIONS = dict.fromkeys(COUNT_COLUMNS, F.sum)

# The provider's ids start with a timestamp; dropping this many low bits gives about hourly buckets.
_ID_BITS_PER_HOUR = 44


def activity() -> Report:
    """Build a report of posts per minute with a running total. Labels are not required."""

    def summarize(posts: DataFrame) -> DataFrame:
        return (
            _drop_null_event_times(posts)
            .groupBy(minute_start("event_time"))
            .agg(F.count("*").alias("n_posts"))
        )

    return Report(
        "live_activity",
        summarize,
        keys=["minute_start"],
        merges={"n_posts": F.sum},
        locality=_partition_by_hour("minute_start"),
        present=lambda counts: counts.withColumn(
            "total_posts", cumulative_count("n_posts")
        ),
    )


def cities(monitored_cities: DataFrame) -> Report:
    """Build a report of sentiment counts per monitored city and minute."""
    return Report(
        "live_cities",
        lambda posts: sentiment_per_minute(
            filter_by_cities(posts, monitored_cities), "city"
        ),
        keys=["city", "minute_start"],
        merges=COUNT_MERGE_FUNCTIONS,
        locality=_partition_by_hour("minute_start"),
    )


def geo_tags() -> Report:
    """Build a report of sentiment per hour and geo-tag. Untagged posts share one row per hour."""

    def summarize(posts: DataFrame) -> DataFrame:
        grouped = _drop_null_event_times(posts).groupBy(
            hour_start("event_time"), "place_name"
        )
        return grouped.agg(*sentiment_counts(), F.max("event_time").alias("last_event"))

    return Report(
        "live_geo_tags",
        summarize,
        keys=["hour_start", "place_name"],
        merges={**COUNT_MERGE_FUNCTIONS, "last_event": F.max},
        locality=_partition_by_hour("hour_start"),
    )


def views(saved_views: DataFrame) -> Report:
    """Build a report of sentiment percentages per saved view and minute."""
    return Report(
        "live_views",
        SavedViews(saved_views).counts_per_minute,
        keys=["view_id", "minute_start"],
        merges=COUNT_MERGE_FUNCTIONS,
        locality=_partition_by_hour("minute_start"),
        present=as_percentages,
    )


def build_map_markers_report() -> Report:
    """Build a report with one marker per one-degree cell and geo-tag, at its posts' centroid."""
    keys = ["cell_lon", "cell_lat", "place_name"]
    axes = ["lon", "lat"]

    def summarize(posts: DataFrame) -> DataFrame:
        geolocated = posts.filter(is_located(F.col("lon"), F.col("lat")))
        return geolocated.groupBy(*grid_cell(), "place_name").agg(
            *(F.sum(axis).alias(f"{axis}_sum") for axis in axes),
            *sentiment_counts(),
            F.max("event_time").alias("last_event"),
        )

    def present(markers: DataFrame) -> DataFrame:
        means = ((F.col(f"{axis}_sum") / F.col("n_posts")).alias(axis) for axis in axes)
        return markers.select(*keys, *means, *COUNT_COLUMNS, "last_event")

    merge_functions = {
        "lon_sum": F.sum,
        "lat_sum": F.sum,
        **COUNT_MERGE_FUNCTIONS,
        "last_event": F.max,
    }
    return Report(
        "live_map", summarize, keys, merge_functions, lambda: F.col("cell_lon"), present
    )


def subjects(model: PipelineModel) -> Report:
    """Build a report of sentiment counts per minute for every subject, including `NO_SUBJECT`.

    `model` must be the model that assigned the posts' subjects.
    """
    terms = {NO_SUBJECT: [], **top_terms(model)}

    def present(counts: DataFrame) -> DataFrame:
        entries = F.collect_list(F.struct("subject", F.struct(*COUNT_COLUMNS)))
        minute_counts = counts.groupBy("minute_start").agg(
            F.sum("n_posts").alias("n_all_subjects"),
            F.map_from_entries(entries).alias("counts"),
        )
        subject = F.col("subject")
        term_arrays = {
            subject_id: F.lit(words).cast("ARRAY<STRING>")
            for subject_id, words in terms.items()
        }
        return minute_counts.withColumn(
            "subject", F.explode(F.lit(list(terms)))
        ).select(
            "minute_start",
            subject,
            map_lookup(subject, term_arrays).alias("top_terms"),
            "n_all_subjects",
            *(
                F.coalesce(F.col("counts")[subject][col], F.lit(0)).alias(col)
                for col in COUNT_COLUMNS
            ),
        )

    return Report(
        "live_subjects",
        lambda posts: sentiment_per_minute(posts, "subject"),
        keys=["subject", "minute_start"],
        merges=COUNT_MERGE_FUNCTIONS,
        locality=_partition_by_hour("minute_start"),
        present=present,
    )


def build_reply_queue_report(keywords: DataFrame) -> Report:
    """Build a report of negative raw-feed posts that mention a tracked `keyword`, with authors.

    Rows are deduplicated on `keyword` and `post_id`, keeping the one with the lowest `line_id`.
    """
    keys = ["keyword", "post_id"]
    detail_cols = ["user_name", "event_time", "text", "probability"]

    def summarize(posts: DataFrame) -> DataFrame:
        negative_posts = posts.filter(
            F.col("post_id").isNotNull() & (F.col("label") == NEGATIVE)
        )
        earliest_post = F.min(F.struct("line_id", *detail_cols)).alias("post")
        return (
            keyword_mentions(negative_posts, keywords).groupBy(*keys).agg(earliest_post)
        )

    return Report(
        "live_reply_queue",
        summarize,
        keys,
        merges={"post": F.min},
        locality=lambda: F.shiftright("post_id", _ID_BITS_PER_HOUR),
        present=lambda df: df.select(*keys, "post.*").drop("line_id"),
    )


def _drop_null_event_times(posts: DataFrame) -> DataFrame:
    return posts.filter(F.col("event_time").isNotNull())


def _partition_by_hour(time_col: str) -> Callable[[], Column]:
    return lambda: hour_start(time_col)
