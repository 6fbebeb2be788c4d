"""Dashboard chart queries over the stored sessions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from moodwire.jobs import dashboard as jobs
from moodwire.operators import health, mentions, places, sampling, selections, timeline
from moodwire.sources.lists import read_cities
from moodwire.sources.sessions import BATCHES, POSTS, SessionStore
from moodwire.sources.tables import (
    read_table,
    read_text_table,
    table_path,
    with_row_key,
)
from moodwire.workspace import create_temp_folder


def refresh_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sessions to a session store, rebuild all reports and return the timeline."""
    store = SessionStore(spark, create_temp_folder(spark, "sessions"))
    store.write(POSTS, _posts(spark, data_dir))
    store.write(BATCHES, _read_batches(spark, data_dir))
    return jobs.refresh_dashboard(
        spark, store.root, create_temp_folder(spark, "reports")
    )


def read_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write posts partitioned by session and load the latest session as the SQL view `session`."""
    posts = _posts(spark, data_dir)
    store = SessionStore(spark, create_temp_folder(spark, "sessions"))
    store.write(POSTS, posts)
    return jobs.open_session(spark, store.root).select(*posts.columns)


def sentiment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count negative, neutral and positive posts per session."""
    return timeline.sentiment_totals(_posts(spark, data_dir))


def sentiment_river(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sentiment's share of posts and running total per session and minute."""
    return timeline.sentiment_river(_posts(spark, data_dir))


def activity_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each session's posts per minute, with a running total."""
    return timeline.activity_per_minute(_posts(spark, data_dir))


def geo_tag_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean coordinates, post count and sentiment counts per geo-tag."""
    return places.geo_tag_sentiment(_posts(spark, data_dir))


def geo_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate geolocated posts into one-degree grid cells for the zoomed-out map."""
    return places.geo_grid(_posts(spark, data_dir))


def city_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts by sentiment for each monitored city."""
    cities = read_cities(spark, table_path(data_dir, "city_names"))
    return places.city_sentiment(_posts(spark, data_dir), cities)


def view_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts matching each saved view's city, geo-tag and keyword filters, by sentiment."""
    views = read_table(spark, data_dir, "dashboard_views")
    return selections.view_sentiment(_posts(spark, data_dir), views)


def view_river(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sentiment percentages per saved view, session and minute."""
    views = selections.SavedViews(read_table(spark, data_dir, "dashboard_views"))
    return timeline.as_percentages(
        views.counts_per_minute(_posts(spark, data_dir), "session_id")
    )


def filtered_posts(
    spark: SparkSession,
    data_dir: str,
    city: str | None = "Marrowvale",
    geo_tags: Sequence[str] = (selections.ALL,),
    keyword: str | None = "train",
) -> DataFrame:
    """Return the posts matching the given dashboard filters."""
    post_filter = selections.PostFilter(city, geo_tags, keyword)
    posts = selections.filter_posts(_posts(spark, data_dir), post_filter)
    return posts.select("session_id", "event_time", "place_name", "label", "text")


def keyword_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly sentiment counts for the saved views' keywords, matched as whole words."""
    posts = read_text_table(spark, data_dir, "session_posts")
    return mentions.keyword_sentiment(
        posts, read_table(spark, data_dir, "dashboard_views")
    )


def keyword_alerts(
    spark: SparkSession, data_dir: str, false_discovery_rate: float = 0.05
) -> DataFrame:
    """Detect statistically significant hourly spikes in negative sentiment per tracked keyword."""
    return mentions.detect_negative_spikes(
        keyword_sentiment(spark, data_dir), false_discovery_rate
    )


def hashtag_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the post count, sentiment counts and first and last event times per hashtag."""
    return mentions.hashtag_sentiment(_posts(spark, data_dir))


def classification_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw two samples of 20 classified posts per session for manual review."""
    return sampling.classification_sample(with_row_key(_posts(spark, data_dir)))


def attenuated_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual sentiment totals with estimates at each attenuation (downsampling) level."""
    return sampling.attenuated_totals(with_row_key(_posts(spark, data_dir)))


def attenuation_advice(
    spark: SparkSession, data_dir: str, capacity: int = 100
) -> DataFrame:
    """Compute the attenuation each session needs for a scorer with `capacity` posts per minute."""
    minute_counts = timeline.sentiment_per_minute(_posts(spark, data_dir), "session_id")
    return sampling.attenuation_advice(minute_counts, capacity)


def latency_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stream latency and cumulative post count for each batch."""
    return health.latency_series(_read_batches(spark, data_dir))


def latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute typical and worst-case latency per session."""
    return health.latency_quantiles(_read_batches(spark, data_dir))


def session_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stored sessions, reconciling their post counts against their batch logs."""
    return health.session_overview(
        _posts(spark, data_dir), _read_batches(spark, data_dir)
    )


def _posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "session_posts")


def _read_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "session_batches")
