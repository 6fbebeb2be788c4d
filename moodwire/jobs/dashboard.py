"""Dashboard jobs: rebuild the report tables and load a session for querying."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from moodwire.concurrency import map_concurrently
from moodwire.models.store import load_model
from moodwire.models.subjects import with_subjects
from moodwire.operators.health import latency_series
from moodwire.operators.places import geo_tag_sentiment
from moodwire.operators.sampling import classification_sample
from moodwire.operators.selections import ALL, PostFilter, filter_posts
from moodwire.operators.timeline import sentiment_totals, session_timeline
from moodwire.sources.sessions import BATCHES, POSTS, SessionStore
from moodwire.sources.tables import write_table
from moodwire.workspace import scratch_space


def refresh_dashboard(
    spark: SparkSession, sessions: str, reports: str, shuffles: Sequence[int] = (1, 2)
) -> DataFrame:
    """Rebuild the dashboard tables from the session directories, overwriting those in `reports`.

    Writes `timeline`, `sentiment_totals`, `geo_tags`, `latency` and `samples`, and returns
    `timeline`. Each query scans only the columns it needs. One sample is drawn for each value in
    `shuffles`.
    """
    store = SessionStore(spark, sessions)
    posts = store.read(POSTS)
    batches = store.read(BATCHES)
    table_builders = {
        "timeline": lambda: session_timeline(posts, batches),
        "sentiment_totals": lambda: sentiment_totals(posts),
        "geo_tags": lambda: geo_tag_sentiment(posts),
        "latency": lambda: latency_series(batches),
        "samples": lambda: classification_sample(posts, shuffles=shuffles),
    }

    def rebuild_table(name: str) -> DataFrame:
        return write_table(table_builders[name](), reports, name, replace=True)

    with scratch_space(spark):
        timeline, *_ = map_concurrently(spark, rebuild_table, table_builders)
    return timeline


def open_session(
    spark: SparkSession,
    sessions: str,
    session_id: str | None = None,
    view: str = "session",
) -> DataFrame:
    """Return a session's posts and register them as the temporary view `view`.

    Defaults to the latest session. Only that session's directory is read.
    """
    store = SessionStore(spark, sessions)
    posts = store.read(
        POSTS, store.latest_session_id() if session_id is None else session_id
    )
    posts.createOrReplaceTempView(view)
    return posts


def find_posts(
    spark: SparkSession,
    sessions: str,
    session_id: str | None = None,
    city: str | None = None,
    geo_tags: Sequence[str] = (ALL,),
    keyword: str | None = None,
    subjects: Sequence[str] = (ALL,),
    subject_model: str | None = None,
) -> DataFrame:
    """Return the posts in a session (the latest by default) that match the dashboard filters.

    Posts keep their stored subject unless `subject_model` is given to reassign it.
    """
    session_posts = open_session(spark, sessions, session_id)
    posts = filter_posts(session_posts, PostFilter(city, geo_tags, keyword))
    if subject_model:
        posts = with_subjects(posts, load_model(spark, subject_model))
    matching_posts = filter_posts(posts, PostFilter(subjects=subjects))
    return matching_posts.select(
        "session_id", "event_time", "place_name", "subject", "label", "text"
    )
