"""Queries that run the streaming jobs over recorded lines until all input is processed."""

from __future__ import annotations

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from moodwire.jobs import streams as jobs
from moodwire.jobs.training import discover_subjects
from moodwire.models.store import label_posts, load_model
from moodwire.operators.health import audit_session
from moodwire.operators.places import filter_by_cities
from moodwire.operators.timeline import sentiment_per_minute
from moodwire.plans.inputs import load_saved_model
from moodwire.sources.intake import get_accepted_rows
from moodwire.sources.lines import stream_lines
from moodwire.sources.lists import read_cities
from moodwire.sources.sessions import BATCHES, POSTS, SessionStore
from moodwire.sources.tables import read_table, table_path
from moodwire.sources.wire import MESSAGE_COLUMNS, parse_wire_messages
from moodwire.streaming import reports
from moodwire.streaming.live_table import LiveTable, Report
from moodwire.streaming.replay import (
    Backlog,
    simulate_arrivals,
    get_batch_size,
    enqueue_in_batches,
)
from moodwire.streaming.running import await_queries
from moodwire.streaming.scoring import ScoringSession, score_lines
from moodwire.workspace import create_temp_folder

_SIMULATED_FAILURE_MESSAGE = "Stopping on purpose, to rehearse a restart"


def stream_score_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the wire stream with the saved model, and return the posts that the session stored."""
    posts = _run_scoring_stream(spark, data_dir, table_path(data_dir, "wire_lines"))
    return posts.select(
        "line_id", *MESSAGE_COLUMNS, "label", "created_at_unix", "event_time"
    )


def stream_score_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a failure and restart, then audit the session for missing or duplicate posts.

    The failure is injected at the worst point: the first batch is written but not yet committed,
    and half of the input is still pending. On restart, Spark reprocesses that batch.
    """
    lines = stream_lines(spark, *_create_backlog(spark, data_dir, portions=2))
    store = SessionStore(spark, create_temp_folder(spark, "sessions"))
    session = ScoringSession(
        score_lines(lines, load_saved_model(spark, data_dir)), store
    )
    try:
        await_queries(session.start(after_batch=_simulate_failure))
    except StreamingQueryException as error:
        if _SIMULATED_FAILURE_MESSAGE not in str(error):
            raise
    await_queries(session.start())
    return audit_session(session.read(POSTS), session.read(BATCHES))


def feed_to_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run end to end: score the raw feed, store the session and return sentiment per minute."""
    posts = _run_scoring_stream(
        spark, data_dir, table_path(data_dir, "feed_lines"), raw_feed=True
    )
    return sentiment_per_minute(posts)


def stream_attenuated(
    spark: SparkSession, data_dir: str, attenuation: int = 3
) -> DataFrame:
    """Score a sample of one in 2 ** `attenuation` lines, deterministic across replays."""
    posts = _run_scoring_stream(
        spark, data_dir, table_path(data_dir, "wire_lines"), attenuation=attenuation
    )
    return posts.select("line_id", "event_time", "label")


def stream_rate_limited(
    spark: SparkSession, data_dir: str, limit: int | None = None
) -> DataFrame:
    """Process a backlog in micro-batches of at most `limit` lines (default: 25% of the input)."""
    if limit is None:
        limit = get_batch_size(read_table(spark, data_dir, "wire_lines"), 4)
    posts = _run_scoring_stream(
        spark, data_dir, table_path(data_dir, "wire_lines"), max_lines=limit
    )
    return posts.select("line_id", "label", "batch_id")


def stream_subject_tagging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a subject model on the stored sessions, then tag the stream's posts with it."""
    subjects_path = _fit_and_save_subjects(spark, data_dir)
    posts = _run_scoring_stream(
        spark, data_dir, table_path(data_dir, "wire_lines"), subjects=subjects_path
    )
    return posts.select("line_id", "label", "subject")


def stream_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute live post counts per minute, with a running total."""
    return _run_report_to_completion(
        reports.activity(), parse_wire_messages(_read_wire_stream(spark, data_dir))
    )


def stream_city_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute live sentiment per minute for each monitored city. Other posts are not scored."""
    cities = read_cities(spark, table_path(data_dir, "city_names"))
    city_posts = filter_by_cities(
        parse_wire_messages(_read_wire_stream(spark, data_dir)), cities
    )
    return _run_report_to_completion(
        reports.cities(cities),
        label_posts(city_posts, load_saved_model(spark, data_dir)),
    )


def stream_view_river(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute live sentiment percentages per minute for each saved view."""
    report = reports.views(read_table(spark, data_dir, "dashboard_views"))
    return _run_report_to_completion(
        report, _posts(_read_wire_stream(spark, data_dir), data_dir)
    )


def stream_report_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SQL table of hourly geo-tag sentiment after upserting three or more batches."""
    lines = stream_lines(spark, *_create_backlog(spark, data_dir, portions=3))
    return _run_report_to_completion(reports.geo_tags(), _posts(lines, data_dir))


def stream_live_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the map markers after upserting three or more batches."""
    lines = stream_lines(spark, *_create_backlog(spark, data_dir, portions=3))
    return _run_report_to_completion(
        reports.build_map_markers_report(), _posts(lines, data_dir)
    )


def stream_subject_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute live sentiment per minute for each subject learned from the stored sessions."""
    subject_model = load_model(spark, _fit_and_save_subjects(spark, data_dir))
    lines = stream_lines(spark, *_create_backlog(spark, data_dir, portions=3))
    return _run_report_to_completion(
        reports.subjects(subject_model), _posts(lines, data_dir, subjects=subject_model)
    )


def stream_reply_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the live reply queue of negative posts that mention the saved views' keywords."""
    lines = stream_lines(spark, table_path(data_dir, "feed_lines"))
    report = reports.build_reply_queue_report(
        read_table(spark, data_dir, "dashboard_views")
    )
    return _run_report_to_completion(report, _posts(lines, data_dir, raw_feed=True))


def live_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed in three chunks, restarting for each, and return the dashboard panels."""
    paths = {
        "model": table_path(data_dir, "model_terms"),
        "sessions": create_temp_folder(spark, "sessions"),
        "reports": create_temp_folder(spark, "reports"),
        "stop_words": table_path(data_dir, "stop_words"),
        "cities": table_path(data_dir, "city_names"),
        "views": table_path(data_dir, "dashboard_views"),
    }
    for feed in simulate_arrivals(
        read_table(spark, data_dir, "feed_lines"), portions=3
    ):
        panels = jobs.run_live_dashboard(spark, feed, **paths, once=True)
    return panels


def stream_closed_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish finalized sentiment per minute, with a ten-minute watermark for late messages.

    The recorded lines are replayed in three chunks, ordered by `received_at`.
    """
    paths = {
        "model": table_path(data_dir, "model_terms"),
        "output": create_temp_folder(spark, "minutes"),
        "stop_words": table_path(data_dir, "stop_words"),
    }
    for source in simulate_arrivals(
        read_table(spark, data_dir, "wire_lines"), portions=3
    ):
        closed_windows = jobs.publish_closed_minutes(spark, source, **paths)
    return closed_windows


def stream_dedup_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed's English posts, regardless of how often or late they are re-sent."""
    feed_path = table_path(data_dir, "feed_lines")
    return jobs.deduplicate_feed(spark, feed_path, create_temp_folder(spark, "unique"))


def _read_wire_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_lines(spark, table_path(data_dir, "wire_lines"))


def _create_backlog(spark: SparkSession, data_dir: str, portions: int) -> Backlog:
    return enqueue_in_batches(read_table(spark, data_dir, "wire_lines"), portions)


def _run_scoring_stream(
    spark: SparkSession, data_dir: str, source: str, **options
) -> DataFrame:
    model_path = table_path(data_dir, "model_terms")
    stop_words_path = table_path(data_dir, "stop_words")
    sessions_dir = create_temp_folder(spark, "sessions")
    return jobs.score_stream(
        spark, source, model_path, sessions_dir, stop_words_path, **options
    )


def _fit_and_save_subjects(spark: SparkSession, data_dir: str) -> str:
    model_path = f"{create_temp_folder(spark, 'subjects')}/model"
    posts_path = table_path(data_dir, "session_posts")
    stop_words_path = table_path(data_dir, "stop_words")
    discover_subjects(spark, posts_path, model_path, stop_words_path)
    return model_path


def _posts(lines: DataFrame, data_dir: str, **options) -> DataFrame:
    return get_accepted_rows(
        score_lines(lines, load_saved_model(lines.sparkSession, data_dir), **options)
    )


def _run_report_to_completion(report: Report, posts: DataFrame) -> DataFrame:
    table = LiveTable(report, posts, create_temp_folder(posts.sparkSession, "reports"))
    await_queries(table.start())
    return table.read()


def _simulate_failure(batch_id: int) -> None:
    raise InterruptedError(f"{_SIMULATED_FAILURE_MESSAGE} after batch {batch_id}")
