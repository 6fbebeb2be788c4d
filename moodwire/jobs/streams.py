"""Streaming jobs that read lines from a source and write to output paths.

A source is a directory or glob of text or Parquet files, or `kafka://host:port/topic`. With a
trigger `interval` such as '1 minute', a job runs until stopped; otherwise it processes the available
input and exits. Rerunning with the same output resumes from the checkpoint.
"""

from __future__ import annotations

from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from moodwire.models.store import load_model
from moodwire.sources import files
from moodwire.sources.feed import DEFAULT_LANGUAGE
from moodwire.sources.intake import get_accepted_rows
from moodwire.sources.lines import stream_lines
from moodwire.sources.lists import read_cities, read_views
from moodwire.sources.sessions import SessionStore
from moodwire.streaming import reports as live
from moodwire.streaming.closed_minutes import (
    DEFAULT_GRACE_SECONDS,
    close_minutes,
    read_closed_minutes,
)
from moodwire.streaming.dashboard import (
    PANELS,
    LiveDashboard,
    build_sample_report,
    build_panels_report,
)
from moodwire.streaming.line_queue import LineQueue
from moodwire.streaming.live_table import LiveTable, start_live_table_stream
from moodwire.streaming.repeats import start_deduplication_stream, read_unique_posts
from moodwire.streaming.running import await_queries
from moodwire.streaming.scoring import ScoringSession, score_lines

# Each scored micro-batch is cached, so split a large backlog into batches of about this size.
_SCORED_BYTES_PER_BATCH = 256 * 1024**3


def score_stream(
    spark: SparkSession,
    source: str,
    model: str,
    sessions: str,
    stop_words: str | None = None,
    session_id: str | None = None,
    raw_feed: bool = False,
    attenuation: int = 0,
    subjects: str | None = None,
    per_batch: int | None = None,
    max_lines: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Score lines from `source`, write them to a session under `sessions` and return its posts.

    `model` and `subjects` are paths to saved models. `per_batch` caps the files or Kafka records
    per micro-batch, deferring the rest to later batches. `max_lines` caps the lines per micro-batch,
    even within one large file, by staging a copy of the input in the session's queue. To resume a
    session, pass its `session_id` and its original `max_lines`.
    """
    score = partial(
        score_lines,
        model=load_model(spark, model, stop_words),
        raw_feed=raw_feed,
        attenuation=attenuation,
        subjects=load_model(spark, subjects) if subjects else None,
    )
    store = SessionStore(spark, sessions)
    session_id = session_id or store.new_session_id()
    lines = stream_lines(spark, source, per_batch, _SCORED_BYTES_PER_BATCH)
    upstream_queries = []
    with ExitStack() as stack:
        if max_lines is not None:
            queue = LineQueue(store.queue_folder(session_id), max_lines)
            enqueue_query = queue.fill(lines, interval)
            stack.callback(enqueue_query.stop)
            # A one-off run scores only the lines queued before it starts, so finish enqueuing first.
            if not interval:
                await_queries(enqueue_query)
            lines, upstream_queries = queue.lines(spark), [enqueue_query]
        session = ScoringSession(score(lines), store, session_id)
        await_queries(*upstream_queries, session.start(interval))
    return session.read()


def run_live_dashboard(
    spark: SparkSession,
    feed: str,
    model: str,
    sessions: str,
    reports: str,
    stop_words: str | None = None,
    cities: str | None = None,
    views: str | None = None,
    subjects: str | None = None,
    attenuation: int = 0,
    shuffle: int = 1,
    interval: str = "1 minute",
    once: bool = False,
) -> DataFrame:
    """Score a raw feed into a session and incrementally refresh the dashboard every `interval`.

    Each refresh reads only new session data. Writes `live_panels`, `live_map`, `live_latency` and
    `live_sample_<shuffle>` under `reports`, plus `live_subjects` if a `subjects` model is given.
    Returns `live_panels`. With `once`, the job processes the available input and exits. Rerunning
    with the same `reports` resumes the same session.
    """
    store = SessionStore(spark, sessions)
    session_id_path = f"{reports}/session_id"
    if not files.exists(spark, session_id_path):
        files.publish_text(spark, session_id_path, store.new_session_id())
    subject_model = load_model(spark, subjects) if subjects else None
    scored = score_lines(
        stream_lines(spark, feed, max_bytes=_SCORED_BYTES_PER_BATCH),
        load_model(spark, model, stop_words),
        raw_feed=True,
        attenuation=attenuation,
        subjects=subject_model,
    )
    session = ScoringSession(scored, store, files.read_text(spark, session_id_path))
    monitored_cities = read_cities(spark, cities) if cities else None
    saved_views = read_views(spark, views) if views else None
    report_specs = [
        build_panels_report(monitored_cities, saved_views),
        live.build_map_markers_report(),
        build_sample_report(shuffle),
    ]
    if subject_model:
        report_specs.append(live.subjects(subject_model))
    dashboard = LiveDashboard(store, session.session_id, report_specs, reports)
    await_queries(
        session.start(None if once else interval, after_batch=dashboard.refresh)
    )
    # Backfill tables added since the last run, even if no new input triggered a micro-batch.
    dashboard.refresh(dashboard.last_batch_id)
    return dashboard.read(PANELS)


def keep_reports_live(
    spark: SparkSession,
    source: str,
    model: str,
    output: str,
    stop_words: str | None = None,
    cities: str | None = None,
    views: str | None = None,
    subjects: str | None = None,
    raw_feed: bool = False,
    per_batch: int | None = None,
    interval: str | None = None,
) -> None:
    """Score each micro-batch once and merge it into the report tables under `output`.

    Always writes `live_activity`, `live_geo_tags` and `live_map`. A `cities` list, a saved `views`
    table and a `subjects` model enable `live_cities`, `live_views` and `live_subjects` respectively.
    With `raw_feed`, the views' keywords are also used to build `live_reply_queue`.
    """
    report_specs = [live.activity(), live.geo_tags(), live.build_map_markers_report()]
    subject_model = load_model(spark, subjects) if subjects else None
    if cities:
        report_specs.append(live.cities(read_cities(spark, cities)))
    if views:
        report_specs.append(live.views(read_views(spark, views)))
    if views and raw_feed:
        report_specs.append(live.build_reply_queue_report(read_views(spark, views)))
    if subject_model:
        report_specs.append(live.subjects(subject_model))
    lines = stream_lines(spark, source, per_batch, _SCORED_BYTES_PER_BATCH)
    sentiment_model = load_model(spark, model, stop_words)
    posts = get_accepted_rows(
        score_lines(lines, sentiment_model, raw_feed, subjects=subject_model)
    )
    tables = [LiveTable(report, posts, output) for report in report_specs]
    await_queries(
        start_live_table_stream(posts, tables, f"{output}/progress", interval)
    )


def publish_closed_minutes(
    spark: SparkSession,
    source: str,
    model: str,
    output: str,
    stop_words: str | None = None,
    grace_seconds: int = DEFAULT_GRACE_SECONDS,
    per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Append each one-minute window's sentiment to `output` once its grace period ends.

    Reads wire-format lines, then writes and returns the `closed_minutes` table. Messages that are
    late, early, missing a timestamp or read after their window has closed go to `untimely`.
    """
    lines = stream_lines(spark, source, per_batch, _SCORED_BYTES_PER_BATCH)
    sentiment_model = load_model(spark, model, stop_words)
    await_queries(
        close_minutes(lines, sentiment_model, output, grace_seconds, interval)
    )
    return read_closed_minutes(spark, output)


def deduplicate_feed(
    spark: SparkSession,
    source: str,
    output: str,
    language: str = DEFAULT_LANGUAGE,
    remember_for: str | None = None,
    per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Deduplicate the raw feed and append its posts to the `unique_posts` table under `output`.

    Deduplication state is retained indefinitely, or for `remember_for` (such as '2 days') if set.
    """
    lines = stream_lines(spark, source, per_batch)
    await_queries(
        start_deduplication_stream(lines, output, language, remember_for, interval)
    )
    return read_unique_posts(spark, output)
