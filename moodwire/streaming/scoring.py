"""Scoring sessions: read a line stream; write labelled posts, a batch log and quarantined rows."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodwire.concurrency import map_concurrently
from moodwire.models.store import label_posts
from moodwire.models.subjects import with_subjects
from moodwire.operators.health import latency
from moodwire.operators.sampling import attenuate
from moodwire.sources.feed import DEFAULT_LANGUAGE, in_language, parse_feed
from moodwire.sources.intake import (
    get_accepted_rows,
    is_accepted,
    get_quarantined_rows,
    clear_accepted_raw_lines,
)
from moodwire.sources.sessions import BATCHES, POSTS, QUARANTINE, SessionStore
from moodwire.sources.wire import parse_wire, with_event_time
from moodwire.streaming.running import start
from moodwire.workspace import cached

logger = logging.getLogger(__name__)


class ScoringSession:
    """Writes a stream of scored lines to one session in a `SessionStore`.

    If `session_id` is omitted, a new session is created with a timestamp-based id. Restarting a
    session resumes it. Each micro-batch overwrites its own directories, so replays are idempotent.
    """

    def __init__(
        self, scored: DataFrame, store: SessionStore, session_id: str | None = None
    ):
        self._scored = clear_accepted_raw_lines(scored)
        self._store = store
        self.session_id = session_id or store.new_session_id()

    def start(
        self,
        interval: str | None = None,
        after_batch: Callable[[int], None] | None = None,
    ) -> StreamingQuery:
        """Start the stream. `after_batch` is called with each batch's id once it is written."""

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            self._store_batch(batch, batch_id)
            logger.info("Session %s stored batch %d", self.session_id, batch_id)
            if after_batch:
                after_batch(batch_id)

        writer = self._scored.writeStream.foreachBatch(process_batch)
        return start(writer, self._store.progress_folder(self.session_id), interval)

    def read(self, table: str = POSTS) -> DataFrame:
        """Read the rows written so far to the session's posts, batches or quarantine table."""
        return self._store.read(table, self.session_id)

    def _store_batch(self, batch: DataFrame, batch_id: int) -> None:
        def write(table: str, df: DataFrame) -> DataFrame:
            return self._store.write_batch(table, df, self.session_id, batch_id)

        with cached(batch):
            posts = write(POSTS, get_accepted_rows(batch))
            summary = posts.agg(
                F.min("created_at_unix").alias("created_at_unix"),
                F.count("text").alias("n_posts"),
            )
            batch_log = summary.withColumn("written_at", F.current_timestamp()).select(
                "*", latency()
            )
            outputs = {BATCHES: batch_log, QUARANTINE: get_quarantined_rows(batch)}
            map_concurrently(
                batch.sparkSession, lambda table: write(table, outputs[table]), outputs
            )


def score_lines(
    lines: DataFrame,
    model: PipelineModel,
    raw_feed: bool = False,
    attenuation: int = 0,
    subjects: PipelineModel | None = None,
    language: str | None = DEFAULT_LANGUAGE,
) -> DataFrame:
    """Parse and label wire-format lines or, if `raw_feed` is set, feed lines in `language`.

    Invalid lines are kept with their rejection `reason`. `attenuation` downsamples the input before
    any other processing. If a `subjects` model is given, each post also gets its main `subject`.
    """
    lines = attenuate(lines, attenuation)
    if raw_feed:
        filtered = parse_feed(lines).filter(~is_accepted() | in_language(language))
        parsed = with_event_time(filtered.drop("lang", "is_extended"))
    else:
        parsed = parse_wire(lines)
    scored = label_posts(parsed, model).withColumn(
        "created_at_unix", F.unix_seconds("event_time")
    )
    return with_subjects(scored, subjects).drop("shares") if subjects else scored
