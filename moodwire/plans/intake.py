"""Ingestion queries on raw lines: the feed, the wire format and the labelled CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodwire.jobs import intake as jobs
from moodwire.operators.health import batch_log_from_arrivals
from moodwire.sources.feed import intake_counts, parse_feed
from moodwire.sources.tables import read_text_table, table_path
from moodwire.sources.wire import MESSAGE_COLUMNS, parse_wire, parse_wire_messages
from moodwire.workspace import create_temp_folder


def flatten_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the raw feed's English messages for scoring and quarantine invalid lines."""
    return jobs.flatten_feed(
        spark, table_path(data_dir, "feed_lines"), create_temp_folder(spark, "feed")
    )


def emit_wire_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each flattened message as the single JSON line that the scoring stream expects."""
    feed_path = table_path(data_dir, "feed_lines")
    return jobs.emit_wire_lines(spark, feed_path, create_temp_folder(spark, "wire"))


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid feed lines with their rejection reasons, for inspection and replay."""
    feed_path = table_path(data_dir, "feed_lines")
    return jobs.quarantine_feed(spark, feed_path, create_temp_folder(spark, "feed"))


def feed_intake_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feed lines per hour by outcome: skipped, quarantined, filtered or accepted."""
    return intake_counts(parse_feed(read_text_table(spark, data_dir, "feed_lines")))


def parse_wire_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse wire messages into typed columns, including an event timestamp."""
    messages = parse_wire_messages(read_text_table(spark, data_dir, "wire_lines"))
    return messages.select("line_id", *MESSAGE_COLUMNS, "event_time")


def batch_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute batch size and latency for the recorded stream, with one batch per arrival minute."""
    return batch_log_from_arrivals(
        parse_wire(read_text_table(spark, data_dir, "wire_lines"))
    )


def load_labelled_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the labelled CSV lines into a typed table and quarantine malformed lines."""
    corpus_path = table_path(data_dir, "corpus_lines")
    return jobs.load_corpus(spark, corpus_path, create_temp_folder(spark, "corpus"))


def corpus_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return CSV lines that do not match the corpus schema, with their rejection reasons."""
    corpus_path = table_path(data_dir, "corpus_lines")
    return jobs.quarantine_corpus(
        spark, corpus_path, create_temp_folder(spark, "corpus")
    )
