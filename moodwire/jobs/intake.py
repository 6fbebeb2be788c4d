"""Ingestion jobs. Each parses its raw input once and separates out invalid lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodwire.sources.corpus import CORPUS_COLUMNS, parse_corpus
from moodwire.sources.feed import DEFAULT_LANGUAGE, feed_messages, parse_feed
from moodwire.sources.intake import (
    get_accepted_rows,
    get_quarantined_rows,
    clear_accepted_raw_lines,
)
from moodwire.sources.lines import read_lines
from moodwire.sources.tables import FILE_LINES_SCHEMA, write_table
from moodwire.sources.wire import MESSAGE_COLUMNS, to_wire_json
from moodwire.workspace import cached

QUARANTINE_DIR = "quarantine"


def flatten_feed(
    spark: SparkSession, feed: str, output: str, language: str | None = DEFAULT_LANGUAGE
) -> DataFrame:
    """Flatten the raw feed, filter it by language and return the written messages.

    Writes `messages` (JSON lines accepted by the scorer) and the `quarantine` table under `output`.
    """
    path = f"{output}/messages"
    with cached(
        clear_accepted_raw_lines(parse_feed(read_lines(spark, feed)))
    ) as parsed:
        messages = feed_messages(parsed, language).select("line_id", *MESSAGE_COLUMNS)
        messages.write.json(path, ignoreNullFields=False)
        write_table(get_quarantined_rows(parsed), output, QUARANTINE_DIR)
    return spark.read.schema(messages.schema).json(path)


def emit_wire_lines(
    spark: SparkSession, feed: str, output: str, language: str | None = DEFAULT_LANGUAGE
) -> DataFrame:
    """Write the feed's messages as wire-format text files in `output`/wire.

    The wire format has no id, so this also writes and returns the `wire_index` table, which maps
    each `json_line` to its source `line_id`.
    """
    messages = feed_messages(parse_feed(read_lines(spark, feed)), language)
    lines = messages.select("line_id", to_wire_json().alias("json_line"))
    index = write_table(lines, output, "wire_index")
    index.select("json_line").write.text(f"{output}/wire")
    return index


def quarantine_feed(spark: SparkSession, feed: str, output: str) -> DataFrame:
    """Write and return the feed lines that are not valid messages, with rejection reasons."""
    return write_table(
        get_quarantined_rows(parse_feed(read_lines(spark, feed))),
        output,
        QUARANTINE_DIR,
    )


def load_corpus(spark: SparkSession, corpus: str, output: str) -> DataFrame:
    """Load labelled CSV lines into the `corpus` and `quarantine` tables, and return `corpus`."""
    lines = read_lines(spark, corpus, FILE_LINES_SCHEMA)
    with cached(clear_accepted_raw_lines(parse_corpus(lines))) as parsed:
        write_table(get_quarantined_rows(parsed), output, QUARANTINE_DIR)
        return write_table(
            get_accepted_rows(parsed).select(*CORPUS_COLUMNS), output, "corpus"
        )


def quarantine_corpus(spark: SparkSession, corpus: str, output: str) -> DataFrame:
    """Write and return the CSV lines that violate the corpus schema, with rejection reasons."""
    parsed = parse_corpus(read_lines(spark, corpus, FILE_LINES_SCHEMA))
    return write_table(get_quarantined_rows(parsed), output, QUARANTINE_DIR)
