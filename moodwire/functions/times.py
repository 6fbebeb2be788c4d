"""Timestamp parsing, truncation and formatting, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_YEAR_PATTERN = r"(?!0000)\d{4}"
_MONTH_PATTERN = "(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)"


def _is_full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def _parse_as_utc(text: Column, fmt: str) -> Column:
    return F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit(f"{fmt} Z"))


def parse_feed_time(text: Column) -> Column:
    """Read 'Sat Mar 09 22:15:07 +0000 2024'; null for other forms and for impossible times.

    The weekday is cut off unchecked, since Spark's formatter cannot parse one.
    """
    return F.when(
        _is_full_match(
            text,
            rf"[A-Za-z]{{3}} {_MONTH_PATTERN} \d\d \d\d:\d\d:\d\d [+-]\d{{4}} {_YEAR_PATTERN}",
        ),
        F.try_to_timestamp(F.substr(text, F.lit(5)), F.lit("MMM dd HH:mm:ss Z yyyy")),
    )


def parse_corpus_date(text: Column) -> Column:
    """Parse a feed timestamp, or a date such as '2024-03-09' as midnight UTC."""
    is_date = _is_full_match(text, rf"{_YEAR_PATTERN}-\d\d-\d\d")
    return F.when(is_date, _parse_as_utc(text, "yyyy-MM-dd")).otherwise(
        parse_feed_time(text)
    )


def parse_session_id(session_id: Column) -> Column:
    """Parse the UTC start time from a session id like '20240309-221507'; null if invalid."""
    is_timestamp = _is_full_match(session_id, rf"{_YEAR_PATTERN}\d{{4}}-\d{{6}}")
    return F.when(is_timestamp, _parse_as_utc(session_id, "yyyyMMdd-HHmmss"))


def _truncate(timestamp_col: str, interval_seconds: int) -> Column:
    epoch_seconds = F.unix_seconds(timestamp_col)
    return F.timestamp_seconds(
        epoch_seconds - F.pmod(epoch_seconds, F.lit(interval_seconds))
    )


def minute_start(timestamp_col: str) -> Column:
    """Truncate a timestamp column to the minute in UTC."""
    return _truncate(timestamp_col, 60).alias("minute_start")


def hour_start(timestamp_col: str) -> Column:
    """Truncate a timestamp column to the hour in UTC."""
    return _truncate(timestamp_col, 3600).alias("hour_start")


def format_utc(timestamp_col: str, fmt: str) -> Column:
    """Format a timestamp column as a string in UTC."""
    since_epoch = F.unix_seconds(timestamp_col).cast("INTERVAL SECOND")
    return F.date_format(F.lit("1970-01-01").cast("timestamp_ntz") + since_epoch, fmt)
