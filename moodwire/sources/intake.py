"""Raw line validation and quarantine helpers, shared by all parsers.

A parser keeps every line and adds `reason`: null if the line is accepted, `SKIPPED` if it is
blank, and otherwise the reason it is quarantined. A bad line therefore never fails a job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwire.functions.strings import is_blank

SKIPPED = "blank"
_LINEAGE_COLUMNS = ("line_id", "received_at", "file_name")


def unparsed_line_reason(reason: str) -> Column:
    """Return the reject reason for an unparseable line: `SKIPPED` if blank, otherwise `reason`."""
    return F.when(is_blank(F.col("line")), SKIPPED).otherwise(reason)


def message_reject_reason(json_object: Column) -> Column:
    """Return a JSON line's reject reason, or null if valid. Requires `created_at` and `text`."""
    return (
        F.when(json_object.isNull(), unparsed_line_reason("malformed"))
        .when(F.col("created_at").isNull(), "no_created_at")
        .when(F.col("text").isNull(), "no_text")
    )


def is_accepted() -> Column:
    return F.col("reason").isNull()


def is_quarantined() -> Column:
    return F.col("reason") != SKIPPED


def get_accepted_rows(parsed: DataFrame) -> DataFrame:
    """Return the valid rows, without the `line` and `reason` columns."""
    return parsed.filter(is_accepted()).drop("line", "reason")


def get_quarantined_rows(parsed: DataFrame) -> DataFrame:
    """Return the invalid raw lines with their lineage columns and `reason`, ready for replay.

    The result is rebalanced to avoid writing one small file per task.
    """
    lineage_cols = [name for name in _LINEAGE_COLUMNS if name in parsed.columns]
    return (
        parsed.filter(is_quarantined())
        .select(*lineage_cols, "reason", "line")
        .hint("rebalance")
    )


def clear_accepted_raw_lines(parsed: DataFrame) -> DataFrame:
    """Set `line` to null except in quarantined rows, which more than halves the cached size."""
    return parsed.withColumn("line", F.when(is_quarantined(), F.col("line")))
