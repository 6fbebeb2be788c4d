"""The wire format between the feed reader and the scorer: one flat JSON message per line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwire.frames import with_column_evaluated_once
from moodwire.functions.json_fields import extract_json_object, parse_envelope
from moodwire.functions.times import parse_feed_time
from moodwire.sources.intake import get_accepted_rows, message_reject_reason

# Schema of a flat message.
MESSAGE_FIELDS = {
    "created_at": "STRING",
    "text": "STRING",
    "hashtags": "ARRAY<STRING>",
    "place_name": "STRING",
    "lon": "DOUBLE",
    "lat": "DOUBLE",
}
MESSAGE_COLUMNS = list(MESSAGE_FIELDS)


def with_event_time(messages: DataFrame) -> DataFrame:
    """Add `event_time`: `created_at` as a timestamp, or null if it cannot be parsed."""
    return with_column_evaluated_once(
        messages, "event_time", parse_feed_time(F.col("created_at"))
    )


def parse_wire(lines: DataFrame) -> DataFrame:
    """Parse each line, adding the message fields, the rejection `reason` and `event_time`."""
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in MESSAGE_FIELDS.items()
    )
    parsed = with_column_evaluated_once(
        lines, "envelope", parse_envelope(F.col("line"), schema)
    )
    parsed = parsed.withColumn(
        "message", extract_json_object(F.col("envelope"), F.col("line"))
    )
    message = F.col("message")
    flattened = parsed.withColumns({name: message[name] for name in MESSAGE_COLUMNS})
    validated = flattened.withColumn("reason", message_reject_reason(message))
    return with_event_time(validated.drop("envelope", "message"))


def parse_wire_messages(lines: DataFrame) -> DataFrame:
    """Return the valid messages as typed rows with `line_id`, `received_at` and `event_time`."""
    return get_accepted_rows(parse_wire(lines))


def to_wire_json() -> Column:
    """Serialise the message columns to one line of JSON, keeping nulls and escaping newlines."""
    return F.to_json(F.struct(*MESSAGE_COLUMNS), {"ignoreNullFields": "false"})
