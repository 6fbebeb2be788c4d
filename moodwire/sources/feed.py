"""Parse the provider's raw feed, which has one nested JSON message per line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwire.frames import with_column_evaluated_once
from moodwire.functions.geo import LAT, LON, bounding_box_centre
from moodwire.functions.json_fields import (
    extract_json_object,
    parse_envelope,
    string_value,
)
from moodwire.functions.times import hour_start
from moodwire.sources.intake import (
    SKIPPED,
    get_accepted_rows,
    is_accepted,
    is_quarantined,
    message_reject_reason,
)
from moodwire.sources.wire import MESSAGE_COLUMNS

DEFAULT_LANGUAGE = "en"

# Only the fields used downstream; the parser skips all others. Text is read as VARIANT because a
# STRING field would also accept a number, array or object and return its raw JSON.
_ENTITIES = "entities STRUCT<hashtags ARRAY<STRUCT<text VARIANT>>>"
FEED_FIELDS = f"""
    created_at VARIANT, id BIGINT, lang STRING, text VARIANT, {_ENTITIES},
    user STRUCT<screen_name VARIANT>,
    extended_tweet STRUCT<full_text VARIANT, {_ENTITIES}>,
    place STRUCT<
        full_name VARIANT, country VARIANT,
        bounding_box STRUCT<type STRING, coordinates ARRAY<ARRAY<ARRAY<DOUBLE>>>>
    >
"""


def parse_feed(lines: DataFrame) -> DataFrame:
    """Add the flattened message fields, `post_id`, `user_name`, `lang`, `is_extended` and `reason`.

    Long posts are truncated at the top level and complete in `extended_tweet`. When that field is
    present, text and hashtags are read only from it.
    """
    parsed = with_column_evaluated_once(
        lines, "envelope", parse_envelope(F.col("line"), FEED_FIELDS)
    )
    parsed = parsed.withColumn(
        "message", extract_json_object(F.col("envelope"), F.col("line"))
    )
    message = F.col("message")
    extended_tweet = message["extended_tweet"]
    place = message["place"]
    is_extended = extended_tweet.isNotNull()
    text = F.when(is_extended, extended_tweet["full_text"]).otherwise(message["text"])
    entities = F.when(is_extended, extended_tweet["entities"]).otherwise(
        message["entities"]
    )
    hashtags = F.transform(entities["hashtags"]["text"], string_value)
    place_name = F.concat(
        string_value(place["full_name"]), F.lit(", "), string_value(place["country"])
    )
    flattened = parsed.withColumns(
        {
            "created_at": string_value(message["created_at"]),
            "text": string_value(text),
            "hashtags": F.coalesce(hashtags, F.array()),
            "place_name": place_name,
            "lon": bounding_box_centre(place["bounding_box"], LON),
            "lat": bounding_box_centre(place["bounding_box"], LAT),
            "post_id": message["id"],
            "user_name": string_value(message["user"]["screen_name"]),
            "lang": message["lang"],
            "is_extended": is_extended,
        }
    )
    return flattened.withColumn("reason", message_reject_reason(message)).drop(
        "envelope", "message"
    )


def in_language(language: str | None) -> Column:
    """Return a predicate matching rows whose `lang` equals `language`, or all rows if None."""
    return F.lit(True) if language is None else F.col("lang").eqNullSafe(language)


def feed_messages(
    parsed: DataFrame, language: str | None = DEFAULT_LANGUAGE
) -> DataFrame:
    """Select `line_id`, `post_id` and the scorer's inputs for accepted messages in `language`."""
    messages = get_accepted_rows(parsed).filter(in_language(language))
    return messages.select("line_id", "post_id", *MESSAGE_COLUMNS)


def intake_counts(
    parsed: DataFrame, language: str | None = DEFAULT_LANGUAGE
) -> DataFrame:
    """Count blank, quarantined, language-filtered and kept lines per hour of arrival."""
    is_kept = is_accepted() & in_language(language)
    return parsed.groupBy(hour_start("received_at")).agg(
        F.count("*").alias("n_lines"),
        F.count_if(F.col("reason") == SKIPPED).alias("n_blank"),
        F.count_if(is_quarantined()).alias("n_quarantined"),
        F.count_if(is_accepted() & ~in_language(language)).alias("n_other_language"),
        F.count_if(is_kept).alias("n_kept"),
        F.count_if(is_kept & F.col("is_extended")).alias("n_extended"),
        F.count_if(is_kept & F.col("place_name").isNotNull()).alias("n_placed"),
    )
