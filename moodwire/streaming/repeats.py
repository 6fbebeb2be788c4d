"""Deduplicate feed messages, which can be redelivered after a reconnect."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType
from pyspark.sql.streaming import StreamingQuery

from moodwire.sources.feed import DEFAULT_LANGUAGE, in_language, parse_feed
from moodwire.sources.intake import get_accepted_rows
from moodwire.sources.tables import table_path
from moodwire.streaming.running import append_to_table, state_layout

UNIQUE_POSTS = "unique_posts"

_POST_FIELDS = {"post_id": "BIGINT", "created_at": "STRING", "text": "STRING"}


def deduplicate_messages(
    messages: DataFrame, state_ttl: str | None = None
) -> DataFrame:
    """Deduplicate a stream on `post_id`, `created_at` and `text`, keeping the first message.

    Messages without an id cannot be identified and bypass deduplication. The state store holds a
    32-byte key per post, either indefinitely or for `state_ttl` (such as '2 days') after arrival.
    """
    has_id = F.col("post_id").isNotNull()
    dedup_key = F.unhex(F.sha2(F.to_json(F.struct(*_POST_FIELDS)), 256))
    keyed = messages.filter(has_id).withColumn("identity", dedup_key)
    # Spark shuffles all duplicates of a key to the same task. Deduplicating locally first keeps a
    # heavily duplicated post from skewing that task.
    prefiltered = keyed.filter(_is_first_in_arrow_batch(F.col("identity")))
    if state_ttl is None:
        deduplicated = prefiltered.dropDuplicates(["identity"])
    else:
        watermarked = prefiltered.withWatermark("received_at", state_ttl)
        deduplicated = watermarked.dropDuplicatesWithinWatermark(["identity"])
    return deduplicated.drop("identity").union(messages.filter(~has_id))


def start_deduplication_stream(
    lines: DataFrame,
    folder: str,
    language: str | None = DEFAULT_LANGUAGE,
    state_ttl: str | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Start appending a raw feed's deduplicated posts to `unique_posts` under `folder`."""
    spark = lines.sparkSession
    posts = deduplicate_messages(
        get_accepted_rows(parse_feed(lines)).filter(in_language(language)), state_ttl
    )
    with state_layout(spark, spark.sparkContext.defaultParallelism, on_disk=True):
        return append_to_table(
            posts.select(*_POST_FIELDS), folder, UNIQUE_POSTS, interval
        )


def read_unique_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the deduplicated posts written so far."""
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _POST_FIELDS.items()
    )
    return spark.read.schema(schema).parquet(table_path(folder, UNIQUE_POSTS))


def _is_first_in_arrow_batch(key: Column) -> Column:
    """Return whether a row is the first with its key in its Arrow batch (a few thousand rows)."""

    @F.arrow_udf(BooleanType())
    def is_first(keys: pa.Array) -> pa.Array:
        return pc.equal(pc.index_in(keys, value_set=keys), np.arange(len(keys)))

    return is_first.asNondeterministic()(key)
