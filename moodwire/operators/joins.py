"""Joins that handle data skew by broadcasting small tables or salting join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwire.frames import unique_column_name

MAX_BROADCAST_BYTES = 32 * 1024**2

_SALTS = 64
_HEAVY_ROWS = 50_000
_MAX_HEAVY_KEYS = 1_000


def is_broadcastable(table: DataFrame) -> bool:
    """Return whether a table is small enough to broadcast.

    This evaluates the table once, so materialize it first if it is expensive to compute.
    """
    (size_bytes,) = table.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()
    return (size_bytes or 0) <= MAX_BROADCAST_BYTES


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table if it is small; otherwise let the join shuffle.

    Adaptive query execution can split skewed partitions when the shuffle starts from a scan.
    """
    return F.broadcast(table) if is_broadcastable(table) else table


def join_lookup(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Join `df`, which may be a stream, to a lookup table that is usually small.

    The table is measured first, and broadcast only if it is small. Otherwise every key is salted.
    """
    if is_broadcastable(lookup):
        return df.join(F.broadcast(lookup), key)
    return _join_salted(df, lookup, [key], F.lit(True))


def join_summaries(
    df: DataFrame, summaries: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join `df` to `summaries`, which has one row per key and may be as large as `df`.

    A summary's `count` is the number of rows with its key. Only hot keys are salted.
    """
    key_hash = F.xxhash64(*keys)
    hot_hashes = _find_hot_keys(summaries, key_hash)
    if not hot_hashes:
        return df.join(summaries, list(keys))
    return _join_salted(df, summaries, keys, key_hash.isin(hot_hashes))


def join_skewed(
    df: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "inner",
    by: Column | None = None,
) -> DataFrame:
    """Join `df`, which may be heavily skewed, to a materialized table with few rows per `key`.

    The left join key is the expression `by`, defaulting to the column `key`. `how` is inner, left,
    left_semi or left_anti. The table's non-key columns follow those of `df`.

    A small table is broadcast. Otherwise the keys in `df` are counted first, and hot keys,
    including null, are salted across all tasks, with matching table rows replicated per salt.
    """
    right_key, left_salt, right_salt = (
        unique_column_name(df, f"{key}_{suffix}")
        for suffix in ("partner", "salt", "copy")
    )
    left_key = F.col(key) if by is None else by
    right_df = table.withColumnRenamed(key, right_key)
    condition = left_key == F.col(right_key)
    if is_broadcastable(table):
        return df.join(F.broadcast(right_df), condition, how).drop(right_key)

    left_hash = F.xxhash64(left_key.try_cast(table.schema[key].dataType))
    hot_hashes = _find_hot_keys(
        df.groupBy(left_hash.alias("hash")).count(), F.col("hash")
    )
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def n_salts(key_hash: Column) -> Column:
        return F.when(key_hash.isin(hot_hashes), n_partitions).otherwise(1)

    if hot_hashes:
        salt_values = F.sequence(F.lit(0), n_salts(F.xxhash64(right_key)) - 1)
        df = df.withColumn(left_salt, F.spark_partition_id() % n_salts(left_hash))
        right_df = right_df.withColumn(right_salt, F.explode(salt_values))
        condition &= F.col(left_salt) == F.col(right_salt)
    return df.join(right_df.hint("merge"), condition, how).drop(
        right_key, left_salt, right_salt
    )


def _find_hot_keys(counts: DataFrame, key_hash: Column) -> list[int]:
    """Return the hashes of the most frequent keys whose `count` meets the salting threshold."""
    hot_keys = counts.filter(F.col("count") >= _HEAVY_ROWS).orderBy(F.desc("count"))
    return [value for (value,) in hot_keys.select(key_hash).take(_MAX_HEAVY_KEYS)]


def _join_salted(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], should_salt: Column
) -> DataFrame:
    """Join with the selected keys salted, replicating their right-side rows once per salt."""
    n_salts = F.when(should_salt, _SALTS).otherwise(1)
    salted = left_df.withColumn("salt", F.spark_partition_id() % n_salts)
    replicated = right_df.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted.join(replicated.hint("merge"), [*keys, "salt"]).drop("salt")
