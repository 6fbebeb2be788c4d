"""Tests for joins on skewed keys."""

import pytest
from pyspark.sql import functions as F

from moodwire.frames import create_small_dataframe
from moodwire.operators import joins
from tests.rows import assert_same

NAMES = {7: "hot", 11: "rare", 10**12: "unused"}


@pytest.fixture(params=["broadcast", "shuffled"])
def table(request, spark, monkeypatch):
    if request.param == "shuffled":
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
        monkeypatch.setattr(joins, "_HEAVY_ROWS", 20)
    return create_small_dataframe(
        spark, [*NAMES.items(), (None, "null")], "key BIGINT, name STRING"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skewed_join_matches_standard_join_semantics(spark, table, how):
    keys = [7] * 90 + [None] * 40 + [8] * 30 + [11, 12]
    left_df = create_small_dataframe(
        spark, [("mine", key) for key in keys], "key_salt STRING, key INT"
    )
    expected = {
        "inner": [("mine", key, NAMES[key]) for key in keys if key in NAMES],
        "left": [("mine", key, NAMES.get(key)) for key in keys],
        "left_semi": [("mine", key) for key in keys if key in NAMES],
        "left_anti": [("mine", key) for key in keys if key not in NAMES],
    }
    assert_same(
        joins.join_skewed(left_df.repartition(5), table, "key", how), expected[how]
    )


def test_hot_key_is_distributed_across_partitions(spark, table):
    left_df = spark.range(0, 16_000, 10, numPartitions=16)
    joined_df = joins.join_skewed(left_df, table, "key", by=F.col("id") % 10 + 7)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sum(partition_sizes) == 1_600 and max(partition_sizes) <= 800
