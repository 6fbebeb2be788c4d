"""Deterministic sampling that is reproducible across retries, replays and reruns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodwire.frames import create_small_dataframe
from moodwire.functions.hashing import (
    BUCKET_BITS,
    BUCKETS,
    fast_bucket,
    portable_bucket,
)
from moodwire.functions.labels import SENTIMENT_NAMES, sentiment_symbol
from moodwire.operators.joins import broadcast_if_small
from moodwire.workspace import materialized

MAX_ATTENUATION = 15
MAX_HAND_SAMPLE = 1_000

# Oversampling margin: the first attempt sorts about twice the sample size plus this many posts.
_SPARE_TICKETS = 60


def sample_train_test(
    posts: DataFrame, n_train: int = 60_000, n_test: int = 5_000
) -> DataFrame:
    """Return disjoint train and test samples of roughly the given sizes, marked in `split`.

    A corpus smaller than their sum is split proportionally. Sampling depends only on `line_id` and
    the corpus size, so any engine can reproduce it.
    """
    population = max(posts.count(), n_train + n_test)

    def is_in_sample(size: int) -> Column:
        return portable_bucket(F.col("line_id")) <= (size * BUCKETS - 1) // population

    split = F.when(is_in_sample(n_train), "train").otherwise("test")
    return posts.filter(is_in_sample(n_train + n_test)).withColumn("split", split)


def attenuate(lines: DataFrame, attenuation: int) -> DataFrame:
    """Downsample to one in 2 ** `attenuation` lines by hashing `line_id`.

    Samples are nested: a higher attenuation returns a subset of any lower one.
    """
    if attenuation not in range(MAX_ATTENUATION + 1):
        raise ValueError(
            f"The attenuation must be from 0 to {MAX_ATTENUATION}, got {attenuation}"
        )
    if attenuation == 0:
        return lines
    return lines.filter(portable_bucket(F.col("line_id")) < BUCKETS >> attenuation)


def attenuated_totals(posts: DataFrame) -> DataFrame:
    """Return the sampled post count and estimated total for each attenuation level and label.

    Posts are sampled by `row_key`. A single pass finds the highest level that retains each post.
    """
    bucket = fast_bucket(F.col("row_key"))
    max_level = F.least(
        BUCKET_BITS - 1 - F.floor(F.log2(bucket + 0.5)), F.lit(MAX_ATTENUATION)
    )
    labelled = posts.filter(F.col("label").isin(*SENTIMENT_NAMES))
    post_levels = labelled.select(
        max_level.cast("int").alias("attenuation"), "label", F.lit(1).alias("n")
    )
    zero_rows = [
        (x, label, 0) for x in range(MAX_ATTENUATION + 1) for label in SENTIMENT_NAMES
    ]
    all_levels = create_small_dataframe(
        posts.sparkSession, zero_rows, "attenuation INT, label INT, n INT"
    )
    grouped = post_levels.union(all_levels).groupBy("attenuation", "label")
    label_window = Window.partitionBy("label")
    n_sampled = F.sum("n").over(label_window.orderBy(F.desc("attenuation")))
    return grouped.agg(F.sum("n").alias("n")).select(
        "attenuation",
        "label",
        F.sum("n").over(label_window).alias("n_all"),
        n_sampled.alias("n_kept"),
        (n_sampled * F.pow(2, "attenuation").cast("long")).alias("estimate"),
    )


def attenuation_advice(minutes: DataFrame, capacity: int) -> DataFrame:
    """Return the lowest attenuation that keeps each session's peak minute within `capacity` posts.

    `minutes` holds `n_posts` per session and minute. `attenuation` is null if even the highest
    level is insufficient.
    """
    sessions = minutes.groupBy("session_id").agg(
        F.max("n_posts").alias("peak_posts"),
        F.count_if(F.col("n_posts") > capacity).alias("n_overloaded_minutes"),
    )
    levels = (
        F.when(F.col("peak_posts") <= capacity << x, x)
        for x in range(MAX_ATTENUATION + 1)
    )
    return sessions.withColumn("attenuation", F.coalesce(*levels))


def classification_sample(
    posts: DataFrame, size: int = 20, shuffles: Sequence[int] = (1, 2)
) -> DataFrame:
    """Sample `size` classified posts for manual review, per session and seed in `shuffles`.

    Sampling is uniform and without replacement. It hashes each post's label, text and index among
    its duplicates, so the result does not depend on row order or partitioning. Each seed gives an
    independent sample. Only hashes are shuffled, and only the few with the lowest random keys are
    sorted.
    """
    if not 0 < size <= MAX_HAND_SAMPLE:
        raise ValueError(
            f"The sample size must be from 1 to {MAX_HAND_SAMPLE}, got {size}"
        )
    shuffles = sorted(set(shuffles))
    join_keys = ["session_id", "content"]
    labelled = posts.select(
        "session_id", sentiment_symbol(F.col("label")).alias("symbol"), "text"
    )
    labelled = labelled.dropna().withColumn(
        "content", F.xxhash64("session_id", "symbol", "text")
    )
    counts = materialized(
        labelled.groupBy(*join_keys).agg(F.count("*").alias("n_copies"))
    )
    sessions = materialized(
        counts.groupBy("session_id").agg(F.sum("n_copies").alias("n_posts"))
    )
    (n_expected,) = sessions.agg(
        F.sum(F.least("n_posts", F.lit(size))) * len(shuffles)
    ).first()
    population = counts.join(broadcast_if_small(sessions), "session_id")
    population = population.withColumn("shuffle", F.explode(F.lit(shuffles)))

    n_candidates = 2 * size + _SPARE_TICKETS
    while (
        sampled := materialized(_sample_lowest_ranks(population, size, n_candidates))
    ).count() < (n_expected or 0):
        n_candidates *= 16
    texts = labelled.join(
        broadcast_if_small(sampled), join_keys, "left_semi"
    ).dropDuplicates(join_keys)
    return sampled.join(texts, join_keys).select(
        "session_id", "shuffle", "sample_no", "symbol", "text"
    )


def _sample_lowest_ranks(
    population: DataFrame, size: int, n_candidates: int
) -> DataFrame:
    """Rank and return up to `size` rows with the lowest random keys in each sample.

    A threshold first prunes each sample to about `n_candidates` rows. Keys are exponentially
    distributed, so the lowest few among any number of duplicates can be generated from the spacings
    between their order statistics.
    """

    def spacing(index: Column) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64("shuffle", "content", index), 11)
        return -F.log((bits + 0.5) / 2**53) / (F.col("n_copies") - index)

    start = F.lit(0).cast("long")
    copy_indices = F.explode(F.sequence(start, F.least("n_copies", F.lit(size)) - 1))
    random_key = F.aggregate(
        F.sequence(start, "copy"), F.lit(0.0), lambda acc, i: acc + spacing(i)
    )
    # The logarithm is null for sessions with at most `n_candidates` posts, so none are pruned.
    threshold = F.coalesce(
        -F.log(1 - n_candidates / F.col("n_posts")), F.lit(float("inf"))
    )
    exploded = population.filter(spacing(start) <= threshold).withColumn(
        "copy", copy_indices
    )
    window = Window.partitionBy("session_id", "shuffle").orderBy(random_key, "content")
    candidates = exploded.filter(random_key <= threshold)
    ranked = candidates.withColumn("sample_no", F.row_number().over(window))
    return ranked.filter(F.col("sample_no") <= size)
