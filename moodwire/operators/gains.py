"""ROC AUC comparison against a baseline model, using the paired test of DeLong et al. (1988)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwire.frames import explode_variants
from moodwire.functions.labels import CORPUS_NEUTRAL, CORPUS_POSITIVE
from moodwire.operators.joins import join_summaries
from moodwire.operators.roc import MODEL, is_valid_score
from moodwire.operators.running import POSITION, running_totals
from moodwire.workspace import materialized

_POST_KEYS = ["post_id", "is_positive"]


def gains_over_baseline(scores: DataFrame, baseline: str) -> DataFrame:
    """Compare every other model's ROC AUC with the baseline's, on the posts scored by both.

    Posts are deduplicated by id and label (positive or negative), keeping each model's highest
    probability. `gain` is the AUC difference, null if a class is absent, and `std_error` is its
    standard error, null if either class has fewer than two posts.
    """
    is_positive = F.col("is_positive")

    def max_placement(condition: Column) -> Column:
        return F.max(F.when(condition, F.col("placement")))

    def variance_component(is_in_class: Column) -> Column:
        difference = F.when(is_in_class, F.col("own") - F.col("of_baseline"))
        return F.try_divide(F.var_samp(difference), F.count_if(is_in_class))

    posts = (
        _with_placement_values(_pair_with_baseline(scores, baseline))
        .groupBy(MODEL, *_POST_KEYS)
        .agg(
            max_placement(~F.col("is_baseline")).alias("own"),
            max_placement(F.col("is_baseline")).alias("of_baseline"),
        )
    )
    metrics = posts.groupBy(MODEL).agg(
        F.count_if(is_positive).alias("n_positive"),
        F.count_if(~is_positive).alias("n_negative"),
        F.avg(F.when(is_positive, F.col("own"))).alias("auc"),
        F.avg(F.when(is_positive, F.col("of_baseline"))).alias("baseline_auc"),
        F.avg(F.when(is_positive, F.col("own") - F.col("of_baseline"))).alias("gain"),
        F.sqrt(
            variance_component(is_positive) + variance_component(~is_positive)
        ).alias("std_error"),
    )
    models = scores.select(MODEL).filter(F.col(MODEL) != baseline).distinct()
    return models.join(metrics, MODEL, "left").fillna(0, ["n_positive", "n_negative"])


def _pair_with_baseline(scores: DataFrame, baseline: str) -> DataFrame:
    """Return two rows per post scored by both a model and the baseline, one per probability."""
    label = F.col("label")
    valid_df = scores.filter(
        is_valid_score() & (label != CORPUS_NEUTRAL) & F.col("post_id").isNotNull()
    )
    grouped = valid_df.groupBy(
        MODEL, "post_id", (label == CORPUS_POSITIVE).alias("is_positive")
    )
    max_scores = grouped.agg(F.max(F.abs("probability")).alias("own"))
    baseline_df = max_scores.filter(F.col(MODEL) == baseline).select(
        *_POST_KEYS, F.col("own").alias("other")
    )
    paired = materialized(
        max_scores.filter(F.col(MODEL) != baseline).join(baseline_df, _POST_KEYS)
    )
    variants = [
        {"is_baseline": F.lit(False), POSITION: F.col("own")},
        {"is_baseline": F.lit(True), POSITION: F.col("other")},
    ]
    return paired.select(MODEL, *_POST_KEYS, explode_variants(variants))


def _with_placement_values(df: DataFrame) -> DataFrame:
    """Add each post's DeLong placement value.

    This is the fraction of its opposite-class pairs that are concordant, with ties counting half.
    """
    keys = [MODEL, "is_baseline"]
    is_positive = F.col("is_positive")
    counts = {"up": F.count_if(is_positive), "down": F.count_if(~is_positive)}
    counts["count"] = F.count("*")

    def fraction_below(name: str) -> Column:
        return F.try_divide(
            F.col(f"{name}_so_far") - F.col(name) / 2, F.col(f"{name}_in_all")
        )

    joined = join_summaries(
        df, running_totals(df, keys, F.col(POSITION), counts), [*keys, POSITION]
    )
    placement = F.when(is_positive, fraction_below("down")).otherwise(
        1 - fraction_below("up")
    )
    return joined.withColumn("placement", placement)
