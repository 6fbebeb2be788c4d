"""ROC curves and exact AUC that scale to any number of scores per model."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import add
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodwire.frames import explode_variants
from moodwire.functions.labels import (
    CORPUS_LABELS,
    CORPUS_NEGATIVE,
    CORPUS_NEUTRAL,
    CORPUS_POSITIVE,
    is_probability,
)
from moodwire.operators.joins import join_lookup
from moodwire.operators.running import (
    POSITION,
    SLICE,
    sum_preceding_slices,
    running_totals,
    totals_within_slices,
)
from moodwire.workspace import materialized

MODEL = "model_name"


class BinaryTask(NamedTuple):
    """A binary classification task: `upper` labels are the positive class, `lower` the negative."""

    upper: Sequence[int]
    lower: Sequence[int]


POLARITY = BinaryTask([CORPUS_POSITIVE], [CORPUS_NEGATIVE])
ONE_VS_REST = {
    "positive_vs_rest": BinaryTask(
        [CORPUS_POSITIVE], [CORPUS_NEGATIVE, CORPUS_NEUTRAL]
    ),
    "rest_vs_negative": BinaryTask(
        [CORPUS_NEUTRAL, CORPUS_POSITIVE], [CORPUS_NEGATIVE]
    ),
}
VS_NEUTRAL = {
    "positive_vs_neutral": BinaryTask([CORPUS_POSITIVE], [CORPUS_NEUTRAL]),
    "neutral_vs_negative": BinaryTask([CORPUS_NEUTRAL], [CORPUS_NEGATIVE]),
}


def is_valid_score() -> Column:
    """True for a row with one of the three corpus labels and a valid `probability`."""
    return F.col("label").isin(*CORPUS_LABELS) & is_probability(F.col("probability"))


def roc_curves(
    scores: DataFrame, tasks: Mapping[str, BinaryTask] = ONE_VS_REST
) -> DataFrame:
    """Return one ROC point per model, task and distinct probability.

    Rows scoring at or above `threshold` count as predicted positives.
    """
    sort_key = -F.col("probability")
    totals = running_totals(
        scores.filter(is_valid_score()), [MODEL], sort_key, _label_counts(tasks)
    )
    points = (
        {
            "task": F.lit(name),
            "threshold": F.abs(POSITION),
            "true_positives": _sum_label_counts(task.upper, "_so_far"),
            "false_positives": _sum_label_counts(task.lower, "_so_far"),
            "tpr": F.try_divide(
                _sum_label_counts(task.upper, "_so_far"),
                _sum_label_counts(task.upper, "_in_all"),
            ),
            "fpr": F.try_divide(
                _sum_label_counts(task.lower, "_so_far"),
                _sum_label_counts(task.lower, "_in_all"),
            ),
        }
        for name, task in tasks.items()
    )
    return totals.select(MODEL, explode_variants(points))


def auc_by_group(
    df: DataFrame, keys: Sequence[str], score: Column, tasks: Mapping[str, BinaryTask]
) -> DataFrame:
    """Return `n_upper`, `n_lower` and `auc` for each group and task, without binning the scores.

    AUC is the fraction of (upper, lower) pairs in which the upper row has the higher `score`, with
    ties counting as half. It is null if either class is empty. Running totals count the concordant
    pairs without a cross join.
    """
    counts = _label_counts(tasks)
    concordant_in_slice = (
        F.sum(
            _sum_label_counts(upper)
            * (_sum_label_counts(lower, "_within") - _sum_label_counts(lower) / 2)
        ).alias(f"wins_{name}")
        for name, (upper, lower) in tasks.items()
    )
    slices = (
        totals_within_slices(df, keys, score, counts)
        .groupBy(*keys, SLICE)
        .agg(*concordant_in_slice, *(F.sum(count).alias(count) for count in counts))
        .withColumns(
            {f"{count}_earlier": sum_preceding_slices(count, keys) for count in counts}
        )
    )

    def summarize_task(name: str, task: BinaryTask) -> Column:
        upper = _sum_label_counts(task.upper)
        lower = _sum_label_counts(task.lower)
        concordant = F.col(f"wins_{name}") + upper.cast("double") * _sum_label_counts(
            task.lower, "_earlier"
        )
        return F.struct(
            F.lit(name).alias("task"),
            F.sum(upper).alias("n_upper"),
            F.sum(lower).alias("n_lower"),
            F.try_divide(
                F.sum(concordant), F.sum(upper).cast("double") * F.sum(lower)
            ).alias("auc"),
        )

    summaries = F.array(*(summarize_task(name, task) for name, task in tasks.items()))
    return (
        slices.groupBy(*keys)
        .agg(summaries.alias("tasks"))
        .select(*keys, F.inline("tasks"))
    )


def auc_by_model(scores: DataFrame, tasks: Mapping[str, BinaryTask]) -> DataFrame:
    """Compute `auc_by_group` for every model, including models with no valid rows."""
    masked = scores.select(
        MODEL,
        F.when(is_valid_score(), F.col("label")).alias("label"),
        F.when(is_valid_score(), F.col("probability"))
        .otherwise(0.0)
        .alias("probability"),
    )
    return auc_by_group(masked, [MODEL], F.col("probability"), tasks)


def rank_models(scores: DataFrame) -> DataFrame:
    """Rank models by descending AUC on positive versus negative posts."""
    rank_window = Window.orderBy(F.desc_nulls_last("auc"), MODEL)
    return auc_by_model(scores, {"polarity": POLARITY}).select(
        MODEL,
        F.col("n_upper").alias("n_positive"),
        F.col("n_lower").alias("n_negative"),
        "auc",
        F.row_number().over(rank_window).alias("auc_rank"),
    )


def downsampled_roc_curves(
    scores: DataFrame,
    task: BinaryTask = ONE_VS_REST["positive_vs_rest"],
    n_bins: int = 100,
) -> DataFrame:
    """Return at most `2 * n_bins` exact points of each model's ROC curve, for plotting.

    The thresholds are 0 and the score quantiles of each class, so every point on the full curve is
    within `1.2 / n_bins`, in both TPR and FPR, of the preceding returned point or the origin. The
    scores are scanned twice and never shuffled. Models missing either class are omitted.
    """
    df = scores.filter(is_valid_score() & F.col("label").isin(*task.upper, *task.lower))
    df = df.select(
        MODEL, "probability", F.col("label").isin(*task.upper).alias("is_upper")
    )
    thresholds = materialized(_quantile_thresholds(df, n_bins))
    bucketed = _with_threshold_bucket(join_lookup(df, thresholds, MODEL), 2 * n_bins)
    counts = bucketed.groupBy(MODEL, "threshold").agg(
        F.count_if("is_upper").alias("n_upper"),
        F.count_if(~F.col("is_upper")).alias("n_lower"),
    )
    window = Window.partitionBy(MODEL)

    def cumulative_rate(column: str) -> Column:
        return F.sum(column).over(window.orderBy(F.desc("threshold"))) / F.sum(
            column
        ).over(window)

    return counts.select(
        MODEL,
        "threshold",
        cumulative_rate("n_upper").alias("tpr"),
        cumulative_rate("n_lower").alias("fpr"),
    )


def _quantile_thresholds(df: DataFrame, n_bins: int) -> DataFrame:
    quantiles = [i / n_bins for i in range(1, n_bins)]
    upper, lower = (
        F.percentile_approx(
            F.when(in_class, F.abs("probability")), quantiles, 20 * n_bins
        )
        for in_class in (F.col("is_upper"), ~F.col("is_upper"))
    )
    merged = F.sort_array(F.array_distinct(F.concat(F.array(F.lit(0.0)), upper, lower)))
    return df.groupBy(MODEL).agg(merged.alias("thresholds")).dropna(subset="thresholds")


def _with_threshold_bucket(df: DataFrame, max_thresholds: int) -> DataFrame:
    """Add `threshold`: binary search sorted `thresholds` for the largest value <= `probability`."""
    index = F.col("found")
    thresholds = F.col("thresholds")
    df = df.withColumn("found", F.lit(0))
    for bit in reversed(range(max_thresholds.bit_length())):
        meets_threshold = F.get(thresholds, index + 2**bit) <= F.col("probability")
        df = df.withColumn(
            "found", F.when(meets_threshold, index + 2**bit).otherwise(index)
        )
    return df.withColumn("threshold", F.get(thresholds, index))


def _label_counts(tasks: Mapping[str, BinaryTask]) -> dict[str, Column]:
    labels = sorted(
        {label for task in tasks.values() for label in (*task.upper, *task.lower)}
    )
    return {f"n_{label}": F.count_if(F.col("label") == label) for label in labels}


def _sum_label_counts(labels: Sequence[int], suffix: str = "") -> Column:
    return reduce(add, (F.col(f"n_{label}{suffix}") for label in labels))
