"""Confusion matrices and metrics for binary probabilities thresholded into three classes.

All functions take scores: rows of `model_name`, the true corpus `label` and a `probability`. Each
pre-aggregates them to a few counts per model before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodwire.frames import explode_variants, quantile_columns
from moodwire.functions.labels import (
    DEFAULT_THRESHOLDS,
    NEGATIVE,
    NEUTRAL,
    POSITIVE,
    SENTIMENT_NAMES,
    Thresholds,
    corpus_label_to_sentiment,
    probability_to_sentiment,
    sentiment_symbol,
)
from moodwire.operators.roc import MODEL, is_valid_score

SCORE_QUANTILES = {"p10": 0.1, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9}


def with_sentiment(
    scores: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Add the predicted `sentiment` and its `symbol`; both are null without a valid probability."""
    labelled = scores.withColumn(
        "sentiment", probability_to_sentiment(F.col("probability"), thresholds)
    )
    return labelled.withColumn("symbol", sentiment_symbol(F.col("sentiment")))


def confusion_cells(
    scores: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return one model's confusion matrix as nine rows, one per (true, predicted) class pair."""
    cells = (
        {
            "true_label": F.lit(true),
            "predicted_label": F.lit(predicted),
            "n_posts": _cell(true, predicted),
            "share_of_true": F.try_divide(_cell(true, predicted), _true_count(true)),
        }
        for true in SENTIMENT_NAMES
        for predicted in SENTIMENT_NAMES
    )
    return _count_cells(scores, thresholds).select(explode_variants(cells))


def confusion_matrix(
    scores: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return each model's confusion matrix: a row per true class, a column per predicted class."""
    rows = (
        {
            "true_label": F.lit(true),
            **{
                f"as_{name}": _cell(true, predicted)
                for predicted, name in SENTIMENT_NAMES.items()
            },
            "n_posts": _true_count(true),
        }
        for true in SENTIMENT_NAMES
    )
    return _count_cells(scores, thresholds, MODEL).select(MODEL, explode_variants(rows))


def class_metrics(
    scores: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Compute one-vs-rest precision, recall and F1 per class; null where the denominator is 0."""
    rows = (
        {
            "sentiment": F.lit(label),
            "n_true": _true_count(label),
            "n_predicted": _predicted_count(label),
            "n_correct": _cell(label, label),
            "class_precision": F.try_divide(
                _cell(label, label), _predicted_count(label)
            ),
            "class_recall": F.try_divide(_cell(label, label), _true_count(label)),
            "f1": _f1(label),
        }
        for label in SENTIMENT_NAMES
    )
    return _count_cells(scores, thresholds, MODEL).select(MODEL, explode_variants(rows))


def threshold_sweep(scores: DataFrame) -> DataFrame:
    """Compute accuracy and macro F1 per model for all thresholds 1 <= low_pct < high_pct <= 99.

    All 4,851 pairs are evaluated from one cumulative histogram per model.
    """
    low, high = F.col("low_pct"), F.col("high_pct")
    sweep_df = _cumulative_histograms(scores)
    sweep_df = sweep_df.withColumn(
        "low_pct", F.explode(F.sequence(F.lit(1), F.lit(98)))
    )
    sweep_df = sweep_df.withColumn(
        "high_pct", F.explode(F.sequence(low + 1, F.lit(99)))
    )
    cells = {}
    for true in SENTIMENT_NAMES:
        cumulative = F.col(f"up_to_{true}")
        cells[_cell_name(true, NEGATIVE)] = cumulative[low]
        cells[_cell_name(true, NEUTRAL)] = cumulative[high] - cumulative[low]
        cells[_cell_name(true, POSITIVE)] = cumulative[100] - cumulative[high]
    f1_total = sum(F.coalesce(_f1(label), F.lit(0.0)) for label in SENTIMENT_NAMES)
    n_correct = sum(_cell(label, label) for label in SENTIMENT_NAMES)
    return sweep_df.withColumns(cells).select(
        MODEL,
        low,
        high,
        n_correct.alias("n_correct"),
        (n_correct / sum(map(_true_count, SENTIMENT_NAMES))).alias("accuracy"),
        (f1_total / len(SENTIMENT_NAMES)).alias("macro_f1"),
    )


def best_thresholds(scores: DataFrame) -> DataFrame:
    """Return each model's best `threshold_sweep` row by macro F1; ties go to lower thresholds."""
    rounded_f1 = F.col("macro_f1").cast("decimal(13, 12)")
    rank_window = Window.partitionBy(MODEL).orderBy(
        rounded_f1.desc(), "low_pct", "high_pct"
    )
    ranked = threshold_sweep(scores).withColumn(
        "place", F.row_number().over(rank_window)
    )
    return ranked.filter(F.col("place") == 1).drop("place")


def score_quantiles(scores: DataFrame) -> DataFrame:
    """Estimate probability quantiles per model and true class using mergeable sketches."""
    grouped = _with_true_label(scores).groupBy(MODEL, "true_label")
    quantiles = quantile_columns("probability", SCORE_QUANTILES)
    return grouped.agg(F.count("*").alias("n_posts"), *quantiles)


def _with_true_label(scores: DataFrame) -> DataFrame:
    return scores.filter(is_valid_score()).withColumn(
        "true_label", corpus_label_to_sentiment(F.col("label"))
    )


def _count_cells(scores: DataFrame, thresholds: Thresholds, *keys: str) -> DataFrame:
    """Return one row per group with a count column for each confusion matrix cell."""
    cells = (
        F.count_if(
            (F.col("true_label") == true) & (F.col("sentiment") == predicted)
        ).alias(_cell_name(true, predicted))
        for true in SENTIMENT_NAMES
        for predicted in SENTIMENT_NAMES
    )
    return (
        with_sentiment(_with_true_label(scores), thresholds).groupBy(*keys).agg(*cells)
    )


def _cumulative_histograms(scores: DataFrame) -> DataFrame:
    """Build `up_to_<class>` arrays per model; index k counts rows with probability <= k / 100."""
    # Compare against the threshold itself, as scaling the probability by 100 adds rounding error.
    nearest = F.rint(F.col("probability") * 100)
    percent = nearest.cast("int") + (F.col("probability") > nearest / 100).cast("int")
    bins = (
        _with_true_label(scores)
        .groupBy(MODEL, "true_label", percent.alias("percent"))
        .count()
    )
    # A model has at most 3 * 101 bins.
    histograms = bins.groupBy(MODEL).agg(
        F.collect_list(F.struct("true_label", "percent", "count")).alias("bins")
    )

    def cumulative_counts(true: int) -> Column:
        def count_up_to(limit: Column) -> Column:
            below = F.filter(
                "bins", lambda b: (b["true_label"] == true) & (b["percent"] <= limit)
            )
            return F.aggregate(
                below["count"], F.lit(0).cast("long"), lambda acc, x: acc + x
            )

        return F.transform(F.sequence(F.lit(0), F.lit(100)), count_up_to).alias(
            f"up_to_{true}"
        )

    return histograms.select(MODEL, *map(cumulative_counts, SENTIMENT_NAMES))


def _cell_name(true: int, predicted: int) -> str:
    return f"true_{true}_as_{predicted}"


def _cell(true: int, predicted: int) -> Column:
    return F.col(_cell_name(true, predicted))


def _true_count(true: int) -> Column:
    return sum(_cell(true, predicted) for predicted in SENTIMENT_NAMES)


def _predicted_count(predicted: int) -> Column:
    return sum(_cell(true, predicted) for true in SENTIMENT_NAMES)


def _f1(label: int) -> Column:
    return F.try_divide(
        2 * _cell(label, label), _true_count(label) + _predicted_count(label)
    )
