"""Sentiment and corpus label encodings, and thresholding of probabilities into three classes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from moodwire.frames import map_lookup

# Sentiment labels predicted by models.
NEGATIVE, NEUTRAL, POSITIVE = 0, 1, 2
SENTIMENT_NAMES = {NEGATIVE: "negative", NEUTRAL: "neutral", POSITIVE: "positive"}
SENTIMENT_SYMBOLS = {NEGATIVE: "-", NEUTRAL: "0", POSITIVE: "+"}
# Name of the report column that holds each sentiment's count.
COUNT_COLUMN_BY_LABEL = {label: f"n_{name}" for label, name in SENTIMENT_NAMES.items()}
COUNT_COLUMNS = ["n_posts", *COUNT_COLUMN_BY_LABEL.values()]

# Human-annotated corpus labels.
CORPUS_LABELS = CORPUS_NEGATIVE, CORPUS_NEUTRAL, CORPUS_POSITIVE = 0, 2, 4


@dataclass(frozen=True)
class Thresholds:
    """Classification thresholds. Probabilities in (`low`, `high`] are neutral."""

    low: float = 0.33
    high: float = 0.66

    def __post_init__(self) -> None:
        if not 0 <= self.low <= self.high <= 1:
            raise ValueError(
                f"Thresholds must satisfy 0 <= low <= high <= 1, got {self}"
            )


DEFAULT_THRESHOLDS = Thresholds()


def is_probability(value: Column) -> Column:
    """Check that `value` is in [0, 1]. NaN fails because Spark orders it above every number."""
    return value.between(0.0, 1.0)


def logistic(log_odds: Column) -> Column:
    """Convert `log_odds` to a probability. Extreme values saturate at exactly 0 or 1, never NaN."""
    return 1.0 / (1.0 + F.exp(-log_odds))


def probability_to_sentiment(
    probability: Column, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> Column:
    """Map a positive-class probability to a sentiment label, or null if it is invalid."""
    above_low = probability > thresholds.low
    above_high = probability > thresholds.high
    return F.when(
        is_probability(probability), above_low.cast("int") + above_high.cast("int")
    )


def sentiment_symbol(sentiment: Column) -> Column:
    """Map a sentiment label to '-', '0' or '+' for display, or null if it is invalid."""
    return map_lookup(sentiment, SENTIMENT_SYMBOLS)


def corpus_label_to_sentiment(label: Column) -> Column:
    """Map a corpus label to a sentiment label, or null if it is invalid."""
    return F.when(label.isin(*CORPUS_LABELS), (label / 2).cast("int"))


def sentiment_counts(label_col: str = "label") -> list[Column]:
    """Return the `COUNT_COLUMNS` aggregates: the total row count and a count per sentiment."""
    label_counts = [
        F.count_if(F.col(label_col) == label).alias(name)
        for label, name in COUNT_COLUMN_BY_LABEL.items()
    ]
    return [F.count("*").alias("n_posts"), *label_counts]


def sum_sentiment_counts() -> list[Column]:
    """Return aggregates that sum partial `sentiment_counts`, defaulting to 0."""
    return [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in COUNT_COLUMNS]
