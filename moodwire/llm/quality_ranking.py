"""Document quality ranking learned from pairwise preferences (Bradley and Terry, 1952).

A document's merit is linear in its features, and it is preferred to another with probability
sigmoid(merit - other merit). The weights are therefore fitted by logistic regression on feature
differences. Merit is only relative, so the cutoff is a quantile of all documents' merit scores.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwire.frames import explode_variants
from moodwire.llm import blocks
from moodwire.llm.blocks import TextBlock
from moodwire.llm.labelled import sample_labels, join_labels
from moodwire.operators.joins import broadcast_if_small
from moodwire.workspace import materialized

MAX_TRAINING_ROWS = 50_000

_LABELS_PER_BUCKET = 16
# Quantiles come from an exact histogram of merit scores, with 0.01-wide bins from -100 to 100.
_STEP, _LAST_STEP = 0.01, 10_000
_PUNCTUATION = ".,;:!?'\"()-"
_BYTE_CLASSES = {
    "letter_rate": blocks.LETTERS,
    "capital_rate": blocks.UPPERCASE,
    "digit_rate": blocks.DIGITS,
    "punctuation_rate": blocks.byte_class(_PUNCTUATION),
    "symbol_rate": blocks.byte_class(string.punctuation)
    & ~blocks.byte_class(_PUNCTUATION),
    "line_rate": blocks.byte_class("\n"),
}


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    quantile: float | None = None,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Learn to rank label 1 above 0 and return `doc_id`, `merit`, `score` and `kept` for each row.

    Training uses at most `max_training_rows` labels; see `sample_labels`. `kept` is false for
    documents below the merit `quantile`, which defaults to the one that best fits those labels.

    Merit depends only on the full text, and tied documents get the same `kept` value. Null text is
    treated as empty. Each input row produces one output row, even with a null or duplicate id. If
    either class is missing, all merit scores are 0 and every document is kept. Other columns are
    ignored. Empty input returns an empty result.
    """
    features = extract_features(docs)
    sample = sample_labels(labels, label, max_training_rows)
    merit_df = compute_merit_scores(
        features, fit_weights(features, build_preference_pairs(sample))
    )
    if quantile is None:
        quantile = fit_cutoff_quantile(merit_df, sample)
    return apply_quantile_cutoff(merit_df, quantile)


def extract_features(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and `features` for each row, materialized so the text is read only once."""
    features = blocks.map_text_blocks(_compute_block_features, "ARRAY<DOUBLE>")
    return materialized(docs.select("doc_id", features.alias("features")))


def build_preference_pairs(sample: DataFrame) -> DataFrame:
    """Build about one (`winner_id`, `loser_id`) pair per document from `sample_labels` output.

    Documents are hashed into small buckets, within which the minority class is reused round-robin.
    """
    n_positive, n_negative = sample.agg(
        *(F.count_if(F.col("label") == value) for value in (1, 0))
    ).first()
    bucket = F.pmod(
        F.xxhash64("doc_id", F.lit("draw")),
        1 + min(n_positive, n_negative) // _LABELS_PER_BUCKET,
    )
    sides = {"winner_id": F.col("label") == 1, "loser_id": F.col("label") == 0}
    ids = (
        F.sort_array(F.collect_list(F.when(condition, F.col("doc_id"))))
        for condition in sides.values()
    )
    buckets = sample.groupBy(bucket).agg(*ids).toDF("draw", *sides)
    sizes = [F.size(side) for side in sides]
    return (
        buckets.filter(F.least(*sizes) > 0)
        .withColumn("turn", F.explode(F.sequence(F.lit(1), F.greatest(*sizes))))
        .select(
            *(F.get(side, F.col("turn") % F.size(side)).alias(side) for side in sides)
        )
    )


def fit_weights(
    features: DataFrame, pairs: DataFrame, reg_param: float = 1e-4
) -> list[float]:
    """Fit Bradley-Terry weights that rank `winner_id` above `loser_id`.

    Duplicate and contradictory pairs are allowed. Pairs with an unknown or null id are dropped.
    Returns an empty list if no pairs remain.
    """
    pairs = materialized(pairs.select("winner_id", "loser_id"))
    ids = pairs.select(
        F.explode(F.array("winner_id", "loser_id")).alias("doc_id")
    ).distinct()
    train_features = features.join(
        broadcast_if_small(materialized(ids)), "doc_id", "left_semi"
    )
    train_features = materialized(
        train_features.groupBy("doc_id").agg(F.min("features").alias("features"))
    )
    for side in ("winner", "loser"):
        pairs = pairs.join(train_features.toDF(f"{side}_id", side), f"{side}_id")

    def build_example(left_col: str, right_col: str, label: int) -> dict[str, Column]:
        difference = array_to_vector(
            F.zip_with(left_col, right_col, lambda x, y: x - y)
        )
        return {"features": difference, "label": F.lit(label)}

    symmetric_examples = explode_variants(
        [build_example("winner", "loser", 1), build_example("loser", "winner", 0)]
    )
    examples = materialized(pairs.select(symmetric_examples).hint("rebalance"))
    if examples.isEmpty():
        return []
    regression = LogisticRegression(fitIntercept=False, regParam=reg_param)
    return regression.fit(examples).coefficients.toArray().tolist()


def compute_merit_scores(features: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return `doc_id` and `merit`, the weighted sum of the features, for each document."""
    terms = (F.col("features")[i] * weight for i, weight in enumerate(weights))
    return features.select("doc_id", sum(terms, F.lit(0.0)).alias("merit"))


def fit_cutoff_quantile(merit_df: DataFrame, sample: DataFrame) -> float:
    """Return the corpus merit quantile that minimises errors on `sample_labels` output."""
    net_positives = F.sum(2 * F.col("label") - 1)
    histogram = (
        join_labels(merit_df, sample)
        .groupBy(_merit_bin())
        .agg(net_positives)
        .orderBy("step")
        .collect()
    )
    if len(histogram) < 2:
        return 0.0
    bins, net_counts = np.array(histogram).T
    best_idx = int(np.argmin(np.cumsum(net_counts)[:-1]))
    is_below_cutoff = _merit_bin() <= float(bins[best_idx : best_idx + 2].mean())
    return merit_df.agg(F.avg(is_below_cutoff.cast("int"))).first()[0]


def apply_quantile_cutoff(merit_df: DataFrame, quantile: float) -> DataFrame:
    """Add `score`, the probability of outranking a document at the quantile, and `kept`.

    `kept` is true when `score` >= 0.5, and the rejected fraction is at most `quantile`. The cutoff
    is midway between the highest rejected and the lowest kept merit bins.
    """
    histogram = merit_df.groupBy(_merit_bin()).count().orderBy("step").collect() or [
        (0, 0)
    ]
    bins, counts = np.array(histogram).T
    n_bins_below = np.searchsorted(
        np.cumsum(counts), quantile * counts.sum() * (1 + 1e-12), "right"
    )
    padded_bins = np.concatenate([[bins[0] - 1], bins, [bins[-1] + 1]])
    cutoff = float(padded_bins[n_bins_below : n_bins_below + 2].mean() + 0.5) * _STEP
    scored_df = merit_df.withColumn("score", 1 / (1 + F.exp(cutoff - _clip_merit())))
    return scored_df.withColumn("kept", F.col("score") >= 0.5)


def _clip_merit() -> Column:
    return F.greatest(
        F.lit(-_LAST_STEP * _STEP), F.least("merit", F.lit(_LAST_STEP * _STEP))
    )


def _merit_bin() -> Column:
    return F.floor(_clip_merit() / _STEP).alias("step")


def _compute_block_features(block: TextBlock) -> pa.Array:
    words = block.ascii_lower().words(block.is_in(blocks.NOT_SPACE))
    offsets = words.offsets
    hashes = words.hashes()
    lengths = words.ends - words.starts
    n_words = np.maximum(np.diff(offsets), 1)
    n_bytes = np.maximum(np.diff(block.offsets), 1)
    row_indices = blocks.offsets_to_row_indices(offsets)
    repeats_previous = np.zeros(len(hashes), bool)
    repeats_previous[1:] = (hashes[1:] == hashes[:-1]) & (
        row_indices[1:] == row_indices[:-1]
    )
    word_masks = [
        repeats_previous,
        ~blocks.LETTERS[block.data[words.starts]],
        lengths <= 3,
        lengths > 20,
    ]
    columns = [
        np.log(n_words),
        np.log1p(blocks.reduce_rows(lengths, offsets) / n_words),
        np.diff(words.shingle_sets(1)[1]) / n_words,
        np.diff(words.shingle_sets(3)[1]) / np.maximum(n_words - 2, 1),
        *(blocks.reduce_rows(mask, offsets) / n_words for mask in word_masks),
        *(count / n_bytes for count in block.byte_counts(*_BYTE_CLASSES.values())),
    ]
    return blocks.to_list_array(np.column_stack(columns))
