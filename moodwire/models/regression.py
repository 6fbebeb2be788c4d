"""Fit logistic regressions for several vocabulary sizes and penalties in shared passes.

Spark's estimator needs separate vectors for each size, plus a separate copy and separate passes for
each penalty. This module caches the posts once as term indices, and computes the next loss and
gradient for every active fit in a single Spark job. The standardized objective, the optimizer and
the resulting model type all match Spark's estimator.
"""

from __future__ import annotations

from collections.abc import Generator, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame

from moodwire.functions.descent import minimise_owlqn
from moodwire.functions.vectors import find_term_occurrences
from moodwire.models.passes import Block, cached_blocks, sum_over_blocks
from moodwire.models.vectorizer import TermVectorizerModel
from moodwire.operators.labelling import TARGET

# The number of terms a model uses from each vocabulary, which defines its feature layout.
Sizes = tuple[int, ...]

_BLOCK_POSTS = 16_384
# Term indices are much smaller than term strings, so partitions are coalesced by this factor.
_MERGED_TASKS = 8


def fit_regressions(
    posts: DataFrame,
    vectorizer: TermVectorizerModel,
    candidates: Sequence[tuple[Sizes, LogisticRegression]],
) -> list[LogisticRegressionModel]:
    """Fit each (sizes, estimator) pair on TF-IDF features from `vectorizer`, truncated to `sizes`.

    Every estimator must have an L1 penalty, and `posts` should have bounded partition sizes.
    """
    layouts = list(dict.fromkeys(sizes for sizes, _ in candidates))
    broadcast_vocabs = [
        vocabulary.broadcast() for vocabulary in vectorizer.vocabularies
    ]

    def build_blocks(labels: pa.Array, *term_columns: pa.Array) -> Iterator[Block]:
        for start in range(0, len(labels), _BLOCK_POSTS):
            block_labels, *terms = (
                column.slice(start, _BLOCK_POSTS) for column in (labels, *term_columns)
            )
            occurrences = [
                find_term_occurrences(col, vocab.value[0])
                for col, vocab in zip(terms, broadcast_vocabs)
            ]
            yield _pack_block(
                block_labels.to_numpy().astype(np.int8), occurrences, layouts
            )

    training_rows = posts.select(TARGET, *vectorizer.getInputCols())
    with cached_blocks(training_rows, build_blocks, _MERGED_TASKS) as blocks:
        if not blocks.count():
            raise ValueError("There are no rows to fit a model to")
        n_bytes = 3 * sum(map(sum, layouts)) * 8
        moments = sum_over_blocks(
            blocks,
            lambda block, _: _compute_moments(layouts, block),
            np.empty(0),
            n_bytes,
        )
        moments_by_layout = dict(zip(layouts, _split_by_model(moments, layouts)))
        optimizers = []
        for sizes, estimator in candidates:
            idf = [
                vocabulary.weights[:n]
                for vocabulary, n in zip(vectorizer.vocabularies, sizes)
            ]
            optimizers.append(
                _fit(estimator, np.concatenate(idf), *moments_by_layout[sizes])
            )
        active_weights = dict(enumerate(map(next, optimizers)))
        models = {}
        while active_weights:
            active_layouts = [candidates[i][0] for i in active_weights]
            weights = np.concatenate([*active_weights.values()])
            sums = sum_over_blocks(
                blocks,
                partial(_compute_losses_and_gradients, layouts, active_layouts),
                weights,
            )
            gradients = _split_by_model(sums[len(active_layouts) :], active_layouts)
            for i, loss, gradient in zip(list(active_weights), sums, gradients):
                try:
                    active_weights[i] = optimizers[i].send((loss, gradient))
                except StopIteration as stop:
                    models[i] = _model(candidates[i][1], stop.value)
                    del active_weights[i]
    return [models[i] for i in range(len(candidates))]


def _fit(
    estimator: LogisticRegression,
    idf: np.ndarray,
    sums: np.ndarray,
    sum_squares: np.ndarray,
    positive_sums: np.ndarray,
) -> Generator[np.ndarray, tuple[float, np.ndarray], np.ndarray]:
    """Yield weights for relative term frequencies and receive their summed loss and gradient.

    Returns the coefficients for TF-IDF vectors. The intercept comes last in every array.
    """
    n_posts, mean = sums[-1], sums[:-1] / sums[-1]
    sum_sq_deviations = sum_squares[:-1] - sums[:-1] * mean
    has_variance = (sum_sq_deviations > 1e-10 * sum_squares[:-1]) & (idf > 0)
    inv_std = np.zeros(len(mean))
    inv_std[has_variance] = np.sqrt((n_posts - 1) / sum_sq_deviations[has_variance])
    penalty = np.append(np.full(len(mean), estimator.getRegParam()), 0.0)
    l1_reg, l2_reg = penalty * (l1_ratio := estimator.getElasticNetParam()), penalty * (
        1 - l1_ratio
    )

    def unstandardize(point: np.ndarray) -> np.ndarray:
        weights = point[:-1] * inv_std
        return np.append(weights, point[-1] - (weights * mean).sum())

    def objective(point: np.ndarray) -> Generator:
        loss, raw_grad = yield unstandardize(point)
        gradient = (
            np.append((raw_grad[:-1] - raw_grad[-1] * mean) * inv_std, raw_grad[-1])
            / n_posts
        )
        return (
            loss / n_posts + (l2_reg * point * point).sum() / 2,
            gradient + l2_reg * point,
        )

    initial_point = np.zeros(len(sums))
    positive_rate = positive_sums[-1] / n_posts
    if positive_rate in (0, 1):
        yield initial_point
        return np.append(initial_point[:-1], np.inf if positive_rate else -np.inf)
    initial_point[-1] = np.log(positive_rate / (1 - positive_rate))
    solution = yield from minimise_owlqn(
        objective, initial_point, l1_reg, estimator.getMaxIter(), estimator.getTol()
    )
    return unstandardize(solution) / np.append(np.where(has_variance, idf, 1.0), 1.0)


def _pack_block(
    labels: np.ndarray, occurrences: Sequence[Block], layouts: Sequence[Sizes]
) -> Block:
    """Pack the labels, then per-post term counts and indices for each layout and vocabulary."""
    arrays = [labels]
    for sizes in layouts:
        for (post_ids, term_ids), size in zip(occurrences, sizes):
            in_vocab = term_ids < size
            arrays += (
                np.bincount(post_ids[in_vocab], minlength=len(labels)),
                term_ids[in_vocab],
            )
    return tuple(
        array.astype(np.min_scalar_type(array.max(initial=0))) for array in arrays
    )


def _unpack_block(
    layouts: Sequence[Sizes], block: Block, sizes: Sizes
) -> Iterator[Block]:
    """Yield, per vocabulary, each occurrence's post and term index and each post's 1 / length."""
    offset = 1 + 2 * len(sizes) * layouts.index(sizes)
    for i in range(offset, offset + 2 * len(sizes), 2):
        lengths, term_ids = (array.astype(np.intp) for array in block[i : i + 2])
        yield np.repeat(np.arange(len(lengths)), lengths), term_ids, 1 / np.maximum(
            lengths, 1
        )


def _compute_moments(layouts: Sequence[Sizes], block: Block) -> np.ndarray:
    """Compute the sum, sum of squares and positive-class sum for every term and intercept."""
    labels, moments = block[0], []
    for sizes in layouts:
        for (post_ids, term_ids, inv_lengths), size in zip(
            _unpack_block(layouts, block, sizes), sizes
        ):
            flat_indices, counts = np.unique(
                post_ids * size + term_ids, return_counts=True
            )
            post_ids, term_ids = np.divmod(flat_indices, size)
            term_freqs = counts * inv_lengths[post_ids]
            factors = 1.0, term_freqs, labels[post_ids]
            moments.append(
                [np.bincount(term_ids, term_freqs * factor, size) for factor in factors]
            )
        moments.append([[len(labels)], [len(labels)], [np.count_nonzero(labels)]])
    return np.concatenate(moments, axis=1, dtype=float)


def _compute_losses_and_gradients(
    layouts: Sequence[Sizes], asked: Sequence[Sizes], block: Block, weights: np.ndarray
) -> np.ndarray:
    """Return a block's cross-entropy loss for each model in `asked`, followed by the gradients."""
    signs = 1.0 - 2.0 * block[0]
    losses = []
    gradients = []
    unpacked = {
        sizes: list(_unpack_block(layouts, block, sizes)) for sizes in set(asked)
    }
    for sizes, coefs in zip(asked, _split_by_model(weights, asked)):
        margins = np.full(len(signs), coefs[-1])
        for (post_ids, term_ids, inv_lengths), vocab_coefs in zip(
            unpacked[sizes], np.split(coefs, np.cumsum(sizes))
        ):
            margins += (
                np.bincount(post_ids, vocab_coefs.take(term_ids), len(signs))
                * inv_lengths
            )
        wrong_class_logits = margins * signs
        odds = np.exp(-np.abs(wrong_class_logits))
        losses.append(np.maximum(wrong_class_logits, 0).sum() + np.log(1 + odds).sum())
        residuals = signs * (
            0.5 + np.copysign(1 / (1 + odds) - 0.5, wrong_class_logits)
        )
        for (post_ids, term_ids, inv_lengths), size in zip(unpacked[sizes], sizes):
            gradients.append(
                np.bincount(term_ids, (residuals * inv_lengths).take(post_ids), size)
            )
        gradients.append([residuals.sum()])
    return np.concatenate([losses, *gradients])


def _split_by_model(
    concatenated: np.ndarray, layouts: Sequence[Sizes]
) -> list[np.ndarray]:
    return np.split(
        concatenated, np.cumsum([sum(sizes) + 1 for sizes in layouts])[:-1], axis=-1
    )


def _model(
    estimator: LogisticRegression, weights: np.ndarray
) -> LogisticRegressionModel:
    """Build a model from coefficients and an intercept, which only the JVM constructor accepts."""
    coefficients = Vectors.dense(weights[:-1] if len(weights) > 1 else [0.0])
    java_class = "org.apache.spark.ml.classification.LogisticRegressionModel"
    java_model = estimator._new_java_obj(
        java_class, estimator.uid, coefficients, float(weights[-1])
    )
    return estimator._copyValues(LogisticRegressionModel(java_model))
