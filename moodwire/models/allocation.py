"""Latent Dirichlet allocation by online variational Bayes (Hoffman, Blei and Bach, 2010).

Spark's `LDA` runs inference one post at a time, so overhead dominates on short posts. This module
batches thousands of posts per task, using the same updates and convergence criterion. Each pass is
one Spark job that returns a topic-term matrix whose size is independent of the number of posts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml import Transformer
from pyspark.ml.clustering import LDA, LDAModel, LocalLDAModel
from pyspark.ml.linalg import DenseMatrix, VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.functions.sparse import EqualLengthRows, SparseRows, to_dense_vectors
from moodwire.models.passes import Block, cached_blocks, sum_over_blocks
from moodwire.sources import files
from moodwire.workspace import create_temp_folder

# Convergence tolerance on the mean absolute change in a post's topic weights per iteration.
_SETTLED = 1e-3
# Maximum token count of a post for which float32 can resolve that tolerance.
_SHORT_POST = 256
# Groups are large because their last few posts take hundreds of iterations to converge. They are
# processed in tiles small enough to stay in the CPU cache between iterations.
_GROUP_CELLS, _TILE_CELLS = 600_000, 32_000
# A tile's unconverged posts are requeued once they make up no more than this fraction of it.
_SLOW_SHARE = 0.55


def fit_allocation(learner: LDA, counts: DataFrame) -> LocalLDAModel:
    """Fit `learner` with one full pass over the data per iteration. Its priors must be fixed."""
    spark = counts.sparkSession
    model = learner.fit(counts.limit(1), {learner.maxIter: 0})
    topics = model.topicsMatrix().toArray().T
    prior = model.estimatedDocConcentration().toArray()

    def compute_expected_counts(block: Block, affinity: np.ndarray) -> np.ndarray:
        return _expected_counts(affinity, EqualLengthRows(*block), prior)

    vectors = counts.select(F.unwrap_udt(learner.getFeaturesCol()))
    with cached_blocks(vectors, _group_posts_by_length) as blocks:
        for iteration in range(learner.getMaxIter() if blocks.count() else 0):
            stats = sum_over_blocks(
                blocks, compute_expected_counts, _exp_dirichlet_expectation(topics)
            )
            rate = (
                learner.getLearningOffset() + iteration + 1
            ) ** -learner.getLearningDecay()
            topics = (1 - rate) * topics + rate * (
                stats + learner.getTopicConcentration()
            )
    return _with_topics(
        spark, model.copy({model.maxIter: learner.getMaxIter()}), topics
    )


class BatchedTopicInference(Transformer):
    """Applies a fitted LDA model to whole Arrow batches. Posts without terms get a zero vector."""

    def __init__(self, model: LDAModel):
        super().__init__()
        self._model = model

    def _transform(self, posts: DataFrame) -> DataFrame:
        model = self._model
        prior = model.estimatedDocConcentration().toArray()
        sc = posts.sparkSession.sparkContext
        affinity = sc.broadcast(
            _exp_dirichlet_expectation(model.topicsMatrix().toArray().T)
        )

        @F.arrow_udf(VectorUDT())
        def infer_topic_distributions(vectors: pa.Array) -> pa.Array:
            weights = np.zeros((len(vectors), len(prior)))
            for group in _group_posts_by_length(vectors):
                weights[group.rows] = _infer(affinity.value, group, prior).T
            totals = weights.sum(axis=1, keepdims=True)
            return to_dense_vectors(weights / np.where(totals > 0, totals, 1))

        distributions = infer_topic_distributions(model.getFeaturesCol())
        return posts.withColumn(model.getTopicDistributionCol(), distributions)


def _group_posts_by_length(vectors: pa.StructArray) -> Iterator[EqualLengthRows]:
    """Yield non-empty posts, grouped by number of terms and required floating-point precision."""
    groups = SparseRows.from_vectors(vectors).by_length(
        padded=True, n_cells=_GROUP_CELLS
    )
    for rows, columns, counts in groups:
        is_short = counts.sum(axis=0) <= _SHORT_POST
        for mask, dtype in ((is_short, np.float32), (~is_short, np.float64)):
            if len(columns) and mask.any():
                values = counts.compress(mask, axis=1).astype(dtype)
                yield EqualLengthRows(
                    rows[mask], columns.compress(mask, axis=1), values
                )


def _expected_counts(
    affinity: np.ndarray, posts: EqualLengthRows, prior: np.ndarray
) -> np.ndarray:
    """Compute the expected topic-term counts (the sufficient statistics) for `posts`.

    Counts are accumulated tile by tile, skipping padding common to all posts in the tile.
    """
    weights = _infer(affinity, posts, prior)
    stats = np.zeros_like(affinity)
    cast_affinity = affinity.astype(weights.dtype)
    tile_size = max(_TILE_CELLS // len(posts.values), 1)
    for start in range(0, len(posts.rows), tile_size):
        tile = slice(start, start + tile_size)
        n_terms = np.count_nonzero(posts.values[:, tile].any(axis=1))
        counts = posts.values[:n_terms, tile]
        columns = posts.columns[:n_terms, tile].astype(np.intp)
        mixture = _exp_digamma(weights[:, tile])
        totals = np.zeros_like(counts)
        for topic_affinity, topic_weights in zip(cast_affinity, mixture):
            totals += topic_affinity.take(columns, mode="wrap") * topic_weights
        scaled = counts / totals
        for topic_stats, topic_weights in zip(stats, mixture):
            np.add.at(
                topic_stats,
                columns.ravel(),
                (scaled * topic_weights).ravel().astype(stats.dtype),
            )
    return stats * affinity


def _infer(
    affinity: np.ndarray, posts: EqualLengthRows, prior: np.ndarray
) -> np.ndarray:
    """Infer weights of shape (topics, posts), given `affinity` of shape (topics, terms).

    Convergence is checked per post, so a result does not depend on the rest of the batch.
    Unconverged posts are requeued and packed into new tiles on the next pass.
    """
    _, columns, counts = posts
    affinity = affinity.astype(counts.dtype)
    prior = prior.astype(counts.dtype)[:, None]
    lengths = np.count_nonzero(counts, axis=0)
    tile_size = max(_TILE_CELLS // len(counts), 2)
    weights = np.ones((len(prior), len(lengths)), counts.dtype)
    queue = np.arange(len(lengths))
    buffer = np.empty(len(prior) * counts[:, :tile_size].size * 2, counts.dtype)
    converged = []
    while len(queue):
        pending = []
        for start in range(0, len(queue), tile_size):
            tile = queue[start : start + tile_size]
            tile_weights = weights[:, start : start + tile_size]
            # Duplicate a single post, as NumPy would otherwise sum its terms in a different order.
            indices = tile.repeat(2) if len(tile) == 1 else tile
            n_terms = lengths[tile].max()
            tile_affinity = buffer[: len(prior) * n_terms * len(indices)].reshape(
                len(prior), n_terms, -1
            )
            affinity.take(
                columns[:n_terms].take(indices, axis=1),
                axis=1,
                out=tile_affinity,
                mode="wrap",
            )
            tile_weights = np.broadcast_to(
                tile_weights, (len(prior), len(indices))
            ).copy()
            state = counts[:n_terms].take(indices, axis=1), tile_weights
            *tile_converged, tile_pending = _settle_most(
                tile_affinity, *state, prior, tile
            )
            converged += tile_converged
            pending.append(tile_pending)
        queue, weights = map(np.hstack, zip(*pending))
    order, weights = map(np.hstack, zip(*converged))
    return weights.take(order.argsort(), axis=1)


def _settle_most(
    affinity: np.ndarray,
    counts: np.ndarray,
    weights: np.ndarray,
    prior: np.ndarray,
    ids: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Update a tile, reusing buffers, until at most `_SLOW_SHARE` of its posts are unconverged.

    Yields the ids and weights of posts as they converge, and finally those of the remaining posts.
    """
    is_active = np.arange(weights.shape[1]) < len(ids)
    n_active = len(ids)
    (mixture, *buffers), scaled = np.empty(
        (3, *weights.shape), weights.dtype
    ), np.empty_like(counts)
    while n_active > _SLOW_SHARE * len(ids):
        _exp_digamma(weights, mixture, *buffers)
        np.divide(
            counts, np.einsum("stp,sp->tp", affinity, mixture, out=scaled), out=scaled
        )
        mixture *= np.einsum("stp,tp->sp", affinity, scaled, out=buffers[0])
        mixture += prior
        change = np.abs(np.subtract(mixture, weights, out=weights), out=weights).sum(
            axis=0
        )
        weights, mixture = mixture, weights
        (converged,) = (is_active & ~(change > _SETTLED * len(prior))).nonzero()
        if len(converged):
            is_active[converged], n_active = False, n_active - len(converged)
            yield ids[converged], weights.take(converged, axis=1)
    (active,) = is_active.nonzero()
    yield ids[active], weights.take(active, axis=1)


def _exp_dirichlet_expectation(topics: np.ndarray) -> np.ndarray:
    """Compute exp(E[log p(term | topic)]) under the Dirichlet parameters `topics`."""
    totals = topics.sum(axis=1, keepdims=True)
    return np.ascontiguousarray(_exp_digamma(topics) / _exp_digamma(totals))


def _exp_digamma(x: np.ndarray, *room: np.ndarray) -> np.ndarray:
    """Approximate exp(digamma(x)) to about five digits.

    Uses a rational approximation at x + 2 and applies the digamma recurrence twice. With
    y = x + 1.5, that is (y + y / (24 y^2 + 3.4)) * exp(-1 / x - 1 / (x + 1)). `room` optionally
    provides three scratch buffers like `x`, the first of which receives the result.
    """
    result, y, correction = room or np.empty((3, *x.shape), x.dtype)
    np.multiply(np.add(x, 1.5, out=y), 24, out=result)
    result *= y
    result += 3.4
    np.divide(y, result, out=result)
    result += y
    np.divide(-1, x, out=correction)
    correction -= np.divide(1, np.add(x, 1, out=y), out=y)
    result *= np.exp(correction, out=correction)
    return result


def _with_topics(
    spark: SparkSession, model: LocalLDAModel, topics: np.ndarray
) -> LocalLDAModel:
    """Copy `model` with a new topics matrix. There is no setter, so this edits a saved copy."""
    folder = create_temp_folder(spark, "topics")
    old_path = f"{folder}/old"
    new_path = f"{folder}/new"
    try:
        model.save(old_path)
        spark.read.text(f"{old_path}/metadata").write.text(f"{new_path}/metadata")
        data = spark.read.parquet(f"{old_path}/data")
        row = data.first().asDict() | {
            "topicsMatrix": DenseMatrix(*topics.T.shape, topics.ravel())
        }
        updated_rdd = spark.sparkContext.parallelize([tuple(row.values())], 1)
        spark.createDataFrame(updated_rdd, data.schema).write.parquet(
            f"{new_path}/data"
        )
        return LocalLDAModel.load(new_path)
    finally:
        files.remove(spark, folder)
