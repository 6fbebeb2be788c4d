"""Train a perceptron with one hidden layer on sparse vectors.

Spark's estimator densifies every vector, so its cache size and cost per pass scale with rows times
features. This implementation only reads each post's stored entries. It uses the same initial
weights, loss and optimisation method as Spark's estimator, and returns the same model type.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator
from pyspark.ml.classification import (
    MultilayerPerceptronClassificationModel,
    MultilayerPerceptronClassifier,
)
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwire.functions.descent import minimise
from moodwire.functions.sparse import EqualLengthRows, SparseRows
from moodwire.models.passes import Block, cached_blocks, sum_over_blocks


class SparsePerceptron(Estimator):
    """Fits a three-layer `learner` on a DataFrame from `cached_for_passes`."""

    def __init__(self, learner: MultilayerPerceptronClassifier):
        super().__init__()
        self._learner = learner

    def _fit(self, df: DataFrame) -> MultilayerPerceptronClassificationModel:
        learner = self._learner
        # With maxIter=0, fit() just wraps the initial weights in a model.
        model_builder = learner.copy({learner.maxIter: 0})
        one_row = df.limit(1)
        initial_weights = model_builder.fit(one_row).weights.toArray()
        train_df = df.select(
            F.unwrap_udt(learner.getFeaturesCol()), learner.getLabelCol()
        )
        with cached_blocks(
            train_df, partial(_iter_training_blocks, learner.getBlockSize())
        ) as blocks:

            def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
                sums = sum_over_blocks(
                    blocks, partial(_backpropagate, learner.getLayers()), weights
                )
                return sums[1] / sums[0], sums[2:] / sums[0]

            fitted_weights = minimise(
                objective, initial_weights, learner.getMaxIter(), learner.getTol()
            )
        model = model_builder.setInitialWeights(Vectors.dense(fitted_weights)).fit(
            one_row
        )
        model.clear(model.initialWeights)
        return model.copy({model.maxIter: learner.getMaxIter()})


def _iter_training_blocks(
    stack_size: int, vectors: pa.StructArray, labels: pa.Array
) -> Iterator[Block]:
    """Yield groups of posts with their class labels and sample weights.

    The weights match Spark's loss, which is averaged over batches of `stack_size` consecutive rows.
    The last batch may be smaller.
    """
    classes = labels.to_numpy().astype(np.int8)
    n_posts = len(labels)
    sample_weights = 1 / np.minimum(
        n_posts - np.arange(n_posts) // stack_size * stack_size, stack_size
    )
    for posts in SparseRows.from_vectors(vectors).by_length():
        yield *posts, classes[posts.rows], sample_weights[posts.rows]


def _backpropagate(layers: list[int], block: Block, weights: np.ndarray) -> np.ndarray:
    """Return a block's total sample weight, cross-entropy loss and gradient as one flat array."""
    (n_inputs, n_hidden, n_classes), (*arrays, classes, sample_weights) = layers, block
    posts = EqualLengthRows(*arrays)
    offsets = np.cumsum([n_inputs * n_hidden, n_hidden, n_hidden * n_classes])
    w_hidden, b_hidden, w_output, b_output = np.split(weights, offsets)
    w_hidden = w_hidden.reshape(n_inputs, n_hidden)
    w_output = w_output.reshape(n_hidden, n_classes)

    hidden_inputs = np.einsum(
        "htp,tp->hp", w_hidden.T.take(posts.columns, axis=1), posts.values
    )
    with np.errstate(over="ignore"):
        hidden = 1 / (1 + np.exp(-b_hidden[:, None] - hidden_inputs))
    scores = w_output.T @ hidden + b_output[:, None]
    scores -= scores.max(axis=0)
    scores -= np.log(np.exp(scores).sum(axis=0))
    targets = (classes == np.arange(n_classes)[:, None]) * sample_weights

    output_error = np.exp(scores) * sample_weights - targets
    hidden_error = w_output @ output_error * hidden * (1 - hidden)
    return np.concatenate(
        [
            [sample_weights.sum(), -(targets * scores).sum()],
            posts.column_sums(hidden_error, n_inputs).T.ravel(),
            hidden_error.sum(axis=1),
            (hidden @ output_error.T).ravel(),
            output_error.sum(axis=1),
        ]
    )
