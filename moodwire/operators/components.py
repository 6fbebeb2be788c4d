"""Principal component analysis (PCA) for high-dimensional sparse vectors.

Spark's `PCA` builds the dense covariance matrix in every task and decomposes all of it on one
machine: for 15,000 features, that is 900 MB per task. Block Krylov iteration (Musco and
Musco, NeurIPS 2015) needs only the product of that matrix with a thin block of vectors. Each
product is one Spark job over the sparse rows, and four or five are enough. Broadcast and collect
sizes depend on the numbers of features and components, never on the number of rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.frames import create_small_dataframe
from moodwire.functions.sparse import SparseRows

# Maximum number of elements in a block, which is broadcast to every executor.
MAX_BLOCK_CELLS = 50_000_000
# Maximum number of elements in the Krylov basis, which is held on the driver. The iteration
# restarts from its leading Ritz vectors before exceeding this limit.
MAX_BASIS_CELLS = 3 * MAX_BLOCK_CELLS
MAX_PASSES = 15

_FIRST_CHECKED_PASS = 3
_RANDOM_DIRECTIONS = 24
_JITTER, _RIDGE = 1e-6, 1e-12
# Per-task partial products are split into this many feature ranges (bands), summed in parallel.
_BANDS = 64
# A variance below this fraction of the mean squared row norm is floating-point noise.
_NO_VARIANCE = 1e-12

Factors = TypeVar("Factors")


@dataclass(frozen=True)
class Components:
    """The leading principal components, by descending variance. `axes` has one column for each."""

    mean: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return each `component` (1-based), its `variance` and `explained_share` of the total."""
        rows = list(enumerate(self.variances.tolist(), start=1))
        variance_df = create_small_dataframe(
            spark, rows, "component INT, variance DOUBLE"
        )
        explained_ratio = F.try_divide("variance", F.lit(self.total_variance))
        return variance_df.withColumn("explained_share", explained_ratio)


def principal_components(
    df: DataFrame, column: str, count: int, tolerance: float = 0.02, seed: int = 0
) -> Components:
    """Compute the top `count` components of a sparse vector column, at most one per feature.

    `df` is read once per pass, so it should be cached. The iteration converges when no variance
    changes by more than the relative `tolerance`; the remaining error is a fraction of that change.
    """
    moments = Summarizer.metrics("count", "mean", "variance").summary(F.col(column))
    n_rows, mean, variance = df.select(moments).first()[0]
    mean = mean.toArray()
    variance = variance.toArray()
    n_features = len(mean)
    count = min(count, len(mean))
    noise = _NO_VARIANCE * (variance.sum() + mean @ mean)
    vectors = df.select(F.unwrap_udt(column))
    spark = df.sparkSession
    random = np.random.default_rng(seed)

    initial_block = _initial_block(variance, count, random)
    block = _new_basis_vectors(spark, initial_block, np.empty((n_features, 0)), random)
    max_columns = min(
        n_features, MAX_PASSES * block.shape[1], MAX_BASIS_CELLS // n_features
    )
    basis_buffer = np.empty((n_features, max_columns), order="F")
    n_used = 0
    # `projected` is the lower triangle of the covariance matrix in the coordinates of `basis`.
    projected, leading = np.empty((0, 0)), None
    for iteration in range(1, MAX_PASSES + 1):
        product = _multiply_scatter_matrix(vectors, mean, block) / max(n_rows - 1, 1)
        n_new = block.shape[1]
        basis_buffer[:, n_used : n_used + n_new] = block
        n_used += n_new
        basis = basis_buffer[:, :n_used]
        projected = np.pad(projected, (0, n_new))
        projected[-n_new:] = product.T @ basis
        is_exact = n_used == n_features
        is_full = min(n_used + n_new, n_features) > max_columns
        if iteration >= _FIRST_CHECKED_PASS or is_exact or is_full:
            eigh_result = _decompose(spark, np.linalg.eigh, projected)
            eigenvalues, eigenvectors = (part[..., ::-1] for part in eigh_result)
            previous = leading
            leading = np.where(eigenvalues > noise, eigenvalues, 0.0)[:count]
            if is_exact or (
                previous is not None
                and np.allclose(previous, leading, tolerance, noise)
            ):
                axes = basis @ np.ascontiguousarray(eigenvectors[:, :count])
                return Components(mean, axes, leading, float(variance.sum()))
        block = _new_basis_vectors(spark, product, basis, random)
        if is_full:
            basis_buffer[:, :n_new] = basis @ np.ascontiguousarray(
                eigenvectors[:, :n_new]
            )
            projected = np.diag(eigenvalues[:n_new])
            n_used = n_new
    raise RuntimeError(
        f"The principal components did not settle in {MAX_PASSES} passes"
    )


def _initial_block(
    variance: np.ndarray, count: int, random: np.random.Generator
) -> np.ndarray:
    """Build the initial block from the highest-variance features and a few random vectors.

    Terms are nearly uncorrelated, so this saves a pass or two over fully random initialization.
    """
    n_features = len(variance)
    n_one_hot = min(count * 5 // 4, len(variance))
    if n_features * (n_one_hot + _RANDOM_DIRECTIONS) > MAX_BLOCK_CELLS:
        raise ValueError(
            f"{count} components of {n_features} features are too many to broadcast"
        )
    one_hot = np.zeros((n_features, n_one_hot))
    one_hot[np.argsort(-variance, kind="stable")[:n_one_hot], np.arange(n_one_hot)] = (
        1.0
    )
    gaussian = (
        random.standard_normal((n_features, _RANDOM_DIRECTIONS))
        * np.sqrt(variance)[:, None]
    )
    return np.hstack([one_hot, gaussian])


def _new_basis_vectors(
    spark: SparkSession,
    candidates: np.ndarray,
    basis: np.ndarray,
    random: np.random.Generator,
) -> np.ndarray:
    """Orthonormalize the candidates against the basis, up to the number of remaining dimensions.

    Jitter turns a linearly dependent candidate into a random direction. The choice of basis is
    arbitrary, so the result is cast to single precision, which halves the broadcast size.
    """
    block = candidates[:, : len(basis) - basis.shape[1]]
    norms = np.linalg.norm(block, axis=0)
    block = block / np.where(norms > 0, norms, 1.0)
    block += random.uniform(-_JITTER, _JITTER, block.shape)
    block -= basis @ (basis.T @ block)
    block = _orthonormalize(spark, block, ridge=_RIDGE)
    # Reorthogonalize, because rescaling amplifies any residual component along the basis.
    block -= basis @ (basis.T @ block)
    return _orthonormalize(spark, block).astype(np.float32)


def _orthonormalize(
    spark: SparkSession, block: np.ndarray, ridge: float = 0.0
) -> np.ndarray:
    gram = block.T @ block + ridge * np.eye(block.shape[1])
    return (
        block
        @ _decompose(spark, lambda g: np.linalg.inv(np.linalg.cholesky(g)), gram).T
    )


def _decompose(
    spark: SparkSession, method: Callable[[np.ndarray], Factors], square: np.ndarray
) -> Factors:
    """Decompose a small matrix in a task, where Spark limits NumPy to one thread.

    A multithreaded decomposition synchronizes thousands of times. When competing with a busy JVM
    for CPU, that makes it many times slower than a single thread.
    """
    return spark.sparkContext.parallelize([square], 1).map(method).collect()[0]


def _multiply_scatter_matrix(
    vectors: DataFrame, mean: np.ndarray, block: np.ndarray
) -> np.ndarray:
    """Compute X'X times `block` for the mean-centred rows X, without densifying any row."""
    broadcast_block = vectors.sparkSession.sparkContext.broadcast(block)
    projected_mean = mean @ block

    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        directions = broadcast_block.value.astype(np.float64)
        total = np.zeros_like(directions)
        for batch in batches:
            rows = SparseRows.from_vectors(batch.column(0))
            total += rows.transposed(len(total)).times(
                rows.times(directions) - projected_mean
            )
        yield from map(
            _band_to_record_batch, range(_BANDS), np.array_split(total, _BANDS)
        )

    schema = "band BIGINT, cells BINARY"
    partials = vectors.mapInArrow(multiply_partition, schema)
    bands = (
        partials.repartition("band")
        .mapInArrow(_sum_bands, schema)
        .toArrow()
        .sort_by("band")
    )
    broadcast_block.destroy()
    cells = np.concatenate([np.frombuffer(band.as_buffer()) for band in bands["cells"]])
    return cells.reshape(block.shape)


def _sum_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for band, cells in zip(batch["band"].to_pylist(), batch["cells"]):
            totals[band] = totals.get(band, 0.0) + np.frombuffer(cells.as_buffer())
    yield from map(_band_to_record_batch, totals, totals.values())


def _band_to_record_batch(number: int, cells: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"band": [number], "cells": [cells.tobytes()]})
