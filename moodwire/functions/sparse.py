"""CSR matrices built from batches of sparse Spark ML vectors, for multiplication within a task."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Number of dense matrix rows gathered per batch, sized to fit in the CPU cache.
_GATHER_BATCH_ROWS = 256
# Maximum number of values per group, unless a single row exceeds it.
_MAX_CELLS_PER_GROUP = 150_000


class EqualLengthRows(NamedTuple):
    """Sparse rows with the same number of stored values. Each array's last axis indexes `rows`."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def column_sums(self, weights: np.ndarray, n_cols: int) -> np.ndarray:
        """Return the `n_cols` weighted column sums for each vector of row weights in `weights`."""
        columns = self.columns.ravel().astype(np.intp)
        return np.stack(
            [np.bincount(columns, (self.values * w).ravel(), n_cols) for w in weights]
        )


class SparseRows(NamedTuple):
    """A CSR matrix. Row i is the slice `offsets[i]:offsets[i + 1]` of `columns` and `values`."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def from_vectors(cls, vectors: pa.StructArray) -> SparseRows:
        indices = vectors.field("indices")
        values = vectors.field("values")
        if indices.null_count:
            raise ValueError("Expected sparse vectors, but found dense or null ones")
        offsets = indices.offsets.to_numpy()
        return cls(
            offsets - offsets[0],
            indices.flatten().to_numpy(),
            values.flatten().to_numpy(),
        )

    def by_length(
        self, padded: bool = False, n_cells: int = _MAX_CELLS_PER_GROUP
    ) -> Iterator[EqualLengthRows]:
        """Yield all rows, including empty ones, bucketed by length into groups of bounded size.

        With `padded`, non-empty rows are zero-padded to a power of two to produce fewer groups.
        Within a group, shorter rows come first.
        """
        sizes = lengths = np.diff(self.offsets)
        if padded:
            sizes = np.sign(lengths) << np.ceil(np.log2(np.maximum(lengths, 8))).astype(
                int
            )
        for size in np.unique(sizes):
            bucket_rows = np.flatnonzero(sizes == size)
            positions = np.arange(size)[:, None]
            bucket_rows = bucket_rows[np.argsort(lengths[bucket_rows], kind="stable")]
            batch_size = max(n_cells // (size + 1), 1)
            for rows in np.split(
                bucket_rows.astype(np.int32),
                range(batch_size, len(bucket_rows), batch_size),
            ):
                indices = self.offsets[rows] + np.minimum(positions, lengths[rows] - 1)
                values = np.where(positions < lengths[rows], self.values[indices], 0)
                yield EqualLengthRows(rows, self.columns[indices], values)

    def transposed(self, n_cols: int) -> SparseRows:
        order = np.argsort(self.columns, kind="stable")
        rows = np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))
        offsets = np.searchsorted(self.columns[order], np.arange(n_cols + 1))
        return type(self)(offsets, rows[order], self.values[order])

    def times(self, dense: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix, batching rows of equal length into vectorised numpy calls."""
        lengths = np.diff(self.offsets)
        product = np.zeros((len(lengths), dense.shape[1]))
        for length in np.unique(lengths[lengths > 0]):
            bucket_rows = np.flatnonzero(lengths == length)
            batch_size = max(_GATHER_BATCH_ROWS // length, 1)
            for rows in np.split(
                bucket_rows, range(batch_size, len(bucket_rows), batch_size)
            ):
                indices = self.offsets[rows, None] + np.arange(length)
                product[rows] = (
                    self.values[indices][:, None] @ dense[self.columns[indices]]
                )[:, 0]
        return product


def to_list_array(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def to_dense_vectors(matrix: np.ndarray) -> pa.Array:
    fields = {
        "type": np.ones(len(matrix), np.int8),
        "size": pa.nulls(len(matrix), pa.int32()),
        "indices": pa.nulls(len(matrix), pa.list_(pa.int32())),
        "values": to_list_array(matrix),
    }
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
