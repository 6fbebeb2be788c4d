"""b-bit MinHash (Li and König, 2010): text sketching and pairwise comparison within a tile."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from moodwire.llm import blocks
from moodwire.llm.blocks import TextBlock

SKETCH_SCHEMA = (
    "n_shingles BIGINT, fingerprint BINARY, buckets ARRAY<BIGINT>, signature BINARY"
)
SHINGLE_SET_SCHEMA = "fingerprint BINARY, shingles ARRAY<BIGINT>"
EDGE_SCHEMA = "node BIGINT, parent BIGINT"

_SAFETY_DEVIATIONS = 6


@dataclass(frozen=True)
class MinHash:
    """Near-duplicate detection with a configurable similarity threshold and sketch size.

    Texts are split into words on ASCII whitespace, with A-Z lowercased. Two texts match if their
    sets of `shingle_words`-word shingles have a Jaccard similarity of at least `min_percent`.
    A pair becomes a candidate if all `band_rows` MinHash values agree in any of the LSH `bands`;
    see `miss_probability`. The signature stores the lowest `bits` (1 to 8) of each MinHash value.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 32
    band_rows: int = 5
    bits: int = 2

    @property
    def n_minima(self) -> int:
        return self.bands * self.band_rows

    @property
    def miss_probability(self) -> float:
        """LSH false negative probability at the threshold. It drops quickly as similarity rises."""
        return (1 - (self.min_percent / 100) ** self.band_rows) ** self.bands

    @property
    def lowest_estimate(self) -> float:
        """Minimum estimated similarity for a candidate pair to proceed to exact verification."""
        collision_prob = 0.5**self.bits
        threshold = self.min_percent / 100
        match_prob = collision_prob + (1 - collision_prob) * threshold
        std_dev = math.sqrt(match_prob * (1 - match_prob) / self.n_minima) / (
            1 - collision_prob
        )
        return threshold - _SAFETY_DEVIATIONS * std_dev

    def full_sets(self, block: TextBlock) -> pa.Array:
        """Return each text's fingerprint and shingle set as a `SHINGLE_SET_SCHEMA` struct."""
        shingles, offsets = self._shingles(block)
        columns = {
            "fingerprint": _compute_fingerprints(shingles, offsets),
            "shingles": pa.ListArray.from_arrays(
                offsets.astype(np.int32), shingles.view(np.int64)
            ),
        }
        return pa.record_batch(columns).to_struct_array()

    def sketch(self, block: TextBlock) -> pa.Array:
        """Return a `SKETCH_SCHEMA` struct per text. Equal shingle sets have equal fingerprints."""
        shingles, offsets = self._shingles(block)
        minhashes = self._minima(shingles.astype(np.uint32), offsets)
        buckets = minhashes.reshape(len(block), self.bands, self.band_rows).sum(axis=2)
        # Store one plane per retained bit so signatures can be compared with OR and a popcount.
        low_bytes = minhashes.astype(np.uint8)
        planes = [
            np.packbits(low_bytes & (1 << bit), axis=1) for bit in range(self.bits)
        ]
        columns = {
            "n_shingles": np.diff(offsets),
            "fingerprint": _compute_fingerprints(shingles, offsets),
            "buckets": blocks.to_list_array(buckets.view(np.int64)),
            "signature": _matrix_to_binary(np.hstack(planes)),
        }
        return pa.record_batch(columns).to_struct_array()

    def estimate(self, signature: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity to each of `others`, correcting for b-bit collisions."""
        planes = (others ^ signature).reshape(
            len(others), self.bits, len(signature) // self.bits
        )
        n_mismatches = np.bitwise_count(np.bitwise_or.reduce(planes, axis=1)).sum(
            axis=1
        )
        return 1 - n_mismatches / self.n_minima / (1 - 0.5**self.bits)

    def link_tile(self, tile: pa.Table) -> pa.Table:
        """Return `EDGE_SCHEMA` edges between the clusters in a tile that contain near duplicates.

        `tile` must have `class_id`, `signature` and `shingles` columns. Rows in the same cluster
        are not compared, and a verified match merges two clusters immediately. A tile of duplicates
        therefore takes one pass, and there are always fewer edges than rows.
        """
        cluster_ids = tile["class_id"].to_numpy()
        signatures = TextBlock.of(tile["signature"].combine_chunks()).data.reshape(
            len(tile), -1
        )
        sets = _ShingleSets(tile["shingles"].combine_chunks())
        merged_ids = cluster_ids.copy()
        cutoff = self.lowest_estimate
        for row in range(len(tile) - 1):
            candidates = (
                row + 1 + np.flatnonzero(merged_ids[row + 1 :] != merged_ids[row])
            )
            candidates = candidates[
                self.estimate(signatures[row], signatures[candidates]) >= cutoff
            ]
            if len(candidates):
                overlap = sets.overlaps(row, candidates)
                union = sets.sizes[row] + sets.sizes[candidates] - overlap
                matches = merged_ids[
                    [row, *candidates[100 * overlap >= self.min_percent * union]]
                ]
                merged_ids[np.isin(merged_ids, matches)] = matches.min()
        changed = merged_ids != cluster_ids
        return pa.table({"node": cluster_ids[changed], "parent": merged_ids[changed]})

    def _shingles(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        words = block.ascii_lower().words(block.is_in(blocks.NOT_SPACE))
        return words.shingle_sets(self.shingle_words)

    def _minima(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each set's minimum under each permutation, rehashed so all bits are uniform."""
        seeds = blocks.mix64(np.arange(1, self.n_minima + 1, dtype=np.uint64))
        non_empty = np.flatnonzero(np.diff(offsets))
        minhashes = np.zeros((len(offsets) - 1, self.n_minima), np.uint64)
        starts = offsets[non_empty]
        permuted = np.empty_like(shingles)
        for i, multiplier in enumerate(seeds.astype(np.uint32) | np.uint32(1)):
            np.multiply(shingles, multiplier, out=permuted)
            minhashes[non_empty, i] = np.minimum.reduceat(permuted, starts)
        return blocks.mix64(minhashes + seeds)


def _compute_fingerprints(shingles: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a 128-bit fingerprint for each shingle set."""
    sums = [
        blocks.reduce_rows(values, offsets)
        for values in (shingles, blocks.mix64(shingles))
    ]
    return _matrix_to_binary(np.column_stack(sums))


def _matrix_to_binary(matrix: np.ndarray) -> pa.Array:
    return blocks.to_binary_array(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    )


class _ShingleSets:
    """The shingle sets of a tile, lazily dictionary-encoded on the first call to `overlaps`."""

    def __init__(self, sets: pa.ListArray):
        self._sets = sets
        self.sizes = sets.value_lengths().to_numpy().astype(np.int64)
        self._codes: list[np.ndarray] = []

    def overlaps(self, row: int, others: np.ndarray) -> np.ndarray:
        if not self._codes:
            encoded = self._sets.flatten().dictionary_encode()
            self._codes = np.split(
                encoded.indices.to_numpy(), np.cumsum(self.sizes)[:-1]
            )
            self._is_own = np.zeros(len(encoded.dictionary), bool)
        self._is_own[self._codes[row]] = True
        is_shared = self._is_own.take(
            np.concatenate([self._codes[i] for i in others.tolist()])
        )
        self._is_own[self._codes[row]] = False
        return blocks.reduce_rows(
            is_shared, blocks.lengths_to_offsets(self.sizes[others])
        )
