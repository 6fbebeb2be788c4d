"""Bin-pack pieces into as few training sequences as possible using exact-fit combinations.

Pieces of equal length are interchangeable, so the plan is built from a histogram of at most
`capacity` counts, regardless of corpus size. The plan is a short list of patterns, each reused for
many sequences. Spark ranks the pieces of each length, and each rank maps to a slot in a pattern.
"""

from __future__ import annotations

import json
import math
from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodwire.frames import create_small_dataframe
from moodwire.operators.joins import broadcast_if_small
from moodwire.workspace import materialized

_SLOT_SCHEMA = (
    "length BIGINT, first_rank BIGINT, end_rank BIGINT, per_sequence BIGINT, "
    "first_sequence BIGINT, first_offset BIGINT"
)


class PackingPattern(NamedTuple):
    """A layout of (length, piece count) runs shared by `n_sequences` sequences."""

    runs: tuple[tuple[int, int], ...]
    n_sequences: int


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` in that sequence, both contiguous from 0.

    `pieces` must have `doc_id`, `piece` and `length`. Existing `sequence_id` and `offset` columns
    are replaced, and all others pass through. Equal lengths are ordered by a hash of the IDs, so
    the result is independent of partitioning. Duplicate rows and rows with null IDs each get their
    own slot, and empty input returns no rows. Both new columns are null for a piece whose length
    is null or outside the range 1 to `capacity`.
    """
    input_df = materialized(pieces.drop("sequence_id", "offset"))
    valid_pieces = input_df.filter(F.col("length").between(1, capacity))
    counts = dict(valid_pieces.groupBy("length").count().collect())
    ranked = _rank_within_length(input_df, counts, capacity)
    plan = plan_sequences(counts, capacity)
    slots = broadcast_if_small(
        create_small_dataframe(
            pieces.sparkSession, list(_iter_slots(plan)), _SLOT_SCHEMA
        )
    )
    index = F.col("rank") - F.col("first_rank")
    matches_slot = (F.col("row.length") == F.col("length")) & (
        F.col("rank") < F.col("end_rank")
    )
    return ranked.join(slots, matches_slot & (index >= 0), "left").select(
        "row.*",
        F.expr("first_sequence + (rank - first_rank) div per_sequence").alias(
            "sequence_id"
        ),
        (F.col("first_offset") + index % F.col("per_sequence") * F.col("length")).alias(
            "offset"
        ),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return `ids`, `doc_ids` and `offsets` per sequence of packed `tokenize_documents` output."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    assigned = packed.filter(F.col("sequence_id").isNotNull())
    return assigned.groupBy("sequence_id").agg(
        F.aggregate(
            sorted_pieces["ids"], F.lit(b""), lambda acc, x: F.concat(acc, x)
        ).alias("ids"),
        sorted_pieces["doc_id"].alias("doc_ids"),
        sorted_pieces["offset"].alias("offsets"),
    )


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return packing patterns that use exactly `counts[length]` pieces of each length.

    In decreasing length order, pair each piece with one that exactly fills the remaining capacity.
    A second pass allows two or three complements. Pieces with no exact fit are packed by best fit.

    Complements of similar length conserve short pieces, while unbalanced ones use up long pieces
    that are hard to place. A small corpus may pack better without the second pass. All three
    strategies are tried, and the plan with the fewest sequences is returned.
    """
    strategies = [((1, 3), True), ((1, 3), False), ((1,), True)]
    plans = [
        _build_plan(_PieceInventory(counts, capacity, balanced), limits)
        for limits, balanced in strategies
    ]
    return min(plans, key=lambda plan: sum(pattern.n_sequences for pattern in plan))


def _rank_within_length(
    pieces: DataFrame, counts: Mapping[int, int], capacity: int
) -> DataFrame:
    """Return each piece as a `row` struct with its zero-based `rank` among pieces of equal length.

    Lengths can be heavily skewed, so the n pieces of a length are salted into sqrt(n) partitions
    and ranked using cumulative partition sizes. Neither window sees more than about sqrt(n) rows.
    """
    salt_counts = [
        math.isqrt(counts.get(length, 0)) + 1 for length in range(capacity + 1)
    ]
    salt_count_lookup = F.from_json(F.lit(json.dumps(salt_counts)), "ARRAY<INT>")
    n_salts = F.get(salt_count_lookup, F.col("length").try_cast("int"))
    salt = F.pmod(F.xxhash64("doc_id", "piece"), n_salts)
    salted = pieces.select("length", salt.alias("part"), F.struct("*").alias("row"))
    cumsum = F.sum("count").over(Window.partitionBy("length").orderBy("part"))
    offsets = (
        salted.groupBy("length", "part")
        .count()
        .withColumn("before", cumsum - F.col("count"))
    )
    rank_window = Window.partitionBy("length", "part").orderBy(
        "row.doc_id", "row.piece"
    )
    return (
        salted.withColumn("place", F.row_number().over(rank_window) - 1)
        .join(offsets, ["length", "part"], "left")
        .select("row", (F.col("before") + F.col("place")).alias("rank"))
    )


def _build_plan(
    inventory: _PieceInventory, pass_limits: Sequence[int]
) -> list[PackingPattern]:
    plan = []
    for max_complements in pass_limits:
        for length in np.flatnonzero(inventory.counts)[::-1].tolist():
            while lengths := inventory.full_sequence(length, max_complements):
                runs = tuple(
                    (n, lengths.count(n)) for n in sorted(set(lengths), reverse=True)
                )
                plan.append(PackingPattern(runs, inventory.consume(runs)))
    return plan + _best_fit_decreasing(inventory.counts, inventory.capacity)


class _PieceInventory:
    """Counts of unassigned pieces, with a subset-sum index over one, two or three lengths."""

    def __init__(self, counts: Mapping[int, int], capacity: int, prefer_balanced: bool):
        self.capacity = capacity
        self._prefers_even = prefer_balanced
        self.counts = np.zeros(capacity + 1, np.int64)
        # _ways[k][total] is the number of multisets of k available lengths that sum to total.
        self._ways = np.zeros((4, capacity + 1), np.int64)
        self._ways[0, 0] = 1
        for length, count in counts.items():
            self.counts[length] = count
            for k in (1, 2, 3):
                self._ways[k, length:] += self._ways[k - 1, :-length]

    def full_sequence(self, length: int, max_complements: int) -> list[int] | None:
        """Return `length` and the fewest available lengths that fill a sequence exactly, if any."""
        for k in range(max_complements + 1):
            if lengths := self._starting_with(length, self.capacity, k):
                return lengths
        return None

    def consume(self, runs: tuple[tuple[int, int], ...]) -> int:
        """Remove as many copies of a combination as the counts allow and return that number."""
        n_sequences = int(
            min(self.counts[length] // n_pieces for length, n_pieces in runs)
        )
        for length, n_pieces in runs:
            self.counts[length] -= n_sequences * n_pieces
            for k in (3, 2, 1) if not self.counts[length] else ():
                self._ways[k, length:] -= self._ways[k - 1, :-length]
        return n_sequences

    def _starting_with(self, length: int, total: int, n_left: int) -> list[int] | None:
        gap = total - length
        if not self.counts[length] or not self._ways[n_left, gap]:
            return None
        if not n_left:
            return [length]
        self.counts[length] -= 1
        # Candidate lengths for the longest complement.
        options = np.arange(-(-gap // n_left), gap + 1)[
            :: 1 if self._prefers_even else -1
        ]
        options = options[
            (self.counts[options] > 0) & (self._ways[n_left - 1, gap - options] > 0)
        ]
        solutions = (
            self._starting_with(option, gap, n_left - 1) for option in options.tolist()
        )
        complements = next(filter(None, solutions), None)
        self.counts[length] += 1
        return [length, *complements] if complements else None


def _best_fit_decreasing(counts: np.ndarray, capacity: int) -> list[PackingPattern]:
    """Pack using best-fit decreasing, filling all sequences of a pattern in a single step."""
    by_gap: list[tuple[int, PackingPattern]] = []
    for length in np.flatnonzero(counts)[::-1].tolist():
        remaining = int(counts[length])
        while remaining:
            i = bisect_left(by_gap, (length,))
            has_fit = i < len(by_gap)
            gap, (runs, n_sequences) = (
                by_gap.pop(i) if has_fit else (capacity, PackingPattern((), remaining))
            )
            n_pieces = min(gap // length, remaining)
            n_used = min(n_sequences, remaining // n_pieces)
            insort(
                by_gap,
                (
                    gap - n_pieces * length,
                    PackingPattern((*runs, (length, n_pieces)), n_used),
                ),
            )
            if has_fit and n_used < n_sequences:
                insort(by_gap, (gap, PackingPattern(runs, n_sequences - n_used)))
            remaining -= n_pieces * n_used
    return [pattern for _, pattern in by_gap]


def _iter_slots(plan: list[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield a `_SLOT_SCHEMA` row for each run of each pattern, with its assigned rank range."""
    next_rank: dict[int, int] = {}
    first_sequence = 0
    for runs, n_sequences in plan:
        offset = 0
        for length, n_pieces in runs:
            first_rank = next_rank.get(length, 0)
            next_rank[length] = first_rank + n_pieces * n_sequences
            yield length, first_rank, next_rank[
                length
            ], n_pieces, first_sequence, offset
            offset += length * n_pieces
        first_sequence += n_sequences
