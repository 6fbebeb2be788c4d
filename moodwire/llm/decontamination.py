"""Detect and remove training documents that contain benchmark text, using suffix arrays.

Each task splits its documents into shards, builds a suffix array per shard and binary-searches it
for every suffix of every benchmark item. A match of a full window is extended to the end of the
exact match. The corpus is never shuffled. A benchmark too large to broadcast is split into blocks,
with one pass over the corpus per block.

Words are runs of digits, letters and non-ASCII characters, with A-Z lower-cased, and are compared
exactly. A window is `window` consecutive words of an item, or all words of a shorter item.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwire.frames import unique_column_name, with_column_evaluated_once
from moodwire.llm import blocks
from moodwire.llm.blocks import TextBlock, WordSpans
from moodwire.llm.expressions import prefix_scan, total
from moodwire.llm.suffix_array import SEPARATOR, SuffixArray
from moodwire.operators.joins import join_skewed
from moodwire.workspace import materialized

WINDOW_WORDS = 10
BENCHMARK_BLOCK_BYTES = 8 * 1024**2

_SHARD_BYTES = 4 * 1024**2
_OCCURRENCES_PER_BATCH = 1_000_000
_WORD_BYTES = blocks.LETTERS | blocks.DIGITS
_MATCH_RESULT_SCHEMA = (
    "n_words BIGINT, spans ARRAY<STRUCT<start: INT, end: INT, item_id: STRING>>, "
    "longest STRUCT<length: BIGINT, start: BIGINT, item_id: STRING, item_start: BIGINT>"
)
_LONGEST_MATCH_SCHEMA = (
    "item_id STRING, length BIGINT, item_start BIGINT, doc_id BIGINT, doc_start BIGINT"
)


def detect_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Return `doc_id`, `n_words`, `spans`, `longest`, `n_hit` and `item_ids` for each document.

    `spans` are the word ranges (`start` zero-based, `end` exclusive) covered by the windows of one
    `item_id`. `n_hit` counts the words in any span, and `item_ids` lists the matched items, sorted.
    `longest` is the document's longest exact match of at least one window, or null, as a struct of
    `length`, `start`, `item_id` and `item_start`. Ties are broken by the last three, ascending.

    `benchmark` must have `item_id` and `text`. Rows that share an id count as one item. Items with
    a null id still match but are omitted from `item_ids`, and items without words never match.
    Null or empty documents have no words; all others are searched in full. There is one output row
    per row of `docs`, including null or duplicate ids. Either input may be empty, and other columns
    are ignored.
    """
    annotated_df, result = _match_benchmark(
        docs.select("doc_id", "text"), benchmark, window, block_bytes
    )
    spans = F.col("spans")
    prev_max_ends = F.slice(prefix_scan(spans["end"], F.greatest), 1, F.size(spans))
    new_hit_counts = F.zip_with(
        spans,
        prev_max_ends,
        lambda s, max_end: F.greatest(s.end, max_end) - F.greatest(s.start, max_end),
    )
    return annotated_df.select(
        "doc_id",
        result["n_words"].alias("n_words"),
        F.sort_array(result["spans"]).alias("spans"),
        result["longest"].alias("longest"),
    ).withColumns(
        {
            "n_hit": total(new_hit_counts),
            "item_ids": F.sort_array(
                F.array_distinct(F.array_compact(spans["item_id"]))
            ),
        }
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Drop the rows in which `detect_contamination` finds a match, preserving all columns."""
    annotated_df, result = _match_benchmark(docs, benchmark, window, block_bytes)
    return annotated_df.filter(F.size(result["spans"]) == 0).select(docs["*"])


def find_longest_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Return the longest exact match in the corpus for each item with a matching window.

    The columns are `item_id`, `length` in words, and the match position: `item_start`, `doc_id`
    and `doc_start`. Ties are broken by those three, ascending. Rows with a null `doc_id` cannot
    identify a position and are skipped; otherwise inputs are handled as in `detect_contamination`.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"), blocks.to_valid_utf8().alias("text")
    ).dropna()

    def find_shard_matches(items: Broadcast) -> DataFrame:
        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows, block in blocks.iter_text_blocks(batch["text"], _SHARD_BYTES):
                    shard = _SuffixArrayShard(block, _BenchmarkItems(**items.value))
                    yield shard.longest(batch["doc_id"][rows].to_numpy())

        return texts.mapInArrow(search_partition, _LONGEST_MATCH_SCHEMA)

    matches = reduce(
        DataFrame.union,
        map(
            find_shard_matches,
            _broadcast_benchmark_blocks(benchmark, window, block_bytes),
        ),
    )
    position_cols = ["item_start", "doc_id", "doc_start"]
    best_match = F.min_by(
        F.struct("length", *position_cols), F.struct(-F.col("length"), *position_cols)
    )
    return (
        matches.groupBy("item_id")
        .agg(best_match.alias("best"))
        .select("item_id", "best.*")
    )


def _match_benchmark(
    docs: DataFrame, benchmark: DataFrame, window: int, block_bytes: int
) -> tuple[DataFrame, Column]:
    """Return `docs`, with any helper columns, and a `_MATCH_RESULT_SCHEMA` expression over it."""

    def build_match_column(items: Broadcast) -> Column:
        return blocks.map_text_blocks(
            lambda block: _SuffixArrayShard(
                block, _BenchmarkItems(**items.value)
            ).found(),
            _MATCH_RESULT_SCHEMA,
            _SHARD_BYTES,
        )

    first_result, *other_results = map(
        build_match_column, _broadcast_benchmark_blocks(benchmark, window, block_bytes)
    )
    if not other_results:
        return docs, first_result
    join_key = unique_column_name(docs, "text_key")
    results_col = unique_column_name(docs, "found")
    text_hash = F.md5(blocks.to_valid_utf8())
    block_dfs = (
        with_column_evaluated_once(docs.select("text"), "found", result)
        for result in other_results
    )
    matches = (
        reduce(DataFrame.union, block_dfs)
        .filter(F.size("found.spans") > 0)
        .groupBy(text_hash.alias(join_key))
        .agg(F.collect_set("found").alias(results_col))
    )
    joined_df = join_skewed(docs, materialized(matches), join_key, "left", by=text_hash)
    return joined_df, _merge_block_matches(
        F.concat(F.array(first_result), F.coalesce(results_col, F.array()))
    )


def _merge_block_matches(block_results: Column) -> Column:
    """Merge an array of results, one per benchmark block, into a `_MATCH_RESULT_SCHEMA` struct."""
    ranked_matches = F.transform(
        F.array_compact(block_results["longest"]),
        lambda match: F.struct((-match["length"]).alias("rank"), match.alias("match")),
    )
    return F.struct(
        block_results[0]["n_words"].alias("n_words"),
        F.flatten(block_results["spans"]).alias("spans"),
        F.array_min(ranked_matches)["match"].alias("longest"),
    )


def _broadcast_benchmark_blocks(
    benchmark: DataFrame, window: int, block_bytes: int
) -> Iterator[Broadcast]:
    """Broadcast the `_BenchmarkItems` fields in one or more blocks of about `block_bytes`."""
    items = benchmark.select(
        F.col("item_id").cast("string"), blocks.to_valid_utf8().alias("text")
    )
    (n_bytes,) = items.agg(
        F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))
    ).first()
    n_blocks = math.ceil((n_bytes or 1) / block_bytes)
    for block_idx in range(n_blocks):
        is_in_block = (
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block_idx
        )
        block = _BenchmarkItems.of(
            items.filter(is_in_block).distinct().toArrow(), window
        )
        yield benchmark.sparkSession.sparkContext.broadcast(vars(block))


def _split_words(block: TextBlock) -> WordSpans:
    return block.ascii_lower().words(block.is_in(_WORD_BYTES))


@dataclass(frozen=True)
class _BenchmarkItems:
    """Benchmark items dictionary-encoded as token ids, with a separator after each item."""

    ids: pa.Array
    id_ranks: np.ndarray
    vocabulary: pa.Array
    tokens: np.ndarray
    offsets: np.ndarray
    item_at: np.ndarray
    windows: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, window: int) -> _BenchmarkItems:
        words = _split_words(TextBlock.of(table["text"].to_pylist()))
        encoded = words.spellings().dictionary_encode()
        n_words = np.diff(words.offsets)
        offsets = blocks.lengths_to_offsets(n_words + 1)
        ids = pa.array(table["item_id"].to_pylist(), pa.string())
        ranks = pc.rank(ids, tiebreaker="dense").cast(pa.int64())
        return cls(
            ids=ids,
            id_ranks=pc.if_else(ids.is_null(), 0, ranks).to_numpy(),
            vocabulary=encoded.dictionary,
            tokens=np.insert(encoded.indices.to_numpy(), words.offsets[1:], SEPARATOR),
            offsets=offsets,
            item_at=blocks.offsets_to_row_indices(offsets),
            windows=np.where(n_words > 0, np.minimum(n_words, window), window),
        )


class _SuffixArrayShard:
    """A suffix array over a shard of complete documents.

    A match cannot cross a document boundary or a word outside the benchmark vocabulary, so only
    runs of in-vocabulary words at least as long as the shortest window are indexed.
    """

    def __init__(self, block: TextBlock, items: _BenchmarkItems):
        words = _split_words(block)
        token_ids = (
            pc.index_in(words.spellings(), items.vocabulary)
            .fill_null(SEPARATOR)
            .to_numpy()
        )
        starts, ends = blocks.find_runs(token_ids != SEPARATOR, words.offsets)
        is_long_enough = ends - starts >= items.windows.min(initial=len(token_ids))
        starts, lengths = starts[is_long_enough], (ends - starts)[is_long_enough]
        positions = blocks.concat_ranges(starts, lengths)
        run_ends = np.cumsum(lengths)
        self._index = SuffixArray(np.insert(token_ids[positions], run_ends, SEPARATOR))
        self._word_at = np.insert(positions, run_ends, 0)[self._index.suffixes]
        self._items, self._offsets = items, words.offsets

    def found(self) -> pa.Array:
        """Return one `_MATCH_RESULT_SCHEMA` struct per document."""
        match_starts, low, high = self._window_ranges()
        span_batches = self._spans(self._items.item_at[match_starts], low, high)
        start, end, item_idx = np.hstack([np.zeros((3, 0), np.int64), *span_batches])
        order = np.argsort(start)
        start = start[order]
        end = end[order]
        item_idx = item_idx[order]
        doc_offsets = self._offsets[self._document(start)]
        spans = {
            "start": (start - doc_offsets).astype(np.int32),
            "end": (end - doc_offsets).astype(np.int32),
            "item_id": self._items.ids.take(item_idx),
        }
        span_offsets = np.searchsorted(start, self._offsets).astype(np.int32)
        span_lists = pa.ListArray.from_arrays(
            span_offsets, pa.record_batch(spans).to_struct_array()
        )
        fields = [
            np.diff(self._offsets),
            span_lists,
            self._longest_by_document(match_starts),
        ]
        return pa.StructArray.from_arrays(fields, ["n_words", "spans", "longest"])

    def longest(self, doc_ids: np.ndarray) -> pa.RecordBatch:
        """Return a `_LONGEST_MATCH_SCHEMA` row per item with a matching window in this shard."""
        best = np.zeros((4, len(self._items.ids)), np.int64)
        for length, starts, low, high in self._index.narrow(self._items.tokens):
            item_idx, first_idx = np.unique(
                self._items.item_at[starts], return_index=True
            )
            best[0, item_idx], best[1:, item_idx] = length, (
                starts[first_idx],
                low[first_idx],
                high[first_idx],
            )
        item_idx = np.flatnonzero(best[0] >= self._items.windows)
        length, start, low, high = best[:, item_idx]
        positions = np.array(
            [self._first_place(*bounds, doc_ids) for bounds in zip(low, high)], np.int64
        )
        doc_idx = self._document(positions)
        return pa.record_batch(
            {
                "item_id": self._items.ids.take(item_idx),
                "length": length,
                "item_start": start - self._items.offsets[item_idx],
                "doc_id": doc_ids[doc_idx],
                "doc_start": positions - self._offsets[doc_idx],
            }
        )

    def _longest_by_document(self, match_starts: np.ndarray) -> pa.Array:
        """Return each document's longest match with the benchmark suffixes at `match_starts`."""
        lengths, query_starts = np.zeros((2, len(self._word_at)), np.int64)
        for length, ranges in self._last_ranges(match_starts):
            for query_start, low, high in ranges.T.tolist():
                lengths[low:high], query_starts[low:high] = length, query_start
        suffix_idx = np.flatnonzero(lengths)
        suffix_idx = suffix_idx[
            np.lexsort((self._word_at[suffix_idx], -lengths[suffix_idx]))
        ]
        doc_idx, first_idx = np.unique(
            self._document(self._word_at[suffix_idx]), return_index=True
        )
        suffix_idx = suffix_idx[first_idx]
        item_idx = self._items.item_at[query_starts[suffix_idx]]
        matches = {
            "length": lengths[suffix_idx],
            "start": self._word_at[suffix_idx] - self._offsets[doc_idx],
            "item_id": self._items.ids.take(item_idx),
            "item_start": query_starts[suffix_idx] - self._items.offsets[item_idx],
        }
        rows = pc.index_in(np.arange(len(self._offsets) - 1), pa.array(doc_idx))
        return pa.record_batch(matches).to_struct_array().take(rows)

    def _last_ranges(
        self, match_starts: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each match length, ascending, with the suffix ranges that the next word narrows.

        Each range is a benchmark position and its suffix array bounds. A range is emitted once
        rather than at every length, so a long match produces only one range per word.
        """
        items = self._items
        prev_ranges = np.zeros((3, 0), np.int64)
        key_weights = np.array([0, len(self._word_at) + 1, 1])
        for length, starts, low, high in self._index.narrow(items.tokens, match_starts):
            item_idx = items.item_at[starts]
            order = np.lexsort(
                (starts - items.offsets[item_idx], items.id_ranks[item_idx])
            )
            order = order[items.windows[item_idx[order]] <= length]
            first_idx = order[np.unique(low[order], return_index=True)[1]]
            ranges = np.stack([starts, low, high])[:, first_idx]
            yield length - 1, prev_ranges[
                :, ~np.isin(key_weights @ prev_ranges, key_weights @ ranges)
            ]
            prev_ranges = ranges

    def _spans(
        self, item_idx: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Merge each item's overlapping windows and yield batches of (start, end, item index)."""
        item_idx, low, high = np.unique(np.stack([item_idx, low, high]), axis=1)
        bounds = np.append(np.unique(item_idx, return_index=True)[1], len(item_idx))
        for batch in blocks.slice_by_weight(
            blocks.reduce_rows(high - low, bounds), _OCCURRENCES_PER_BATCH
        ):
            rows = slice(bounds[batch.start], bounds[batch.stop])
            counts = high[rows] - low[rows]
            start = self._word_at[blocks.concat_ranges(low[rows], counts)]
            match_items = item_idx[rows].repeat(counts)
            start = start[np.lexsort((start, match_items))]
            end = start + self._items.windows[match_items]
            is_span_start = np.append(
                True, (match_items[1:] != match_items[:-1]) | (start[1:] >= end[:-1])
            )
            yield np.stack(
                [
                    start[is_span_start],
                    end[np.roll(is_span_start, -1)],
                    match_items[is_span_start],
                ]
            )

    def _window_ranges(self) -> np.ndarray:
        """Return the benchmark position and suffix array bounds of each matching window."""
        ranges = [np.zeros((3, 0), np.int64)]
        max_window = self._items.windows.max(initial=0)
        for length, starts, low, high in self._index.narrow(self._items.tokens):
            item_idx = self._items.item_at[starts]
            ranges.append(
                np.stack([starts, low, high])[
                    :, self._items.windows[item_idx] == length
                ]
            )
            if length == max_window:
                break
        return np.hstack(ranges)

    def _first_place(self, low: int, high: int, doc_ids: np.ndarray) -> int:
        positions = self._word_at[low:high]
        return positions[np.lexsort((positions, doc_ids[self._document(positions)]))[0]]

    def _document(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._offsets, positions, "right") - 1
