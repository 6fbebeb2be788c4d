"""Vectorised tokenisation, shingling and byte counting directly on Arrow buffers.

No Python object is allocated per word. A ragged array is a flat array with `offsets`: the elements
of text i are in the slice `offsets[i]:offsets[i + 1]`.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from moodwire.llm.expressions import text_or_empty

# A block's intermediate arrays are tens of times its size and should fit in the CPU cache.
BLOCK_BYTES = 512 * 1024
BATCH_BYTES = 4 * 1024**2

_ARROW_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([256**n - 1 for n in range(9)], np.uint64)


def byte_class(characters: str, beyond_ascii: bool = False) -> np.ndarray:
    """Build a boolean lookup table, indexed by byte value, that matches the given ASCII characters.

    With `beyond_ascii`, all non-ASCII bytes also match.
    """
    table = np.zeros(256, bool)
    table[list(characters.encode("ascii"))] = True
    table[128:] = beyond_ascii
    return table


NOT_SPACE = ~byte_class(string.whitespace)
LETTERS = byte_class(string.ascii_letters, beyond_ascii=True)
UPPERCASE = byte_class(string.ascii_uppercase)
DIGITS = byte_class(string.digits)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element in a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def reduce_rows(
    values: np.ndarray, offsets: np.ndarray, ufunc: np.ufunc = np.add
) -> np.ndarray:
    """Reduce each row of a ragged array. Empty rows yield 0; booleans are treated as integers."""
    result = np.zeros(
        len(offsets) - 1, np.int64 if values.dtype == bool else values.dtype
    )
    non_empty = offsets[1:] > offsets[:-1]
    result[non_empty] = ufunc.reduceat(
        values, offsets[:-1][non_empty], dtype=result.dtype
    )
    return result


def find_runs(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of maximal True runs in each row of a ragged array."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total weight of at most `limit`.

    An element that exceeds the limit gets its own slice.
    """
    offsets, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow binary array with one value per row."""
    byte_offsets = (offsets * values.itemsize).astype(np.int64)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


@dataclass(frozen=True)
class WordSpans:
    """Start and end byte positions of the words in a block, grouped into texts by `offsets`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def spellings(self) -> pa.Array:
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]).ravel(), len(self.data)
        )
        return to_binary_array(self.data, boundaries).take(
            np.arange(0, len(boundaries) - 1, 2)
        )

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first `max_bytes` bytes."""
        lengths = np.clip(self.ends - self.starts, 0, max_bytes)
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_windows = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))

        def hash_chunks(starts: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
            chunks = (
                uint64_windows[starts] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            return mix64(chunks + remaining_bytes.astype(np.uint64) * _HASH_MULTIPLIER)

        hashes = hash_chunks(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        n_extra_chunks = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, n_extra_chunks)
        chunk_offsets = 8 * concat_ranges(np.ones_like(long_words), n_extra_chunks)
        chunk_hashes = hash_chunks(
            self.starts[word_idx] + chunk_offsets, lengths[word_idx] - chunk_offsets
        )
        hashes[long_words] += reduce_rows(
            chunk_hashes, lengths_to_offsets(n_extra_chunks)
        )
        return hashes

    def shingle_sets(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct `width`-word shingles as sorted 64-bit hashes, with offsets.

        A text with fewer than `width` words yields one shingle of all its words. A text with no
        words yields none.
        """
        counts = np.diff(self.offsets)
        n_shingles = np.maximum(counts - width + 1, np.minimum(counts, 1))
        starts = concat_ranges(self.offsets[:-1], n_shingles)
        n_words = np.repeat(counts, n_shingles)
        hashes = np.concatenate([self.hashes(), np.zeros(width, np.uint64)])
        shingles = hashes[starts]
        for step in range(1, width):
            shingles = shingles * _HASH_MULTIPLIER + hashes[starts + step] * (
                n_words > step
            )
        shingles = mix64(shingles)
        offsets = lengths_to_offsets(n_shingles)
        for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            shingles[start:stop].sort()
        distinct_mask = np.ones(len(shingles), bool)
        distinct_mask[1:] = shingles[1:] != shingles[:-1]
        distinct_mask[offsets[:-1][n_shingles > 0]] = True
        return shingles[distinct_mask], lengths_to_offsets(
            reduce_rows(distinct_mask, offsets)
        )


@dataclass(frozen=True)
class TextBlock:
    """A batch of complete texts, stored as a ragged array of UTF-8 bytes."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | Iterable[str]) -> TextBlock:
        if not isinstance(texts, pa.Array):
            texts = pa.array(list(texts), pa.string())
        texts = texts.cast(pa.large_binary())
        _, offsets_buffer, data_buffer = texts.buffers()
        offsets = np.frombuffer(offsets_buffer, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        data = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(data, offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def ascii_lower(self) -> TextBlock:
        return TextBlock(
            np.frombuffer(self.data.tobytes().lower(), np.uint8), self.offsets
        )

    def unicode_lower(self) -> TextBlock:
        return TextBlock.of(
            pc.utf8_lower(to_binary_array(self.data, self.offsets).view(pa.string()))
        )

    def is_in(self, byte_table: np.ndarray) -> np.ndarray:
        return np.frombuffer(
            bytearray(self.data.data).translate(byte_table.tobytes()), bool
        )

    def byte_counts(self, *byte_tables: np.ndarray) -> list[np.ndarray]:
        """Count the matching bytes per text for each `byte_class` lookup table."""
        return [reduce_rows(self.is_in(table), self.offsets) for table in byte_tables]

    def words(self, word_mask: np.ndarray) -> WordSpans:
        """Tokenise each text into maximal runs of bytes where `word_mask` is True."""
        starts, ends = find_runs(word_mask, self.offsets)
        return WordSpans(self.data, starts, ends, np.searchsorted(starts, self.offsets))


def iter_text_blocks(
    texts: pa.Array, max_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[slice, TextBlock]]:
    """Group non-null texts into blocks of up to `max_bytes`, yielding (row slice, block) pairs.

    Texts are never split, so an oversized text gets its own block.
    """
    for row_slice in slice_by_weight(pc.binary_length(texts).to_numpy(), max_bytes):
        yield row_slice, TextBlock.of(texts[row_slice])


def to_valid_utf8(column_name: str = "text") -> Column:
    """Sanitise a text column for Python: convert nulls to empty strings and replace invalid UTF-8."""
    return F.make_valid_utf8(text_or_empty(column_name))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to `BATCH_BYTES` unless the session already configures a size.

    Each batch has several off-heap copies across the JVM and the Python worker. At Spark's default
    batch size, full documents cost hundreds of megabytes per executor.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_SETTING, BATCH_BYTES)


def release_memory() -> None:
    """Release unused Arrow memory to the OS. A reused Python worker would otherwise retain it."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_text_blocks(
    func: Callable[[TextBlock], pa.Array],
    return_type: str,
    max_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply `func` to blocks of the `text` column in an Arrow UDF.

    `func` must return one value per text in the block.
    """

    @F.arrow_udf(return_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.concat_arrays(
                [func(block) for _, block in iter_text_blocks(texts, max_bytes)]
            )
        release_memory()

    limit_arrow_batch_size(SparkSession.active())
    return process_batches(to_valid_utf8())
