"""Column expressions for text processing that run in time linear in the text length."""

from __future__ import annotations

import operator
import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCAN_BLOCK_SIZE = 128
_CHUNK_CHARS = 512


def text_or_empty(col_name: str = "text") -> Column:
    return F.coalesce(F.col(col_name).cast("string"), F.lit(""))


def ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once.

    An expression inlined in a lambda would be re-evaluated for every array element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def find_matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Return the leftmost, non-overlapping matches of `pattern`."""
    return F.regexp_extract_all(text, F.lit(pattern), group)


def total(numbers: Column) -> Column:
    """Sum an array of integers, returning 0 for an empty array."""
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda acc, x: acc + x)


def prefix_scan(
    numbers: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Return the running totals (or maxima) of non-negative integers, with a leading 0.

    Appending to an array copies it, so the input is scanned in small blocks.
    """

    def scan(values: Column, initial: Column) -> Column:
        return F.aggregate(
            values,
            F.array(initial),
            lambda acc, x: F.array_append(acc, combine(F.element_at(acc, -1), x)),
        )

    def split_into_blocks(values: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(values), F.lit(1)), F.lit(_SCAN_BLOCK_SIZE)
        )
        return F.transform(
            starts, lambda start: F.slice(values, start, _SCAN_BLOCK_SIZE)
        )

    def scan_blocks(blocks: Column) -> Column:
        totals = F.transform(
            blocks, lambda block: F.element_at(scan(block, F.lit(0)), -1)
        )
        prefixes = F.slice(scan(totals, F.lit(0)), 1, F.size(blocks))
        scans = F.zip_with(
            blocks,
            prefixes,
            lambda block, prefix: F.slice(scan(block, prefix), 2, _SCAN_BLOCK_SIZE),
        )
        return F.array_prepend(F.flatten(scans), 0)

    return let(let(numbers, split_into_blocks), scan_blocks)


def find_match_spans(text: Column, pattern: str) -> Column:
    """Return regex matches as structs of `start`, `end` (exclusive, in code points) and `value`."""

    def to_spans(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        offset_deltas = F.zip_with(
            gaps, matches, lambda gap, value: F.length(gap) + F.length(value)
        )
        spans = F.zip_with(
            matches,
            F.slice(prefix_scan(offset_deltas), 2, F.size(matches)),
            lambda value, end: F.struct(
                (end - F.length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return let(find_matches(text, pattern), to_spans)


def chunk_text(text: Column) -> Column:
    """Split `text` into fixed-size chunks for `substring_from_chunks`.

    A plain substring would scan the text from the start on every call.
    """
    return find_matches(text, f"(?s).{{1,{_CHUNK_CHARS}}}+")


def substring_from_chunks(chunks: Column, start: Column, end: Column) -> Column:
    """Return code points [`start`, `end`) of `chunk_text` output; empty if `end <= start`."""
    length = F.greatest(end - start, F.lit(0))
    first_chunk = (start / _CHUNK_CHARS).cast("int") + 1
    n_chunks = (length / _CHUNK_CHARS).cast("int") + 2
    return F.array_join(F.slice(chunks, first_chunk, n_chunks), "").substr(
        start % _CHUNK_CHARS + 1, length
    )
