"""Per-document metrics for non-null text. Words are delimited by ASCII whitespace."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from moodwire.llm.expressions import let, find_matches, total

REPEAT_WINDOW = 8

_WORD_PATTERN = r"\S++"


def words(text: Column) -> Column:
    return find_matches(text, _WORD_PATTERN)


def n_words(text: Column) -> Column:
    return F.size(words(text)).cast("long")


def count_chars_in_class(text: Column, character_class: str) -> Column:
    return _count_chars(find_matches(text, f"{character_class}++"))


def n_symbols(text: Column) -> Column:
    return count_chars_in_class(text, "[#*$%&|<>]")


def mean_word_length(text: Column) -> Column:
    """Return the mean word length in code points, or null if there are no words."""
    return let(
        words(text),
        lambda word_array: F.try_divide(_count_chars(word_array), F.size(word_array)),
    )


def n_dup_lines(text: Column) -> Column:
    """Count the non-blank lines that duplicate an earlier line."""
    return let(
        _non_blank_lines(text),
        lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
    ).cast("long")


def count_duplicate_line_chars(text: Column) -> Column:
    return let(
        _non_blank_lines(text),
        lambda lines: _count_chars(lines) - _count_chars(F.array_distinct(lines)),
    )


def n_repeat_words(text: Column) -> Column:
    """Count the words in repeated `REPEAT_WINDOW`-word n-grams, including first occurrences."""
    return _count_repeated_words(words(text))


def word_counts(text: Column) -> Column:
    """Return a struct of `n_words`, `word_chars` and `n_repeat_words`, splitting the text once."""
    return let(
        words(text),
        lambda word_array: F.struct(
            F.size(word_array).cast("long").alias("n_words"),
            _count_chars(word_array).alias("word_chars"),
            _count_repeated_words(word_array).alias("n_repeat_words"),
        ),
    )


def _non_blank_lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))


def _count_chars(strings: Column) -> Column:
    return F.length(F.concat_ws("", strings)).cast("long")


def _count_repeated_words(word_array: Column) -> Column:
    """Count the words covered by repeated n-grams.

    N-grams are compared by 64-bit hash and sorted only if the text contains duplicates.
    """

    def hash_ngrams(hashes: Column) -> Column:
        start_hashes = F.slice(
            hashes, 1, F.greatest(F.size(hashes) - REPEAT_WINDOW + 1, F.lit(0))
        )
        return F.transform(
            start_hashes, lambda _, i: F.xxhash64(F.slice(hashes, i + 1, REPEAT_WINDOW))
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["key"].isin(
                F.get(sorted_ngrams, i - 1)["key"], F.get(sorted_ngrams, i + 1)["key"]
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        width = F.lit(REPEAT_WINDOW)
        lengths = F.transform(
            starts, lambda start, i: F.least(F.get(starts, i + 1) - start, width)
        )
        return total(lengths)

    def count_from_hashes(keys: Column) -> Column:
        ngrams = F.transform(
            keys, lambda key, i: F.struct(key.alias("key"), i.alias("start"))
        )
        n_covered = let(
            let(F.sort_array(ngrams), find_duplicate_starts), count_covered_words
        )
        return F.when(
            F.size(F.array_distinct(keys)) < F.size(keys), n_covered
        ).otherwise(0)

    return let(
        let(F.transform(word_array, lambda word: F.xxhash64(word)), hash_ngrams),
        count_from_hashes,
    )
