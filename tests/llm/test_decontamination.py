"""Tests for benchmark decontamination, checked against a brute-force n-gram search."""

import hashlib
import random
import re
from collections import defaultdict
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from moodwire.llm import queries
from moodwire.llm.decontamination import (
    detect_contamination,
    drop_contaminated,
    find_longest_matches,
)
from moodwire.llm.suffix_array import SEPARATOR, SuffixArray
from tests.llm import corpus
from tests.rows import assert_same, table_rows

ITEMS_SCHEMA = "item_id BIGINT, text STRING"
QUESTION = corpus.words("question", 30)
BENCHMARK = [
    (2, " ".join(QUESTION)),
    (10, " ".join(QUESTION[5:17])),
    (10, "Short, ITEM!"),
    (3, "la " * 25),
    (None, "nameless"),
    *((4, text) for text in (None, "", "?!")),
]
DOCS = [
    (1, f"{corpus.make_text(1)} {' -- '.join(QUESTION[3:25])} {corpus.make_text(2)}"),
    (2, " ".join(QUESTION[:9])),
    (3, " ".join(QUESTION[9:14])),
    (4, "short_item and Short\nItem; short"),
    (5, "item, nameless"),
    (6, "La " * 5_000),
    (7, f"{corpus.make_text('long', 50_000)} {' '.join(QUESTION[-10:])}"),
    *corpus.make_edge_case_rows(),
]


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", corpus.ascii_lower(text))


def get_best_match(matches):
    def sort_key(match):
        length, start, item_id, item_start = match
        return -length, start, item_id or "", item_start

    best_match = min(matches, key=sort_key, default=None)
    return best_match or (None,) * 4


def flatten_matches(matches_df):
    return matches_df.select("doc_id", "n_words", "n_hit", "item_ids", "longest.*")


def find_overlaps_brute_force(docs, items, window=10):
    ngram_index = defaultdict(list)
    for raw_id, text in items:
        tokens, item_id = words(text), None if raw_id is None else str(raw_id)
        for start in range(max(len(tokens) - window + 1, bool(tokens))):
            ngram_index[tuple(tokens[start : start + window])].append(
                (item_id, start, tokens[start:])
            )
    for doc_id, text in docs:
        tokens, matched_positions, matches = words(text), set(), []
        for ngram_size in set(map(len, ngram_index)):
            for start in range(len(tokens) - ngram_size + 1):
                for item_id, item_start, suffix in ngram_index.get(
                    tuple(tokens[start : start + ngram_size]), ()
                ):
                    matched_positions.update(range(start, start + ngram_size))
                    length = len(
                        commonprefix([suffix, tokens[start : start + len(suffix)]])
                    )
                    matches.append((length, start, item_id, item_start))
        item_ids = sorted({item_id for _, _, item_id, _ in matches} - {None})
        yield doc_id, len(tokens), len(matched_positions), item_ids, *get_best_match(
            matches
        )


@given(*[st.lists(st.integers(SEPARATOR, 2), max_size=25)] * 2)
def test_suffix_array_finds_all_prefix_occurrences(text, query):
    text, query = [*text, SEPARATOR], [*query, SEPARATOR]
    index = SuffixArray(np.array(text))
    matches = {
        (start, length, offset)
        for length, *ranges in index.narrow(np.array(query))
        for start, low, high in zip(*ranges)
        for offset in index.suffixes[low:high]
    }
    assert matches == {
        (start, length, offset)
        for start in range(len(query))
        for length in range(1, query.index(SEPARATOR, start) - start + 1)
        for offset in range(len(text))
        if text[offset : offset + length] == query[start : start + length]
    }


@pytest.mark.parametrize("block_bytes", [10**6, 150])
def test_handles_edge_case_documents_and_items(spark, block_bytes):
    docs_df = corpus.make_dataframe(spark, DOCS)
    items_df = corpus.make_dataframe(spark, BENCHMARK * 2, ITEMS_SCHEMA)
    expected = list(find_overlaps_brute_force(DOCS, BENCHMARK))
    assert_same(
        flatten_matches(
            detect_contamination(docs_df, items_df, block_bytes=block_bytes)
        ),
        expected,
    )
    clean_rows = [row for row, result in zip(DOCS, expected) if not result[2]]
    filtered_df = drop_contaminated(docs_df, items_df, block_bytes=block_bytes)
    assert_same(corpus.assert_columns_preserved(filtered_df), clean_rows)


@pytest.mark.parametrize("block_bytes", [10**6, 70])
def test_matches_brute_force_with_small_vocabulary(spark, block_bytes):
    rng = random.Random(0)

    def make_random_rows(n_rows, min_words, max_words):
        lengths = (rng.randint(min_words, max_words) for _ in range(n_rows))
        return [(n, " ".join(rng.choices("abc", k=k))) for n, k in enumerate(lengths)]

    docs = make_random_rows(200, 0, 30)
    items = make_random_rows(12, 3, 9)
    input_dfs = corpus.make_dataframe(spark, docs), corpus.make_dataframe(
        spark, items, ITEMS_SCHEMA
    )
    matches_df = detect_contamination(*input_dfs, window=5, block_bytes=block_bytes)
    assert_same(
        flatten_matches(matches_df),
        list(find_overlaps_brute_force(docs, items, window=5)),
    )


def test_finds_longest_matches_with_offsets(spark):
    matches_df = find_longest_matches(
        corpus.make_dataframe(spark, DOCS),
        corpus.make_dataframe(spark, BENCHMARK, ITEMS_SCHEMA),
    )
    expected = [
        ("2", 22, 3, 1, 60),
        ("10", 12, 0, 1, 62),
        ("3", 25, 0, 6, 0),
        (None, 1, 0, 5, 1),
    ]
    assert_same(matches_df, expected)


def test_handles_empty_inputs(spark):
    empty_items_df = corpus.make_dataframe(spark, [], ITEMS_SCHEMA)
    assert drop_contaminated(
        corpus.make_dataframe(spark, DOCS), empty_items_df
    ).count() == len(DOCS)
    assert find_longest_matches(
        corpus.make_dataframe(spark, DOCS), empty_items_df
    ).isEmpty()
    assert detect_contamination(
        corpus.make_dataframe(spark, []),
        corpus.make_dataframe(spark, BENCHMARK, ITEMS_SCHEMA),
    ).isEmpty()


def test_contamination_report_matches_brute_force(spark, small_dir):
    docs = [(row["doc_id"], row["text"]) for row in table_rows(small_dir, "documents")]
    items = [tuple(row.values()) for row in table_rows(small_dir, "benchmark")]
    expected = []
    for doc_id, n_words, n_hit, item_ids, *longest_match in find_overlaps_brute_force(
        docs, items
    ):
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        expected.append(
            (doc_id, n_words, n_hit, len(item_ids), digest, n_hit > 0, *longest_match)
        )
    assert any(row[2] for row in expected)
    assert_same(queries.contamination_report(spark, small_dir), expected)
