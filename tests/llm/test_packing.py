"""Tests for tokenization against the reference tokenizer, and round-trip tests for packing."""

import math
import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from moodwire.llm import queries
from moodwire.llm.blocks import TextBlock
from moodwire.llm.packing import assemble_sequences, pack, plan_sequences
from moodwire.llm.tokens import (
    DEFAULT_TOKENIZER,
    BlockEncoder,
    get_merge_ranks,
    tokenize_documents,
)
from tests.llm import corpus
from tests.rows import assert_same, collect_rows, table_rows

FRAGMENTS = [
    *[
        " ",
        " ",
        "  ",
        "\n",
        "\t",
        "\u00a0",
        "\u2003",
        "\x85",
        "\x1c",
        "'s",
        "'",
        "a",
        "Word",
        "é",
    ],
    *[
        "7",
        "2024",
        ".",
        "—",
        "語",
        "😀",
        "\u0301",
        "<|endoftext|>",
        "x" * 250,
        "\x00",
        "привет",
    ],
]


def load(name):
    tokenizer_json = (Path(os.environ["TOKENIZER_DIR"]) / name).read_text(
        encoding="utf-8"
    )
    return Tokenizer.from_str(tokenizer_json), BlockEncoder(
        tokenizer_json, get_merge_ranks(tokenizer_json)
    )


@pytest.fixture(scope="module")
def byte_level():
    return load(DEFAULT_TOKENIZER)


def assert_same_ids(tokenizer, encoder, texts):
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    ids, lengths = encoder.encode(TextBlock.of(texts))
    assert [
        part.tolist() for part in np.split(ids, np.cumsum(lengths)[:-1])
    ] == expected


def get_expected_chunks(tokenizer, rows, max_tokens):
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for chunk_index, end in enumerate(reversed(range(len(ids), 0, -max_tokens))):
            start = max(end - max_tokens, 0)
            yield doc_id, chunk_index, start, end - start, ids[start:end].tobytes()


def get_sequence_lengths(rows):
    lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row["offset"]):
        assert row["offset"] == lengths[row["sequence_id"]]
        lengths[row["sequence_id"]] += row["length"]
    return list(lengths.values())


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), min_size=1)
)
def test_per_word_encoding_matches_tokenizer(byte_level, texts):
    assert_same_ids(*byte_level, texts)


def test_all_fast_path_characters_match_tokenizer(byte_level):
    assert_same_ids(
        *byte_level, [f" a{chr(n)}b 1{chr(n)}2 .{chr(n)}," for n in range(0x800)]
    )


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    assert_same_ids(*load("word_bpe_49k.json"), ["", "Two  Words", corpus.make_text(1)])


@settings(max_examples=300, deadline=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 4) | st.integers(1, 10**12)))
def test_plan_assigns_each_chunk_once_within_capacity(length_counts):
    assigned_counts = Counter()
    for runs, n_sequences in plan_sequences(length_counts, 40):
        assert n_sequences > 0 and sum(length * n for length, n in runs) <= 40
        for length, n in runs:
            assigned_counts[length] += n * n_sequences
    assert assigned_counts == Counter(length_counts)


def test_exact_fit_packing_outperforms_best_fit_decreasing():
    # Best-fit decreasing needs 11 sequences for this input.
    plan = plan_sequences({51: 6, 27: 6, 26: 6, 23: 12}, 100)
    assert sum(pattern.n_sequences for pattern in plan) == 9


def test_documents_round_trip_through_packed_sequences(spark, byte_level):
    rows = [
        *((n, corpus.make_text(n % 40, n % 40)) for n in range(300)),
        *corpus.make_edge_case_rows(),
    ]
    packed_df = pack(
        tokenize_documents(corpus.make_dataframe(spark, rows), max_tokens=64),
        capacity=64,
    )
    sequences = {
        row["sequence_id"]: row["ids"]
        for row in collect_rows(assemble_sequences(packed_df))
    }
    chunks = collect_rows(packed_df)
    actual = [
        (
            *list(c.values())[:4],
            sequences[c["sequence_id"]][4 * c["offset"] :][: 4 * c["length"]],
        )
        for c in chunks
    ]
    assert Counter(actual) == Counter(get_expected_chunks(byte_level[0], rows, 64))
    assert max(get_sequence_lengths(chunks)) == 64


def test_invalid_lengths_get_null_offsets_and_extra_columns_are_preserved(spark):
    rows = [(1, 0, 6, 7), (2, 0, 4, 7), (3, 0, None, 7), (4, 0, 11, 7), (5, 0, 0, 7)]
    chunks_df = corpus.make_dataframe(
        spark, rows, "doc_id BIGINT, piece INT, length BIGINT, offset BIGINT"
    )
    packed_df = pack(chunks_df, capacity=10).select(
        "doc_id", "offset", "rank", "salt", "row"
    )
    offsets = enumerate([0, 6, None, None, None], 1)
    assert_same(
        packed_df, [(n, offset, "mine", "mine", "mine") for n, offset in offsets]
    )


def test_empty_input(spark):
    assert pack(tokenize_documents(corpus.make_dataframe(spark, []))).isEmpty()


def test_packing_layout_is_near_optimal(spark, small_dir, byte_level):
    rows = collect_rows(queries.packing_layout(spark, small_dir))
    docs = [(row["doc_id"], row["text"]) for row in table_rows(small_dir, "documents")]
    expected = [
        (*c[:4], zlib.crc32(c[4]))
        for c in get_expected_chunks(byte_level[0], docs, 2048)
    ]
    assert_same([tuple(row.values())[:5] for row in rows], expected)
    lengths = get_sequence_lengths(rows)
    assert max(lengths) <= 2048 and len(lengths) <= math.ceil(sum(lengths) / 2048) + 1
