"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from moodwire.llm import blocks
from moodwire.llm.blocks import TextBlock

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
PIECE_SCHEMA = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY"

# Pre-tokenization regex for byte-level BPE.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# UTF-8 lead bytes of characters that cannot be whitespace in any Unicode version.
_NON_SPACE_BYTES = np.isin(
    np.arange(256), [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)
_SPACE = ord(" ")
_FIRST_THREE_BYTE_LEAD = 0xE0
_MAX_PLAIN_WORD_LENGTH = 200


def tokenize_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    max_tokens: int = 2048,
    end_id: int = 0,
    id_bytes: int = 4,
) -> DataFrame:
    """Tokenize each full text, append `end_id`, and split into pieces of at most `max_tokens`.

    Returns one row per piece: `doc_id`, `piece` (zero-based index), `start` (token offset in the
    document), `length` and `ids` (little-endian, `id_bytes` each). Only a document's first piece
    may be shorter than `max_tokens`.

    `tokenizer_file` is a `tokenizers` JSON file and defaults to `DEFAULT_TOKENIZER` under
    `TOKENIZER_DIR`. It is broadcast, so executors do not need a local copy.

    Null or empty text produces one piece containing only `end_id`. Each row is treated as a
    separate document, even with a null or duplicate id. Other columns are ignored.
    """
    path = tokenizer_file or Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_TOKENIZER
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        (tokenizer_json, get_merge_ranks(tokenizer_json))
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or BlockEncoder(*tokenizer_broadcast.value)
            # Larger blocks have a lower fraction of distinct words, so deduplication saves more.
            for rows, block in blocks.iter_text_blocks(
                batch["text"], blocks.BATCH_BYTES
            ):
                ids, lengths = encoder.encode(block)
                ids_with_eos = np.insert(ids, np.cumsum(lengths), end_id)
                if ids_with_eos.max() >= 256**id_bytes:
                    raise ValueError(
                        f"Token id {ids_with_eos.max()} does not fit {id_bytes} bytes"
                    )
                output_ids = ids_with_eos.astype(f"<u{id_bytes}", copy=False)
                yield _pieces(
                    batch["doc_id"][rows], output_ids, lengths + 1, max_tokens
                )
            blocks.release_memory()

    blocks.limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(
        F.col("doc_id").cast("long"), blocks.to_valid_utf8().alias("text")
    )
    return texts.mapInArrow(tokenize_batches, PIECE_SCHEMA)


class BlockEncoder:
    """Tokenize text blocks with a `tokenizers` definition, encoding each distinct word once.

    Byte-level BPE never merges across a space that precedes a non-whitespace character, so words
    can be encoded independently. Plain words take a fast path through `tiktoken`, which is several
    times faster on the same merges. Without `ranks`, whole texts are passed to the tokenizer.
    """

    def __init__(self, tokenizer_json: str, ranks: dict[bytes, int] | None):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merger = None
        if ranks:
            self._merger = tiktoken.Encoding(
                "words",
                pat_str=_SPLIT_PATTERN,
                mergeable_ranks=ranks,
                special_tokens={},
            )
            self._token_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
            self._token_bytes[list(ranks.values())] = [len(token) for token in ranks]

    def encode(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        is_boundary = np.zeros(len(block.data) + 1, bool)
        if self._merger:
            spaces = np.flatnonzero(block.data[:-1] == _SPACE)
            is_boundary[spaces] = _NON_SPACE_BYTES[block.data[spaces + 1]]
        is_boundary[block.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = blocks.to_binary_array(block.data, boundaries).dictionary_encode()
        ids = self._encode_distinct(words.dictionary).take(words.indices)
        offsets = ids.offsets.to_numpy()[np.searchsorted(boundaries, block.offsets)]
        return ids.flatten().to_numpy(), np.diff(offsets).astype(np.int64)

    def _encode_distinct(self, words: pa.Array) -> pa.ListArray:
        if not self._merger:
            return self._encode_each(words)
        is_plain = self._is_plain(words)
        plain_idx = np.flatnonzero(is_plain)
        fallback_idx = np.flatnonzero(~is_plain)
        encoded = [
            self._encode_joined(words.take(plain_idx)),
            self._encode_each(words.take(fallback_idx)),
        ]
        return pa.concat_arrays(encoded).take(
            np.argsort(np.append(plain_idx, fallback_idx), kind="stable")
        )

    def _is_plain(self, words: pa.Array) -> np.ndarray:
        """Return a mask of the words eligible for the `tiktoken` fast path.

        These are short, space-prefixed words without added tokens, in scripts for which both
        libraries' Unicode tables agree.
        """
        block = TextBlock.of(words)
        starts = block.offsets[:-1]
        lengths = np.diff(block.offsets)
        is_plain = (
            (lengths > 1)
            & (lengths <= _MAX_PLAIN_WORD_LENGTH)
            & (block.data[starts] == _SPACE)
        )
        is_plain &= _NON_SPACE_BYTES[block.data.take(starts + 1, mode="clip")]
        is_plain &= (
            blocks.reduce_rows(block.data, block.offsets, np.maximum)
            < _FIRST_THREE_BYTE_LEAD
        )
        for added_token in self._tokenizer.get_added_tokens_decoder().values():
            is_plain &= ~pc.match_substring(words, added_token.content).to_numpy(
                zero_copy_only=False
            )
        return is_plain

    def _encode_joined(self, words: pa.Array) -> pa.ListArray:
        block = TextBlock.of(words)
        ids = self._merger.encode_to_numpy(
            block.data.tobytes().decode(), disallowed_special=()
        )
        offsets = np.searchsorted(
            blocks.lengths_to_offsets(self._token_bytes[ids]), block.offsets
        )
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)

    def _encode_each(self, words: pa.Array) -> pa.ListArray:
        texts = words.cast(pa.string()).to_pylist()
        ids = (
            self._tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        )
        return pa.array(
            [np.array(token_ids, np.uint32) for token_ids in ids], pa.list_(pa.uint32())
        )


def get_merge_ranks(tokenizer_json: str) -> dict[bytes, int] | None:
    """Map token bytes to ids for plain byte-level BPE with ids in merge order; else return None."""
    spec = json.loads(tokenizer_json)
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    affixes = model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
    if (model.get("type"), pre_tokenizer.get("type")) != (
        "BPE",
        "ByteLevel",
    ) or affixes:
        return None
    if (
        spec["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
    ):
        return None
    if any(
        " " in t["content"] or t["lstrip"] or t["rstrip"] for t in spec["added_tokens"]
    ):
        return None
    # Byte-level vocabularies map printable bytes to themselves and others to code points from 256.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    unprintable = sorted(set(range(256)) - set(printable))
    codepoint_to_byte = {byte: byte for byte in printable} | dict(
        enumerate(unprintable, 256)
    )
    merged = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    if np.any(np.diff([model["vocab"][token] for token in merged]) <= 0):
        return None
    tokens = [*map(chr, codepoint_to_byte), *merged]
    return {
        token.translate(codepoint_to_byte).encode("latin-1"): model["vocab"][token]
        for token in tokens
    }


def _pieces(
    doc_ids: pa.Array, ids: np.ndarray, n_tokens: np.ndarray, max_tokens: int
) -> pa.RecordBatch:
    n_pieces = -(-n_tokens // max_tokens)
    doc_idx = np.repeat(np.arange(len(n_tokens)), n_pieces)
    piece_idx = blocks.concat_ranges(np.zeros_like(n_pieces), n_pieces)
    end = n_tokens[doc_idx] - (n_pieces[doc_idx] - 1 - piece_idx) * max_tokens
    length = np.minimum(end, max_tokens)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": end - length,
            "length": length,
            "ids": blocks.to_binary_array(ids, blocks.lengths_to_offsets(length)),
        }
    )
