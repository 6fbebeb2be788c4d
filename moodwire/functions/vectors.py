"""Shuffle-free vocabulary lookup and vectorisation of post terms.

An explode and join would need a shuffle to regroup the terms by post, and would be stateful in a
streaming query. Instead, these functions look up whole Arrow batches against a broadcast
vocabulary. When chained directly after `stem_tokens`, they share its JVM-to-Python round trip.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

# Vocabulary size is capped because it is part of the model and is broadcast to every executor.
MAX_VOCABULARY_SIZE = 2_000_000

WEIGHTINGS = ("tfidf", "count", "presence")
_BAG_FIELDS = {
    "indices": ArrayType(IntegerType()),
    "terms": ArrayType(StringType()),
    "counts": ArrayType(IntegerType()),
    "weights": ArrayType(DoubleType()),
    "n_known": IntegerType(),
    "n_unknown": IntegerType(),
    "weight_sum": DoubleType(),
}


@dataclass(frozen=True)
class Vocabulary:
    """Distinct terms in index order, each with a weight such as its inverse document frequency."""

    terms: Sequence[str]
    weights: Sequence[float]

    def __post_init__(self) -> None:
        if len(self.terms) != len(self.weights):
            raise ValueError("A vocabulary needs exactly one weight per term")
        if len(self.terms) > MAX_VOCABULARY_SIZE:
            raise ValueError(
                f"A vocabulary may hold at most {MAX_VOCABULARY_SIZE:,} terms"
            )

    def __len__(self) -> int:
        return len(self.terms)

    def broadcast(self) -> Broadcast:
        arrays = pa.array(self.terms, pa.string()), np.asarray(self.weights, np.float64)
        return SparkSession.active().sparkContext.broadcast(arrays)


class _TermMatrix(NamedTuple):
    """A batch's sparse document-term matrix in COO format, sorted by post and then term."""

    post: np.ndarray
    term: np.ndarray
    occurrences: np.ndarray
    tfidf: np.ndarray


def find_term_occurrences(
    term_lists: pa.Array, terms: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the list index and term index of each occurrence of `terms` in `term_lists`."""
    term_idx = pc.index_in(term_lists.flatten(), value_set=terms)
    post_idx = pc.list_parent_indices(term_lists).filter(term_idx.is_valid()).to_numpy()
    return post_idx, term_idx.drop_null().to_numpy()


def _build_term_matrix(
    term_lists: pa.Array, terms: pa.Array, weights: np.ndarray
) -> _TermMatrix:
    rows, cols = find_term_occurrences(term_lists, terms)
    n_cols = max(len(terms), 1)
    keys, counts = np.unique(rows * n_cols + cols, return_counts=True)
    post_idx, term_idx = np.divmod(keys, n_cols)
    return _TermMatrix(
        post_idx,
        term_idx,
        counts,
        weights[term_idx] * (counts / np.bincount(rows)[post_idx]),
    )


def _group_values_by_post(
    post_idx: np.ndarray, n_posts: int, values: np.ndarray | pa.Array
) -> pa.Array:
    offsets = np.searchsorted(post_idx, np.arange(n_posts + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def bag_of_terms(terms: Column, vocabulary: Vocabulary, *fields: str) -> Column:
    """Return a bag-of-words struct with the requested `fields` for each post.

    Array fields, with one element per distinct in-vocabulary term, in index order:
      indices, terms, counts  the term's vocabulary index, text and occurrence count
      weights                 the term's weight times its term frequency (count / `n_known`)
    Scalar fields:
      n_known, n_unknown      the number of in-vocabulary and out-of-vocabulary occurrences
      weight_sum              the sum of term weights over all in-vocabulary occurrences
    """
    broadcast_vocab = vocabulary.broadcast()

    @F.arrow_udf(StructType([StructField(name, _BAG_FIELDS[name]) for name in fields]))
    def term_bags(term_lists: pa.Array) -> pa.Array:
        vocab_terms, weights = broadcast_vocab.value
        post_idx, term_idx, counts, tfidf = _build_term_matrix(
            term_lists, vocab_terms, weights
        )
        n_posts = len(term_lists)
        n_known = np.bincount(post_idx, counts, n_posts).astype(np.int32)
        field_builders = {
            "indices": lambda: _group_values_by_post(
                post_idx, n_posts, term_idx.astype(np.int32)
            ),
            "terms": lambda: _group_values_by_post(
                post_idx, n_posts, vocab_terms.take(term_idx)
            ),
            "counts": lambda: _group_values_by_post(
                post_idx, n_posts, counts.astype(np.int32)
            ),
            "weights": lambda: _group_values_by_post(post_idx, n_posts, tfidf),
            "n_known": lambda: n_known,
            "n_unknown": lambda: np.diff(term_lists.offsets).astype(np.int32) - n_known,
            "weight_sum": lambda: np.bincount(
                post_idx, counts * weights[term_idx], n_posts
            ).astype(float),
        }
        return pa.StructArray.from_arrays(
            [field_builders[name]() for name in fields], names=fields
        )

    return term_bags(terms)


def vector_size(vocabularies: Sequence[Vocabulary]) -> int:
    """Return the size of a `feature_vector`: at least 1, since Spark ML rejects empty vectors."""
    return max(sum(map(len, vocabularies)), 1)


def feature_vector(
    term_cols: Sequence[Column],
    vocabularies: Sequence[Vocabulary],
    weighting: str = "tfidf",
) -> Column:
    """Build a sparse Spark ML vector from several term array columns, each with its own vocabulary.

    Each column is weighted independently, and the feature blocks are concatenated in order.
    """
    if weighting not in WEIGHTINGS:
        raise ValueError(
            f"The weighting must be one of {WEIGHTINGS}, got {weighting!r}"
        )
    broadcast_vocabs = [vocabulary.broadcast() for vocabulary in vocabularies]
    offsets = np.cumsum([0, *map(len, vocabularies)])
    size = vector_size(vocabularies)

    @F.arrow_udf(VectorUDT())
    def term_vectors(*blocks: pa.Array) -> pa.Array:
        matrices = [
            _build_term_matrix(block, *vocab.value)
            for block, vocab in zip(blocks, broadcast_vocabs)
        ]
        post_idx = np.concatenate([m.post for m in matrices])
        feature_idx = np.concatenate(
            [m.term + offset for m, offset in zip(matrices, offsets)]
        )
        values = np.concatenate(
            [m.tfidf if weighting == "tfidf" else m.occurrences for m in matrices]
        )
        if weighting == "presence":
            values = np.sign(values)
        order = np.argsort(post_idx, kind="stable")
        n_posts = len(blocks[0])
        fields = {
            "type": np.zeros(n_posts, np.int8),
            "size": np.full(n_posts, size, np.int32),
            "indices": _group_values_by_post(
                post_idx[order], n_posts, feature_idx[order].astype(np.int32)
            ),
            "values": _group_values_by_post(
                post_idx[order], n_posts, values[order].astype(float)
            ),
        }
        return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))

    return term_vectors(*term_cols)
