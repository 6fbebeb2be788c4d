"""Dense features for toxicity classification, and the lexicon used to compute them."""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from moodwire.llm import blocks
from moodwire.llm.blocks import TextBlock, WordSpans

# Common English insults. Terms in other languages are learned from labelled documents.
SEED_INSULTS = """
    asshole bastard bitch cretin dumb dumbass idiot idiots imbecile jerk loser losers moron morons
    pathetic scum scumbag stupid worthless
""".split()
# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = (
    "you your yours yourself u ur du dich dir dein deine tu toi vous tú usted".split()
)

# Log-likelihood ratio thresholds for minimal, strong and decisive evidence that a term is toxic.
EVIDENCE_LEVELS = (4.0, 9.0, 20.0)
# Assumed fraction of toxic documents among those that contain a truly toxic term.
_TERM_PRECISION = 0.9
_STEM_BYTES = 6
_STEM_SALT = np.uint64(0x5354454D)

# Leetspeak characters and the letters they replace. `*` and `#` only mask a letter.
_DISGUISES, _DISGUISED = "013457@$!", "oieastasi"
_OBFUSCATION_BYTES = blocks.byte_class(_DISGUISES + "*#")
_DEOBFUSCATION_TABLE = np.frombuffer(
    bytes.maketrans(_DISGUISES.encode(), _DISGUISED.encode()), np.uint8
)
_PUNCTUATION = blocks.byte_class(string.punctuation)
_OUTBURSTS = blocks.byte_class("!?")
# UTF-8 lead byte and sequence length for Latin-1 symbols, general punctuation and emoji.
_SYMBOL_LENGTH_BY_LEAD_BYTE = {0xC2: 2, 0xE2: 3, 0xF0: 4}


def evidence_weights(toxic_share: float) -> tuple[float, float]:
    """Return the contributions of a toxic and a clean document to a term's log-likelihood ratio."""
    precision = max(_TERM_PRECISION, (1 + toxic_share) / 2)
    return math.log(precision / toxic_share), math.log(
        (1 - precision) / (1 - toxic_share)
    )


@dataclass(frozen=True)
class Lexicon:
    """Word and stem hashes with their toxic and clean document frequencies."""

    terms: np.ndarray
    n_toxic: np.ndarray
    n_clean: np.ndarray
    toxic_share: float
    seed_words: Sequence[str] = tuple(SEED_INSULTS)

    def evidence(self, terms: np.ndarray, doc_labels: np.ndarray | None) -> np.ndarray:
        """Return each term's evidence, leaving out its own document if `doc_labels` is given."""
        toxic_weight, clean_weight = evidence_weights(self.toxic_share)
        indices = pc.index_in(terms, pa.array(self.terms)).fill_null(-1).to_numpy()
        known = np.flatnonzero(indices >= 0)
        result = np.zeros(len(terms))
        result[known] = (self.n_toxic * toxic_weight + self.n_clean * clean_weight)[
            indices[known]
        ]
        if doc_labels is not None:
            result[known] -= np.where(
                doc_labels[known] == 1, toxic_weight, clean_weight
            )
        return np.where(result >= EVIDENCE_LEVELS[0], result, 0.0)


class NormalisedWords:
    """The words of a block, lower-cased and with obfuscations such as `1d!ot` decoded."""

    def __init__(self, block: TextBlock):
        lower = block.unicode_lower()
        is_letter = lower.is_in(blocks.LETTERS)
        for lead_byte, length in _SYMBOL_LENGTH_BY_LEAD_BYTE.items():
            is_letter[
                np.flatnonzero(lower.data == lead_byte)[:, None] + np.arange(length)
            ] = False
        positions = np.flatnonzero(lower.is_in(_OBFUSCATION_BYTES))
        after_letter = is_letter[positions - 1] & ~np.isin(positions, lower.offsets)
        before_letter = is_letter.take(positions + 1, mode="clip") & ~np.isin(
            positions + 1, lower.offsets
        )
        is_digit = blocks.DIGITS[lower.data[positions]]
        positions = positions[
            np.where(
                is_digit, after_letter | before_letter, after_letter & before_letter
            )
        ]
        data = lower.data.copy()
        data[positions], is_letter[positions] = (
            _DEOBFUSCATION_TABLE[data[positions]],
            True,
        )

        self.words: WordSpans = TextBlock(data, lower.offsets).words(is_letter)
        self.hashes = self.words.hashes()
        self.stems = self.words.hashes(_STEM_BYTES) ^ _STEM_SALT
        self.n_masks = np.diff(np.searchsorted(positions, lower.offsets))


def count_terms_by_label(block: TextBlock, labels: np.ndarray) -> pa.Table:
    """Count the toxic and total documents that contain each `term`."""
    tokens = NormalisedWords(block)
    doc_indices = np.tile(blocks.offsets_to_row_indices(tokens.words.offsets), 2)
    terms = np.concatenate([tokens.hashes, tokens.stems]).view(np.int64)
    doc_terms = pa.table(
        {"term": terms, "text": doc_indices, "label": labels[doc_indices]}
    )
    doc_terms = doc_terms.group_by(doc_terms.column_names, use_threads=False).aggregate(
        []
    )
    aggregations = [("label", "sum"), ([], "count_all")]
    counts = doc_terms.group_by("term", use_threads=False).aggregate(aggregations)
    return counts.rename_columns({"label_sum": "n_toxic", "count_all": "n_docs"})


def compute_dense_features(
    block: TextBlock, lexicon: Lexicon, labels: np.ndarray | None = None
) -> dict[str, np.ndarray]:
    """Compute the features of each text. Pass `labels` if the lexicon was fitted on these texts."""
    tokens = NormalisedWords(block)
    offsets = tokens.words.offsets
    doc_indices = blocks.offsets_to_row_indices(offsets)
    n_words = np.maximum(np.diff(offsets), 1)
    n_bytes = np.maximum(np.diff(block.offsets), 1)
    doc_labels = None if labels is None else labels[doc_indices]

    is_insult = _is_in_word_list(tokens, lexicon.seed_words)
    features = {"seed_density": blocks.reduce_rows(is_insult, offsets) / n_words}
    for unit, terms in (("word", tokens.hashes), ("stem", tokens.stems)):
        evidence = lexicon.evidence(terms, doc_labels)
        features[f"{unit}_evidence_peak"] = blocks.reduce_rows(
            evidence, offsets, np.maximum
        )
        features[f"{unit}_evidence_density"] = (
            blocks.reduce_rows(evidence, offsets) / n_words
        )
        for level in EVIDENCE_LEVELS:
            n_hits = blocks.reduce_rows(evidence >= level, offsets)
            features[f"{unit}_density_{level:g}"] = n_hits / n_words
        is_insult = is_insult | (evidence >= EVIDENCE_LEVELS[1])

    is_pronoun = _is_in_word_list(tokens, SECOND_PERSON)
    n_upper, n_punctuation, n_emphasis = block.byte_counts(
        blocks.UPPERCASE, _PUNCTUATION, _OUTBURSTS
    )
    proximity = _insult_proximity(is_insult, is_pronoun, doc_indices)
    return features | {
        "n_insults": blocks.reduce_rows(is_insult, offsets),
        "insult_density": blocks.reduce_rows(is_insult, offsets) / n_words,
        "second_person_density": blocks.reduce_rows(is_pronoun, offsets) / n_words,
        "second_person_proximity": blocks.reduce_rows(proximity, offsets, np.maximum),
        "capital_rate": n_upper / n_bytes,
        "punctuation_rate": n_punctuation / n_bytes,
        "outburst_rate": n_emphasis / n_words,
        "obfuscation_rate": tokens.n_masks / n_words,
    }


def _is_in_word_list(tokens: NormalisedWords, words: Sequence[str]) -> np.ndarray:
    word_hashes = pa.array(NormalisedWords(TextBlock.of([" ".join(words)])).hashes)
    return pc.is_in(tokens.hashes, word_hashes).to_numpy(zero_copy_only=False)


def _insult_proximity(
    is_insult: np.ndarray, is_pronoun: np.ndarray, doc_indices: np.ndarray
) -> np.ndarray:
    """Return the inverse word distance of each consecutive insult/pronoun pair, in either order."""
    positions = np.flatnonzero(is_insult | is_pronoun)
    left, right = positions[:-1], positions[1:]
    is_pair = (is_insult[left] != is_insult[right]) & (
        doc_indices[left] == doc_indices[right]
    )
    proximity = np.zeros(len(doc_indices))
    proximity[left[is_pair]] = 1 / (right - left)[is_pair]
    return proximity
