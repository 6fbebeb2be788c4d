"""The Porter stemming algorithm, as published in Program 14(3), 1980.

Words repeat, so a worker stems each distinct word once and uses Arrow dictionary encoding to map
the result to all its occurrences. This is about ten times faster than regular expressions in the
JVM, which must apply every step to every occurrence.
"""

from __future__ import annotations

import re
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

# Suffix rules for steps 1a, 2, 3 and 4, in the order given in the paper.
STEP_1A = {"sses": "ss", "ies": "i", "ss": "ss", "s": ""}
STEP_2 = {
    "ational": "ate",
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "izer": "ize",
    "abli": "able",
    "alli": "al",
    "entli": "ent",
    "eli": "e",
    "ousli": "ous",
    "ization": "ize",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "iveness": "ive",
    "fulness": "ful",
    "ousness": "ous",
    "aliti": "al",
    "iviti": "ive",
    "biliti": "ble",
}
STEP_3 = {
    "icate": "ic",
    "ative": "",
    "alize": "al",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
}
STEP_4 = dict.fromkeys(
    "al ance ence er ic able ible ant ement ment ent ion ou ism ate iti ous ive ize".split(),
    "",
)

# Size of each worker process's LRU stem cache, which persists across tasks.
REMEMBERED_WORDS = 500_000
# Longer words are not cached: they rarely repeat and would make memory use depend on the input.
_LONGEST_REMEMBERED = 40

_PLAIN_WORD = re.compile("[a-z]{3,}")
# A y is a consonant at the start of a word or after a vowel. It is marked as Y during stemming.
_CONSONANT_Y = re.compile("(^|[aeiouy])y")
_VOWEL = re.compile("[aeiouy]")
_VOWEL_THEN_CONSONANT = re.compile("[aeiouy][^aeiouy]")
# Stems of measure 1 ending in consonant-vowel-consonant, but not in w, x or y: "hop", "fil".
_SHORT_STEM = re.compile("[^aeiouy]+[aeiouy][^aeiouywxY]")


def _measure(stem: str) -> int:
    return len(_VOWEL_THEN_CONSONANT.findall(stem))


def _make_suffix_step(rules: dict[str, str], min_measure: int):
    """Build a stemming step that tries only the rule for the longest matching suffix."""
    suffixes = tuple(sorted(rules, key=len, reverse=True))

    def apply_step(word: str) -> str:
        if not word.endswith(suffixes):
            return word
        suffix = next(filter(word.endswith, suffixes))
        stem = word.removesuffix(suffix)
        if _measure(stem) < min_measure or (suffix == "ion" and stem[-1] not in "st"):
            return word
        return stem + rules[suffix]

    return apply_step


def _strip_ed_or_ing(word: str) -> str:
    if not word.endswith(("ed", "ing")):
        return word
    if word.endswith("eed"):
        return word[:-1] if _measure(word[:-3]) else word
    stem = word[:-2] if word.endswith("ed") else word[:-3]
    if not _VOWEL.search(stem):
        return word
    if stem.endswith(("at", "bl", "iz")) or _SHORT_STEM.fullmatch(stem):
        return stem + "e"
    ends_with_double = stem[-2:].lower() == stem[-1].lower() * 2
    return stem[:-1] if ends_with_double and stem[-1] not in "aeiouylsz" else stem


def _replace_y_with_i(word: str) -> str:
    return word[:-1] + "i" if word[-1] in "yY" and _VOWEL.search(word[:-1]) else word


def _normalise_ending(word: str) -> str:
    if (
        word.endswith("e")
        and _measure(word[:-1])
        and not _SHORT_STEM.fullmatch(word[:-1])
    ):
        word = word[:-1]
    return word[:-1] if word.endswith("ll") and _measure(word) > 1 else word


_STEPS = (
    _make_suffix_step(STEP_1A, 0),
    _strip_ed_or_ing,
    _replace_y_with_i,
    _make_suffix_step(STEP_2, 1),
    _make_suffix_step(STEP_3, 1),
    _make_suffix_step(STEP_4, 2),
    _normalise_ending,
)


def stem_word(word: str) -> str:
    """Stem a word of three or more letters a-z. Any other token is returned unchanged."""
    if not _PLAIN_WORD.fullmatch(word):
        return word
    if "y" in word:
        word = _CONSONANT_Y.sub(r"\1Y", word)
    for step in _STEPS:
        word = step(word)
    return word.lower()


@lru_cache(REMEMBERED_WORDS)
def _cached_stem(word: str) -> str:
    return stem_word(word)


def _stem_lists(token_lists: pa.Array) -> pa.Array:
    """Stem a batch of token lists, converting only plain words to Python strings.

    Links, handles, hashtags and numbers stay in Arrow unchanged.
    """
    encoded = token_lists.values.dictionary_encode()
    tokens = encoded.dictionary
    is_plain = pc.match_substring_regex(tokens, f"^{_PLAIN_WORD.pattern}$")
    stems = [
        _cached_stem(word) if len(word) <= _LONGEST_REMEMBERED else stem_word(word)
        for word in tokens.filter(is_plain).to_numpy(zero_copy_only=False).tolist()
    ]
    stemmed = pc.replace_with_mask(tokens, is_plain, pa.array(stems, tokens.type))
    return pa.ListArray.from_arrays(token_lists.offsets, stemmed.take(encoded.indices))


def stem_tokens(tokens: Column) -> Column:
    """Stem each token in an array column. Returns an empty array for null input."""

    @F.arrow_udf(ArrayType(StringType()))
    def porter_stems(token_lists: pa.Array) -> pa.Array:
        return _stem_lists(token_lists)

    return porter_stems(tokens)
