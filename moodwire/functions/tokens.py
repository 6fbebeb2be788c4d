"""Regex tokenizer for post text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rules are tried in order at each position. Possessive quantifiers keep Java's regex engine from
# recursing, so long texts cannot overflow the stack. Standalone ASCII punctuation is dropped.
TOKEN_RULES = {
    "link": r"https?://\P{IsWhite_Space}++",
    "handle or tag": r"[@#][\p{L}0-9_]++",
    "word": r"\p{L}++(?:['-]\p{L}++)*+",
    "number": r"[0-9]++(?:[.,][0-9]++)*+",
    "emoticon": r"[:;=]-?[()dp]|<3",
    "other symbol": r"[^\p{IsWhite_Space}\p{Punct}]",
}
# The negative lookahead avoids trying every rule at each space.
_TOKEN_PATTERN = "(?! )(?:" + "|".join(TOKEN_RULES.values()) + ")"


def tokenize(text: Column) -> Column:
    """Split text into lowercase tokens, in order. Returns an empty array for null text.

    Links, handles, hashtags, contractions, numbers and emoticons are kept as single tokens.
    """
    return F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(_TOKEN_PATTERN), 0
    )
