"""Extract lowercase name tokens from the attributes and custom tags of HTML elements."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import lru_cache

HIDDEN = "hidden"
# Class name keywords that indicate boilerplate and main content, respectively.
BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs byline
    comment comments complementary consent contentinfo cookie cookies copyright dialog discussion
    disqus foot footer gdpr header hidden legal login masthead menu meta modal nav navbar navigation
    newsletter notice pager pagination popup promo recommended related replies reply respond
    responses search share sharing side sidebar signup social sponsor sponsored subscribe tags
    toolbar topbar widget""".split()
)
CONTENT_WORDS = frozenset("article content entry main post prose story".split())

_NAMING_ATTRIBUTES = frozenset("class id role itemprop".split())
_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_BOILERPLATE_PATTERN = "|".join(sorted(BOILERPLATE_WORDS))
# Compound names with no separator, such as `topnav` or `commentlist`.
_COMPOUND_PATTERN = re.compile(
    f"(?:bottom|global|left|main|page|right|site|sub|top|user)?({_BOILERPLATE_PATTERN})"
    f"(?:{_BOILERPLATE_PATTERN}|area|bar|block|box|by.+|container|form|links|list|slot|unit|wrap|wrapper)?"
)
# Classes that describe a topic or state, such as `tag-social`, do not identify the element's role.
_QUALIFIER_PATTERN = re.compile(
    r"(?:category|has|no|tag|with|without)[-_].*|.*[-_](?:closed|enabled|open)"
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_MAX_LABEL_WORDS = 2


def extract_element_names(
    tag: str, attributes: Sequence[tuple[str, str | None]]
) -> tuple[str, ...]:
    """Return the distinct words in an element's naming attributes, short label and custom tag.

    The result includes `HIDDEN` if the element is hidden.
    """
    phrases = [tag] if "-" in tag else []
    for attribute, value in attributes:
        phrases += _extract_phrases(attribute, value or "")
    return tuple(
        dict.fromkeys(word for phrase in phrases for word in _split_words(phrase))
    )


def _extract_phrases(attribute: str, value: str) -> Iterator[str]:
    if attribute in _NAMING_ATTRIBUTES:
        yield from (
            name for name in value.split() if not _QUALIFIER_PATTERN.fullmatch(name)
        )
    elif attribute == "aria-label" and len(value.split()) <= _MAX_LABEL_WORDS:
        yield value
    elif attribute == HIDDEN or (attribute, value) == ("aria-hidden", "true"):
        yield HIDDEN
    elif attribute == "style" and _HIDDEN_STYLE_PATTERN.search(value):
        yield HIDDEN


@lru_cache(maxsize=4_096)
def _split_words(phrase: str) -> tuple[str, ...]:
    words = map(str.lower, _WORD_PATTERN.findall(phrase))
    return tuple(
        match[1] if (match := _COMPOUND_PATTERN.fullmatch(word)) else word
        for word in words
    )
