"""Parse a web page into a tree of block-level elements with text blocks as leaves."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

from moodwire.llm.page_names import BOILERPLATE_WORDS, HIDDEN, extract_element_names

ROOT, TEXT = "#root", "#text"
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = frozenset(
    [ROOT, *"body div section article main td center form".split()]
)

# Block-level HTML elements, and elements whose content is not rendered as text.
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup legend li main menu nav ol p pre search section
    summary table td th tr ul""".split()
)
_SKIPPED_TAGS = frozenset(
    """audio button canvas datalist iframe noscript object script select style svg template
    textarea title video""".split()
)
# Open elements that each start tag implicitly closes, up to the nearest enclosing list or table.
_IMPLIED_END_TAGS = {"li": {"li"}, "tr": {"tr"}}
_IMPLIED_END_TAGS |= dict.fromkeys(["dd", "dt"], {"dd", "dt"}) | dict.fromkeys(
    ["td", "th"], {"td", "th"}
)
_SCOPE_TAGS = frozenset("ul ol menu dl table".split())
# Void elements and document-level wrappers.
_NON_INLINE_TAGS = frozenset(
    "area base br col embed head hr html img input link meta param source track wbr".split()
)


@dataclass
class Node:
    """An element with name tokens from its class, id and role, or a `TEXT` block with its text."""

    tag: str
    parent: int
    depth: int
    names: tuple[str, ...] = ()
    text: str = ""
    link_chars: int = 0


def parse_page(html: str) -> list[Node]:
    """Return the nodes in document order, starting with `ROOT`. Malformed HTML still yields a tree.

    Character references are decoded, and whitespace within a block is collapsed to single spaces.
    """
    builder = _TreeBuilder()
    # Treat unknown marked sections as comments, as browsers do; Python's parser may fail on them.
    builder.feed(html.replace("<![", "<!"))
    builder.close()
    builder.end_block()
    return builder.nodes


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.nodes = [Node(ROOT, -1, 0)]
        self._open, self._n_open = [0], Counter()
        self._pieces, self._link_chars = [], 0
        self._link_depth = 0
        self._unshown, self._unshown_depth = "", 0
        self._hidden, self._hidden_depth = "", 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._unshown_depth:
            self._unshown_depth += tag == self._unshown
        elif tag in _SKIPPED_TAGS:
            self._unshown, self._unshown_depth = tag, 1
        elif tag in _BLOCK_TAGS:
            self._start_element(tag, extract_element_names(tag, attrs))
        elif tag == "br":
            self._pieces.append(" ")
        elif tag == "hr":
            self.end_block()
        elif tag not in _NON_INLINE_TAGS:
            self._start_inline(tag, extract_element_names(tag, attrs))
            if tag == "a" and any(name == "href" for name, _ in attrs):
                self._link_depth = len(self._open)

    def handle_endtag(self, tag: str) -> None:
        if self._unshown_depth:
            self._unshown_depth -= tag == self._unshown
        elif self._n_open[tag]:
            self.end_block()
            while self._close_innermost() != tag:
                pass
        else:
            if self._hidden_depth and tag == self._hidden:
                self._hidden_depth -= 1
            if tag == "a":
                self._link_depth = 0

    def handle_data(self, data: str) -> None:
        if not self._unshown_depth and not self._hidden_depth:
            self._pieces.append(data)
            self._link_chars += len(data.strip()) if self._link_depth else 0

    def end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            link_chars = min(self._link_chars, len(text))
            self.nodes.append(
                Node(TEXT, self._open[-1], len(self._open), (), text, link_chars)
            )
        self._pieces, self._link_chars, self._hidden_depth = [], 0, 0

    def _start_element(self, tag: str, names: tuple[str, ...]) -> None:
        self.end_block()
        self._end_implied(tag)
        self.nodes.append(Node(tag, self._open[-1], len(self._open), names))
        self._open.append(len(self.nodes) - 1)
        self._n_open[tag] += 1

    def _start_inline(self, tag: str, names: tuple[str, ...]) -> None:
        """Handle an inline start tag, creating a node for a label or boilerplate between blocks.

        Within a text block, the element stays part of that block. If it is hidden, text is skipped
        until its end tag or the end of the block, so an unclosed tag cannot hide the whole page.
        """
        is_boilerplate = tag == "label" or not BOILERPLATE_WORDS.isdisjoint(names)
        if self._hidden_depth:
            self._hidden_depth += tag == self._hidden
        elif self._n_open[tag] or (is_boilerplate and self._is_between_blocks()):
            self._start_element(tag, names)
        elif HIDDEN in names:
            self._hidden, self._hidden_depth = tag, 1

    def _is_between_blocks(self) -> bool:
        has_text = any(fragment.strip() for fragment in reversed(self._pieces))
        return not has_text and self.nodes[self._open[-1]].tag in CONTAINER_TAGS

    def _end_implied(self, tag: str) -> None:
        innermost_tag = self.nodes[self._open[-1]].tag
        if innermost_tag == "p" or (innermost_tag in HEADING_TAGS and tag != "div"):
            self._close_innermost()
        for i in reversed(self._open) if tag in _IMPLIED_END_TAGS else ():
            if self.nodes[i].tag in _IMPLIED_END_TAGS[tag]:
                self.handle_endtag(self.nodes[i].tag)
                break
            if self.nodes[i].tag in _SCOPE_TAGS:
                break

    def _close_innermost(self) -> str:
        tag = self.nodes[self._open.pop()].tag
        self._n_open[tag] -= 1
        if self._link_depth > len(self._open):
            self._link_depth = 0
        return tag
