"""Extract features for each node of a page. The model learns their weights."""

from __future__ import annotations

import re

from moodwire.llm.page_names import BOILERPLATE_WORDS, CONTENT_WORDS
from moodwire.llm.page_tree import CONTAINER_TAGS, HEADING_TAGS, ROOT, TEXT, Node

# Tags and section titles that typically mark the boilerplate around an article.
_BOILERPLATE_TAGS = frozenset(
    "nav aside footer header form label menu dialog search address".split()
)
_BOILERPLATE_TITLE_PATTERN = re.compile(
    r"(?:(?:\d+ |reader |user )?comments|\d+ (?:comment|responses?|repl(?:y|ies))|advertisement"
    r"|leave a (?:comment|reply)|(?:related|sponsored) (?:articles|content|links|posts|stories))"
    r"(?: \(\d+\))?:?",
    re.IGNORECASE,
)
_MIN_PARAGRAPH_CHARS = 40


def extract_node_features(nodes: list[Node]) -> list[list[str]]:
    """Return the feature names for each node.

    Features cover the tag, element names, text length and link density, plus the node's `region`
    according to the markup and its `position` relative to the main content container.
    """
    chars = _subtree_sums(nodes, [len(node.text) for node in nodes])
    link_chars = _subtree_sums(nodes, [node.link_chars for node in nodes])
    h1_counts = _subtree_sums(nodes, [node.tag == "h1" for node in nodes])
    regions = _classify_regions(
        nodes, [n - linked for n, linked in zip(chars, link_chars)], h1_counts
    )
    positions = _classify_positions(nodes, regions, h1_counts)
    has_content_markup = "article" in regions or "story" in regions

    features = []
    for i, node in enumerate(nodes):
        element = nodes[node.parent] if node.tag == TEXT else node
        tag = (
            "subheading"
            if element.tag in HEADING_TAGS and element.tag != "h1"
            else element.tag
        )
        node_type = "text" if node.tag == TEXT else "element"
        region = (
            "outside" if regions[i] == "plain" and has_content_markup else regions[i]
        )
        link_density = min(4 * link_chars[i] // chars[i], 3) if chars[i] else "empty"
        node_features = [
            f"{node_type} {tag}",
            f"in {region}",
            f"{node_type} in {region} at {positions[i]}",
            f"{tag} in {region}",
            f"{tag} at {positions[i]}",
            f"{node_type} links {link_density}",
            f"{tag} links {link_density}",
            f"{node_type} length {min(chars[i].bit_length() // 2, 6)} in {region}",
        ]
        if h1_counts[i]:
            node_features.append(f"headline at {positions[i]}")
        features.append(node_features + [f"name {name}" for name in node.names])
    return features


def _subtree_sums(nodes: list[Node], values: list[int]) -> list[int]:
    sums = list(values)
    for i in range(len(nodes) - 1, 0, -1):
        sums[nodes[i].parent] += sums[i]
    return sums


def _classify_regions(
    nodes: list[Node], non_link_chars: list[int], h1_counts: list[int]
) -> list[str]:
    """Label each node article, story, lead (article header), furniture (boilerplate) or plain."""
    main_counts = _subtree_sums(nodes, [node.tag == "main" for node in nodes])
    regions = ["plain"]
    title_matches = _find_boilerplate_by_title(nodes)
    for i, node in enumerate(nodes[1:], 1):
        region = regions[node.parent]
        if region != "furniture" and node.tag not in (TEXT, "body"):
            # A main content wrapper is not boilerplate, even with a name such as `has-sidebar`.
            wraps_content = main_counts[i] or (
                h1_counts[i] and 3 * non_link_chars[i] > non_link_chars[0]
            )
            is_header = node.tag == "header" or "header" in node.names
            is_boilerplate = (
                node.tag in _BOILERPLATE_TAGS
                or not BOILERPLATE_WORDS.isdisjoint(node.names)
            )
            if is_header and region != "plain":
                region = "lead"
            elif (is_boilerplate or i in title_matches) and (
                node.tag == "header" or not wraps_content
            ):
                region = "furniture"
            elif node.tag == "article":
                region = "article"
            elif region == "plain" and (
                node.tag == "main" or CONTENT_WORDS & {*node.names}
            ):
                region = "story"
        regions.append(region)
    return regions


def _find_boilerplate_by_title(nodes: list[Node]) -> set[int]:
    """Return indices of elements that start with a title or heading such as `3 comments`."""
    matches = set()
    for i, node in enumerate(nodes):
        if node.parent == i - 1 and _BOILERPLATE_TITLE_PATTERN.fullmatch(node.text):
            element = nodes[node.parent]
            is_section_heading = (
                element.tag in HEADING_TAGS - {"h1"} and element.parent == i - 2
            )
            matches.add(element.parent if is_section_heading else node.parent)
    return matches


def _classify_positions(
    nodes: list[Node], regions: list[str], h1_counts: list[int]
) -> list[str]:
    """Label each node's position relative to the main content container.

    Positions are `around` (an ancestor), `inside`, `twin` (in a sibling with the same tag and
    names), `before` and `after`. Other siblings are `just before` or `just after`, and text in
    another container within the main one is `nested`.
    """
    main_idx = _find_main_container(nodes, regions, h1_counts)
    positions = ["before" if i < main_idx else "after" for i in range(len(nodes))]
    ancestor = nodes[main_idx].parent
    while ancestor >= 0:
        positions[ancestor], ancestor = "around", nodes[ancestor].parent
    positions[main_idx] = "inside"
    for i, node in enumerate(nodes[1:], 1):
        parent_pos = positions[node.parent]
        if parent_pos != "around":
            positions[i] = (
                "nested" if parent_pos == "inside" and node.tag == "div" else parent_pos
            )
        elif node.parent == nodes[main_idx].parent and i != main_idx:
            matches_main = (node.tag, node.names) == (
                nodes[main_idx].tag,
                nodes[main_idx].names,
            )
            if matches_main and (node.names or node.tag == "section"):
                positions[i] = "twin"
            elif nodes[node.parent].tag not in (ROOT, "body", "tr"):
                positions[i] = f"just {positions[i]}"
    return positions


def _find_main_container(
    nodes: list[Node], regions: list[str], h1_counts: list[int]
) -> int:
    """Return the index of the container with the most body text.

    Text is weighted higher if its container has an `h1` or if it is inside an article.
    """
    containers = [0] * len(nodes)
    scores = [0.0] * len(nodes)
    for i, node in enumerate(nodes[1:], 1):
        containers[i] = i if node.tag in CONTAINER_TAGS else containers[node.parent]
        if node.text and regions[i] != "furniture":
            n_chars = len(node.text) - node.link_chars
            boost = (3 if h1_counts[containers[i]] else 1) * (
                3 if regions[i] == "article" else 1
            )
            scores[containers[i]] += (
                boost * n_chars * min(n_chars / _MIN_PARAGRAPH_CHARS, 1)
            )
    return max(range(len(nodes)), key=scores.__getitem__)
