"""Extract the main text of web pages using a graphical model over each page's DOM tree.

Each text block is classified as content or boilerplate, and an element is content if any block
within it is. Nodes are classified jointly, so a short line inside an article is kept while a long
comment next to it is dropped.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwire.llm import blocks
from moodwire.llm.page_features import extract_node_features
from moodwire.llm.page_tree import TEXT, Node, parse_page
from moodwire.llm.tree_model import Forest, TreeModel, fit_tree_model

BLOCK_SEPARATOR = "\n\n"
MAX_TRAINING_PAGES = 2_000

_MIN_FEATURE_NODES = 3
_LABELLED_NODES_SCHEMA = (
    "ARRAY<STRUCT<up: BIGINT, depth: BIGINT, is_text: BOOLEAN, features: ARRAY<STRING>, "
    "state: BIGINT>>"
)


@dataclass(frozen=True)
class MainTextExtractor:
    """A fitted tree model and its feature names."""

    features: pa.Array
    model: TreeModel

    def content_probabilities(self, pages: Sequence[list[Node]]) -> list[np.ndarray]:
        """Return each node's marginal probability of being content, as one array per page."""
        marginals, _ = self.model.marginals(
            _build_forest(_build_node_columns(pages), self.features)
        )
        return np.split(marginals, np.cumsum([len(nodes) for nodes in pages])[:-1])

    def main_texts(self, htmls: Sequence[str]) -> Iterator[str]:
        pages = [parse_page(html) for html in htmls]
        for nodes, probabilities in zip(pages, self.content_probabilities(pages)):
            content_blocks = (
                nodes[i].text for i in np.flatnonzero(probabilities >= 0.5)
            )
            yield BLOCK_SEPARATOR.join(filter(None, content_blocks))


def fit_extractor(
    labelled_pages: DataFrame, max_training_pages: int = MAX_TRAINING_PAGES
) -> MainTextExtractor:
    """Fit an extractor on at most `max_training_pages` distinct rows of `html` and `main_text`.

    `main_text` holds the page's content blocks, separated by blank lines. Pages are sampled by
    hash, and rows with nulls are dropped. A model fitted on no pages keeps every block.
    """
    pages = labelled_pages.select("html", "main_text").dropna()
    pages = pages.select(
        *(blocks.to_valid_utf8(name).alias(name) for name in pages.columns)
    )
    pages = pages.withColumn("draw", F.xxhash64("html", "main_text"))
    sampled_hashes = (
        pages.select("draw").distinct().orderBy("draw").limit(max_training_pages)
    )
    sample = pages.join(F.broadcast(sampled_hashes), "draw").distinct()

    @F.arrow_udf(_LABELLED_NODES_SCHEMA)
    def build_labelled_nodes(htmls: pa.Array, main_texts: pa.Array) -> pa.Array:
        pages = [parse_page(html) for html in htmls.to_pylist()]
        labels = np.concatenate([*map(_label_nodes, pages, main_texts.to_pylist())])
        nodes = pa.record_batch(
            {**_build_node_columns(pages), "state": labels}
        ).to_struct_array()
        offsets = blocks.lengths_to_offsets([len(page) for page in pages]).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(offsets, nodes)

    table = sample.select(
        "draw", build_labelled_nodes("html", "main_text").alias("nodes")
    ).toArrow()
    sorted_pages = table.sort_by("draw")["nodes"].combine_chunks()
    nodes = pa.RecordBatch.from_struct_array(sorted_pages.flatten())
    counts = pc.value_counts(nodes["features"].flatten())
    feature_names = counts.field("values").filter(
        counts.field("counts").to_numpy() >= _MIN_FEATURE_NODES
    )
    model = fit_tree_model(
        _build_forest(nodes, feature_names),
        nodes["state"].to_numpy(),
        len(feature_names),
    )
    return MainTextExtractor(feature_names, model)


def extract_main_text(pages: DataFrame, extractor: MainTextExtractor) -> DataFrame:
    """Return `page_id`, `url` and the extracted main `text` for each page.

    `text` holds the blocks with a content probability of at least 0.5, in page order and separated
    by blank lines. It is empty for null or empty HTML and for pages without content. Long and deeply
    nested pages are parsed in full. There is one output row per input row, including null or
    duplicate ids and URLs. Other columns are ignored, and empty input produces empty output.
    """

    @F.arrow_udf("STRING")
    def extract_text(htmls: pa.Array) -> pa.Array:
        batch_slices = blocks.slice_by_weight(
            pc.binary_length(htmls).to_numpy(), blocks.BLOCK_BYTES
        )
        text_batches = (
            extractor.main_texts(htmls[rows].to_pylist()) for rows in batch_slices
        )
        return pa.concat_arrays(
            [pa.array(batch, pa.string()) for batch in text_batches]
        )

    return pages.select(
        "page_id", "url", extract_text(blocks.to_valid_utf8("html")).alias("text")
    )


def _label_nodes(nodes: list[Node], main_text: str) -> np.ndarray:
    content_blocks = {
        " ".join(block.split()) for block in main_text.split(BLOCK_SEPARATOR)
    }
    labels = [int(node.tag == TEXT and node.text in content_blocks) for node in nodes]
    for i in range(len(nodes) - 1, 0, -1):
        labels[nodes[i].parent] |= labels[i]
    return np.array(labels)


def _build_node_columns(pages: Sequence[list[Node]]) -> dict[str, pa.Array]:
    """Flatten the nodes of all pages into Arrow columns.

    `up` is the relative offset back to the parent, so pages can be concatenated.
    """
    nodes = [node for page in pages for node in page]
    return {
        "up": pa.array(
            [i - node.parent for page in pages for i, node in enumerate(page)]
        ),
        "depth": pa.array([node.depth for node in nodes]),
        "is_text": pa.array([node.tag == TEXT for node in nodes]),
        "features": pa.array(
            [names for page in pages for names in extract_node_features(page)]
        ),
    }


def _build_forest(nodes: Mapping[str, pa.Array], feature_names: pa.Array) -> Forest:
    depths = nodes["depth"].to_numpy()
    feature_ids = pc.index_in(nodes["features"].flatten(), feature_names)
    return Forest(
        parents=np.where(
            depths > 0, np.arange(len(depths)) - nodes["up"].to_numpy(), -1
        ),
        depths=depths,
        edge_kinds=nodes["is_text"].cast(pa.int64()).to_numpy(),
        feature_nodes=pc.list_parent_indices(nodes["features"])
        .filter(feature_ids.is_valid())
        .to_numpy(),
        feature_ids=feature_ids.drop_null().to_numpy(),
    )
