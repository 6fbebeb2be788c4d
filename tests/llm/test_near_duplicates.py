"""Tests for near-duplicate clustering against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from moodwire.frames import create_small_dataframe
from moodwire.llm import near_duplicates, queries
from moodwire.llm.blocks import TextBlock
from moodwire.llm.components import find_connected_components
from moodwire.llm.minhash import MinHash
from moodwire.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from moodwire.llm.queries import NEAR_DUPLICATE_MINHASH
from moodwire.operators import joins
from tests.llm import corpus
from tests.rows import assert_same, table_rows


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", corpus.ascii_lower(text))
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def components(nodes, edges):
    component_ids = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted([component_ids[src], component_ids[dst]])
        component_ids = {
            node: low if root == high else root for node, root in component_ids.items()
        }
    return component_ids


def cluster_brute_force(rows, minhash):
    shingle_sets = [
        (doc_id, shingles(text, minhash.shingle_words)) for doc_id, text in rows
    ]
    edges = [
        (src, dst)
        for (src, a), (dst, b) in combinations(
            [s for s in shingle_sets if s[0] is not None and s[1]], 2
        )
        if 100 * (n_shared := len(a & b))
        >= minhash.min_percent * (len(a) + len(b) - n_shared)
    ]
    cluster_ids = components([doc_id for doc_id, _ in shingle_sets], edges)
    return [
        (n, len(doc_shingles), cluster_ids[n], cluster_ids[n] == n)
        for n, doc_shingles in shingle_sets
    ]


def apply_random_edits(words, n_edits, rng):
    words = list(words)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**9)}"
    return words


def make_near_duplicate_groups():
    """Build chained edits above and below the threshold, plus distinct texts sharing a long passage."""
    rng, texts = random.Random(3), [corpus.words("base", 150)]
    for _ in range(70):
        texts.append(
            apply_random_edits(
                rng.choice(texts[:12]), rng.choice([0, 1, 3, 4, 4, 5, 6]), rng
            )
        )
    texts += [corpus.words("passage", 90) + corpus.words(n, 14) for n in range(20)]
    rng.shuffle(texts)
    return [(n, " ".join(words)) for n, words in enumerate(texts)]


def test_clusters_match_brute_force_including_edge_cases(spark):
    short_rows = list(enumerate(["One", "one  TWO", "one\ntwo", "äb", "Äb", ""], 500))
    rows = [
        *make_near_duplicate_groups(),
        *corpus.make_edge_case_rows(),
        *short_rows,
        (-1, corpus.make_text("long", 59_000)),
    ]
    clusters_df = cluster_near_duplicates(
        corpus.make_dataframe(spark, rows), NEAR_DUPLICATE_MINHASH
    )
    assert_same(clusters_df, cluster_brute_force(rows, NEAR_DUPLICATE_MINHASH))


def test_skewed_buckets_preserve_edges_with_broadcast_disabled(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    calls = []
    original_outsider_tiles = near_duplicates._outsider_tiles
    monkeypatch.setattr(
        near_duplicates,
        "_outsider_tiles",
        lambda *args: calls.append(1) or original_outsider_tiles(*args),
    )
    clusters_df = cluster_near_duplicates(
        corpus.make_dataframe(spark, make_near_duplicate_groups()),
        NEAR_DUPLICATE_MINHASH,
        tile_members=3,
    )
    assert_same(
        clusters_df,
        cluster_brute_force(make_near_duplicate_groups(), NEAR_DUPLICATE_MINHASH),
    )
    assert calls


def test_shingle_sets_are_shuffled_once_across_all_bands(spark, monkeypatch):
    shuffled_counts = []
    original_links = near_duplicates._links

    def links_spy(tiles_df, *args):
        shuffled_counts.append(tiles_df.count())
        return original_links(tiles_df, *args)

    monkeypatch.setattr(near_duplicates, "_links", links_spy)
    rng = random.Random(5)
    words = corpus.words("base", 150)
    rows = [(n, " ".join(apply_random_edits(words, 1 + n % 4, rng))) for n in range(60)]
    clusters_df = cluster_near_duplicates(
        corpus.make_dataframe(spark, rows), NEAR_DUPLICATE_MINHASH
    )
    assert_same(clusters_df, cluster_brute_force(rows, NEAR_DUPLICATE_MINHASH))
    assert sum(shuffled_counts) == len(rows)


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{n}" for n in range(24)]
    rows = [(7, " ".join(words)), (3, " ".join(words[:20])), (5, " ".join(words[5:]))]
    deduplicated = corpus.assert_columns_preserved(
        drop_near_duplicates(
            corpus.make_dataframe(spark, [*rows, *corpus.make_edge_case_rows()])
        )
    )
    assert_same(deduplicated, [*rows[1:], *set(corpus.make_edge_case_rows())])


@pytest.mark.parametrize("bits", [1, 2, 8])
def test_corrected_jaccard_estimate_is_unbiased(bits):
    minhash = MinHash(shingle_words=1, bits=bits)
    estimates = []
    for trial in range(100):
        words = [f"{trial}-{n}" for n in range(40)]
        sketches = minhash.sketch(
            TextBlock.of([" ".join(words[:30]), " ".join(words[10:])])
        )
        signature_a, signature_b = (
            np.frombuffer(s["signature"], np.uint8) for s in sketches.to_pylist()
        )
        assert len(signature_a) == minhash.n_minima * bits // 8
        estimates.append(minhash.estimate(signature_a, signature_b[None])[0])
    assert np.mean(estimates) == pytest.approx(0.5, abs=0.025)


def test_connected_components_of_path_and_star_graphs(spark):
    nodes = random.Random(1).sample(range(120), 120)
    edges = [*zip(nodes[:59], nodes[1:60]), *((nodes[60], n) for n in nodes[60:100])]
    edges_df = create_small_dataframe(
        spark, [*edges, (None, 1)], "node BIGINT, parent BIGINT"
    )
    expected = [pair for pair in components(nodes, edges).items() if pair[0] != pair[1]]
    assert_same(find_connected_components(edges_df), expected)


def test_empty_input(spark):
    assert drop_near_duplicates(corpus.make_dataframe(spark, [])).isEmpty()


def test_near_duplicate_report_matches_brute_force(spark, tiny_dir):
    rows = [(row["doc_id"], row["text"]) for row in table_rows(tiny_dir, "documents")]
    assert_same(
        queries.near_duplicate_report(spark, tiny_dir),
        cluster_brute_force(rows, NEAR_DUPLICATE_MINHASH),
    )
    assert (
        NEAR_DUPLICATE_MINHASH.miss_probability < 2e-6
        and MinHash().miss_probability < 4e-6
    )
