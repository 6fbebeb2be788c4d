"""Tests that results are unchanged with broadcast joins disabled. All data is synthetic."""

import pytest

from moodwire.frames import create_small_dataframe
from moodwire.llm.decontamination import drop_contaminated
from moodwire.llm.licences import scan_licences
from moodwire.llm.near_duplicates import drop_near_duplicates
from moodwire.llm.personal_data import sanitise
from moodwire.llm.url_filter import UrlModel, classify_urls
from moodwire.operators import joins
from tests.llm import corpus
from tests.rows import assert_same


@pytest.fixture(autouse=True)
def nothing_is_small(monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "_HEAVY_ROWS", 2)


def test_near_duplicate_removal(spark):
    texts = [corpus.make_text("copied", 200 + n % 3) for n in range(30)] + [
        corpus.make_text("own"),
        None,
    ]
    deduplicated_df = drop_near_duplicates(
        corpus.make_dataframe(spark, list(enumerate(texts)))
    )
    assert_same(
        corpus.assert_columns_preserved(deduplicated_df),
        [(n, texts[n]) for n in (0, 30, 31)],
    )


def test_decontamination(spark):
    items = [(str(n), corpus.make_text(n, 12)) for n in range(6)]
    rows = [
        *((n, items[n % 6][1]) for n in range(30)),
        (30, corpus.make_text("own")),
        (31, None),
    ]
    benchmark_df = create_small_dataframe(spark, items, "item_id STRING, text STRING")
    filtered_df = drop_contaminated(
        corpus.make_dataframe(spark, rows), benchmark_df, block_bytes=200
    )
    assert_same(corpus.assert_columns_preserved(filtered_df), rows[30:])


def test_pii_masking(spark):
    texts = [
        "ask Quillon at q@mail.example",
        "Quillon has q@mail.example",
        "ask at has",
    ] * 8
    masked_texts = [
        text.replace("Quillon", "[TERM]").replace("q@mail.example", "[EMAIL]")
        for text in texts
    ]
    result_df = sanitise(corpus.make_dataframe(spark, list(enumerate(texts))))
    assert_same(
        corpus.assert_columns_preserved(result_df), list(enumerate(masked_texts))
    )


def test_licence_detection(spark):
    rows = [(n, f"a/{n % 2}/{n}.txt", "no notice") for n in range(20)]
    rows += [(20, "a/LICENSE", "Released under the MIT License."), (21, None, None)]
    licences_df = scan_licences(
        corpus.make_dataframe(spark, rows, "doc_id BIGINT, path STRING, text STRING")
    )
    assert_same(
        licences_df.select("doc_id", "licence"),
        [(n, path and "MIT") for n, path, _ in rows],
    )


def test_url_rules(spark):
    urls = [(n, f"http://{n}.example.{'net' if n else 'org'}/") for n in range(20)]
    rules_df = create_small_dataframe(
        spark, [("net", "/", "block")], "host STRING, path STRING, verdict STRING"
    )
    classified_df = classify_urls(
        corpus.make_dataframe(spark, urls, "page_id INT, url STRING"),
        UrlModel(0.0),
        rules_df,
    )
    expected = [(n, "block" if n else "allow") for n, _ in urls]
    assert_same(classified_df.select("page_id", "verdict"), expected)
