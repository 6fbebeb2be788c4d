"""Tests for URL filtering rules and the URL classifier. All URLs are synthetic."""

import pytest

from moodwire.frames import create_small_dataframe
from moodwire.llm.url_filter import fit_url_model, classify_urls
from tests.llm import corpus
from tests.rows import assert_same, collect_rows

PAGES = "page_id BIGINT, url STRING"
RULES = "host STRING, path STRING, verdict STRING"
LABELLED = "url STRING, label INT"


def make_labelled_urls(seeds):
    for seed in seeds:
        domain, page, suffix = corpus.words(seed, 3)
        yield f"https://{domain}-{suffix}.example/{page}", 0
        yield f"http://www.{domain}.example/news/{page}", 0
        yield f"https://{domain}-casino.example/{page}", 1
        yield f"http://www.{domain}.example/pills/{page}", 1


@pytest.fixture(scope="module")
def model(spark):
    rows = [*make_labelled_urls(range(60)), (None, 0), ("http://a.example", None)]
    return fit_url_model(corpus.make_dataframe(spark, rows, LABELLED))


def test_model_classifies_unseen_urls(spark, model):
    holdout_rows = list(make_labelled_urls(range(100, 150)))
    pages_df = corpus.make_dataframe(
        spark, [(n, url) for n, (url, _) in enumerate(holdout_rows)], PAGES
    )
    expected = [
        (n, None, "block" if label else "allow")
        for n, (_, label) in enumerate(holdout_rows)
    ]
    assert_same(
        classify_urls(pages_df, model).select("page_id", "rule", "verdict"), expected
    )


def test_rule_matching_and_url_edge_cases(spark, model):
    rules = [
        ("net", "/", "block"),
        ("Example.net", "/en/", "allow"),
        ("a.test", None, "block"),
    ]
    rules += [
        ("tie.test", "/", verdict) for verdict in ("allow", "block", "block", None)
    ]
    long_path = "/en/" + "x" * 100_000
    cases = [
        (
            "http://A.Example.NET/en/1?q=/#f",
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        (
            "http://casino.example.net/en/",
            "casino.example.net",
            "/en/",
            "example.net/en/",
            "allow",
        ),
        ("http://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("x://net/?u=http://b.org/", "net", "/", "net/", "block"),
        ("http://example.net#/en/", "example.net", "", None, "allow"),
        ("http://Ü.planet/", "Ü.planet", "/", None, "allow"),
        ("http://a.test", "a.test", "", "a.test", "block"),
        ("http://tie.test/", "tie.test", "/", "tie.test/", "block"),
        (
            f"http://example.net{long_path}",
            "example.net",
            long_path,
            "example.net/en/",
            "allow",
        ),
        *((url, "", "", None, "allow") for url in (None, "", "example.net/en/")),
    ]
    pages_df = corpus.make_dataframe(
        spark, [(None, url) for url, *_ in cases] * 2, PAGES
    )
    classified_df = classify_urls(
        pages_df,
        model,
        create_small_dataframe(spark, [*rules, (None, "/", "block")], RULES),
    )
    assert_same(
        classified_df.select("host", "path", "rule", "verdict"),
        [case[1:] for case in cases] * 2,
    )


def test_empty_tables(spark, model):
    empty_rules_df = create_small_dataframe(spark, [], RULES)
    untrained_model = fit_url_model(create_small_dataframe(spark, [], LABELLED))
    assert classify_urls(
        corpus.make_dataframe(spark, [], PAGES), model, empty_rules_df
    ).isEmpty()
    pages_df = corpus.make_dataframe(spark, [(1, "http://a/")], PAGES)
    (row,) = collect_rows(classify_urls(pages_df, untrained_model, empty_rules_df))
    assert (row["score"], row["rule"], row["verdict"]) == (0, None, "allow")
