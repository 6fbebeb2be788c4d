"""Tests for subjects (LDA topics): quality on stored posts, training, inference and reports."""

import tracemalloc
from collections import Counter
from itertools import combinations, product
from statistics import mean
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.ml.clustering import LDAModel
from pyspark.sql import functions as F

from moodwire.frames import create_small_dataframe
from moodwire.functions.sparse import SparseRows
from moodwire.models import allocation, passes
from moodwire.models.stages import find_stage
from moodwire.models.subjects import describe_subjects, fit_subjects, with_subjects
from moodwire.operators.selections import PostFilter, filter_posts
from moodwire.plans import streams, subjects
from tests import plain
from tests.rows import assert_same, collect_rows, table_rows


@pytest.fixture(scope="module")
def known_terms(small_dir):
    """Return a function mapping a text to its distinct terms in the stored posts' vocabulary."""
    posts = table_rows(small_dir, "session_posts")
    vocabulary = plain.vocabulary(
        [plain.terms(small_dir, post["text"]) for post in posts]
    )
    return lambda text: {
        term for term in plain.terms(small_dir, text) if term in vocabulary
    }


def assert_coherent(subject_by_text, known_terms):
    """Assert that term overlap within subjects beats the baseline and no subject dominates."""
    assert all(
        (subject == -1) == (not known_terms(text))
        for text, subject in subject_by_text.items()
    )
    assigned = {
        text: subject for text, subject in subject_by_text.items() if subject != -1
    }

    def mean_term_overlap(group_key):
        sizes = Counter(map(group_key, assigned))
        doc_freqs = Counter(
            (group_key(text), term) for text in assigned for term in known_terms(text)
        )
        return sum(n * (n - 1) for n in doc_freqs.values()) / sum(
            n * (n - 1) for n in sizes.values()
        )

    assert max(Counter(assigned.values()).values()) <= len(subject_by_text) / 2
    assert mean_term_overlap(assigned.get) >= 1.2 * mean_term_overlap(lambda text: None)


def test_top_terms_cooccur(spark, small_dir, known_terms):
    rows = collect_rows(subjects.subject_terms(spark, small_dir))
    keys = [(row["subject"], row["term_rank"]) for row in rows]
    assert keys == list(product(range(10), range(1, 11)))
    documents = [
        known_terms(post["text"]) for post in table_rows(small_dir, "session_posts")
    ]
    docs_by_term = {
        r["term"]: {n for n, d in enumerate(documents) if r["term"] in d} for r in rows
    }
    lifts = []
    for subject in range(10):
        subject_rows = [row for row in rows if row["subject"] == subject]
        weights = [row["weight"] for row in subject_rows]
        assert (
            weights == sorted(weights, reverse=True)
            and weights[-1] > 0
            and sum(weights) <= 1
        )
        for docs_a, docs_b in combinations(
            [docs_by_term[row["term"]] for row in subject_rows], 2
        ):
            lifts.append(
                len(docs_a & docs_b) * len(documents) / (len(docs_a) * len(docs_b))
            )
    assert len(docs_by_term) >= 40 and mean(lifts) >= 1.5


def test_post_subjects(spark, small_dir, known_terms):
    rows = collect_rows(subjects.post_subjects(spark, small_dir))
    text_counts = Counter(
        post["text"] for post in table_rows(small_dir, "session_posts")
    )
    del text_counts[None]
    assert_same(
        [(row["text"], row["n_posts"]) for row in rows], list(text_counts.items())
    )
    for row in rows:
        shares = row["shares"]
        assert row["subject"] == (shares.index(max(shares)) if shares else -1)
        assert not shares or (len(shares) == 10 and sum(shares) == pytest.approx(1))
    assert_coherent({row["text"]: row["subject"] for row in rows}, known_terms)


def test_sentiment_by_subject(spark, small_dir, known_terms):
    rows = collect_rows(subjects.sentiment_by_subject(spark, small_dir))
    assert all(
        len(row["top_terms"]) == (0 if row["subject"] == -1 else 10) for row in rows
    )
    posts = table_rows(small_dir, "session_posts")
    for has_subject, *counts in plain.count_sentiments_by(
        posts, lambda p: (bool(known_terms(p["text"])),)
    ):
        subject_counts = [
            list(row.values())[2:]
            for row in rows
            if (row["subject"] != -1) == has_subject
        ]
        assert list(map(sum, zip(*subject_counts))) == counts
    positive_rates = [
        row["n_positive"] / row["n_posts"] for row in rows if row["subject"] != -1
    ]
    assert max(positive_rates) - min(positive_rates) >= 0.03


@pytest.fixture(scope="module")
def subject_of(spark, awkward_dir):
    return dict(
        subjects.post_subjects(spark, awkward_dir).select("text", "subject").collect()
    )


def test_views_filter_by_subject(spark, awkward_dir, subject_of):
    def matches_view(view, post):
        selected = view["subjects"]
        subject = str(subject_of.get(post["text"], -1))
        return plain.passes(view, post) and (
            not selected or "All" in selected or subject in selected
        )

    posts, views = (
        table_rows(awkward_dir, name) for name in ("session_posts", "subject_views")
    )
    expected = [
        (v["view_id"], *plain.counts(p for p in posts if matches_view(v, p)))
        for v in views
    ]
    assert_same(subjects.subject_view_sentiment(spark, awkward_dir), expected)


def test_hourly_sentiment_by_view_and_subject_filter(spark, awkward_dir, subject_of):
    selected = [-1, max(subject_of.values())]
    matching_posts = [
        {**post, "view_id": view["view_id"], "subjects": name}
        for view in table_rows(awkward_dir, "dashboard_views")
        for post in table_rows(awkward_dir, "session_posts")
        if plain.passes(view, post)
        for name in ("All", ",".join(map(str, selected)))
        if name == "All" or subject_of.get(post["text"], -1) in selected
    ]
    expected = plain.count_sentiments_by(
        matching_posts, lambda p: (p["view_id"], p["subjects"], plain.hour(p))
    )
    assert_same(
        subjects.subject_filter(spark, awkward_dir, [["All"], selected]), expected
    )


def test_stream_subject_tagging(spark, small_dir, known_terms):
    texts = {
        message["line_id"]: message["text"]
        for message in plain.wire_messages(small_dir)
    }
    rows = collect_rows(streams.stream_subject_tagging(spark, small_dir))
    subject_by_text = {texts[row["line_id"]]: row["subject"] for row in rows}
    expected = [
        (n, plain.label(small_dir, text), subject_by_text[text])
        for n, text in texts.items()
    ]
    assert_same(rows, expected)
    assert_coherent(subject_by_text, known_terms)


def test_live_sentiment_by_subject(spark, small_dir, known_terms):
    rows = collect_rows(streams.stream_subject_sentiment(spark, small_dir))
    by_minute = plain.group_by(rows, lambda row: row["minute_start"])
    timestamped = [
        message for message in plain.wire_messages(small_dir) if message["event_time"]
    ]
    for minute, posts in plain.group_by(timestamped, plain.minute).items():
        by_subject = {
            row["subject"]: list(row.values())[3:] for row in by_minute.pop(minute)
        }
        assert sorted(by_subject) == list(range(-1, 10))
        without_terms = [post for post in posts if not known_terms(post["text"])]
        assert by_subject[-1] == [len(posts), *plain.counts(without_terms)]
        assert tuple(map(sum, zip(*by_subject.values()))) == (
            11 * len(posts),
            *plain.counts(posts),
        )
    assert not by_minute
    assert all(
        len(row["top_terms"]) == (0 if row["subject"] == -1 else 10) for row in rows
    )


def test_lda_params_ignore_corpus_size_and_topics_ignore_partitioning(spark):
    def fit(n_copies, n_partitions):
        rows = [
            [text] for text in ("rain cloud wind", "goal team", "team rain") * n_copies
        ]
        posts = create_small_dataframe(spark, rows, "text STRING").repartition(
            n_partitions
        )
        return find_stage(fit_subjects(posts, [], n_subjects=2, n_passes=2), LDAModel)

    def get_params(model):
        return {param.name: value for param, value in model.extractParamMap().items()}

    small = fit(500, 1)
    repartitioned = fit(500, 7)
    large = fit(30_000, 2)
    assert get_params(small) == get_params(large) and large.getSubsamplingRate() == 1
    assert small.topicsMatrix().toArray() == pytest.approx(
        repartitioned.topicsMatrix().toArray()
    )


def test_training_pass_counts_every_post_exactly_once(spark):
    occurrences = {f"#tag{n}": n + 3 for n in range(40)}
    rows = [[tag] for tag, count in occurrences.items() for _ in range(count)]
    posts = create_small_dataframe(spark, rows, "text STRING")
    initial_topics, updated_topics = (
        find_stage(fit_subjects(posts, [], n_passes=n), LDAModel)
        .topicsMatrix()
        .toArray()
        for n in (0, 1)
    )
    rate = 2**-0.51
    term_counts = ((updated_topics - (1 - rate) * initial_topics) / rate - 0.5).sum(
        axis=1
    )
    assert term_counts == pytest.approx(
        sorted(occurrences.values(), reverse=True), rel=1e-5
    )


def test_topic_distributions_match_model_transform_regardless_of_batching(spark):
    texts = ["rain cloud wind", "cloud rain", "goal team match", "team goal"]
    model = fit_subjects(
        create_small_dataframe(spark, [[t] for t in texts * 20], "text STRING"), [], 2
    )
    texts += ["rain team cloud", "wind " * 900 + "goal " * 300, "unknown", None]
    posts = create_small_dataframe(spark, [[text] for text in texts], "text STRING")
    shares_by_text = dict(
        with_subjects(posts.coalesce(1), model).select("text", "shares").collect()
    )
    repartitioned_df = with_subjects(
        posts.repartitionByRange(len(texts), "text"), model
    )
    assert dict(repartitioned_df.select("text", "shares").collect()) == shares_by_text
    for text, shares in model.transform(posts).select("text", "shares").collect():
        assert shares_by_text[text] == pytest.approx(shares, abs=1e-3)


def test_separates_two_synthetic_subjects(spark):
    texts = ["rain cloud wind", "cloud rain", "goal team match", "team goal"]
    rows = [(text, None) for text in texts * 20]
    posts = create_small_dataframe(spark, rows, "text STRING, place_name STRING")
    tagged_df = with_subjects(posts, fit_subjects(posts, [], n_subjects=2))
    weather_subject = tagged_df.filter("text = 'cloud rain'").first().subject
    weather_df = filter_posts(tagged_df, PostFilter(subjects=[weather_subject]))
    assert Counter(row.text for row in weather_df.collect()) == dict.fromkeys(
        texts[:2], 20
    )


def test_empty_vocabulary_assigns_no_subjects(spark):
    posts = create_small_dataframe(spark, [[None], ["once"]], "text STRING")
    model = fit_subjects(posts, [])
    assert_same(with_subjects(posts, model), [(None, -1, []), ("once", -1, [])])
    assert describe_subjects(spark, model).isEmpty()


def test_inference_respects_tile_size_without_changing_results(monkeypatch):
    rng = np.random.default_rng(0)
    offsets = np.cumsum([0, *rng.integers(1, 9, 3_000)])
    rows = SparseRows(
        offsets, rng.integers(0, 50, offsets[-1]), np.ones(offsets[-1], "float32")
    )
    (posts,), topic_terms, prior = (
        rows.by_length(padded=True),
        rng.random((4, 50)),
        np.full(4, 0.3),
    )
    expected = allocation._infer(topic_terms, posts, prior)
    shapes = []
    original_solver = allocation._settle_most

    def spy_solver(topic_terms, counts, *state):
        shapes.append(counts.shape)
        return original_solver(topic_terms, counts, *state)

    monkeypatch.setattr(allocation, "_TILE_CELLS", 800)
    monkeypatch.setattr(allocation, "_settle_most", spy_solver)
    assert np.array_equal(allocation._infer(topic_terms, posts, prior), expected)
    assert shapes[0] == (1, 100) and max(n_posts for _, n_posts in shapes) == 100


def make_random_posts(n_posts):
    """Generate posts of up to 8 of 50 terms, plus topic-term weights and priors for 4 subjects."""
    rng = np.random.default_rng(1)
    offsets = np.cumsum([0, *rng.integers(1, 9, n_posts)])
    rows = SparseRows(offsets, rng.integers(0, 50, offsets[-1]), np.ones(offsets[-1]))
    (posts,) = rows.by_length(padded=True)
    return posts, rng.random((4, 50)), np.full(4, 0.3)


def test_tile_iterations_reuse_buffers_and_match_reference(monkeypatch):
    (posts, topic_terms, prior), exp_digamma, results = (
        make_random_posts(60),
        allocation._exp_digamma,
        [],
    )

    def infer_reference_weights(columns, counts):
        post_terms = topic_terms[:, columns]
        weights = np.ones(4)
        previous = np.zeros(4)
        while np.abs(weights - previous).mean() > 1e-3:
            mixture = exp_digamma(weights)
            previous = weights
            weights = prior + mixture * (post_terms @ (counts / (mixture @ post_terms)))
        return weights

    def spy_exp_digamma(*arrays):
        results.append(exp_digamma(*arrays))
        return results[-1]

    expected = np.array(
        list(map(infer_reference_weights, posts.columns.T, posts.values.T))
    )
    monkeypatch.setattr(allocation, "_exp_digamma", spy_exp_digamma)
    assert allocation._infer(topic_terms, posts, prior).T == pytest.approx(
        expected, rel=1e-9
    )
    addresses = [result.ctypes.data for result in results if result.shape[1] == 60]
    assert len(addresses) > 5 and len(set(addresses)) == 2


def test_expected_counts_do_not_copy_the_whole_group(monkeypatch):
    posts, topic_terms, prior = make_random_posts(10_000)
    weights = allocation._infer(topic_terms, posts, prior)
    shares = topic_terms[:, posts.columns] * allocation._exp_digamma(weights)[:, None]
    shares *= posts.values / shares.sum(axis=0)
    expected = np.array(
        [np.bincount(posts.columns.ravel(), share.ravel()) for share in shares]
    )
    monkeypatch.setattr(allocation, "_TILE_CELLS", 1_000)
    monkeypatch.setattr(allocation, "_infer", lambda *_: weights)
    tracemalloc.start()
    try:
        actual = allocation._expected_counts(topic_terms, posts, prior)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (
        actual == pytest.approx(expected, rel=1e-12)
        and peak_bytes < posts.values.nbytes / 2
    )


@pytest.mark.parametrize("name", ["subject_filter", "subject_view_sentiment"])
def test_tagging_task_size_is_bounded_regardless_of_input_partitioning(
    spark, monkeypatch, name
):
    posts = spark.range(1_000, numPartitions=1).select(
        F.lit("rain " * 20).alias("text")
    )
    sizes = []

    def record_partition_sizes(df, model):
        sizes.extend(n for _, n in df.groupBy(F.spark_partition_id()).count().collect())

    monkeypatch.setattr(passes, "MAX_TASK_TEXT_BYTES", 12_000)
    monkeypatch.setattr(subjects, "read_text_table", lambda *_: posts)
    monkeypatch.setattr(subjects, "with_subjects", record_partition_sizes)
    for dependency in ("_fit", "read_table", "selections"):
        monkeypatch.setattr(subjects, dependency, Mock())
    getattr(subjects, name)(spark, "tables")
    assert sum(sizes) == 1_000 and max(sizes) <= 120
