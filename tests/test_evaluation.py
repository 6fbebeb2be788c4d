"""Tests for saved-model scoring and evaluation results that cannot be expressed in SQL."""

from collections import Counter
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from moodwire.frames import create_small_dataframe
from moodwire.functions.labels import Thresholds
from moodwire.jobs.scoring import evaluate_model, rescore_sessions
from moodwire.models import store
from moodwire.operators.confusion import SCORE_QUANTILES, with_sentiment
from moodwire.operators.running import running_totals
from moodwire.plans import evaluation, intake
from moodwire.sources.sessions import POSTS, SessionStore
from moodwire.sources.tables import SCHEMAS, table_path
from tests import plain
from tests.rows import assert_same, collect_rows, table_rows


def read_valid_scores(data_dir):
    return [
        row
        for row in table_rows(data_dir, "holdout_scores")
        if row["label"] in (0, 2, 4) and row["probability"] is not None
        if 0 <= row["probability"] <= 1
    ]


def test_score_posts(spark, data_dir):
    posts = table_rows(data_dir, "test_posts")
    expected = [(row["line_id"], *plain.score(data_dir, row["text"])) for row in posts]
    assert_same(evaluation.score_posts(spark, data_dir), expected)


def test_model_from_terms_allows_missing_intercept(spark):
    model = store.model_from_terms(
        create_small_dataframe(spark, [], SCHEMAS["model_terms"]), []
    )
    scored_df = store.label_posts(
        create_small_dataframe(spark, [["anything"]], "text STRING"), model
    )
    assert_same(scored_df, [("anything", 1, 0.5)])


def test_model_from_terms_rejects_duplicates_and_oversized_vocabulary(
    spark, monkeypatch
):
    def build_model(terms):
        terms_df = create_small_dataframe(
            spark, [(term, 1.0, 1.0) for term in terms], SCHEMAS["model_terms"]
        )
        store.model_from_terms(terms_df, [])

    with pytest.raises(ValueError, match="only once"):
        build_model("aba")
    monkeypatch.setattr(store, "MAX_VOCABULARY_SIZE", 2)
    with pytest.raises(ValueError, match="at most 2"):
        build_model("abcde")


def test_evaluate_saved_model(spark, data_dir):
    counts = Counter(
        (row["label"] // 2, plain.label(data_dir, row["text"]))
        for row in collect_rows(intake.load_labelled_csv(spark, data_dir))
        if row["file_name"] == "test.csv" and row["label"] in (0, 2, 4)
    )
    expected = [
        (
            actual,
            predicted,
            counts[actual, predicted],
            counts[actual, predicted] / sum(counts[actual, n] for n in range(3)),
        )
        for actual in range(3)
        for predicted in range(3)
    ]
    assert_same(evaluation.evaluate_saved_model(spark, data_dir), expected)


def test_empty_test_set_returns_full_confusion_matrix(spark, empty_dir):
    expected = [
        (actual, predicted, 0, None) for actual in range(3) for predicted in range(3)
    ]
    assert_same(evaluation.evaluate_saved_model(spark, empty_dir), expected)


def test_evaluation_writes_curves_and_metrics(spark, awkward_dir, tmp_path):
    (tmp_path / "held.csv").write_text(
        "4,1,d,q,u,good\n0,2,d,q,u,bad\n2,3,d,q,u,good\n"
    )
    model_path = table_path(awkward_dir, "model_terms")
    evaluate_model(spark, str(tmp_path / "held.csv"), model_path, str(tmp_path))
    roc_df = spark.read.parquet(table_path(tmp_path, "roc_points"))
    positive_roc_df = roc_df.filter("task = 'positive_vs_rest'").select("tpr", "fpr")
    assert_same(positive_roc_df, [(1.0, 0.5), (1.0, 1.0)])
    metrics_df = spark.read.parquet(table_path(tmp_path, "class_metrics"))
    assert_same(
        metrics_df.select("sentiment", "class_precision"),
        [(0, 1.0), (1, None), (2, 0.5)],
    )


def test_rescore_sessions(spark, data_dir):
    label_transitions = Counter(
        (row["session_id"], row["label"], plain.label(data_dir, row["text"]))
        for row in table_rows(data_dir, "session_posts")
    )
    expected = [(*transition, n) for transition, n in label_transitions.items()]
    assert_same(evaluation.rescore_sessions(spark, data_dir), expected)


def test_rescore_sessions_is_idempotent(spark, awkward_dir, tmp_path):
    posts_path, model_path, stop_words_path = (
        table_path(awkward_dir, name)
        for name in ("session_posts", "model_terms", "stop_words")
    )
    for _ in range(2):
        rescore_sessions(spark, posts_path, model_path, str(tmp_path), stop_words_path)
    stored_posts = table_rows(awkward_dir, "session_posts")
    expected = [
        {**row, "label": plain.label(awkward_dir, row["text"])} for row in stored_posts
    ]
    assert_same(
        SessionStore(spark, str(tmp_path)).read(POSTS).select(*stored_posts[0]),
        expected,
    )
    with pytest.raises(ValueError, match="location of their own"):
        rescore_sessions(spark, str(tmp_path), model_path, f"{tmp_path}/")


def test_thresholds_are_configurable(spark):
    scores_df = create_small_dataframe(
        spark, [[0.2], [0.21], [0.9], [0.91]], "probability DOUBLE"
    )
    symbols_df = with_sentiment(scores_df, Thresholds(0.2, 0.9)).select(
        "probability", "symbol"
    )
    assert_same(symbols_df, [(0.2, "-"), (0.21, "0"), (0.9, "0"), (0.91, "+")])
    with pytest.raises(ValueError, match="Thresholds"):
        Thresholds(0.7, 0.3)


def test_downsampled_roc_curves_approximate_full_curves(spark, data_dir):
    downsampled = collect_rows(evaluation.roc_curve_thinned(spark, data_dir))
    scores = read_valid_scores(data_dir)
    for model in {row["model_name"] for row in table_rows(data_dir, "holdout_scores")}:
        model_scores = [row for row in scores if row["model_name"] == model]
        scores_by_class = [
            [r["probability"] for r in model_scores if (r["label"] == 4) == is_positive]
            for is_positive in (True, False)
        ]
        points = {
            r["threshold"]: (r["tpr"], r["fpr"])
            for r in downsampled
            if r["model_name"] == model
        }
        if not all(scores_by_class):
            assert not points
            continue

        def compute_roc_point(threshold):
            return tuple(
                sum(p >= threshold for p in probs) / len(probs)
                for probs in scores_by_class
            )

        assert len(points) <= 250 and (1, 1) in points.values()
        assert all(
            point == pytest.approx(compute_roc_point(threshold))
            for threshold, point in points.items()
        )
        curve = [(0, 0), *points.values()]
        for tpr, fpr in {compute_roc_point(row["probability"]) for row in model_scores}:
            assert any(max(abs(tpr - y), abs(fpr - x)) <= 0.012 for y, x in curve)


def test_score_quantiles(spark, data_dir):
    groups = {}
    for row in read_valid_scores(data_dir):
        groups.setdefault((row["model_name"], row["label"] // 2), []).append(
            row["probability"]
        )
    for row in collect_rows(evaluation.score_quantiles(spark, data_dir)):
        values = groups.pop((row["model_name"], row["true_label"]))
        assert row["n_posts"] == len(values)
        assert all(
            plain.is_quantile(row[name], q, values)
            for name, q in SCORE_QUANTILES.items()
        )
    assert not groups


def test_running_totals_with_skewed_key_and_many_ties(spark):
    rows = [
        (n % 3 and n % 7, 0.5 if n % 2 else 0.5 + n * 1e-12, n) for n in range(6_000)
    ]
    df = create_small_dataframe(spark, rows, "key INT, x DOUBLE, value BIGINT")
    expected = []
    for key, group in groupby(sorted(rows), lambda row: row[0]):
        subtotals = {
            x: sum(row[2] for row in tied_rows)
            for x, tied_rows in groupby(group, lambda row: row[1])
        }
        totals = list(accumulate(subtotals.values()))
        expected += [
            (key, *item, total, totals[-1])
            for item, total in zip(subtotals.items(), totals)
        ]
    result_df = running_totals(df, ["key"], F.col("x"), {"value": F.sum("value")})
    assert_same(result_df, expected, tolerance=0)
