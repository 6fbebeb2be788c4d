"""Tests for the toxicity and quality models, evaluated on held-out documents.

All toxic and low-quality text is synthetic.
"""

import random
import zlib

import numpy as np
import pytest

from moodwire.frames import create_small_dataframe
from moodwire.llm import quality_ranking, queries
from moodwire.llm.blocks import TextBlock
from moodwire.llm.labelled import sample_labels
from moodwire.llm.toxicity import drop_toxic, fit_toxicity_model, score_toxicity
from moodwire.llm.toxicity_features import Lexicon, compute_dense_features
from tests import plain
from tests.llm import corpus
from tests.rows import assert_same, collect_rows, table_rows

LABELS_SCHEMA = "doc_id BIGINT, quality INT, toxic INT"
EDGE_CASE_LABELS = [
    (None, 1, 1),
    (9_000, 1, 0),
    (9_001, None, None),
    (77_777, 0, 1),
    (9_003, 5, 5),
]


def held_out(report_df, data_dir, label_col, n_folds, holdout_fold):
    rows_by_id = {row["doc_id"]: row for row in collect_rows(report_df)}
    assert len(rows_by_id) == len(table_rows(data_dir, "documents"))
    for doc_id, row in rows_by_id.items():
        assert row["held_out"] == (
            zlib.crc32(str(doc_id).encode()) % n_folds == holdout_fold
        )
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
    labelled_rows = [
        (row[label_col], rows_by_id[row["doc_id"]])
        for row in table_rows(data_dir, "labels")
    ]
    holdout_rows = [(label, row) for label, row in labelled_rows if row["held_out"]]
    accuracy = np.mean([label == row["predicted"] for label, row in holdout_rows])
    return accuracy, plain.auc([(label, row["score"]) for label, row in holdout_rows])


def make_toxic_text(seed):
    rng = random.Random(seed)
    words = corpus.words(seed, 80)
    for _ in range(3):
        words.insert(rng.randrange(80), rng.choice(["grawlix", "snarf", "blorket"]))
    return " ".join(words)


@pytest.fixture(scope="module")
def rant_model(spark):
    docs = [
        (n, make_toxic_text(n) if n % 5 == 0 else corpus.make_text(n, 80))
        for n in range(300)
    ]
    docs += [(n, f"{make_toxic_text(0)} teapot") for n in range(300, 400, 5)]
    labels = [(n, 1, int(n % 5 == 0)) for n, _ in docs]
    train_df = corpus.make_dataframe(spark, [*docs, *corpus.make_edge_case_rows()])
    return fit_toxicity_model(
        train_df,
        corpus.make_dataframe(spark, [*labels, *EDGE_CASE_LABELS], LABELS_SCHEMA),
    )


def test_learns_new_toxic_terms_from_labels(spark, rant_model):
    toxic_texts = [
        make_toxic_text("new"),
        make_toxic_text("loud").upper(),
        make_toxic_text("sly").replace("a", "4").replace("o", "0"),
    ]
    clean_rows = [
        (10, f"{corpus.make_text('tea', 80)} teapot"),
        (11, "grawl"),
        *corpus.make_edge_case_rows(),
    ]
    filtered_df = drop_toxic(
        corpus.make_dataframe(spark, [*enumerate(toxic_texts), *clean_rows]), rant_model
    )
    assert_same(corpus.assert_columns_preserved(filtered_df), clean_rows)
    assert score_toxicity(corpus.make_dataframe(spark, []), rant_model).isEmpty()


def test_dense_features():
    lexicon = Lexicon(np.zeros(0, np.uint64), np.zeros(0), np.zeros(0), toxic_share=0.1)
    features = compute_dense_features(
        TextBlock.of(["YOU utter “1d!ot”!!", "", "a moron", "you $5"]), lexicon
    )
    assert features["seed_density"].tolist() == [1 / 3, 0, 1 / 2, 0]
    assert features["second_person_proximity"].tolist() == [1 / 2, 0, 0, 0]
    assert features["obfuscation_rate"].tolist() == [2 / 3, 0, 0, 0]
    assert features["capital_rate"][0] > 0 and features["outburst_rate"][0] == 1


@pytest.mark.parametrize("labels", [[], [(9_003, 1, 0)]])
def test_keeps_all_rows_with_fewer_than_two_classes(spark, labels):
    docs_df = corpus.make_dataframe(spark, corpus.make_edge_case_rows())
    labels = corpus.make_dataframe(spark, labels, LABELS_SCHEMA)
    assert drop_toxic(docs_df, fit_toxicity_model(docs_df, labels)).count() == len(
        corpus.make_edge_case_rows()
    )
    scores_df = quality_ranking.score_quality(docs_df, labels)
    assert [row.kept for row in scores_df.collect()] == [True] * len(
        corpus.make_edge_case_rows()
    )


def test_toxicity_holdout_metrics(spark, small_dir):
    accuracy, auc = held_out(
        queries.toxicity_report(spark, small_dir), small_dir, "toxic", 5, 0
    )
    assert accuracy >= 0.9 and auc >= 0.8


def test_quality_holdout_metrics(spark, small_dir):
    report_df = queries.quality_ranking_report(spark, small_dir)
    accuracy, auc = held_out(report_df, small_dir, "quality", 3, 1)
    assert accuracy >= 0.97 and auc >= 0.97


def test_quality_scoring_handles_edge_cases(spark):
    docs = [
        (n, " | ".join(corpus.words(n, 50)) if n % 3 else corpus.make_text(n))
        for n in range(90)
    ]
    labels = [*((n, int(n % 3 == 0), 0) for n in range(60)), *EDGE_CASE_LABELS]
    scores = quality_ranking.score_quality(
        corpus.make_dataframe(spark, [*docs, *corpus.make_edge_case_rows()]),
        corpus.make_dataframe(spark, labels, LABELS_SCHEMA),
    ).collect()
    rows_by_id = {row.doc_id: row for row in scores}
    assert len(scores) == 90 + len(corpus.make_edge_case_rows()) and all(
        0 <= row.score <= 1 for row in scores
    )
    assert all(rows_by_id[n].kept == (n % 3 == 0) for n in range(90))
    assert rows_by_id[9_000].score == rows_by_id[9_001].score
    empty_labels_df = corpus.make_dataframe(spark, [], LABELS_SCHEMA)
    empty_scores_df = quality_ranking.score_quality(
        corpus.make_dataframe(spark, []), empty_labels_df
    )
    assert empty_scores_df.isEmpty()


def test_recovers_true_weights_from_pairwise_preferences(spark):
    rng = np.random.default_rng(0)
    true_weights = np.array([2.0, -1.0])
    features = rng.normal(size=(200, 2))
    pairs = rng.integers(200, size=(6_000, 2))
    margin = (features[pairs[:, 0]] - features[pairs[:, 1]]) @ true_weights
    preferences = np.where(
        (rng.logistic(size=len(pairs)) < margin)[:, None], pairs, pairs[:, ::-1]
    )
    fitted_weights = quality_ranking.fit_weights(
        create_small_dataframe(
            spark, [*enumerate(features.tolist())], "doc_id INT, features ARRAY<DOUBLE>"
        ),
        create_small_dataframe(
            spark,
            [*preferences.tolist(), (None, 1), (1, 999)],
            "winner_id INT, loser_id INT",
        ),
    )
    assert fitted_weights == pytest.approx(true_weights, abs=0.15)


@pytest.mark.parametrize(
    "quantile, n_kept", [(0, 10), (0.2, 8), (0.5, 8), (0.6, 4), (1, 0)]
)
def test_quantile_cutoff_keeps_ties(spark, quantile, n_kept):
    merit_scores = [-1e9, -1.0, 0.0, 0.0, 0.0, 0.0, 0.5, 2.0, 3.0, 1e9]
    scores_df = create_small_dataframe(
        spark, list(enumerate(merit_scores)), "doc_id BIGINT, merit DOUBLE"
    )
    assert (
        quality_ranking.apply_quantile_cutoff(scores_df, quantile)
        .filter("kept")
        .count()
        == n_kept
    )


def test_training_sample_is_bounded_with_one_label_per_document(spark):
    labels_df = corpus.make_dataframe(
        spark, [(n % 50, n // 50, 0) for n in range(100)], LABELS_SCHEMA
    )
    sample = sample_labels(labels_df, "quality", 20).collect()
    assert len({row.doc_id for row in sample}) == 20 and {
        row.label for row in sample
    } == {1}
