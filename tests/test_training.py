"""Tests for classifier training, tuning, benchmarking and persistence."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from moodwire.frames import create_small_dataframe
from moodwire.jobs.training import train_model
from moodwire.models.features import unigram_features
from moodwire.models.recipes import NaiveBayesRecipe
from moodwire.models.stages import TermScorer, find_stage
from moodwire.models.store import (
    load_model,
    model_from_terms,
)
from moodwire.models.training import Grid, train, tune
from moodwire.operators import vocabulary
from moodwire.plans import training
from moodwire.plans.inputs import stop_list
from moodwire.sources.tables import read_table
from tests import plain
from tests.rows import assert_same, collect_rows, table_rows

TRAINING_SCHEMA = "line_id BIGINT, text STRING, is_positive INT"


def get_single_best(rows):
    (best,) = [row for row in rows if row["is_best"]]
    assert best["validation_auc"] == max(row["validation_auc"] for row in rows)
    return best


@pytest.mark.parametrize(
    "query, least_auc",
    [
        (training.train_bigram_model, 0.55),
        (training.train_trigram_model, 0.58),
        (training.train_combined_model, 0.68),
        (training.train_unigram_bigram_model, 0.70),
        (training.train_perceptron, 0.58),
        (training.train_lsa_boosted_trees, 0.52),
    ],
)
def test_model_meets_minimum_auc_on_test_set(spark, small_dir, query, least_auc):
    rows = collect_rows(query(spark, small_dir))
    expected = [
        (row["line_id"], row["label"]) for row in table_rows(small_dir, "test_posts")
    ]
    assert_same([(row["line_id"], row["label"]) for row in rows], expected)
    assert all(0 <= row["probability"] <= 1 for row in rows)
    assert plain.compute_polarity_auc(rows) >= least_auc


def test_training_from_csv(spark, small_dir):
    assert (
        plain.compute_polarity_auc(
            collect_rows(training.train_sentiment_model(spark, small_dir))
        )
        >= 0.62
    )


def test_regularization_search(spark, small_dir):
    rows = collect_rows(training.tune_unigram_model(spark, small_dir))
    assert len({(row["reg_param"], row["elastic_net"]) for row in rows}) == 9
    assert 0.66 <= get_single_best(rows)["test_auc"] <= 0.92
    assert sum(row["test_auc"] is not None for row in rows) == 1


def test_vocabulary_search(spark, small_dir):
    train_rows = [
        r
        for r in plain.read_training_rows(small_dir)
        if plain.bucket(r["line_id"]) % 100 >= 5
    ]
    max_terms = len(
        plain.vocabulary([plain.terms(small_dir, row["text"]) for row in train_rows])
    )
    rows = collect_rows(training.tune_vocabulary_size(spark, small_dir))
    assert [row["n_terms"] for row in rows] == [
        min(row["vocab_size"], max_terms) for row in rows
    ]
    assert (
        len({row["validation_auc"] for row in rows if row["n_terms"] == max_terms}) == 1
    )
    assert all(0.68 <= row["validation_auc"] <= 0.92 for row in rows)
    assert get_single_best(rows)["vocab_size"] <= 5_000


def test_ngram_vocabulary_search(spark, small_dir, tmp_path):
    rows = collect_rows(training.tune_ngram_vocabulary(spark, small_dir, str(tmp_path)))
    rows_by_model = plain.group_by(rows, lambda row: row["model_name"])
    for name, min_auc in {
        "bigram": 0.6,
        "trigram": 0.6,
        "unigram_bigram": 0.72,
    }.items():
        assert (
            len({(row["vocab_size"], row["reg_param"]) for row in rows_by_model[name]})
            == 15
        )
        assert min_auc <= get_single_best(rows_by_model[name])["validation_auc"] <= 0.93
        assert (tmp_path / name / "metadata").exists()
    input_rows = plain.read_training_rows(small_dir)
    texts = [
        row["text"] for row in input_rows if plain.bucket(row["line_id"]) % 100 >= 5
    ]
    n_unigrams = len(
        plain.vocabulary([plain.unigrams(small_dir, text) for text in texts])
    )
    n_bigrams = len(
        plain.vocabulary([plain.ngrams(plain.stems(text), 2) for text in texts])
    )
    for row in rows_by_model["unigram_bigram"]:
        quarter_size = row["vocab_size"] // 4
        assert row["n_terms"] == min(3 * quarter_size, n_unigrams) + min(
            quarter_size, n_bigrams
        )


def test_lsa_rank_search(spark, small_dir):
    rows = collect_rows(training.tune_lsa_rank(spark, small_dir))
    assert [row["n_components"] for row in rows] == [200, 250, 300]
    assert all(0.52 <= row["validation_auc"] <= 0.9 for row in rows)
    best = get_single_best(rows)
    assert best["n_fit"] + best["n_validation"] == len(
        plain.read_training_rows(small_dir)
    )


def test_benchmark_ranks_models_by_auc(spark, small_dir):
    rows = sorted(
        collect_rows(training.benchmark_models(spark, small_dir)),
        key=lambda r: r["auc_rank"],
    )
    aucs = [row["test_auc"] for row in rows]
    assert [row["auc_rank"] for row in rows] == [1, 2, 3, 4, 5, 6]
    assert aucs == sorted(aucs, reverse=True)
    assert 0.73 <= aucs[0] <= 0.92 and aucs[-1] >= 0.55
    n_test = sum(row["label"] in (0, 4) for row in table_rows(small_dir, "test_posts"))
    sizes = {(row["n_train"], row["n_test"]) for row in rows}
    assert sizes == {(len(plain.read_training_rows(small_dir)), n_test)}


def test_save_and_reload_preserves_scores(spark, small_dir):
    rows = collect_rows(training.model_save_reload(spark, small_dir))
    for row in rows:
        assert row["probability_after"] == pytest.approx(
            row["probability_before"], abs=1e-12
        )
        assert row["sentiment"] == plain.sentiment(row["probability_after"])
    assert plain.compute_polarity_auc(rows, "probability_after") >= 0.66


def test_coefficients_minimize_regularized_loss(spark, tiny_dir):
    rows = plain.read_training_rows(tiny_dir)
    documents = [plain.terms(tiny_dir, row["text"]) for row in rows]
    vocab = plain.vocabulary(documents)
    x, y = np.zeros((len(rows), len(vocab))), np.array(
        [row["label"] != 0 for row in rows]
    )
    for row_index, document in enumerate(documents):
        for term_index, *_, tfidf in plain.bag(document, vocab):
            x[row_index, term_index] = tfidf
    stddev = x.std(axis=0, ddof=1)
    x /= stddev

    def compute_loss(weights, intercept):
        z = x @ weights + intercept
        penalty = 0.01 * (0.5 * np.abs(weights) + 0.25 * weights**2).sum()
        return (np.logaddexp(0, z) - y * z).mean() + penalty

    weights, intercept, step_size = np.zeros(len(vocab)), 0.0, 0.3
    for _ in range(3_000):
        error = 1 / (1 + np.exp(-(x @ weights + intercept))) - y
        new_weights = weights - step_size * (x.T @ error / len(y) + 0.005 * weights)
        weights = np.sign(new_weights) * np.maximum(
            np.abs(new_weights) - step_size * 0.005, 0
        )
        intercept -= step_size * error.mean()

    coefs = {
        row["term"]: row
        for row in collect_rows(training.unigram_coefficients(spark, tiny_dir))
    }
    model_intercept = coefs.pop("(intercept)")["weight"]
    assert_same(
        [(t, row["idf"]) for t, row in coefs.items()], [(t, vocab[t][3]) for t in vocab]
    )
    loss = compute_loss(
        np.array([coefs[term]["weight"] for term in vocab]) * stddev, model_intercept
    )
    assert loss == pytest.approx(compute_loss(weights, intercept), rel=1e-4)


class ReferenceNaiveBayes:
    def __init__(self, data_dir, rows, smoothing):
        documents = [
            (int(row["label"] != 0), plain.terms(data_dir, row["text"])) for row in rows
        ]
        self.folder = data_dir
        self.terms = plain.vocabulary([terms for _, terms in documents])
        self.counts = Counter(
            (t, y) for y, terms in documents for t in terms if t in self.terms
        )
        self.priors, self.likelihoods = [], {}
        for y in (0, 1):
            class_count = sum(label == y for label, _ in documents)
            total = sum(self.counts[t, y] for t in self.terms) + smoothing * len(
                self.terms
            )
            self.priors.append(
                math.log((class_count + smoothing) / (len(rows) + 2 * smoothing))
            )
            for term in self.terms:
                probability = (self.counts[term, y] + smoothing) / total
                self.likelihoods[term, y] = (
                    math.log(probability) if probability else -math.inf
                )

    def log_odds(self, text):
        in_vocab = [
            term for term in plain.terms(self.folder, text) if term in self.terms
        ]
        neg, pos = (
            self.priors[y] + sum(self.likelihoods[t, y] for t in in_vocab)
            for y in (0, 1)
        )
        return 0.0 if neg == pos else pos - neg


def test_naive_bayes(spark, data_dir):
    model = ReferenceNaiveBayes(data_dir, plain.read_training_rows(data_dir), 1)
    parameters = [
        (term, y, model.counts[term, y], likelihood, model.priors[y])
        for (term, y), likelihood in model.likelihoods.items()
    ]
    assert_same(training.naive_bayes_parameters(spark, data_dir), parameters)
    scores = []
    for row in table_rows(data_dir, "test_posts"):
        z = model.log_odds(row["text"])
        probability = plain.logistic(z)
        scores.append(
            (row["line_id"], row["label"], z, probability, plain.sentiment(probability))
        )
    assert_same(training.naive_bayes_scores(spark, data_dir), scores)


def test_smoothing_search(spark, data_dir):
    rows = plain.read_training_rows(data_dir)
    validation_rows = [row for row in rows if plain.bucket(row["line_id"]) % 100 < 10]
    train_rows = [row for row in rows if plain.bucket(row["line_id"]) % 100 >= 10]
    aucs = {}
    for smoothing in (0.0, 0.5, 1.0, 10.0, 100.0):
        model = ReferenceNaiveBayes(data_dir, train_rows, smoothing)
        scored = [
            (row["label"] != 0, round(model.log_odds(row["text"]), 6))
            for row in validation_rows
        ]
        aucs[smoothing] = plain.auc(scored)
    best = max(aucs, key=aucs.get)
    expected = [
        (value, len(validation_rows), auc, value == best) for value, auc in aucs.items()
    ]
    assert_same(training.tune_naive_bayes(spark, data_dir), expected)


def test_smoothing_search_and_refit_count_terms_once(spark, tiny_dir, monkeypatch):
    calls, count_terms = [], vocabulary._count_terms
    monkeypatch.setattr(
        vocabulary, "_count_terms", lambda *args: calls.append(1) or count_terms(*args)
    )
    training.tune_naive_bayes(spark, tiny_dir)
    assert len(calls) == 1


# Synthetic posts: each case lists the training texts, then the validation texts.
@pytest.mark.parametrize(
    "seen_texts, held_texts",
    [
        (
            ["good good day", "bad day", "rain", None, ""] * 3 + ["odd " * 9] * 2,
            ["odd secret"] * 7,
        ),
        (["good", "bad", None], ["good", "good", "bad"]),
        (["good day"] * 3, []),
        ([], ["good day"] * 3),
        ([], []),
    ],
    ids=[
        "other vocabularies",
        "too few without",
        "none held out",
        "all held out",
        "no posts",
    ],
)
def test_smoothing_search_matches_independently_trained_models(
    spark, seen_texts, held_texts
):
    def build_rows(texts, is_validation):
        ids = [n for n in range(200) if (plain.bucket(n) % 100 < 50) == is_validation]
        return [(ids[i // 2], text, i % 2) for i, text in enumerate(texts)]

    def get_parameters(model):
        scorer = find_stage(model, TermScorer)
        return scorer.to_table().to_pydict(), scorer.getOrDefault("intercept")

    def fit_parameters(rows):
        return get_parameters(
            train(recipe, create_small_dataframe(spark, rows, TRAINING_SCHEMA))
        )

    train_rows = build_rows(seen_texts, False)
    validation_rows = build_rows(held_texts, True)
    # A post with a null line_id is excluded from both splits but included in the refit.
    all_rows = [
        *train_rows,
        *validation_rows,
        *((None, text, 1) for text in held_texts[:1]),
    ]
    recipe = NaiveBayesRecipe(unigram_features([], size=3), smoothing=0.5)
    grid = Grid([{"smoothing": 0.5}, {"smoothing": 10.0}], held_out_percent=50)
    search = tune(
        recipe, create_small_dataframe(spark, all_rows, TRAINING_SCHEMA), grid
    )
    assert (search.n_fit, search.n_validation, search.best) == (
        len(train_rows),
        len(validation_rows),
        0,
    )
    assert get_parameters(search.trials[0].model) == fit_parameters(train_rows)
    assert get_parameters(search.model) == fit_parameters(all_rows)


def test_refits_on_full_training_set_with_best_smoothing(spark, small_dir, tmp_path):
    model_dir = str(tmp_path / "model")
    smoothing = get_single_best(
        collect_rows(training.tune_naive_bayes(spark, small_dir, model_dir))
    )["smoothing"]
    model = ReferenceNaiveBayes(
        small_dir, plain.read_training_rows(small_dir), smoothing
    )
    posts = table_rows(small_dir, "test_posts")
    expected = [(row["line_id"], model.log_odds(row["text"])) for row in posts]
    scored_df = load_model(spark, model_dir).transform(
        read_table(spark, small_dir, "test_posts")
    )
    assert_same(scored_df.select("line_id", "log_odds"), expected)
