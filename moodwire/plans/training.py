"""Queries that train, tune and compare classifiers."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.frames import map_lookup
from moodwire.jobs import training as jobs
from moodwire.models.bayes import bayes_parameters
from moodwire.models.catalog import GRIDS, recipe_named
from moodwire.models.features import apply_steps, ngram_features, term_steps
from moodwire.models.passes import repartition_by_text_size
from moodwire.models.recipes import LogisticRecipe, Recipe
from moodwire.models.stages import find_stage
from moodwire.models.store import load_model, save_model, model_to_term_table
from moodwire.models.training import (
    PENALTY_GRID,
    VOCABULARY_AND_PENALTY_GRID,
    VOCABULARY_GRID,
    SearchResult,
    train,
    tune,
    tune_recipes,
)
from moodwire.models.vectorizer import TermVectorizerModel
from moodwire.plans.inputs import stop_list, read_training_posts
from moodwire.sources.tables import read_text_table, table_path
from moodwire.workspace import create_temp_folder


def train_sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the unigram classifier on the CSV corpus, save and reload it, score the test file."""
    return jobs.train_model(
        spark,
        corpus=table_path(data_dir, "corpus_lines"),
        model=_new_model_folder(spark),
        stop_words=table_path(data_dir, "stop_words"),
    )


def tune_unigram_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the unigram model over nine regularisation settings; refit, test and save the best."""
    results = jobs.tune_model(
        spark,
        training=table_path(data_dir, "train_posts"),
        test=table_path(data_dir, "test_posts"),
        model=_new_model_folder(spark),
        stop_words=table_path(data_dir, "stop_words"),
    )
    return results.select(
        "reg_param", "elastic_net", "validation_auc", "is_best", "test_auc"
    )


def benchmark_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank six models by AUC on the same test set and save the best one."""
    return jobs.compare_models(
        spark,
        training=table_path(data_dir, "train_posts"),
        test=table_path(data_dir, "test_posts"),
        output=create_temp_folder(spark, "comparison"),
        stop_words=table_path(data_dir, "stop_words"),
    )


def unigram_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the unigram classifier to convergence and return its terms and coefficients."""
    recipe = replace(_build_recipe(spark, data_dir, "unigram"), max_iterations=1_000)
    return model_to_term_table(
        spark, train(recipe, read_training_posts(spark, data_dir))
    )


def model_save_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test posts with a lasso model before and after a save/load round trip."""
    recipe = replace(
        _build_recipe(spark, data_dir, "unigram"), reg_param=0.001, elastic_net=1.0
    )
    model = train(recipe, read_training_posts(spark, data_dir))
    model_path = _new_model_folder(spark)
    save_model(model, model_path)
    before = _score_test_posts(spark, data_dir, model, "text")
    before = before.withColumnRenamed("probability", "probability_before")
    after = load_model(spark, model_path).transform(before)
    after = after.withColumnRenamed("probability", "probability_after")
    return after.select(
        "line_id", "label", "probability_before", "probability_after", "sentiment"
    )


def train_bigram_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune a logistic regression on bigrams and score the test posts."""
    return _tune_and_score(spark, data_dir, LogisticRecipe(ngram_features(2)))


def train_trigram_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune a logistic regression on trigrams and score the test posts."""
    return _tune_and_score(spark, data_dir, LogisticRecipe(ngram_features(3)))


def train_combined_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune a logistic regression on unigrams and trigrams and score the test posts."""
    return _tune_and_score(spark, data_dir, _build_recipe(spark, data_dir, "combined"))


def train_unigram_bigram_model(
    spark: SparkSession,
    data_dir: str,
    keep_neutral: bool = False,
    save_to: str | None = None,
) -> DataFrame:
    """Train on unigrams and bigrams, save and reload the model, then score the test posts."""
    train_posts = read_training_posts(spark, data_dir, keep_neutral)
    model_path = save_to or _new_model_folder(spark)
    save_model(
        train(_build_recipe(spark, data_dir, "unigram_bigram"), train_posts), model_path
    )
    return _score_test_posts(spark, data_dir, load_model(spark, model_path))


def train_perceptron(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a multilayer perceptron on unigrams and bigrams and score the test posts."""
    return _score_test_posts(spark, data_dir, _train(spark, data_dir, "perceptron"))


def train_lsa_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train gradient-boosted trees on 250 LSA components and score the test posts."""
    return _score_test_posts(spark, data_dir, _train(spark, data_dir, "latent_trees"))


def tune_lsa_rank(
    spark: SparkSession, data_dir: str, save_to: str | None = None
) -> DataFrame:
    """Tune the number of LSA components for the boosted trees by validation AUC, then refit."""
    return _run_grid_search(spark, data_dir, "latent_trees", save_to)


def tune_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unigram model's validation AUC and actual term count at five vocabulary sizes."""
    recipe = _build_recipe(spark, data_dir, "unigram")
    search = tune(
        recipe, read_training_posts(spark, data_dir), VOCABULARY_GRID, refit=False
    )
    (largest_vocab,) = find_stage(
        search.trials[-1].model, TermVectorizerModel
    ).vocabularies
    n_terms = F.least("vocab_size", F.lit(len(largest_vocab))).alias("n_terms")
    return search.to_frame(spark).select(
        "vocab_size", n_terms, "validation_auc", "is_best"
    )


def tune_ngram_vocabulary(
    spark: SparkSession, data_dir: str, save_to: str | None = None
) -> DataFrame:
    """Grid-search vocabulary size and regularisation for each of three n-gram classifiers.

    Each best model is refitted on all rows and, if `save_to` is set, saved to `<save_to>/<name>`.
    """

    def save_and_summarise(model_name: str, search: SearchResult) -> DataFrame:
        if save_to:
            save_model(search.model, f"{save_to}/{model_name}")
        vectorizers = (
            find_stage(trial.model, TermVectorizerModel) for trial in search.trials
        )
        actual_vocab_sizes = {
            params["vocab_size"]: sum(map(len, vectorizer.vocabularies))
            for params, vectorizer in zip(search.settings, vectorizers)
        }
        return search.to_frame(spark).select(
            F.lit(model_name).alias("model_name"),
            "vocab_size",
            "reg_param",
            map_lookup(F.col("vocab_size"), actual_vocab_sizes).alias("n_terms"),
            "validation_auc",
            "is_best",
        )

    model_names = ["bigram", "trigram", "unigram_bigram"]
    recipes = [_build_recipe(spark, data_dir, name) for name in model_names]
    searches = tune_recipes(
        recipes, read_training_posts(spark, data_dir), VOCABULARY_AND_PENALTY_GRID
    )
    return reduce(DataFrame.union, map(save_and_summarise, model_names, searches))


def naive_bayes_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class priors and term likelihoods of multinomial naive Bayes."""
    steps = term_steps(stop_list(spark, data_dir))
    return bayes_parameters(
        apply_steps(
            steps, repartition_by_text_size(read_training_posts(spark, data_dir))
        )
    )


def naive_bayes_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test post's log odds, probability and sentiment from multinomial naive Bayes."""
    model = _train(spark, data_dir, "naive_bayes")
    scored = model.transform(read_text_table(spark, data_dir, "test_posts"))
    return scored.select("line_id", "label", "log_odds", "probability", "sentiment")


def tune_naive_bayes(
    spark: SparkSession, data_dir: str, save_to: str | None = None
) -> DataFrame:
    """Tune the naive Bayes smoothing parameter by validation AUC, then refit."""
    return _run_grid_search(spark, data_dir, "naive_bayes", save_to).drop("n_fit")


def _build_recipe(spark: SparkSession, data_dir: str, name: str) -> Recipe:
    return recipe_named(name, stop_list(spark, data_dir))


def _train(spark: SparkSession, data_dir: str, name: str) -> PipelineModel:
    return train(
        _build_recipe(spark, data_dir, name), read_training_posts(spark, data_dir)
    )


def _run_grid_search(
    spark: SparkSession, data_dir: str, name: str, save_to: str | None
) -> DataFrame:
    """Return a recipe's grid search results, saving the refitted best model if `save_to` is set."""
    search = tune(
        _build_recipe(spark, data_dir, name),
        read_training_posts(spark, data_dir),
        GRIDS[name],
    )
    if save_to:
        save_model(search.model, save_to)
    return search.to_frame(spark)


def _tune_and_score(spark: SparkSession, data_dir: str, recipe: Recipe) -> DataFrame:
    search = tune(recipe, read_training_posts(spark, data_dir), PENALTY_GRID)
    return _score_test_posts(spark, data_dir, search.model)


def _score_test_posts(
    spark: SparkSession, data_dir: str, model: PipelineModel, *extra_columns: str
) -> DataFrame:
    scored = model.transform(read_text_table(spark, data_dir, "test_posts"))
    return scored.select("line_id", "label", "probability", *extra_columns)


def _new_model_folder(spark: SparkSession) -> str:
    return f"{create_temp_folder(spark, 'training')}/model"
