"""Jobs that train and save models.

`settings` overrides recipe fields, for example 'n_trees=50' or 'tolerance=1e-4'. With
`keep_neutral`, neutral posts are used as positive training examples instead of being dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.frames import create_small_dataframe
from moodwire.functions.labels import DEFAULT_THRESHOLDS, Thresholds
from moodwire.models.catalog import COMPARED_RECIPES, GRIDS, recipes_with
from moodwire.models.store import (
    load_model,
    save_model,
    model_to_term_table,
    with_thresholds,
)
from moodwire.models.subjects import (
    DEFAULT_PASSES,
    DEFAULT_SUBJECTS,
    describe_subjects,
    fit_subjects,
)
from moodwire.models.training import compare, model_auc, train, tune
from moodwire.operators.labelling import binary_class_rows, training_rows
from moodwire.sources import files
from moodwire.sources.corpus import TEST_FILE, TRAINING_FILE, read_corpus, read_labelled
from moodwire.sources.lists import read_stop_words
from moodwire.sources.sessions import read_posts
from moodwire.sources.tables import write_table

_LEADERBOARD_SCHEMA = (
    "model_name STRING, n_train BIGINT, n_test BIGINT, test_auc DOUBLE, auc_rank INT"
)


def train_model(
    spark: SparkSession,
    corpus: str,
    model: str,
    stop_words: str | None = None,
    recipe: str = "unigram",
    training_file: str = TRAINING_FILE,
    test_file: str = TEST_FILE,
    low: float = DEFAULT_THRESHOLDS.low,
    high: float = DEFAULT_THRESHOLDS.high,
    settings: Sequence[str] = (),
    keep_neutral: bool = False,
) -> DataFrame:
    """Train on one CSV file of a corpus and save the full model to the new directory `model`.

    Probabilities in (`low`, `high`] are classified as neutral. Reloads the saved model and returns
    its predicted `probability` for each post in the test file.
    """
    _require_unused_path(spark, model)
    thresholds = Thresholds(low, high)
    training_df = training_rows(read_corpus(spark, corpus, training_file), keep_neutral)
    configured_recipe = recipes_with(
        [recipe], read_stop_words(spark, stop_words), settings
    )[recipe]
    save_model(
        with_thresholds(train(configured_recipe, training_df), thresholds), model
    )
    scored = load_model(spark, model).transform(read_corpus(spark, corpus, test_file))
    return scored.select("line_id", "label", "probability")


def tune_model(
    spark: SparkSession,
    training: str,
    test: str,
    model: str,
    stop_words: str | None = None,
    recipe: str = "unigram",
    settings: Sequence[str] = (),
    keep_neutral: bool = False,
) -> DataFrame:
    """Run a grid search for a recipe, refit the best model and save it to the new directory `model`.

    Returns one row per hyperparameter combination, with `test_auc` set only for the best one.
    """
    _require_unused_path(spark, model)
    training_df = training_rows(read_labelled(spark, training), keep_neutral)
    configured_recipe = recipes_with(
        [recipe], read_stop_words(spark, stop_words), settings
    )[recipe]
    search = tune(configured_recipe, training_df, GRIDS[recipe])
    save_model(search.model, model)
    test_auc = model_auc(search.model, binary_class_rows(read_labelled(spark, test)))
    test_auc_col = F.when(F.col("is_best"), F.lit(test_auc).cast("double"))
    return search.to_frame(spark).withColumn("test_auc", test_auc_col)


def compare_models(
    spark: SparkSession,
    training: str,
    test: str,
    output: str,
    stop_words: str | None = None,
    recipes: Sequence[str] = COMPARED_RECIPES,
    settings: Sequence[str] = (),
    keep_neutral: bool = False,
) -> DataFrame:
    """Train several recipes on the same training set and rank them by AUC on the same test set.

    Saves the best model to `output`/model. Writes the `leaderboard` table under `output` and
    returns it.
    """
    _require_unused_path(spark, f"{output}/model")
    stop_word_list = read_stop_words(spark, stop_words)
    comparison = compare(
        recipes_with(recipes, stop_word_list, settings),
        training_rows(read_labelled(spark, training), keep_neutral),
        binary_class_rows(read_labelled(spark, test)),
    )
    save_model(comparison.winner, f"{output}/model")
    ranking = [
        (name, comparison.n_train, comparison.n_test, trial.auc, rank)
        for rank, (name, trial) in enumerate(comparison.trials.items(), start=1)
    ]
    return write_table(
        create_small_dataframe(spark, ranking, _LEADERBOARD_SCHEMA),
        output,
        "leaderboard",
    )


def export_terms(spark: SparkSession, model: str, output: str) -> DataFrame:
    """Write a saved unigram model's terms and weights to the `model_terms` table under `output`."""
    return write_table(
        model_to_term_table(spark, load_model(spark, model)), output, "model_terms"
    )


def discover_subjects(
    spark: SparkSession,
    posts: str,
    model: str,
    stop_words: str | None = None,
    n_subjects: int = DEFAULT_SUBJECTS,
    n_passes: int = DEFAULT_PASSES,
) -> DataFrame:
    """Fit a topic model on stored posts and save it to the new directory `model`.

    Returns a description of the discovered subjects.
    """
    _require_unused_path(spark, model)
    stop_word_list = read_stop_words(spark, stop_words)
    subject_model = fit_subjects(
        read_posts(spark, posts), stop_word_list, n_subjects, n_passes
    )
    save_model(subject_model, model)
    return describe_subjects(spark, subject_model)


def _require_unused_path(spark: SparkSession, path: str) -> None:
    """Fail fast if `path` exists, rather than at save time after hours of training."""
    if files.exists(spark, path):
        raise FileExistsError(
            f"{path} exists; a model is only ever saved to a new folder"
        )
