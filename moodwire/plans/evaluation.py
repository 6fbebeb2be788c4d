"""Queries that apply the saved model and evaluate models from their scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodwire.functions.labels import DEFAULT_THRESHOLDS, Thresholds
from moodwire.jobs import scoring as jobs
from moodwire.operators import confusion, gains, roc
from moodwire.plans.inputs import load_saved_model
from moodwire.sources.corpus import TEST_FILE
from moodwire.sources.tables import read_table, read_text_table, table_path
from moodwire.workspace import create_temp_folder


def score_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved model's probability and three-class label for each test post."""
    scored = load_saved_model(spark, data_dir).transform(
        read_text_table(spark, data_dir, "test_posts")
    )
    return scored.select("line_id", "n_known", "probability", "sentiment")


def rescore_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore a copy of all stored posts with the saved model and count label transitions."""
    return jobs.rescore_sessions(
        spark,
        posts=table_path(data_dir, "session_posts"),
        model=table_path(data_dir, "model_terms"),
        output=create_temp_folder(spark, "sessions"),
        stop_words=table_path(data_dir, "stop_words"),
    )


def evaluate_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved model's test-set confusion matrix; also write ROC points and metrics."""
    return jobs.evaluate_model(
        spark,
        corpus=table_path(data_dir, "corpus_lines"),
        model=table_path(data_dir, "model_terms"),
        output=create_temp_folder(spark, "evaluation"),
        stop_words=table_path(data_dir, "stop_words"),
        test_file=TEST_FILE,
    )


def three_class_labels(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Classify each holdout probability as negative, neutral or positive."""
    labelled = confusion.with_sentiment(_read_scores(spark, data_dir), thresholds)
    return labelled.select("post_id", "model_name", "label", "sentiment", "symbol")


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's full positive-vs-rest and rest-vs-negative ROC curves."""
    return roc.roc_curves(_read_scores(spark, data_dir))


def roc_curve_thinned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's positive-vs-rest ROC curve, downsampled for plotting."""
    return roc.downsampled_roc_curves(_read_scores(spark, data_dir))


def model_auc_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the models by exact AUC on positive and negative posts."""
    return roc.rank_models(_read_scores(spark, data_dir))


def model_gain_over_baseline(
    spark: SparkSession, data_dir: str, baseline: str = "unigram"
) -> DataFrame:
    """Compute each model's AUC gain over the baseline on the same posts, with its uncertainty."""
    return gains.gains_over_baseline(_read_scores(spark, data_dir), baseline)


def auc_against_neutral(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's pairwise AUCs against the neutral class and its one-vs-rest AUCs."""
    return roc.auc_by_model(
        _read_scores(spark, data_dir), roc.VS_NEUTRAL | roc.ONE_VS_REST
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's three-class confusion matrix, with one row per true class."""
    return confusion.confusion_matrix(_read_scores(spark, data_dir))


def class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 per model and class."""
    return confusion.class_metrics(_read_scores(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and macro F1 for every threshold pair, to tune the neutral band."""
    return confusion.threshold_sweep(_read_scores(spark, data_dir))


def best_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the neutral band thresholds with the highest macro F1 for each model."""
    return confusion.best_thresholds(_read_scores(spark, data_dir))


def score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quantiles of the predicted probability per model and true class."""
    return confusion.score_quantiles(_read_scores(spark, data_dir))


def _read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "holdout_scores")
