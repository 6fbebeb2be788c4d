"""Queries on the corpus labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodwire.operators.labelling import evaluation_rows, label_balance, training_rows
from moodwire.operators.sampling import sample_train_test
from moodwire.sources.tables import read_table


def binary_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training rows shared by all models, with positive and negative binary targets."""
    train_df = training_rows(read_table(spark, data_dir, "train_posts"))
    return train_df.select("line_id", "post_id", "text", "is_positive", "is_negative")


def evaluation_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three-class and one-vs-rest targets for the test posts."""
    test_df = evaluation_rows(read_table(spark, data_dir, "test_posts"))
    return test_df.select(
        "line_id", "sentiment", "positive_vs_rest", "rest_vs_negative"
    )


def label_counts_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the label distribution of the train and test corpora using SQL over two views."""
    corpora = {
        name: read_table(spark, data_dir, f"{name}_posts") for name in ("train", "test")
    }
    return label_balance(spark, corpora)


def benchmark_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample disjoint sets of about 60,000 train and 5,000 test posts, repeatable on any engine."""
    sampled = sample_train_test(read_table(spark, data_dir, "train_posts"))
    return sampled.select("line_id", "split", "label", "text")
