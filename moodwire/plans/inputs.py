"""Shared helpers for loading query inputs from a data directory."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from moodwire.models.store import load_model
from moodwire.operators.labelling import training_rows
from moodwire.sources.lists import read_stop_words
from moodwire.sources.tables import read_text_table, table_path


def stop_list(spark: SparkSession, data_dir: str) -> list[str]:
    return read_stop_words(spark, table_path(data_dir, "stop_words"))


def load_saved_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    """Load the model from the `model_terms` and `stop_words` tables."""
    terms_path = table_path(data_dir, "model_terms")
    stop_words_path = table_path(data_dir, "stop_words")
    return load_model(spark, terms_path, stop_words_path)


def read_training_posts(
    spark: SparkSession, data_dir: str, keep_neutral: bool = False
) -> DataFrame:
    """Read the rows of `train_posts` used to train classifiers."""
    return training_rows(read_text_table(spark, data_dir, "train_posts"), keep_neutral)
