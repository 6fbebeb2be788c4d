"""Queries on the topics (subjects) that latent Dirichlet allocation finds in the stored posts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.models.passes import repartition_by_text_size
from moodwire.models.subjects import describe_subjects, fit_subjects, with_subjects
from moodwire.operators import selections
from moodwire.operators.mentions import subject_sentiment
from moodwire.plans.inputs import stop_list
from moodwire.sources.tables import (
    read_table,
    read_text_table,
    repartition_if_small,
    table_path,
)


def subject_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most probable terms for each of the ten subjects."""
    return describe_subjects(spark, _fit(spark, data_dir))


def post_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct text with its post count, subject distribution and dominant subject."""
    posts = read_table(spark, data_dir, "session_posts").filter(
        F.col("text").isNotNull()
    )
    texts = posts.groupBy("text").agg(F.count("*").alias("n_posts"))
    texts = repartition_if_small(texts, table_path(data_dir, "session_posts"))
    return with_subjects(texts, _fit(spark, data_dir))


def sentiment_by_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sentiment by subject. Posts without a subject are grouped under -1."""
    model = _fit(spark, data_dir)
    posts = with_subjects(repartition_by_text_size(_posts(spark, data_dir)), model)
    return subject_sentiment(posts, describe_subjects(spark, model))


def subject_filter(
    spark: SparkSession,
    data_dir: str,
    choices: Sequence[Sequence[int | str]] = ((selections.ALL,), (0,), (1, 2, 3)),
) -> DataFrame:
    """Return the hourly sentiment chart for each saved view and subject selection.

    Selecting 'All' disables the subject filter, so a view's counts sum to its overall totals.
    """
    posts = with_subjects(
        repartition_by_text_size(_posts(spark, data_dir)), _fit(spark, data_dir)
    )
    return selections.subject_charts(
        posts, read_table(spark, data_dir, "dashboard_views"), choices
    )


def subject_view_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the sentiment of matching posts for each saved view with a subject filter."""
    posts = with_subjects(
        repartition_by_text_size(_posts(spark, data_dir)), _fit(spark, data_dir)
    )
    return selections.subject_view_sentiment(
        posts, read_table(spark, data_dir, "subject_views")
    )


def _posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_text_table(spark, data_dir, "session_posts")


def _fit(spark: SparkSession, data_dir: str) -> PipelineModel:
    return fit_subjects(_posts(spark, data_dir), stop_list(spark, data_dir))
