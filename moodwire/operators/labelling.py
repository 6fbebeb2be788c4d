"""Targets for training and evaluation, derived from the labels of a corpus."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.functions.labels import (
    CORPUS_LABELS,
    CORPUS_NEGATIVE,
    CORPUS_NEUTRAL,
    CORPUS_POSITIVE,
    corpus_label_to_sentiment,
)

# The target column for all classifiers.
TARGET = "is_positive"

_CORPUS_POSTS = "SELECT '{corpus}' AS corpus, label, post_id, text FROM {corpus}_posts"
_LABEL_BALANCE = """
    SELECT corpus, label,
           count(*) AS n_rows,
           count(DISTINCT post_id) AS n_post_ids,
           count(text) AS n_texts,
           count(*) / sum(count(*)) OVER (PARTITION BY corpus) AS share
    FROM ({posts})
    GROUP BY corpus, label
"""


def training_rows(posts: DataFrame, keep_neutral: bool = False) -> DataFrame:
    """Return labelled posts with the binary target `is_positive` and its complement `is_negative`.

    Any label other than negative counts as positive. Neutral posts are dropped unless
    `keep_neutral` is set.
    """
    label = F.col("label")
    is_positive = (label != CORPUS_NEGATIVE).cast("int")
    labelled = posts.filter(
        label.isNotNull() if keep_neutral else label != CORPUS_NEUTRAL
    )
    return labelled.withColumns({TARGET: is_positive, "is_negative": 1 - is_positive})


def binary_class_rows(posts: DataFrame) -> DataFrame:
    """Return only the posts labelled negative or positive, with the targets of `training_rows`."""
    return training_rows(
        posts.filter(F.col("label").isin(CORPUS_NEGATIVE, CORPUS_POSITIVE))
    )


def evaluation_rows(posts: DataFrame) -> DataFrame:
    """Return the posts in the three classes, with `sentiment` and two one-vs-rest targets."""
    label = F.col("label")
    labelled = posts.filter(label.isin(*CORPUS_LABELS))
    return labelled.withColumns(
        {
            "sentiment": corpus_label_to_sentiment(label),
            "positive_vs_rest": (label == CORPUS_POSITIVE).cast("int"),
            "rest_vs_negative": (label != CORPUS_NEGATIVE).cast("int"),
        }
    )


def label_balance(spark: SparkSession, corpora: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the label distribution per corpus, registering each as temp view `<name>_posts`."""
    for corpus, posts in corpora.items():
        posts.createOrReplaceTempView(f"{corpus}_posts")
    union_sql = " UNION ALL ".join(
        _CORPUS_POSTS.format(corpus=corpus) for corpus in corpora
    )
    return spark.sql(_LABEL_BALANCE.format(posts=union_sql))
