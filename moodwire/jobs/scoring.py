"""Batch scoring jobs that apply a saved model to tables."""

from __future__ import annotations

from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.functions.labels import CORPUS_LABELS
from moodwire.models.store import label_posts, load_model, get_thresholds
from moodwire.operators.confusion import class_metrics, confusion_cells
from moodwire.operators.roc import MODEL, roc_curves
from moodwire.sources.corpus import read_corpus
from moodwire.sources.sessions import POSTS, SessionStore, read_posts
from moodwire.sources.tables import write_table, write_tables


def evaluate_model(
    spark: SparkSession,
    corpus: str,
    model: str,
    output: str,
    stop_words: str | None = None,
    test_file: str | None = None,
) -> DataFrame:
    """Evaluate a binary model on a three-class CSV corpus, optionally restricted to `test_file`.

    Writes the `scores`, `roc_points`, `class_metrics` and `confusion_matrix` tables under `output`,
    and returns `confusion_matrix`.
    """
    sentiment_model = load_model(spark, model, stop_words)
    thresholds = get_thresholds(sentiment_model)
    posts = read_corpus(spark, corpus, test_file).filter(
        F.col("label").isin(*CORPUS_LABELS)
    )
    model_name = F.lit(PurePosixPath(model).stem).alias(MODEL)
    scored = sentiment_model.transform(posts).select(
        "post_id", model_name, "label", "probability"
    )
    scores = write_table(scored, output, "scores")
    reports = {
        "roc_points": roc_curves(scores),
        "class_metrics": class_metrics(scores, thresholds),
        "confusion_matrix": confusion_cells(scores, thresholds),
    }
    return write_tables(spark, reports, output)["confusion_matrix"]


def rescore_sessions(
    spark: SparkSession,
    posts: str,
    model: str,
    output: str,
    stop_words: str | None = None,
) -> DataFrame:
    """Rescore stored posts and write them as sessions under `output`, leaving the input unchanged.

    Each post's previous label is preserved as `old_label`. Returns post counts for the output,
    grouped by session, old label and new label.
    """
    if posts.rstrip("/") == output.rstrip("/"):
        raise ValueError("The relabelled posts need a location of their own")
    stored_posts = read_posts(spark, posts).withColumn("old_label", F.col("label"))
    relabelled = label_posts(stored_posts, load_model(spark, model, stop_words))
    output_store = SessionStore(spark, output)
    output_store.write(POSTS, relabelled.select(*stored_posts.columns))
    transitions = output_store.read(POSTS).groupBy(
        "session_id", "old_label", F.col("label").alias("new_label")
    )
    return transitions.agg(F.count("*").alias("n_posts"))
