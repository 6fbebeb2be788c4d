"""Save, load and apply sentiment models.

A model is stored in one of two formats:

* a directory written by `save_model`: a complete Spark ML pipeline, for any recipe;
* a term table, at a path ending in `.parquet`: the `term`, `idf` and `weight` of a unigram logistic
  regression, readable by any Parquet tool. Its stop word list is stored separately.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict

import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.functions.labels import Thresholds
from moodwire.functions.vectors import MAX_VOCABULARY_SIZE
from moodwire.models.features import term_steps
from moodwire.models.stages import SentimentLabeler, TermScorer, find_stage
from moodwire.models.vectorizer import TermVectorizerModel
from moodwire.sources.lines import is_parquet
from moodwire.sources.lists import read_stop_words
from moodwire.sources.tables import SCHEMAS

# Sentinel term for the intercept row of a term table. It cannot collide with a real token.
INTERCEPT = "(intercept)"


def save_model(model: PipelineModel, path: str) -> None:
    """Save the full pipeline. `path` must not exist, so a model in use is never overwritten."""
    model.write().save(path)


def load_model(
    spark: SparkSession, location: str, stop_words: str | None = None
) -> PipelineModel:
    """Load a model in either format. `stop_words` is the path to a term table's stop word list."""
    if not is_parquet(location):
        return PipelineModel.load(location)
    table = spark.read.schema(SCHEMAS["model_terms"]).parquet(location)
    return model_from_terms(table, read_stop_words(spark, stop_words))


def model_from_terms(table: DataFrame, stop_words: Sequence[str]) -> PipelineModel:
    """Build a model from a term table. The intercept defaults to 0 if its row is missing."""
    scale = F.when(F.col("term") == INTERCEPT, 1.0).otherwise(F.col("idf"))
    rows = table.select("term", (F.col("weight") * scale).alias("weight"))
    entries = rows.limit(MAX_VOCABULARY_SIZE + 2).toArrow()
    weights = dict(zip(entries["term"].to_pylist(), entries["weight"].to_pylist()))
    if len(entries) > MAX_VOCABULARY_SIZE + 1:
        raise ValueError(f"A term table may hold at most {MAX_VOCABULARY_SIZE:,} terms")
    if len(weights) < len(entries):
        raise ValueError("A term table may list each term only once")
    intercept = weights.pop(INTERCEPT, 0.0)
    terms = sorted(weights)
    scorer = TermScorer(
        terms=terms,
        weights=[weights[term] for term in terms],
        intercept=intercept,
        averaged=True,
    )
    labeler = SentimentLabeler(inputCol=scorer.getOutputCol())
    return PipelineModel([*term_steps(stop_words), scorer, labeler])


def model_to_term_table(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Convert a unigram logistic regression model to a term table."""
    vectorizer = find_stage(model, TermVectorizerModel)
    regression = find_stage(model, LogisticRegressionModel)
    if vectorizer.getInputCols() != ["terms"]:
        raise ValueError("Only a model of single terms can be written as a term table")
    if abs(regression.intercept) == float("inf"):
        raise ValueError(
            "The training rows hold only one class; both are needed to fit weights"
        )
    (vocabulary,) = vectorizer.vocabularies
    entries = {
        "term": [INTERCEPT, *vocabulary.terms],
        "idf": [0.0, *vocabulary.weights],
        "weight": [
            regression.intercept,
            *regression.coefficients.toArray()[: len(vocabulary)],
        ],
    }
    return spark.createDataFrame(pa.table(entries), SCHEMAS["model_terms"])


def get_thresholds(model: PipelineModel) -> Thresholds:
    """Return the model's probability thresholds for the neutral class."""
    return find_stage(model, SentimentLabeler).thresholds


def with_thresholds(model: PipelineModel, thresholds: Thresholds) -> PipelineModel:
    """Return a copy of the model with the given neutral-class thresholds."""
    *stages, labeler = model.stages
    return PipelineModel([*stages, labeler.copy().setParams(**asdict(thresholds))])


def label_posts(posts: DataFrame, model: PipelineModel) -> DataFrame:
    """Set `label` and `probability` from `text` on batch or streaming posts, without a shuffle."""
    passthrough_cols = [
        name for name in posts.columns if name not in ("label", "probability")
    ]
    return model.transform(posts).select(
        *passthrough_cols, F.col("sentiment").alias("label"), "probability"
    )
