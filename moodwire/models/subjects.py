"""Topic modelling with latent Dirichlet allocation (LDA). A subject is an LDA topic."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import LDA, LDAModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.frames import create_small_dataframe
from moodwire.models.allocation import BatchedTopicInference, fit_allocation
from moodwire.models.features import apply_steps, term_steps
from moodwire.models.passes import cached_for_passes, repartition_by_text_size
from moodwire.models.stages import ColumnStage, find_stage
from moodwire.models.vectorizer import FEATURES, TermVectorizer, TermVectorizerModel
from moodwire.operators.vocabulary import DEFAULT_VOCABULARY_SIZE
from moodwire.workspace import cached

DEFAULT_SUBJECTS = 10
DEFAULT_PASSES = 20
# Sentinel `subject` for posts with no in-vocabulary terms.
NO_SUBJECT = -1

# Inference is expensive per post, so even small partitions amortize the task overhead.
_TASK_OVERHEAD_BYTES = 512 * 1024
# On short texts, Spark's defaults converge too slowly and assign most posts to a single topic.
# Use fixed, symmetric priors and do not downweight early iterations.
_SHORT_TEXT_SETTINGS = {
    "docConcentration": [0.3],
    "topicConcentration": 0.5,
    "optimizeDocConcentration": False,
    "learningOffset": 1.0,
}


class MainSubject(ColumnStage):
    """Adds a post's topic distribution as the `shares` array, and its dominant topic's index."""

    DEFAULTS = {"inputCol": "mixture", "outputCol": "subject"}

    def _transform(self, posts: DataFrame) -> DataFrame:
        shares = F.col("shares")
        max_share = F.array_max(shares)
        topic_index = (F.array_position(shares, max_share) - 1).cast("int")
        return posts.withColumn(
            "shares", vector_to_array(F.col(self.getInputCol()))
        ).withColumns(
            {
                self.getOutputCol(): F.when(max_share > 0, topic_index).otherwise(
                    NO_SUBJECT
                ),
                "shares": F.when(max_share > 0, shares).otherwise(F.array()),
            }
        )


def fit_subjects(
    posts: DataFrame,
    stop_words: Sequence[str],
    n_subjects: int = DEFAULT_SUBJECTS,
    n_passes: int = DEFAULT_PASSES,
    seed: int = 7,
) -> PipelineModel:
    """Fit a topic model on the `text` of all posts. The model adds `subject` and `shares`.

    Each of the `n_passes` reads every post exactly once, regardless of dataset size.
    """
    steps = term_steps(stop_words)
    count_vectorizer = TermVectorizer(
        inputCols=["terms"], sizes=[DEFAULT_VOCABULARY_SIZE], weighting="count"
    )
    with cached(
        apply_steps(steps, repartition_by_text_size(posts)).select("terms")
    ) as terms:
        vectorizer = count_vectorizer.fit(terms)
        estimator = LDA(
            k=n_subjects,
            maxIter=n_passes,
            subsamplingRate=1.0,
            seed=seed,
            topicDistributionCol="mixture",
            **_SHORT_TEXT_SETTINGS,
        )
        counts = vectorizer.transform(terms).select(FEATURES)
        with cached_for_passes(
            counts, _TASK_OVERHEAD_BYTES, repeatable=True, whole_waves=True
        ) as vectors:
            lda_model = fit_allocation(estimator, vectors)
    return PipelineModel([*steps, vectorizer, lda_model, MainSubject()])


def describe_subjects(
    spark: SparkSession, model: PipelineModel, n_terms: int = 10
) -> DataFrame:
    """Return each topic's top terms as `subject`, `term_rank` (1-based), `term` and `weight`."""
    rows = [
        (subject, rank, term, weight)
        for subject, terms in _get_term_weights(model, n_terms).items()
        for rank, (term, weight) in enumerate(terms.items(), start=1)
    ]
    return create_small_dataframe(
        spark, rows, "subject INT, term_rank INT, term STRING, weight DOUBLE"
    )


def top_terms(model: PipelineModel, n_terms: int = 10) -> dict[int, list[str]]:
    """Return each topic's top terms in descending order of probability."""
    return {
        subject: list(terms)
        for subject, terms in _get_term_weights(model, n_terms).items()
    }


def with_subjects(posts: DataFrame, model: PipelineModel) -> DataFrame:
    """Set `subject` and `shares` from `text` on batch or streaming posts, without a shuffle."""
    passthrough_cols = [
        name for name in posts.columns if name not in ("subject", "shares")
    ]
    steps = [
        BatchedTopicInference(stage) if isinstance(stage, LDAModel) else stage
        for stage in model.stages
    ]
    return apply_steps(steps, posts).select(*passthrough_cols, "subject", "shares")


def _get_term_weights(
    model: PipelineModel, n_terms: int
) -> dict[int, dict[str, float]]:
    (vocabulary,) = find_stage(model, TermVectorizerModel).vocabularies
    topics = find_stage(model, LDAModel).describeTopics(n_terms).collect()
    return {
        subject: {
            vocabulary.terms[i]: w for i, w in zip(indices, weights) if vocabulary
        }
        for subject, indices, weights in topics
    }
