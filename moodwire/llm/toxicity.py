"""Toxicity scoring with gradient-boosted trees on dense features and isotonic calibration.

A lexicon is first learned from the labelled documents, so the model is not tied to one language.
Training features use leave-one-out lexicon counts to avoid target leakage. Three quarters of the
documents are used to train the trees, and the rest are held out for calibration.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwire.frames import create_small_dataframe
from moodwire.llm import blocks
from moodwire.llm import toxicity_features as features
from moodwire.llm.blocks import TextBlock
from moodwire.llm.labelled import sample_labels, join_labels
from moodwire.llm.toxicity_features import SEED_INSULTS, Lexicon
from moodwire.workspace import cached, materialized

MAX_TRAINING_ROWS = 30_000
MAX_LEXICON_TERMS = 20_000

_TERM_COUNT_BLOCK_BYTES = 2 * 1024**2
_ROWS_PER_FITTING_TASK = 50_000
# Calibration maps ranges of probabilities to one value. A small weight on the raw score breaks ties.
_TIE_BREAK = 1e-3


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model. If training lacked either class, `trees` is None and all scores are `prior`."""

    prior: float
    lexicon: Lexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    max_training_rows: int = MAX_TRAINING_ROWS,
    seed_words: Sequence[str] = tuple(SEED_INSULTS),
    n_trees: int = 20,
    max_depth: int = 3,
) -> ToxicityModel:
    """Fit a model on the texts of at most `max_training_rows` rows of `labels`; see `sample_labels`.

    Exact duplicates and most near-duplicates count once, so that one frequently repeated text
    cannot skew the lexicon. The lexicon keeps the top `MAX_LEXICON_TERMS` terms by evidence.
    """
    texts = docs.select("doc_id", blocks.to_valid_utf8().alias("text"))
    examples = materialized(
        join_labels(texts, sample_labels(labels, label, max_training_rows))
        .withColumn("family", blocks.map_text_blocks(_compute_dedup_keys, "BIGINT"))
        .groupBy("family", "label")
        .agg(F.min("text").alias("text"))
    )
    n_examples, n_toxic = examples.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    prior = n_toxic / (n_examples + 1)
    if not 0 < n_toxic < n_examples:
        return ToxicityModel(prior)
    lexicon = _fit_lexicon(examples, n_toxic / n_examples, seed_words)

    @F.arrow_udf("ARRAY<DOUBLE>")
    def extract_features(texts: pa.Array, labels: pa.Array) -> pa.Array:
        chunks = blocks.iter_text_blocks(texts)
        vectors = [
            _build_feature_vectors(block, lexicon, labels[rows].to_numpy())
            for rows, block in chunks
        ]
        return pa.concat_arrays(vectors)

    # Sort the rows so that training is deterministic across clusters.
    vectors = materialized(
        examples.withColumn("text", extract_features("text", "label"))
    )
    vectors = vectors.orderBy("family", "label").coalesce(
        1 + n_examples // _ROWS_PER_FITTING_TASK
    )
    with cached(
        vectors.withColumn("features", array_to_vector(F.col("text")))
    ) as features_df:
        is_train = F.pmod("family", F.lit(4)) > 0
        if features_df.filter(is_train).select("label").distinct().count() < 2:
            is_train = F.lit(True)
        gbt = GBTClassifier(
            maxIter=n_trees, maxDepth=max_depth, maxBins=128, stepSize=0.2, seed=1
        )
        trees = gbt.fit(features_df.filter(is_train))
        endpoints = create_small_dataframe(
            docs.sparkSession, [(0, 0.0), (1, 1.0)], "label INT, raw DOUBLE"
        )
        holdout = _with_raw_score(features_df.filter(~is_train), trees).select(
            "label", "raw"
        )
        isotonic = IsotonicRegression(featuresCol="raw", predictionCol="calibrated")
        return ToxicityModel(
            prior, lexicon, trees, isotonic.fit(holdout.union(endpoints))
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's `doc_id` and `score`, the probability that its text is toxic.

    The score depends only on the full text, so identical texts get the same score. Null text is
    treated as empty. There is one output row per input row, including null or duplicate ids. Other
    columns are ignored, and empty input produces empty output.
    """
    return _scored(docs.select("doc_id", "text"), model).select("row.doc_id", "score")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below `threshold`, preserving all columns."""
    return _scored(docs, model).filter(F.col("score") < threshold).select("row.*")


def _scored(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    row = F.struct("*").alias("row")
    lexicon = model.lexicon
    if model.trees is None:
        return docs.select(row, F.lit(model.prior).alias("score"))
    vector = blocks.map_text_blocks(
        lambda block: _build_feature_vectors(block, lexicon), "ARRAY<DOUBLE>"
    )
    features_df = docs.select(row, array_to_vector(vector).alias("features"))
    score = (1 - _TIE_BREAK) * F.col("calibrated") + _TIE_BREAK * F.col("raw")
    calibrated = model.calibration.transform(_with_raw_score(features_df, model.trees))
    return calibrated.select("row", score.alias("score"))


def _with_raw_score(df: DataFrame, trees: GBTClassificationModel) -> DataFrame:
    return trees.transform(df).withColumn(
        "raw", vector_to_array(F.col("probability"))[1]
    )


def _build_feature_vectors(
    block: TextBlock, lexicon: Lexicon, labels: np.ndarray | None = None
) -> pa.Array:
    columns = features.compute_dense_features(block, lexicon, labels)
    return blocks.to_list_array(np.column_stack(list(columns.values())))


def _compute_dedup_keys(block: TextBlock) -> pa.Array:
    """Return a MinHash of each text's shingles, which its near-duplicates are likely to share."""
    shingles, offsets = (
        block.ascii_lower().words(block.is_in(blocks.LETTERS)).shingle_sets(5)
    )
    return pa.array(
        blocks.mix64(blocks.reduce_rows(shingles, offsets, np.minimum)).view(np.int64)
    )


def _fit_lexicon(
    examples: DataFrame, toxic_share: float, seed_words: Sequence[str]
) -> Lexicon:
    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, block in blocks.iter_text_blocks(
                batch["text"], _TERM_COUNT_BLOCK_BYTES
            ):
                yield from features.count_terms_by_label(
                    block, batch["label"][rows].to_numpy()
                ).to_batches()

    toxic_weight, clean_weight = features.evidence_weights(toxic_share)
    evidence = F.col("n_toxic") * toxic_weight + F.col("n_clean") * clean_weight
    # Include terms that only reach the threshold when leave-one-out excludes a clean document.
    is_candidate = (
        evidence - F.least("n_clean", F.lit(1)) * clean_weight
        >= features.EVIDENCE_LEVELS[0]
    )
    table = (
        examples.mapInArrow(count_terms, "term BIGINT, n_toxic BIGINT, n_docs BIGINT")
        .groupBy("term")
        .agg(
            F.sum("n_toxic").alias("n_toxic"),
            F.expr("sum(n_docs - n_toxic)").alias("n_clean"),
        )
        .filter(is_candidate)
        .orderBy(evidence.desc(), "term")
        .limit(MAX_LEXICON_TERMS)
        .toArrow()
    )
    terms, n_toxic, n_clean = (column.to_numpy() for column in table.columns)
    return Lexicon(
        terms.view(np.uint64), n_toxic, n_clean, toxic_share, tuple(seed_words)
    )
