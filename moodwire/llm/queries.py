"""Report queries over the corpus in a data directory. Each takes `(spark, data_dir)`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.llm import quality_rules
from moodwire.llm.decontamination import detect_contamination
from moodwire.llm.detectors import DETECTORS
from moodwire.llm.labelled import is_in_fold
from moodwire.llm.minhash import MinHash
from moodwire.llm.near_duplicates import cluster_near_duplicates
from moodwire.llm.packing import pack
from moodwire.llm.personal_data import TERM_KIND, find_personal_data
from moodwire.llm.quality_ranking import score_quality
from moodwire.llm.tables import read_documents, read_table
from moodwire.llm.tokens import tokenize_documents
from moodwire.llm.toxicity import fit_toxicity_model, score_toxicity

# The false negative rate for a pair exactly at this similarity threshold is about 2e-6.
NEAR_DUPLICATE_MINHASH = MinHash(shingle_words=3, min_percent=85, bands=28, band_rows=6)


def packing_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document piece's position in 2,048-token sequences and the CRC-32 of its ids."""
    pieces = tokenize_documents(read_documents(spark, data_dir))
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's entity counts by kind, entity span hash and all spans to sanitise."""
    spans = F.col("spans")

    def filter_by_kind(kind: str) -> Column:
        return F.filter(spans, lambda span: span["kind"] == kind)

    def format_spans(span_array: Column) -> Column:
        formatted = F.transform(
            span_array, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    entities = F.filter(spans, lambda span: span["kind"] != TERM_KIND)
    return find_personal_data(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(detector.kind))
            .cast("long")
            .alias(f"n_{detector.kind}")
            for detector in DETECTORS
        ),
        F.sha2(format_spans(entities), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    )


def quality_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word, symbol and repetition counts, and whether it passes the rules.

    `base_failed` flags documents that are too short or too repetitive.
    """
    measures = quality_rules.standard_measures()
    rules = quality_rules.standard_rules(is_measured=True)
    n_words = F.col("word_counts.n_words")
    n_repeat_words = F.col("word_counts.n_repeat_words")
    is_repetitive = quality_rules.is_repetitive(n_repeat_words, n_words)
    failed = quality_rules.is_too_short(n_words) | is_repetitive
    return quality_rules.apply_quality_rules(
        read_documents(spark, data_dir), rules, measures
    ).select(
        "doc_id",
        n_words,
        "word_counts.word_chars",
        "n_symbols",
        "n_dup_lines",
        n_repeat_words,
        failed.alias("base_failed"),
        "kept",
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate cluster at 85% similarity of three-word shingles."""
    return cluster_near_duplicates(
        read_documents(spark, data_dir), NEAR_DUPLICATE_MINHASH
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document fall in benchmark 10-grams, and which items match.

    The `match_` columns locate the longest verbatim match and are null for clean documents.
    """
    contamination_df = detect_contamination(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        *(
            F.col("longest")[field].alias(f"match_{field}")
            for field in ("length", "start", "item_id", "item_start")
        ),
    )


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a fifth of the labels for model evaluation."""
    docs = read_documents(spark, data_dir)
    is_held_out = is_in_fold(5, 0)
    model = fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return _select_predictions(score_toxicity(docs, model), is_held_out)


def quality_ranking_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a third of the labels for model evaluation."""
    docs = read_documents(spark, data_dir)
    is_held_out = is_in_fold(3, 1)
    scores = score_quality(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return _select_predictions(scores, is_held_out)


def _select_predictions(scores: DataFrame, is_held_out: Column) -> DataFrame:
    predicted = (F.col("score") >= 0.5).cast("int")
    held_out = is_held_out.alias("held_out")
    return scores.select("doc_id", held_out, "score", predicted.alias("predicted"))
