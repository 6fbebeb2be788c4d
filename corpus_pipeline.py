"""Pipeline that turns raw documents into packed training sequences.

Toxicity filtering runs first so that deduplication keeps a non-toxic near-duplicate. PII masking
runs after deduplication and decontamination, which both need the original text.

Each stage takes the SparkSession, the previous stage's output, and the data directory. Its output
is written to shared storage and read back, so losing an executor never recomputes an earlier
stage. Null, empty and long texts, null and duplicate ids, extra columns and empty tables are all
valid input; each stage documents how it handles them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.llm.decontamination import drop_contaminated
from moodwire.llm.near_duplicates import drop_near_duplicates
from moodwire.llm.packing import pack
from moodwire.llm.personal_data import sanitise
from moodwire.llm.tables import read_documents, read_table
from moodwire.llm.tokens import tokenize_documents
from moodwire.llm.toxicity import drop_toxic, fit_toxicity_model
from moodwire.sources.tables import write_table
from moodwire.workspace import create_temp_folder, scratch_space


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the labelled documents in `sf_dir` and drop the rows it flags.

    Null text is scored as empty, and identical texts get the same prediction. If there are no
    labels, all rows are kept.
    """
    model = fit_toxicity_model(
        read_documents(spark, sf_dir), read_table(spark, sf_dir, "labels")
    )
    return drop_toxic(docs, model)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the smallest id.

    Texts with no words are never grouped and are kept. Duplicate rows are kept once.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain a word 10-gram from a benchmark item, or a shorter item in full.

    Texts with no words are kept. If the benchmark is empty, all rows are kept.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and the terms that reveal it, and recompute `n_chars` if present.

    No rows are dropped, and null text stays null.
    """
    masked_df = sanitise(docs)
    if "n_chars" not in docs.columns:
        return masked_df
    return masked_df.withColumn(
        "n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack them into sequences of 2,048 tokens.

    Returns one row per document chunk, with its token `ids` (two bytes each) and their position in
    the sequence. Every row is packed; null or empty text produces only the end token.
    """
    return pack(tokenize_documents(docs, id_bytes=2))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    docs = read_documents(spark, sf_dir)
    output_dir = create_temp_folder(spark, "corpus")
    for name, stage in STAGES:
        with scratch_space(spark):
            docs = write_table(stage(spark, docs, sf_dir), output_dir, name)
    return docs
