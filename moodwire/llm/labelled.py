"""Helpers for preparing labelled training data for classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwire.operators.joins import broadcast_if_small
from moodwire.workspace import materialized


def is_in_fold(n_folds: int, fold: int) -> Column:
    """Return whether a row belongs to `fold`.

    Folds are the CRC-32 of `doc_id` as a string, modulo `n_folds`, so any engine can reproduce them.
    """
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == fold


def sample_labels(labels: DataFrame, label_col: str, max_rows: int) -> DataFrame:
    """Return `doc_id` and `label` for at most `max_rows` documents, sampled by a hash of the id.

    Rows with a null id or a label other than 0 or 1 are dropped. Conflicting labels for a document
    resolve to 1.
    """
    label = F.col(label_col).cast("int")
    valid_labels = labels.filter(F.col("doc_id").isNotNull() & label.isin(0, 1))
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max(label).alias("label"))
    return materialized(doc_labels.orderBy(F.xxhash64("doc_id")).limit(max_rows))


def join_labels(df: DataFrame, sampled_labels: DataFrame) -> DataFrame:
    """Inner-join `df` with the output of `sample_labels` on `doc_id`."""
    return df.join(broadcast_if_small(sampled_labels), "doc_id")
