"""Readers for the corpus tables in a data directory.

* `documents`: `doc_id`, `text` and any other columns;
* `labels`: `doc_id` and the 0/1 columns `quality` and `toxic`, for a subset of the documents;
* `benchmark`: `item_id` and `text` of test items that must be excluded from the training data;
* `pages`: `page_id`, `url` and `html`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodwire.sources.tables import repartition_if_small, table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table with all of its stored columns."""
    return spark.read.parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(
        read_table(spark, data_dir, "documents"), table_path(data_dir, "documents")
    )


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(
        read_table(spark, data_dir, "pages"), table_path(data_dir, "pages")
    )
