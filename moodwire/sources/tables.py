"""Read and write the tables in a data directory, each a `<table>.parquet` file or directory."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.concurrency import map_concurrently
from moodwire.sources import files

RECEIVED_LINES_SCHEMA = "line_id BIGINT, received_at TIMESTAMP, line STRING"
FILE_LINES_SCHEMA = "line_id BIGINT, file_name STRING, line STRING"
LABELLED_POSTS_SCHEMA = (
    "line_id BIGINT, label INT, post_id BIGINT, date_text STRING, query_term STRING, "
    "user_name STRING, text STRING"
)

SCHEMAS = {
    "feed_lines": RECEIVED_LINES_SCHEMA,
    "wire_lines": RECEIVED_LINES_SCHEMA,
    "corpus_lines": FILE_LINES_SCHEMA,
    "train_posts": LABELLED_POSTS_SCHEMA,
    "test_posts": LABELLED_POSTS_SCHEMA,
    "session_posts": (
        "session_id STRING, event_time TIMESTAMP, text STRING, hashtags ARRAY<STRING>, "
        "place_name STRING, lon DOUBLE, lat DOUBLE, label INT"
    ),
    "session_batches": (
        "session_id STRING, batch_id BIGINT, created_at_unix BIGINT, n_posts BIGINT, "
        "written_at TIMESTAMP"
    ),
    "holdout_scores": "post_id BIGINT, model_name STRING, label INT, probability DOUBLE",
    "model_terms": "term STRING, idf DOUBLE, weight DOUBLE",
    "stop_words": "word STRING, list_name STRING",
    "city_names": "line STRING",
    "dashboard_views": "view_id BIGINT, city STRING, geo_tags ARRAY<STRING>, keyword STRING",
    "subject_views": (
        "view_id BIGINT, city STRING, geo_tags ARRAY<STRING>, keyword STRING, "
        "subjects ARRAY<STRING>"
    ),
}

# Spark assigns at least 4 MB to each scan task. Parsing or tokenising that much takes seconds, so
# smaller partitions are worthwhile, down to about _MIN_TEXT_TASK_BYTES.
_MIN_SCAN_BYTES = 4 * 1024**2
_MIN_TEXT_TASK_BYTES = 256 * 1024


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table `name` under `data_dir`."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_text_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, repartitioning small inputs to parallelise parsing or tokenising."""
    return repartition_if_small(
        read_table(spark, data_dir, name), table_path(data_dir, name)
    )


def write_table(
    df: DataFrame, folder: str, name: str, replace: bool = False
) -> DataFrame:
    """Write `df` as table `name` under `folder` and return a DataFrame that reads it back.

    Fails if the table already exists, unless `replace` is set.
    """
    path = table_path(folder, name)
    df.write.parquet(path, mode="overwrite" if replace else "errorifexists")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_tables(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    folder: str,
    replace: bool = False,
) -> dict[str, DataFrame]:
    """Write several tables concurrently with `write_table`."""

    def write(name: str) -> DataFrame:
        return write_table(tables[name], folder, name, replace)

    return dict(zip(tables, map_concurrently(spark, write, tables)))


def repartition_if_small(df: DataFrame, path: str) -> DataFrame:
    """Repartition an input that is too small for its scan to use all cores.

    Larger inputs are returned unchanged, without a shuffle.
    """
    spark = df.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    size_bytes = files.size_up_to(spark, path, max_files=n_cores)
    if size_bytes is None or size_bytes >= n_cores * _MIN_SCAN_BYTES:
        return df
    n_partitions = min(n_cores, size_bytes // _MIN_TEXT_TASK_BYTES)
    return df.repartition(n_partitions) if n_partitions > 1 else df


def with_row_key(df: DataFrame) -> DataFrame:
    """Add the surrogate key `row_key` to a Parquet scan by hashing each row's file position.

    Stored posts have no id, and identical rows are still separate posts. The file position
    distinguishes them without a shuffle and is stable across cluster sizes and retries.
    """
    metadata = df.metadataColumn("_metadata")
    position = metadata["file_name"], metadata["file_size"], metadata["row_index"]
    return df.withColumn("row_key", F.xxhash64(*position))
