"""Read and parse the labelled corpus: headerless CSV files with one post per line.

Spark's CSV reader silently repairs stray and unclosed quotes, which would let truncated lines
into the training data. Fields are therefore split with a strict regex.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.frames import with_column_evaluated_once
from moodwire.functions.times import parse_corpus_date
from moodwire.sources.intake import get_accepted_rows, unparsed_line_reason
from moodwire.sources.lines import is_parquet, read_lines
from moodwire.sources.tables import (
    FILE_LINES_SCHEMA,
    LABELLED_POSTS_SCHEMA,
    repartition_if_small,
)

TRAINING_FILE = "training.csv"
TEST_FILE = "test.csv"

# The six fields of a record, in order.
CORPUS_SCHEMA = {
    "label": "INT",
    "post_id": "BIGINT",
    "date_text": "STRING",
    "query_term": "STRING",
    "user_name": "STRING",
    "text": "STRING",
}
CORPUS_COLUMNS = [
    "line_id",
    "file_name",
    "label",
    "post_id",
    "posted_at",
    "query_term",
    "user_name",
    "text",
]

# Matches a quoted or unquoted field and its trailing comma, anchored to the previous match.
_CSV_FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|[^",]*+),'


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def _try_cast_integer(value: Column, dtype: str) -> Column:
    if dtype == "STRING":
        return value
    return F.when(value.rlike(r"\A-?[0-9]+\z"), value.try_cast(dtype))


def parse_corpus(lines: DataFrame) -> DataFrame:
    """Add the typed fields, `posted_at` and `reason` to every line. Empty fields become null.

    The reject reason is 'shape' unless there are exactly six well-formed fields. Otherwise it is
    'label' or 'post_id' if that field cannot be cast to its integer type.
    """
    line = F.col("line")
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_CSV_FIELD_PATTERN), 1
    )
    fields = F.col("fields")
    values = {
        name: _unquote(F.get(fields, index)) for index, name in enumerate(CORPUS_SCHEMA)
    }
    parsed = with_column_evaluated_once(lines, "fields", raw_fields).withColumns(
        {
            name: _try_cast_integer(values[name], dtype)
            for name, dtype in CORPUS_SCHEMA.items()
        }
    )
    # Matching stops at the first malformed field, so the rejoined fields will not equal the line.
    is_well_formed = (F.size(fields) == len(CORPUS_SCHEMA)) & (
        F.concat_ws(",", fields) == line
    )
    reason = (
        F.when(line.isNull() | ~is_well_formed, unparsed_line_reason("shape"))
        .when(F.col("label").isNull() & values["label"].isNotNull(), "label")
        .when(F.col("post_id").isNull() & values["post_id"].isNotNull(), "post_id")
    )
    posted_at = parse_corpus_date(F.col("date_text"))
    return parsed.withColumns({"posted_at": posted_at, "reason": reason}).drop("fields")


def read_corpus(
    spark: SparkSession, location: str, file_name: str | None = None
) -> DataFrame:
    """Read valid records from `location`, optionally only from file or subfolder `file_name`."""
    if file_name is None:
        lines = read_lines(spark, location, FILE_LINES_SCHEMA)
    elif is_parquet(location):
        lines = read_lines(spark, location, FILE_LINES_SCHEMA).filter(
            F.col("file_name") == file_name
        )
    else:
        lines = read_lines(spark, f"{location}/{file_name}", FILE_LINES_SCHEMA)
    return get_accepted_rows(parse_corpus(lines)).select(*CORPUS_COLUMNS)


def read_labelled(spark: SparkSession, location: str) -> DataFrame:
    """Read labelled posts from CSV files or from a Parquet table of already parsed records."""
    if not is_parquet(location):
        return read_corpus(spark, location)
    return repartition_if_small(
        spark.read.schema(LABELLED_POSTS_SCHEMA).parquet(location), location
    )
