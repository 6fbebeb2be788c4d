"""Manually maintained reference data: stop words, monitored cities and saved dashboard views."""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.functions.strings import normalise_name
from moodwire.sources.lines import is_parquet
from moodwire.sources.tables import SCHEMAS

# Cap the stop list size, because it is saved inside every model and sent to every task.
MAX_STOP_WORDS = 100_000

# Contractions and their fragments that Spark's English stop list lacks.
CONTRACTION_STOP_WORDS = """
    ain aren couldn d didn doesn hadn hasn haven isn ll m ma mightn mightn't mustn needn needn't o
    re shan should've shouldn that'll ve wasn weren won wouldn y
""".split()


def read_stop_words(spark: SparkSession, location: str | None = None) -> list[str]:
    """Return sorted, distinct, lowercase stop words from a Parquet table (`word`) or text file.

    Defaults to the built-in English list if `location` is None.
    """
    if location is None:
        return sorted(
            {*StopWordsRemover.loadDefaultStopWords("english"), *CONTRACTION_STOP_WORDS}
        )
    if is_parquet(location):
        words = (
            spark.read.schema(SCHEMAS["stop_words"])
            .parquet(location)
            .select(F.lower("word"))
        )
    else:
        words = spark.read.text(location).select(normalise_name(F.col("value")))
    rows = words.take(MAX_STOP_WORDS + 1)
    if len(rows) > MAX_STOP_WORDS:
        rows = words.distinct().take(MAX_STOP_WORDS + 1)
    if len(rows) > MAX_STOP_WORDS:
        raise ValueError(f"{location} holds more than {MAX_STOP_WORDS:,} stop words")
    return sorted({word for (word,) in rows if word})


def read_cities(spark: SparkSession, location: str) -> DataFrame:
    """Read a list with one city per line and return the distinct normalised names as `city`."""
    reader = spark.read.schema(SCHEMAS["city_names"])
    lines = reader.parquet(location) if is_parquet(location) else reader.text(location)
    return (
        lines.select(normalise_name(F.col("line")).alias("city"))
        .filter(F.col("city") != "")
        .distinct()
    )


def read_views(spark: SparkSession, location: str) -> DataFrame:
    """Read the saved dashboard views from Parquet or JSON Lines."""
    reader = spark.read.schema(SCHEMAS["dashboard_views"])
    if is_parquet(location):
        return reader.parquet(location)
    return reader.json(location, mode="FAILFAST")
