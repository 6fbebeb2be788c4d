"""DataFrame and column utilities."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row, even if downstream filters reference it.

    With a plain `withColumn`, Catalyst inlines the expression into each pushed-down predicate, so
    a line would be parsed once per condition. Wrapping it in a generator blocks that pushdown.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it matches no column in `df`, ignoring case."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def explode_variants(variants: Iterable[Mapping[str, Column]]) -> Column:
    """Return a generator expression that emits one row per variant, with its keys as columns."""
    structs = [
        F.struct(*(value.alias(name) for name, value in row.items()))
        for row in variants
    ]
    return F.inline(F.array(*structs))


def map_lookup(key: Column, mapping: Mapping[object, object]) -> Column:
    """Look up `key` in a small dictionary, returning null if it is missing."""
    return F.coalesce(*(F.when(key == k, v) for k, v in mapping.items()))


def quantile_columns(value_col: str, quantiles: Mapping[str, float]) -> list[Column]:
    """Return one aggregate per named quantile, sharing a sketch with at most 0.05% rank error."""
    percentiles = F.percentile_approx(value_col, list(quantiles.values()), 2_000)
    return [percentiles[i].alias(name) for i, name in enumerate(quantiles)]


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid launching Python tasks."""
    struct_type = StructType.fromDDL(schema)
    columns = {
        name: [row[i] for row in rows] for i, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)
