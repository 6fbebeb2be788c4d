"""Running totals for groups too large for one task.

A window over a whole group runs in a single task. This module range-partitions the sort key at its
quantiles into slices of similar size, sums each slice independently, and adds the totals of the
preceding slices as an offset. The slice boundaries affect only load balancing, never the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodwire.workspace import materialized

POSITION, SLICE = "position", "slice"

_SLICES_PER_PARTITION = 4
# Capped because the quantile sketch that each task sends grows with the number of slices.
_MAX_SLICES = 8_000


def running_totals(
    df: DataFrame, keys: Sequence[str], sort_key: Column, measures: Mapping[str, Column]
) -> DataFrame:
    """Return running totals with one row per group and distinct `sort_key` value.

    `sort_key` must be numeric and not null or NaN. It is returned as the `position` column.

    Each measure is an additive aggregate and produces three columns: `<name>` at this position,
    `<name>_so_far` up to and including it, and `<name>_in_all` for the whole group. Ties are
    aggregated before the shuffle, so any number of rows may share a position. `df` is read once.
    """
    aggregated = _aggregate_by_position(df, keys, sort_key, measures)
    slices = aggregated.groupBy(*keys, SLICE).agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    offsets = slices.select(
        *keys,
        SLICE,
        *(
            sum_preceding_slices(name, keys).alias(f"{name}_earlier")
            for name in measures
        ),
        *(
            F.sum(name).over(Window.partitionBy(*keys)).alias(f"{name}_in_all")
            for name in measures
        ),
    )
    return (
        _with_slice_totals(aggregated, keys, measures)
        .join(offsets, [*keys, SLICE])
        .select(
            *keys,
            POSITION,
            *measures,
            *(
                (F.col(f"{n}_earlier") + F.col(f"{n}_within")).alias(f"{n}_so_far")
                for n in measures
            ),
            *(f"{name}_in_all" for name in measures),
        )
    )


def totals_within_slices(
    df: DataFrame, keys: Sequence[str], sort_key: Column, measures: Mapping[str, Column]
) -> DataFrame:
    """Compute `<name>_within`, the running total per `slice` (step one of `running_totals`)."""
    return _with_slice_totals(
        _aggregate_by_position(df, keys, sort_key, measures), keys, measures
    )


def sum_preceding_slices(total_col: str, keys: Sequence[str]) -> Column:
    """Sum `total_col` over the group's preceding slices. Expects one row per group and slice."""
    return _cumulative_sum(total_col, keys, SLICE) - F.col(total_col)


def _aggregate_by_position(
    df: DataFrame, keys: Sequence[str], sort_key: Column, measures: Mapping[str, Column]
) -> DataFrame:
    """Aggregate the measures by group and position, and assign each row to a slice.

    The aggregate is materialized because slice boundaries, offsets and totals all derive from it.
    """
    grouped = df.groupBy(*keys, sort_key.alias(POSITION))
    aggregated = materialized(
        grouped.agg(*(m.alias(name) for name, m in measures.items()))
    )
    return _build_slice_bucketizer(aggregated).transform(aggregated)


def _with_slice_totals(
    df: DataFrame, keys: Sequence[str], names: Iterable[str]
) -> DataFrame:
    totals = {
        f"{name}_within": _cumulative_sum(name, [*keys, SLICE], POSITION)
        for name in names
    }
    return df.withColumns(totals)


def _cumulative_sum(value_col: str, keys: Sequence[str], order_col: str) -> Column:
    window = (
        Window.partitionBy(*keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(value_col).over(window)


def _build_slice_bucketizer(df: DataFrame) -> Bucketizer:
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_slices = min(n_partitions * _SLICES_PER_PARTITION, _MAX_SLICES)
    bounds = df.approxQuantile(
        POSITION, [i / n_slices for i in range(1, n_slices)], 0.5 / n_slices
    )
    splits = sorted({-math.inf, 0.0, *bounds, math.inf})
    return Bucketizer(splits=splits, inputCol=POSITION, outputCol=SLICE)
