"""Helpers for collecting results and tables as Python rows and comparing them."""

import math
from datetime import datetime
from functools import cache

import pyarrow as pa
import pyarrow.parquet as pq


def collect_rows(result):
    """Collect a DataFrame or Arrow table as dicts, with timestamps as naive UTC datetimes."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return pa.table(columns, table.column_names).to_pylist()


@cache
def table_rows(folder, name):
    return collect_rows(pq.read_table(f"{folder}/{name}.parquet"))


def assert_same(result, expected, tolerance=1e-9):
    """Assert that rows match, ignoring row order. Expected rows are dicts or tuples in column order."""
    actual = _sort_rows(result)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row!r:.600} != {expected_row!r:.600}"
    assert len(actual) == len(expected)


def _sort_rows(rows):
    rows = rows if isinstance(rows, list) else collect_rows(rows)
    tuples = [
        tuple(row.values()) if isinstance(row, dict) else tuple(row) for row in rows
    ]
    return sorted(tuples, key=_sort_key)


def _sort_key(value):
    if isinstance(value, list | tuple):
        return 3, [_sort_key(item) for item in value]
    if isinstance(value, str | datetime):
        return 2, str(value)
    if value is None or math.isnan(value):
        return 0, value is None
    return 1, value if isinstance(value, int) else float(f"{value:.7g}")


def _is_close(actual, expected, tolerance):
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        pairs = zip(actual, expected)
        return len(actual) == len(expected) and all(
            _is_close(a, b, tolerance) for a, b in pairs
        )
    if isinstance(actual, float) and expected is not None:
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance * 1e-3
        )
    return actual == expected
