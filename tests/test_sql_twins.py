"""Check that every query with a SQL equivalent matches the result of that SQL in DuckDB."""

from importlib import import_module
from importlib.util import find_spec

import duckdb
import pytest

from moodwire.plans import all_queries
from moodwire.sources.tables import SCHEMAS, table_path
from tests.rows import assert_same


def find_sql_equivalents():
    for name, query in all_queries().items():
        sql_module = f"{query.__module__}_sql"
        if find_spec(sql_module) and (
            sql := getattr(import_module(sql_module), name.upper(), None)
        ):
            yield pytest.param(query, sql, id=name)


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("query, sql", list(find_sql_equivalents()))
def test_query_matches_sql_equivalent(spark, request, folder, query, sql):
    data_dir = request.getfixturevalue(folder)
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.read_parquet(table_path(data_dir, table)).create_view(table)
        expected = conn.sql(sql).to_arrow_table()
    result = query(spark, data_dir)
    assert result.columns == expected.column_names
    assert_same(result, expected)
