"""Predefined queries over a data directory, each a function of `(spark, data_dir)`.

A data directory holds the tables defined in `moodwire.sources.tables`. The queries only connect
tables to operators and jobs. Job output goes to a temporary directory on the cluster's shared
storage, which is removed when the application ends; call the job directly to persist its output.
"""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

QUERY_MODULES = (
    "intake corpus text training evaluation subjects dashboard streams".split()
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the modules in `QUERY_MODULES`, keyed by name."""
    modules = [
        importlib.import_module(f"{__name__}.{submodule}")
        for submodule in QUERY_MODULES
    ]
    return {
        name: query
        for module in modules
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and name[0] != "_"
    }


def run_query(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run the predefined query `name` on the tables in `data_dir`."""
    queries = all_queries()
    if name not in queries:
        raise ValueError(
            f"Unknown query {name!r}; choose one of {', '.join(sorted(queries))}"
        )
    return queries[name](spark, data_dir)
