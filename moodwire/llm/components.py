"""Distributed connected components, computed without collecting the graph to the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwire.frames import explode_variants
from moodwire.operators.joins import join_skewed
from moodwire.workspace import materialized


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each node in a (`node`, `parent`) edge list to the smallest id in its component.

    That root id is returned as `parent` and has no row of its own. Self-loops and edges with a null
    endpoint are ignored.

    Each iteration connects every node to its smallest neighbour, shortcuts it to its grandparent
    and redirects the other edges to the parents (Liu and Tarjan, 2019), so path lengths halve and
    the edge count never grows. Each iteration is materialized, so losing an executor does not
    recompute earlier ones.
    """
    edges = _materialize_edges(edges, F.col("node"), F.col("parent"))
    while not _is_star_forest(edges):
        min_parents = materialized(
            edges.groupBy("node").agg(F.min("parent").alias("least"))
        )
        with_min_parent = join_skewed(edges, min_parents, "node")
        with_grandparent = join_skewed(
            with_min_parent, min_parents.toDF("parent", "above"), "parent", "left"
        )
        is_min_parent = F.col("parent") == F.col("least")
        src = F.when(is_min_parent, F.col("node")).otherwise(F.col("least"))
        edges = _materialize_edges(with_grandparent, src, F.coalesce("above", "parent"))
    return edges


def _materialize_edges(edges: DataFrame, src: Column, dst: Column) -> DataFrame:
    ordered_endpoints = F.greatest(src, dst).alias("node"), F.least(src, dst).alias(
        "parent"
    )
    return materialized(edges.filter(src != dst).select(*ordered_endpoints).distinct())


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child node appears in exactly one edge."""
    endpoints = [
        {"id": F.col(name), "is_child": F.lit(name == "node")}
        for name in ("node", "parent")
    ]
    is_unconverged = (F.max("is_child") & (F.count("*") > 1)).alias("is_unsettled")
    nodes = edges.select(explode_variants(endpoints)).groupBy("id").agg(is_unconverged)
    return nodes.filter("is_unsettled").count() == 0
