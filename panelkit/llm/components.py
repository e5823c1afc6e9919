"""Distributed connected components, implemented with Spark aggregations and joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from panelkit.llm.steps import Join, choose_join_strategy, store_keys
from panelkit.operators.joins import lookup_join


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Given edges (``node``, ``other``), map each ``node`` to ``root``, the smallest node in its component.

    Root nodes have no output row. Nodes may be of any orderable type and must not be null. Large-star and
    small-star steps (Kiveris et al., 2014) alternate until every component is a star. They never increase
    the edge count, converge in O(log^2 n) iterations even on a path graph, and use only min aggregations
    and joins, so even a very large component is distributed across all tasks. Each iteration is
    materialized.
    """
    endpoints = greatest("node", "other").alias("node"), least("node", "other").alias(
        "root"
    )
    edges = store_keys(
        input_edges.filter(col("node") != col("other")).select(*endpoints).distinct()
    )
    join = choose_join_strategy(edges)
    while not _is_star_forest(edges):
        edges = store_keys(_small_star(_large_star(edges, join), join))
    return edges


def with_component_roots(
    df: DataFrame, node_column: str, components: DataFrame
) -> DataFrame:
    """Add the component ``root`` of each row's node. An isolated node is its own root."""
    joined_df = lookup_join(
        df, components.withColumnRenamed("node", node_column), [node_column], "left"
    )
    return joined_df.withColumn("root", coalesce("root", node_column))


def _with_min_neighbor(edges: DataFrame, endpoint: str, join: Join) -> DataFrame:
    """Add the smallest lower neighbor of each edge's ``endpoint``; the lookup has no more rows than ``edges``."""
    min_neighbors = edges.groupBy(col("node").alias(endpoint)).agg(
        F.min("root").alias("lowest")
    )
    return join(edges, min_neighbors, [endpoint], "left")


def _large_star(edges: DataFrame, join: Join) -> DataFrame:
    return _with_min_neighbor(edges, "root", join).select(
        "node", coalesce("lowest", "root").alias("root")
    )


def _small_star(edges: DataFrame, join: Join) -> DataFrame:
    child = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    new_edges = _with_min_neighbor(edges, "node", join).select(
        child.alias("node"), col("lowest").alias("root")
    )
    return new_edges.distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every child node appears in exactly one edge."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("hangs", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.max("hangs").alias("hangs"), count("*").alias("edges")
    )
    return degrees.filter("hangs = 1 AND edges > 1").count() == 0
