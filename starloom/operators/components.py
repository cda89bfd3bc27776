"""Connected components of a graph represented as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, isnotnull, least, when

from starloom.operators.joins import Lookup, enrich
from starloom.operators.skew import skew_join
from starloom.sources.scratch import stage


def link_by_shared_value(df: DataFrame, node_col: str, value_col: str) -> DataFrame:
    """Build edges ``a``, ``b`` that connect all nodes sharing a non-null value.

    Each node is linked to the smallest node with the same value, so n nodes need n edges, not n squared.
    """
    node_bounds_df = df.groupBy(value_col).agg(
        F.min(node_col).alias("b"), F.max(node_col).alias("_largest")
    )
    shared_values_df = node_bounds_df.filter(col("b") < col("_largest")).select(
        value_col, "b"
    )
    return skew_join(
        df.select(col(node_col).alias("a"), value_col), shared_values_df, value_col
    ).select("a", "b")


def connected_components(input_edges_df: DataFrame) -> DataFrame:
    """Given edges ``a``, ``b``, return each ``node`` with its ``root``, the smallest node in its component.

    Roots themselves are omitted. In each iteration a node's parent is its smallest neighbour. The edge to
    the parent is redirected to the grandparent, and every other edge to the parents of its endpoints
    (Liu and Tarjan, "Simple Concurrent Labeling Algorithms for Connected Components", 2019). Path lengths
    halve with each iteration and the edge count never grows. Runs to convergence with no iteration limit.
    """
    edges_df = stage(_orient_edges(input_edges_df).distinct())
    while True:
        parents_df = edges_df.groupBy("high").agg(F.min("low").alias("parent"))
        parent_lookups = [
            Lookup(
                parents_df,
                endpoint,
                "high",
                [col("parent").alias(f"{endpoint}_parent")],
            )
            for endpoint in ("high", "low")
        ]
        is_parent_edge = col("low") == col("high_parent")
        rewired_df = enrich(edges_df, *parent_lookups).select(
            when(is_parent_edge, col("high")).otherwise(col("high_parent")).alias("a"),
            coalesce("low_parent", "low").alias("b"),
            (~is_parent_edge | isnotnull("low_parent")).alias("moved"),
        )
        deduplicated_df = stage(
            _orient_edges(rewired_df, "moved")
            .groupBy("high", "low")
            .agg(F.max("moved").alias("moved"))
        )
        edges_df = deduplicated_df.select("high", "low")
        if deduplicated_df.filter("moved").isEmpty():
            return edges_df.toDF("node", "root")


def _orient_edges(edges_df: DataFrame, *extra_cols: str) -> DataFrame:
    return edges_df.filter("a != b").select(
        greatest("a", "b").alias("high"), least("a", "b").alias("low"), *extra_cols
    )
