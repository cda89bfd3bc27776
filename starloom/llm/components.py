"""Duplicate clustering: map rows to graph nodes, find the connected components and label them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, isnotnull

from starloom.functions.columns import fill_null
from starloom.llm.rows import join_lookup_table
from starloom.operators.components import connected_components
from starloom.sources.scratch import stage
from starloom.sources.sizes import get_footer_row_count

# Maximum edges for a single task (about 100 MB). Larger graphs use the distributed algorithm, with the same result.
LINKS_PER_TASK = 1_000_000


def with_nodes(df: DataFrame) -> DataFrame:
    """Add ``node`` and its row count, ``copies``, to materialized rows with a unique ``row`` and a ``fingerprint``.

    Rows with the same fingerprint share a node, identified by their smallest ``row``. Null fingerprints never match.
    """
    grouped = df.filter(isnotnull("fingerprint")).groupBy("fingerprint")
    duplicates = stage(
        grouped.agg(F.min("row").alias("node"), count("*").alias("copies")).filter(
            "copies > 1"
        )
    )
    filled_columns = {"node": coalesce("node", "row"), "copies": fill_null("copies", 1)}
    return join_lookup_table(df, duplicates, "fingerprint").withColumns(filled_columns)


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` of the materialized edges (``a``, ``b``) to ``root``, its component's smallest node."""
    if (get_footer_row_count(edges) or edges.count()) > LINKS_PER_TASK:
        return connected_components(edges)
    return stage(
        edges.select("a", "b")
        .coalesce(1)
        .mapInArrow(_find_roots_in_memory, "node long, root long")
    )


def with_roots(df: DataFrame, roots: DataFrame) -> DataFrame:
    """Add the ``root`` of each row's ``node``, defaulting to the node itself."""
    return join_lookup_table(df, roots, "node").withColumn(
        "root", coalesce("root", "node")
    )


def with_components(df: DataFrame, roots: DataFrame) -> DataFrame:
    """Add ``first_key`` (the component's smallest key) and ``component_size`` to rows with a ``key`` and a ``node``."""
    with_root = with_roots(df, roots)
    components = with_root.groupBy("root").agg(
        F.min("key").alias("first_key"), count("*").alias("component_size")
    )
    filled_columns = {
        "first_key": coalesce("first_key", "key"),
        "component_size": fill_null("component_size", 1),
    }
    return join_lookup_table(
        with_root, stage(components.filter("component_size > 1")), "root"
    ).withColumns(filled_columns)


def union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union each ``a[i]`` with ``b[i]`` and return updated ``roots``, the smallest index in each index's component."""
    roots = roots.copy()
    while (is_unmerged := roots[a] != roots[b]).any():
        a = roots[a[is_unmerged]]
        b = roots[b[is_unmerged]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _find_roots_in_memory(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        endpoints = np.concatenate(
            [column.to_numpy() for column in pa.Table.from_batches(batches).columns]
        )
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        roots = nodes[
            union_components(np.arange(len(nodes)), *np.split(node_indices, 2))
        ]
        yield pa.record_batch(
            {"node": nodes[roots != nodes], "root": roots[roots != nodes]}
        )
