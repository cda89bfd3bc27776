"""Market basket analysis. Each order is treated as a basket of its distinct products."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, size

from starloom.operators.baskets import (
    Baskets,
    find_frequent_pairs,
    find_frequent_itemsets,
)
from starloom.operators.centrality import page_rank
from starloom.operators.joins import Lookup, enrich
from starloom.operators.rows import project
from starloom.session import run_concurrently
from starloom.sources.scratch import stage


def _build_order_baskets(lines: DataFrame) -> Baskets:
    return Baskets.of(
        project(lines, {"basket": "order_number", "item": "product_number"})
    )


def find_product_pairs(lines: DataFrame, min_orders: int = 3) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_orders`` orders, with confidence in both directions and lift."""
    baskets = _build_order_baskets(lines)
    pairs, item_counts = run_concurrently(
        lines.sparkSession,
        stage,
        [find_frequent_pairs(baskets, min_orders), baskets.item_counts()],
    )
    product_pairs = project(
        pairs, {"product_a": "a", "product_b": "b", "pair_orders": "baskets"}
    )
    count_lookups = [
        Lookup(
            item_counts,
            f"product_{side}",
            "item",
            [col("baskets").alias(f"orders_{side}")],
        )
        for side in "ab"
    ]
    pair_orders, orders_a, orders_b = (
        col(name).cast("double") for name in ("pair_orders", "orders_a", "orders_b")
    )
    return enrich(product_pairs, *count_lookups).withColumns(
        {
            "confidence_a_b": pair_orders / orders_a,
            "confidence_b_a": pair_orders / orders_b,
            "lift": pair_orders * baskets.count() / (orders_a * orders_b),
        }
    )


def product_bundles(
    lines: DataFrame, min_orders: int = 10, max_size: int = 4
) -> DataFrame:
    """Return frequent itemsets of two to ``max_size`` products that occur in at least ``min_orders`` orders."""
    return project(
        find_frequent_itemsets(_build_order_baskets(lines), min_orders, max_size),
        {
            "products": array_join("itemset", "|"),
            "set_size": size("itemset"),
            "orders": "baskets",
        },
    )


def compute_product_pagerank(
    lines: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank on the product co-purchase graph, weighting each edge by the number of shared orders."""
    return page_rank(
        _build_order_baskets(lines), iterations, damping
    ).withColumnRenamed("item", "product_number")
