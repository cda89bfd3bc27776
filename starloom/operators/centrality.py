"""PageRank on the item co-occurrence graph, where edge weights count shared baskets.

Small baskets are expanded into weighted edges. A large basket would produce quadratically many, so it
is treated as a hyperedge instead: each item receives the basket's total contribution minus its own.
This gives the same result at a cost linear in the basket's size.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    concat_ws,
    conv,
    count,
    get,
    lit,
    md5,
    sort_array,
    struct,
    substring,
)

from starloom.functions.columns import integer_divide
from starloom.operators.baskets import Baskets, symmetrize_pairs, generate_tiled_pairs
from starloom.operators.joins import Lookup, enrich, enrich_stored
from starloom.operators.ordering import with_row_number
from starloom.operators.rows import union_all
from starloom.operators.skew import can_broadcast, prepare_repeated_join, skew_join
from starloom.session import get_broadcast_threshold
from starloom.sources.scratch import stage

ITERATIONS_PER_CHECKPOINT = 5

# Packed into arrays of consecutive nodes, each rate takes 8 bytes. Broadcasting the arrays avoids shuffling all
# edges in every iteration, which justifies a broadcast several times the session's threshold.
NODES_PER_PAGE = 256
RATE_BYTES = 8
PAGED_THRESHOLDS = 6


def page_rank(baskets: Baskets, iterations: int, damping: float) -> DataFrame:
    """Return each non-isolated ``item`` with its number of ``neighbours`` and its ``score``. Scores sum to 1."""
    weights_df = stage(
        baskets.small_pairs().groupBy("a", "b").agg(count("*").alias("weight"))
    )
    hyperedges_df = None if baskets.large is None else baskets.large.filter("size > 1")
    # Assign integer ids, as joining and grouping on them is several times faster than on strings.
    nodes_df = with_row_number(
        stage(
            _compute_node_stats(symmetrize_pairs(weights_df, "weight"), hyperedges_df)
        ),
        ["item"],
        "node",
    )
    node_lookup = Lookup(nodes_df, "item", "item", ["node"])
    endpoint_lookups = [
        Lookup(nodes_df, endpoint, "item", [col("node").alias(f"node_{endpoint}")])
        for endpoint in "ab"
    ]
    indexed_df = enrich_stored(
        weights_df, *endpoint_lookups, spent=["a", "b"]
    ).withColumnsRenamed({"node_a": "a", "node_b": "b"})
    edges_df = symmetrize_pairs(indexed_df, "weight").toDF("node", "target", "weight")
    # Partition by target so that a node's incoming contributions are pre-aggregated before the shuffle.
    edges_df = stage(
        edges_df.hint("rebalance", col("target")).sortWithinPartitions("target", "node")
    )
    basket_nodes_df = (
        None
        if hyperedges_df is None
        else stage(enrich(hyperedges_df, node_lookup).select("basket", "node"))
    )
    scores_df = _run_power_iteration(
        nodes_df.select("node", "strength"),
        edges_df,
        basket_nodes_df,
        iterations,
        damping,
    )
    return nodes_df.join(scores_df, "node").select("item", "neighbours", "score")


def _run_power_iteration(
    strengths_df: DataFrame,
    edges_df: DataFrame,
    basket_nodes_df: DataFrame | None,
    iterations: int,
    damping: float,
) -> DataFrame:
    num_nodes = strengths_df.count()
    initial_score = 1 / max(num_nodes, 1)
    join_edges = _make_rate_lookup(edges_df, strengths_df, num_nodes)
    if basket_nodes_df is not None:
        join_on_node = prepare_repeated_join(
            basket_nodes_df, "node", sized_like=strengths_df
        )
        join_on_basket = prepare_repeated_join(
            basket_nodes_df,
            "basket",
            sized_like=stage(basket_nodes_df.groupBy("basket").count()),
        )
    scores_df = strengths_df.withColumn("score", lit(initial_score))
    for iteration in range(1, iterations + 1):
        rates_df = scores_df.selectExpr("node", "score / strength AS rate")
        contributions = [
            join_edges(rates_df).selectExpr("target AS node", "rate * weight AS flow")
        ]
        if basket_nodes_df is not None:
            basket_rates_df = join_on_node(rates_df)
            basket_totals_df = basket_rates_df.groupBy("basket").agg(
                F.sum("rate").alias("flow")
            )
            contributions += [
                join_on_basket(basket_totals_df).select("node", "flow"),
                basket_rates_df.selectExpr("node", "-rate AS flow"),
            ]
        # Union the strengths into the aggregation to avoid a join per iteration.
        scores_df = (
            union_all(contributions)
            .unionByName(strengths_df, allowMissingColumns=True)
            .groupBy("node")
            .agg(
                F.max("strength").alias("strength"),
                ((1 - damping) * initial_score + damping * F.sum("flow")).alias(
                    "score"
                ),
            )
        )
        if basket_nodes_df is not None or iteration % ITERATIONS_PER_CHECKPOINT == 0:
            scores_df = stage(scores_df)
    return scores_df.select("node", "score")


def _make_rate_lookup(
    edges_df: DataFrame, strengths_df: DataFrame, num_nodes: int
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that joins each edge to its ``node``'s ``rate``. Rates must cover nodes 1 to ``num_nodes``."""
    if can_broadcast(
        strengths_df
    ) or num_nodes * RATE_BYTES > PAGED_THRESHOLDS * get_broadcast_threshold(
        edges_df.sparkSession
    ):
        return prepare_repeated_join(edges_df, "node", sized_like=strengths_df)
    page = integer_divide(col("node") - 1, NODES_PER_PAGE)
    offset = ((col("node") - 1) % NODES_PER_PAGE).cast("int")
    rates_by_node = sort_array(collect_list(struct("node", "rate")))["rate"]

    def join_rates(rates_df: DataFrame) -> DataFrame:
        pages_df = rates_df.groupBy(page.alias("page")).agg(
            rates_by_node.alias("rates")
        )
        return (
            edges_df.withColumn("page", page)
            .join(broadcast(pages_df), "page")
            .withColumn("rate", get("rates", offset))
        )

    return join_rates


def _compute_node_stats(
    edges_df: DataFrame, hyperedges_df: DataFrame | None
) -> DataFrame:
    """Return each item's weighted degree, ``strength``, and its number of distinct ``neighbours``."""
    if hyperedges_df is None:
        return edges_df.groupBy("item").agg(
            F.sum("weight").alias("strength"), count("*").alias("neighbours")
        )
    weights_df = edges_df.select("item", "weight").union(
        hyperedges_df.select("item", col("size") - 1)
    )
    strengths_df = weights_df.groupBy("item").agg(F.sum("weight").alias("strength"))
    return strengths_df.join(_count_neighbours(edges_df, hyperedges_df), "item")


def _count_neighbours(edges_df: DataFrame, hyperedges_df: DataFrame) -> DataFrame:
    """Count distinct neighbours without expanding hyperedges into item pairs.

    Items in exactly the same hyperedges form an equivalence class, identified by a 120-bit fingerprint
    of those hyperedges. An item's neighbours are all other items in classes that share a hyperedge with
    its own, plus the endpoints of its edges that fall outside those classes.
    """
    digest = md5(col("basket").cast("string"))
    fingerprint_parts = [
        F.sum(conv(substring(digest, start, 15), 16, 10).cast("decimal(28,0)"))
        for start in (1, 16)
    ]
    classes_df = stage(
        hyperedges_df.groupBy("item").agg(
            concat_ws(":", *fingerprint_parts).alias("class")
        )
    )
    basket_classes_df = stage(
        skew_join(hyperedges_df, classes_df, "item")
        .select("basket", col("class").alias("item"))
        .distinct()
    )
    adjacent_classes_df = stage(
        symmetrize_pairs(generate_tiled_pairs(basket_classes_df))
        .distinct()
        .toDF("class", "other_class")
    )

    class_sizes_df = classes_df.groupBy(col("class").alias("other_class")).count()
    class_degrees_df = (
        skew_join(adjacent_classes_df, class_sizes_df, "other_class")
        .groupBy("class")
        .agg((F.sum("count") - 1).alias("neighbours"))
    )
    item_degrees_df = skew_join(classes_df, stage(class_degrees_df), "class").select(
        "item", "neighbours"
    )
    edge_classes_df = enrich(
        edges_df,
        Lookup(classes_df, "item", "item", ["class"]),
        Lookup(classes_df, "neighbour", "item", [col("class").alias("other_class")]),
    )
    join_inputs = (
        df.withColumn("classes", struct("class", "other_class"))
        for df in (edge_classes_df, adjacent_classes_df)
    )
    uncounted_edges_df = skew_join(*join_inputs, "classes", "anti").select(
        "item", lit(1)
    )
    return (
        item_degrees_df.union(uncounted_edges_df)
        .groupBy("item")
        .agg(F.sum("neighbours").alias("neighbours"))
    )
