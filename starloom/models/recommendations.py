"""Product recommendations from association rules, blended with popularity.

A product's score for a customer is the summed confidence of the rules "A -> product" over all A that
the customer has bought, plus a multiple of the product's share of all purchases.

The result is the exact top N under that score, without scoring any customer against the whole
catalogue: a product that no rule recommends can only qualify by popularity, so it must be among the
most popular products that the customer has not bought yet.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    isnotnull,
    isnull,
    least,
    lit,
    row_number,
    sequence,
    when,
)

from starloom.functions.columns import total
from starloom.operators.baskets import Baskets, symmetrize_pairs, find_frequent_pairs
from starloom.operators.joins import Lookup, enrich, enrich_stored
from starloom.operators.ordering import with_row_number
from starloom.operators.rows import project, require_keys, union_all
from starloom.operators.skew import (
    broadcast_join,
    estimate_frequent_keys,
    is_null_or_hot_key,
    get_salt_bucket_count,
    skew_join,
)
from starloom.reports.lines import filter_known_purchases
from starloom.session import run_concurrently
from starloom.sources.scratch import stage

# Minimum support and confidence of a rule, and the weight of popularity relative to the rules.
MIN_ORDERS = 3
MIN_CONFIDENCE = 0.05
POPULARITY_WEIGHT = 20

# Scores are summed as integer millionths so that summation order cannot change the ranking.
SCORE_SCALE = 1_000_000

# This many best sellers can fill nearly every customer's list. Longer rank ranges are chunked across rows.
NUM_BEST_SELLERS = 40
RANKS_PER_ROW = 1_000

_LIST_KEY = ("customer_id", "list_position")


def recommend_products(
    lines: DataFrame, cutoff: date, list_length: int = 10
) -> DataFrame:
    """Return each customer's top-scoring unpurchased products, based on purchases before ``cutoff``."""
    history = require_keys(filter_known_purchases(lines), ["product_number"]).filter(
        col("order_date") < lit(cutoff)
    )
    purchases_df, rules_df = run_concurrently(
        lines.sparkSession,
        lambda transform: stage(transform(history)),
        [_collect_product_buyers, _mine_association_rules],
    )
    buyer_counts_df = purchases_df.groupBy("product_number").agg(
        count("*").alias("buyers")
    )
    catalogue_df = with_row_number(
        buyer_counts_df, [desc("buyers"), "product_number"], "item"
    )
    num_products, total_purchases = catalogue_df.agg(
        count("*"), total("buyers")
    ).first()

    # From here on, products are keyed by popularity rank.
    rank_lookup = Lookup(catalogue_df, "product_number", "product_number", ["item"])
    consequent_lookup = Lookup(
        catalogue_df,
        "partner",
        "product_number",
        [col("item").alias("suggested"), "buyers"],
    )
    rules_df = stage(
        enrich(rules_df, rank_lookup, consequent_lookup).select(
            "item", "suggested", "buyers", "evidence"
        )
    )
    # Sort so that most of a customer's rule scores are pre-aggregated in one task before the shuffle.
    owned_df = stage(
        enrich_stored(purchases_df, rank_lookup, spent=["product_number"]).orderBy(
            "customer_id", "item"
        )
    )
    rule_matches_df = enrich_stored(
        owned_df, Lookup(rules_df, "item", "item", rules_df.columns[1:]), spent=["item"]
    )
    contributions_df = union_all(
        [
            rule_matches_df.filter(isnotnull("suggested")).withColumnRenamed(
                "suggested", "item"
            ),
            _with_buyer_counts(
                _select_popular_candidates(owned_df, num_products, list_length),
                catalogue_df,
            ).withColumn("evidence", lit(0)),
            owned_df.withColumns({"buyers": lit(0), "evidence": lit(None)}),
        ]
    )
    # Colocate each customer's candidates so that one task emits only the top N. Hot keys are salted.
    is_hot_key = is_null_or_hot_key(
        owned_df, "customer_id", estimate_frequent_keys(owned_df, "customer_id")[0]
    )
    candidates_df = (
        contributions_df.withColumn(
            "share",
            when(is_hot_key, col("item") % get_salt_bucket_count(owned_df)).otherwise(
                0
            ),
        )
        .repartition("customer_id", "share")
        .groupBy("customer_id", "share", "item")
        .agg(
            F.sum("evidence").alias("evidence"),
            F.max("buyers").alias("buyers"),
            bool_or(isnull("evidence")).alias("is_owned"),
        )
        .filter(~col("is_owned"))
    )
    score = col("evidence") / SCORE_SCALE + col("buyers") * (
        POPULARITY_WEIGHT / max(total_purchases, 1)
    )
    position = row_number().over(
        Window.partitionBy("customer_id").orderBy(desc("score"), "item")
    )
    ranked_df = candidates_df.withColumn("score", score).withColumn(
        "list_position", position
    )
    top_n_df = stage(
        ranked_df.filter(col("list_position") <= list_length).select(
            *_LIST_KEY, "item", "score"
        )
    )
    recommendations_df = enrich_stored(
        top_n_df,
        Lookup(catalogue_df, "item", "item", ["product_number"]),
        spent=["item"],
    )
    return recommendations_df.select(*_LIST_KEY, "product_number", "score")


def _with_buyer_counts(candidates_df: DataFrame, catalogue_df: DataFrame) -> DataFrame:
    """Add each candidate's buyer count. Nearly all are best sellers, which are few enough to broadcast."""
    buyer_counts_df = catalogue_df.select("item", "buyers")
    is_best_seller = col("item") <= NUM_BEST_SELLERS
    best_sellers_df = broadcast_join(
        candidates_df, buyer_counts_df.filter(is_best_seller), "item", "inner"
    )
    return best_sellers_df.union(
        skew_join(stage(candidates_df.filter(~is_best_seller)), buyer_counts_df, "item")
    )


def _collect_product_buyers(history: DataFrame) -> DataFrame:
    """Return each product's distinct buyers, sorted within partitions to compress well."""
    key_cols = ["product_number", "customer_id"]
    return history.select(key_cols).distinct().sortWithinPartitions(key_cols)


def _mine_association_rules(history: DataFrame) -> DataFrame:
    baskets = Baskets.of(
        project(history, {"basket": "order_number", "item": "product_number"})
    )
    pairs_df = symmetrize_pairs(
        stage(find_frequent_pairs(baskets, MIN_ORDERS)).withColumnRenamed(
            "baskets", "shared"
        ),
        "shared",
    )
    confidence = col("shared") / col("baskets")
    rules_df = skew_join(pairs_df, stage(baskets.item_counts()), "item").filter(
        confidence >= MIN_CONFIDENCE
    )
    scaled_confidence = floor(confidence * SCORE_SCALE)
    return project(
        rules_df,
        {
            "product_number": "item",
            "partner": "neighbour",
            "evidence": scaled_confidence,
        },
    )


def _select_popular_candidates(
    owned_df: DataFrame, products: int, list_length: int
) -> DataFrame:
    """Return enough of the most popular products per customer to fill a list after excluding their purchases."""
    best_seller_depth = count_if(col("item") <= NUM_BEST_SELLERS) + list_length
    depth = when(best_seller_depth <= NUM_BEST_SELLERS, best_seller_depth).otherwise(
        count("*") + list_length
    )
    depths_df = owned_df.groupBy("customer_id").agg(
        least(depth, lit(products)).alias("depth")
    )
    chunks_df = depths_df.withColumn(
        "first", explode(sequence(lit(1), "depth", lit(RANKS_PER_ROW)))
    )
    last_rank = least(col("first") + (RANKS_PER_ROW - 1), "depth")
    repartitioned_df = chunks_df.repartition("customer_id", "first")
    return repartitioned_df.select(
        "customer_id", explode(sequence("first", last_rank)).alias("item")
    )
