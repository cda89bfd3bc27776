"""Exact item co-occurrence counts for baskets of any size.

Nearly all baskets are small. Each is collected into one row with a short array, so generating its
item combinations has a bounded cost. A large basket, which might contain the whole catalogue, is never
collected into an array. It stays one row per item, and candidates are checked against it with joins.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    concat,
    desc,
    element_at,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from starloom.functions.columns import integer_divide
from starloom.operators.joins import Lookup, enrich
from starloom.operators.rows import require_keys, union_all
from starloom.operators.skew import skew_join
from starloom.sources.scratch import stage

# Maximum number of lines in a small basket. Affects only the execution strategy, never the result.
MAX_SMALL_BASKET_SIZE = 100


@dataclass(frozen=True)
class Baskets:
    """``small`` has a sorted array ``items`` per ``basket``. ``large`` has ``basket``, ``item`` and the basket's ``size``.

    ``large`` is ``None`` if there are no large baskets.
    """

    small: DataFrame
    large: DataFrame | None

    @classmethod
    def of(
        cls, lines: DataFrame, max_small_size: int = MAX_SMALL_BASKET_SIZE
    ) -> Baskets:
        """Build baskets from lines with a ``basket`` and an ``item``, dropping duplicates and nulls."""
        lines = require_keys(lines.select("basket", "item"), ["basket", "item"])
        large_ids_df = stage(
            lines.groupBy("basket")
            .count()
            .filter(col("count") > max_small_size)
            .select("basket")
        )
        large_df = None
        if not large_ids_df.isEmpty():
            large_df = stage(
                _with_basket_size(
                    stage(skew_join(lines, large_ids_df, "basket", "semi").distinct())
                )
            )
            lines = skew_join(lines, large_ids_df, "basket", "anti")
        small_df = lines.groupBy("basket").agg(
            sort_array(collect_set("item")).alias("items")
        )
        return cls(stage(small_df), large_df)

    def count(self) -> int:
        """Return the number of baskets."""
        return self.small.count() + (
            0 if self.large is None else self.large.select("basket").distinct().count()
        )

    def item_counts(self) -> DataFrame:
        """Return each ``item`` with the number of ``baskets`` that contain it."""
        items_df = self.small.select(explode("items").alias("item"))
        if self.large is not None:
            items_df = items_df.union(self.large.select("item"))
        return items_df.groupBy("item").agg(F.count("*").alias("baskets"))

    def small_pairs(self) -> DataFrame:
        """Return one row for each item pair ``a < b`` in each small basket."""
        exploded_df = self.small.select(
            "items", posexplode("items").alias("position", "a")
        )
        return exploded_df.select(
            "a",
            explode(F.slice("items", col("position") + 2, size("items"))).alias("b"),
        )


def symmetrize_pairs(pairs_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Expand each pair ``a``, ``b`` into two ``item``, ``neighbour`` rows, one per direction."""
    directions = [
        struct(col(src).alias("item"), col(dst).alias("neighbour"))
        for src, dst in ("ab", "ba")
    ]
    return pairs_df.select(inline(array(*directions)), *extra_cols)


def _with_basket_size(basket_items_df: DataFrame) -> DataFrame:
    return skew_join(
        basket_items_df,
        basket_items_df.groupBy("basket").agg(F.count("*").alias("size")),
        "basket",
    )


def generate_tiled_pairs(basket_items_df: DataFrame) -> DataFrame:
    """Generate item pairs ``a <= b`` per basket with a tiled self-join, so no task processes a whole basket."""
    num_tiles = integer_divide(col("size") - 1, MAX_SMALL_BASKET_SIZE) + 1
    sized_df = _with_basket_size(basket_items_df.select("basket", "item"))
    left_df = sized_df.select(
        "basket",
        col("item").alias("a"),
        explode(sequence(lit(0), num_tiles - 1)).alias("tile"),
    )
    right_df = sized_df.select(
        "basket",
        col("item").alias("b"),
        pmod(xxhash64("item"), num_tiles).alias("tile"),
    )
    return (
        left_df.join(right_df.hint("merge"), ["basket", "tile"])
        .filter("a <= b")
        .select("a", "b")
    )


def find_frequent_pairs(baskets: Baskets, min_support: int) -> DataFrame:
    """Return item pairs ``a < b`` that share at least ``min_support`` baskets, with the exact ``baskets`` count."""
    if baskets.large is None:
        counts_df = (
            baskets.small_pairs().groupBy("a", "b").agg(F.count("*").alias("baskets"))
        )
    else:
        counts_df = _count_candidate_pairs(baskets, min_support)
    return counts_df.filter(col("baskets") >= min_support)


def _count_candidate_pairs(baskets: Baskets, min_support: int) -> DataFrame:
    """Compute exact counts for a superset of the frequent pairs using prefix filtering.

    Each item is pruned from its ``min_support - 1`` largest baskets. A frequent pair still co-occurs in
    the smallest basket it shares. The pruned co-occurrences are then added back with a few lookups per pair.
    """
    basket_items_df = baskets.large.select("basket", "item")
    size_desc_window = Window.partitionBy("item").orderBy(desc("size"), "basket")
    ranked_df = baskets.large.withColumn("rank", row_number().over(size_desc_window))
    pruned_df = stage(
        ranked_df.filter(col("rank") < min_support).select("basket", "item")
    )
    prefix_df = stage(basket_items_df.join(pruned_df, ["basket", "item"], "anti"))
    pairs_df = baskets.small_pairs().union(
        generate_tiled_pairs(prefix_df).filter("a < b")
    )
    candidates_df = stage(pairs_df.groupBy("a", "b").agg(F.count("*").alias("baskets")))

    def recover_pairs(
        pruned_col: str, other_col: str, other_items_df: DataFrame
    ) -> DataFrame:
        probe_df = skew_join(
            candidates_df.select("a", "b"),
            pruned_df.withColumnRenamed("item", pruned_col),
            pruned_col,
        )
        matched_df = probe_df.join(
            other_items_df.withColumnRenamed("item", other_col),
            ["basket", other_col],
            "semi",
        )
        return matched_df.select("a", "b", lit(1).alias("baskets"))

    partial_counts_df = union_all(
        [
            candidates_df,
            recover_pairs("a", "b", basket_items_df),
            recover_pairs("b", "a", prefix_df),
        ]
    )
    return partial_counts_df.groupBy("a", "b").agg(F.sum("baskets").alias("baskets"))


def find_frequent_itemsets(
    baskets: Baskets, min_support: int, max_size: int
) -> DataFrame:
    """Return each sorted ``itemset`` of 2 to ``max_size`` items that occurs in at least ``min_support`` baskets.

    As in Apriori, only frequent itemsets are extended, one item at a time. Each level is materialized.
    """
    pairs_df = stage(find_frequent_pairs(baskets, min_support))
    levels = [pairs_df.select(array("a", "b").alias("itemset"), "baskets")]
    prefixes_df = baskets.small.select(
        "basket", F.slice("items", 1, 0).alias("stem"), col("items").alias("ends")
    )
    frontiers = [
        (
            _extend_small_basket_itemsets,
            _expand_prefix_pairs(prefixes_df.filter(size("ends") > 2)),
        )
    ]
    if baskets.large is not None:
        extend = _LargeBasketItemsetExtender(baskets, pairs_df)
        singletons_df = baskets.large.select(
            "basket", array("item").alias("itemset"), col("item").alias("last")
        )
        frontiers.append((extend, extend(singletons_df)))
    for _ in range(3, max_size + 1):
        frontiers = [
            (extend, extend(skew_join(itemsets_df, levels[-1], "itemset", "semi")))
            for extend, itemsets_df in frontiers
        ]
        counts_df = (
            union_all(itemsets_df.select("itemset") for _, itemsets_df in frontiers)
            .groupBy("itemset")
            .count()
        )
        levels.append(
            stage(
                counts_df.filter(col("count") >= min_support).withColumnRenamed(
                    "count", "baskets"
                )
            )
        )
    return union_all(levels)


def _extend_small_basket_itemsets(held: DataFrame) -> DataFrame:
    """Generate candidates by merging only those frequent itemsets of a basket that differ in just their last item."""
    prefix = F.slice("itemset", 1, size("itemset") - 1)
    last_item = element_at("itemset", -1)
    prefixes_df = held.groupBy("basket", prefix.alias("stem")).agg(
        sort_array(collect_list(last_item)).alias("ends")
    )
    return _expand_prefix_pairs(stage(prefixes_df.filter(size("ends") > 1)))


def _expand_prefix_pairs(prefixes_df: DataFrame) -> DataFrame:
    """Return each ``itemset`` of a ``basket`` formed from the prefix ``stem`` and two of the sorted items in ``ends``."""
    exploded_df = prefixes_df.select("*", posexplode("ends").alias("position", "a"))
    pairs_df = exploded_df.withColumn(
        "b", explode(F.slice("ends", col("position") + 2, size("ends")))
    )
    return pairs_df.select("basket", concat("stem", array("a", "b")).alias("itemset"))


class _LargeBasketItemsetExtender:
    """Extends itemsets in large baskets along frequent pairs, from the less frequent item to the more frequent.

    This ordering limits fan-out: a best seller has few successors, however many pairs it appears in.
    """

    def __init__(self, baskets: Baskets, pairs_df: DataFrame):
        self._members = baskets.large.select("basket", "item")
        counts_df = stage(baskets.item_counts())
        support_lookups = [
            Lookup(
                counts_df,
                side,
                "item",
                [struct("baskets", "item").alias(f"ranked_{side}")],
            )
            for side in "ab"
        ]
        self._successors = stage(
            enrich(pairs_df, *support_lookups).select(
                least("ranked_a", "ranked_b")["item"].alias("last"),
                greatest("ranked_a", "ranked_b")["item"].alias("item"),
            )
        )

    def __call__(self, held: DataFrame) -> DataFrame:
        extensions_df = skew_join(held, self._successors, "last").join(
            self._members, ["basket", "item"], "semi"
        )
        itemset = sort_array(concat("itemset", array("item")))
        return stage(
            extensions_df.select(
                "basket", itemset.alias("itemset"), col("item").alias("last")
            )
        )
