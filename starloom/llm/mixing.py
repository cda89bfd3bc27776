"""Weighted source mixing using hash-based sampling and histogram thresholds.

Each document gets a deterministic sample hash. A source is repeated in full as many times as fits its
target size, and documents whose hash is below the source's threshold get one extra copy. The threshold
is found from histograms of size by hash, refining only the bucket in which the budget is exhausted.
Documents are never sorted or collected by source, so sources can be arbitrarily large, and the mix
for a smaller budget is always a subset of the mix for a larger one.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    floor,
    get,
    greatest,
    lag,
    lead,
    least,
    lit,
    regexp_count,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from starloom.functions.columns import fill_null, total
from starloom.llm.rows import join_lookup_table, unique_column_name, sanitize_text
from starloom.operators.ordering import with_row_number
from starloom.sources.scratch import stage

SAMPLE_HASH_BITS = 60
BITS_PER_LEVEL = 10

# Adds a ``weight`` column to a table with one row per ``source``.
WeightFunction = Callable[[DataFrame], DataFrame]


def named_weights(
    weights: Mapping[str | None, float], default_weight: float = 0.0
) -> WeightFunction:
    """Assign weights by source name, using ``default_weight`` for unlisted sources."""
    cases = [
        when(col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    ]
    return lambda sources: sources.withColumn(
        "weight", coalesce(*cases, lit(float(default_weight)))
    )


def cyclic_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign weights round-robin to the sources, sorted in code point order with nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        index = ((col("place") - 1) % len(weights)).cast("int")
        numbered = with_row_number(sources, [asc_nulls_last("source")], "place")
        return numbered.withColumn(
            "weight", get(lit([float(weight) for weight in weights]), index)
        ).drop("place")

    return assign_weights


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of ``budget`` times the corpus size, with at most ``max_repeats`` copies per document.

    Sizes are word counts, unless ``size_column`` names a column of precomputed sizes, such as token counts.
    """

    weights: WeightFunction
    budget: float = 1.0
    max_repeats: int = 1
    seed: int = 0
    size_column: str | None = None


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each row's ``doc_id``, ``source``, ``size``, its source's ``source_size`` and ``target``, and ``copies``.

    The budget is allocated to sources by weight. Any excess over a source's ``max_repeats`` cap is
    redistributed to the others, also by weight. Each source ends up within half a document of its target.

    Null is treated as a separate source. Null or empty text has size 0, and sources with size or weight 0 are
    excluded from the mix. Rows with the same id and text share a sample hash and count as one large document.
    Other columns are ignored.
    """
    sizes = _compute_doc_sizes(docs, config)
    planned = join_lookup_table(sizes, _compute_quotas(sizes, config), "group")
    copies = _copy_count(col("draw"), col("quota"))
    return planned.select(
        "doc_id",
        "group.source",
        "size",
        "quota.source_size",
        "quota.target",
        copies.alias("copies"),
    )


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Replicate rows according to ``plan_mix``, adding or overwriting a 1-based ``copy`` column."""
    group_col = unique_column_name(docs, "group")
    quota_col = unique_column_name(docs, "quota")
    quotas = _compute_quotas(_compute_doc_sizes(docs, config), config).toDF(
        group_col, quota_col
    )
    copies = _copy_count(_sample_hash(config), col(quota_col))
    sampled = join_lookup_table(
        docs.withColumn(group_col, struct("source")), quotas, group_col
    ).filter(copies > 0)
    return sampled.withColumn("copy", explode(sequence(lit(1), copies))).drop(
        group_col, quota_col
    )


def _sample_hash(config: MixConfig) -> Column:
    return shiftrightunsigned(
        xxhash64(lit(config.seed), "doc_id", "text"), 64 - SAMPLE_HASH_BITS
    )


def _copy_count(sample_hash: Column, quota: Column) -> Column:
    return (quota.whole + (sample_hash < quota.threshold).cast("int")).cast("int")


def _compute_doc_sizes(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Stage each document's size and sample hash. The ``group`` struct wraps the source as a null-safe join key."""
    word_count = regexp_count(sanitize_text(), lit(r"[^\x20\x09-\x0D]+"))
    size = fill_null(config.size_column, 0) if config.size_column else word_count
    columns = (
        struct("source").alias("group"),
        size.cast("long").alias("size"),
        _sample_hash(config).alias("draw"),
    )
    return stage(docs.select("doc_id", *columns))


def _compute_quotas(sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Return the ``quota`` per ``group``: its full repeats (``whole``) and the hash ``threshold`` for an extra copy."""
    sources = (
        sizes.groupBy("group")
        .agg(F.sum("size").alias("source_size"))
        .select("*", "group.source")
    )
    full_repeats = fill_null(floor(try_divide("target", "source_size")), 0)
    pending = _allocate_targets(config.weights(stage(sources)), config).select(
        "group",
        struct("source_size", "target", full_repeats.alias("whole")).alias("quota"),
        (col("target") - full_repeats * col("source_size")).alias("missing"),
        lit(0).cast("long").alias("boundary"),
    )
    resolved = []
    for shift in range(SAMPLE_HASH_BITS - BITS_PER_LEVEL, -1, -BITS_PER_LEVEL):
        buckets = stage(_refine_boundary_buckets(sizes, pending, shift))
        # Include the boundary document only if it brings the source closer to its target.
        threshold = col("lowest") + (2 * col("missing") > col("size")).cast("long")
        quota = col("quota").withField("threshold", threshold)
        needs_refinement = expr("lowest < highest AND missing > 0")
        resolved.append(
            buckets.filter(~needs_refinement).select("group", quota.alias("quota"))
        )
        pending = buckets.filter(needs_refinement).select(pending.columns)
        if pending.isEmpty():
            break
    return reduce(DataFrame.union, resolved)


def _allocate_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add each source's ``target`` by water-filling: redistribute the budget until no more sources hit their cap."""
    max_size = col("source_size") * config.max_repeats
    weight = col("weight")
    allocation, prev_num_capped = lit(0.0), -1
    while True:
        is_capped = allocation > max_size
        total_size, num_capped, capped_size, uncapped_weight = sources.agg(
            total("source_size"),
            count_if(is_capped),
            total(when(is_capped, max_size)),
            total(when(~is_capped, weight)),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return sources.withColumn("target", least(allocation, max_size))
        allocation = (
            (total_size * config.budget - capped_size) * weight / uncapped_weight
        )
        prev_num_capped = num_capped


def _refine_boundary_buckets(
    sizes: DataFrame, pending: DataFrame, shift: int
) -> DataFrame:
    """Split each source's ``boundary`` bucket and keep the sub-bucket where the cumulative size reaches ``missing``."""
    boundary_docs = join_lookup_table(
        sizes, pending.select("group", "boundary"), "group", "inner"
    ).filter(shiftright("draw", shift + BITS_PER_LEVEL) == col("boundary"))
    histogram = boundary_docs.groupBy(
        "group", shiftright("draw", shift).alias("boundary")
    ).agg(
        F.sum("size").alias("size"),
        F.min("draw").alias("lowest"),
        F.max("draw").alias("highest"),
    )
    # Each window partition has at most 2 ** BITS_PER_LEVEL rows.
    bucket_window = Window.partitionBy("group").orderBy("boundary")
    buckets = histogram.join(pending.drop("boundary"), "group").withColumns(
        {
            "missing": greatest("missing", lit(0.0))
            - (F.sum("size").over(bucket_window) - col("size")),
            "is_first": lag("boundary").over(bucket_window).isNull(),
            "is_last": lead("boundary").over(bucket_window).isNull(),
        }
    )
    return buckets.filter("(missing > 0 OR is_first) AND (missing <= size OR is_last)")
