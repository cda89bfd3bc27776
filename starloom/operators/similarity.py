"""Fuzzy string matching that avoids an all-pairs comparison within each block."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    length,
    levenshtein,
    lit,
    overlay,
    sequence,
    substring,
    xxhash64,
)


def find_single_edit_pairs(df: DataFrame, block_col: str, text_col: str) -> DataFrame:
    """Return every pair ``text_a < text_b`` within a block that has a Levenshtein distance of 1.

    Two such strings become equal after deleting at most one character from each, so candidates come from
    a self-join on those deletion variants. The number of distinct strings that can share a variant depends
    on string length and alphabet size, not on block size.
    """
    position = col("_gap")
    distinct_df = df.select(block_col, text_col).distinct()
    positions_df = distinct_df.withColumn(
        "_gap", explode(sequence(lit(1), length(text_col) + 1))
    )
    # Deleting any character in a run of repeats gives the same variant. The position past the end deletes nothing.
    is_run_start = (position == 1) | (
        substring(text_col, position, 1) != substring(text_col, position - 1, 1)
    )
    variant_hash = xxhash64(overlay(text_col, lit(""), position, 1))
    variants_df = positions_df.filter(is_run_start).select(
        block_col, variant_hash.alias("_variant"), text_col
    )
    left, right = (
        variants_df.withColumnRenamed(text_col, name).hint("merge")
        for name in ("text_a", "text_b")
    )
    candidates_df = left.join(right, ["_variant", block_col]).filter("text_a < text_b")
    return (
        candidates_df.filter(levenshtein("text_a", "text_b", 1) == 1)
        .select(block_col, "text_a", "text_b")
        .distinct()
    )
