"""Naive Bayes classification of product lines from the words in product names.

The model is a table of word counts, so training takes one aggregation and inference takes one join,
regardless of vocabulary size.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    col,
    count_if,
    explode,
    explode_outer,
    lit,
    ln,
    regexp_extract_all,
    struct,
    trim,
    upper,
    when,
)

from starloom.functions.columns import fill_null, total
from starloom.functions.text import UNKNOWN, decode
from starloom.operators.joins import Lookup, enrich
from starloom.operators.skew import skew_join
from starloom.plans.silver import PRODUCT_LINES
from starloom.sources.scratch import stage

# Versions whose id is a multiple of this are held out to measure accuracy. All versions get a prediction.
HOLD_OUT_EVERY = 5


def _normalized_product_name() -> Column:
    return fill_null(upper(trim("prd_nm")), "")


def _tokenize(name: Column) -> Column:
    return array_distinct(regexp_extract_all(name, lit(r"[\p{L}\p{N}]+"), 0))


def classify_product_lines(raw_products: DataFrame) -> DataFrame:
    """Return each product version with its decoded line, ``data_role`` and name-based ``predicted_line``."""
    product_line = decode("prd_line", PRODUCT_LINES)
    data_role = (
        when(product_line == UNKNOWN, "unknown")
        .when(col("prd_id") % HOLD_OUT_EVERY == 0, "test")
        .otherwise("train")
    )
    versions_df = raw_products.select(
        "prd_id",
        "prd_nm",
        product_line.alias("product_line"),
        data_role.alias("data_role"),
    )
    train_df = versions_df.filter(col("data_role") == "train")
    label_counts = dict(train_df.groupBy("product_line").count().collect())
    if not label_counts:
        return versions_df.withColumn("predicted_line", lit(None).cast("string"))

    names_df = versions_df.select(_normalized_product_name().alias("name")).distinct()
    tokens_df = names_df.withColumn("word", explode_outer(_tokenize(col("name"))))
    scores = [
        struct(
            (total(label) + math.log(count)).alias("score"), lit(label).alias("line")
        )
        for label, count in label_counts.items()
    ]
    predictions_df = (
        skew_join(
            tokens_df,
            _compute_log_likelihoods(train_df, sorted(label_counts)),
            "word",
            "left",
        )
        .groupBy("name")
        .agg(array_max(array(*scores))["line"].alias("predicted_line"))
    )
    return enrich(
        versions_df,
        Lookup(
            stage(predictions_df),
            _normalized_product_name(),
            "name",
            ["predicted_line"],
        ),
    )


def _compute_log_likelihoods(train_df: DataFrame, labels: list[str]) -> DataFrame:
    """Return the Laplace-smoothed log likelihood of each ``word``, with one column per product line."""
    tokens_df = train_df.select(
        "product_line", explode(_tokenize(_normalized_product_name())).alias("word")
    )
    counts_df = stage(
        tokens_df.groupBy("word").agg(
            *(count_if(col("product_line") == x).alias(x) for x in labels)
        )
    )
    smoothed_totals = counts_df.agg(
        *(total(col(label) + 1).alias(label) for label in labels)
    ).first()
    return counts_df.withColumns(
        {
            label: ln((col(label) + 1) / max(smoothed_totals[label], 1))
            for label in labels
        }
    )
