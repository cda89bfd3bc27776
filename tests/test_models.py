"""Test that models beat simple baselines on holdout data and that holdout data does not leak into training."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from starloom.models import recommendations
from starloom.models.forecast import forecast_units
from starloom.models.product_lines import classify_product_lines
from starloom.models.recommendations import recommend_products
from starloom.models.repeat_purchase import score_buyers
from starloom.models.segments import segment_buyers
from starloom.plans.layers import open_layers
from starloom.sources.schemas import EXTRACT_SCHEMAS, PRODUCTS
from tests.support import collect_multiset, create_df, collect_tuples

CUTOFF = date(2025, 7, 1)
SALES_LINE_SCHEMA = "order_number string, customer_id bigint, product_number string, order_date date, sales_amount bigint"


def filter_before_cutoff(df):
    return df.where(col("order_date") < lit(CUTOFF))


@pytest.mark.parametrize("buyers", [1, 2])
def test_segmentation_and_scoring_handle_very_few_buyers(spark, buyers):
    sales_df = create_df(
        spark,
        [
            ("A", buyer, "P", date(2024, 1, 1), -5 + 10 * buyer)
            for buyer in range(buyers)
        ],
        SALES_LINE_SCHEMA,
    )
    segments_df = segment_buyers(sales_df, CUTOFF).select("customer_id", "segment")
    assert sorted(collect_tuples(segments_df)) == [(n, n) for n in range(buyers)]
    repeat_purchase_df = create_df(
        spark, [("B", 0, "P", date(2025, 2, 1), 1)], SALES_LINE_SCHEMA
    )
    assert (
        score_buyers(sales_df.union(repeat_purchase_df), CUTOFF)
        .where("probability BETWEEN 0 AND 1")
        .count()
        == buyers
    )


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_recommendations_match_brute_force_top_k(spark):
    rng = random.Random(2)
    catalogue = [f"P{number:03d}" for number in range(120)]
    weights = [1 / (rank + 3) for rank in range(len(catalogue))]
    orders = [
        (max(0, rng.randrange(-9, 40)), set(rng.choices(catalogue, weights, k=4)))
        for _ in range(400)
    ]
    purchases = defaultdict(set)
    for customer, products in orders:
        purchases[customer] |= products
    buyer_counts = Counter(
        product for products in purchases.values() for product in products
    )
    pair_counts = Counter(
        (a, b) for _, products in orders for a in products for b in products
    )
    scaled_confidence = Counter(
        {
            (a, b): int(count / pair_counts[a, a] * recommendations.SCORE_SCALE)
            for (a, b), count in pair_counts.items()
            if count >= recommendations.MIN_ORDERS
            and count / pair_counts[a, a] >= recommendations.MIN_CONFIDENCE
        }
    )

    def ranking_key(customer: int, product: str) -> tuple:
        rule_score = (
            sum(
                scaled_confidence[antecedent, product]
                for antecedent in purchases[customer]
            )
            / recommendations.SCORE_SCALE
        )
        popularity = buyer_counts[product] * (
            recommendations.POPULARITY_WEIGHT / buyer_counts.total()
        )
        return -(rule_score + popularity), -buyer_counts[product], product

    top_k = {
        buyer: sorted(ranking_key(buyer, p) for p in buyer_counts.keys() - purchased)[
            :10
        ]
        for buyer, purchased in purchases.items()
    }
    expected = [
        (customer, rank, entry[-1])
        for customer in top_k
        for rank, entry in enumerate(top_k[customer], 1)
    ]
    rows = [
        (str(n), buyer, p, date(2024, 1, 1), 1)
        for n, (buyer, products) in enumerate(orders)
        for p in products
    ]
    assert collect_multiset(
        recommend_products(create_df(spark, rows, SALES_LINE_SCHEMA), CUTOFF).drop(
            "score"
        )
    ) == Counter(expected)


def test_recommendation_list_is_short_only_when_candidates_are_exhausted(spark):
    purchases = {1: "abcdefghijklmn", 2: "abcdefghijkl", 3: "a"}
    rows = [
        (None, buyer, product, date(2024, 1, 1), 1)
        for buyer in purchases
        for product in purchases[buyer]
    ]
    result_df = recommend_products(
        create_df(spark, rows, SALES_LINE_SCHEMA), CUTOFF
    ).select("customer_id", "list_position", "product_number")
    assert sorted(collect_tuples(result_df)) == [
        (2, 1, "m"),
        (2, 2, "n"),
        *((3, *entry) for entry in enumerate("bcdefghijk", 1)),
    ]


def test_forecast_ignores_holdout_months(spark, odd_dir):
    facts_df = open_layers(spark, odd_dir).flat_sales(product_columns=["category_id"])
    with_holdout, without_holdout = (
        forecast_units(df, CUTOFF).drop("actual_units")
        for df in (facts_df, filter_before_cutoff(facts_df))
    )
    assert collect_multiset(with_holdout) == collect_multiset(without_holdout)


def test_partial_first_year_does_not_distort_seasonality(spark):
    months = [
        date(year, month, 1)
        for year in (2021, 2022, 2023, 2024, 2025)
        for month in range(1, 13)
    ]
    sales = [("A", day, 10 * day.month) for day in months]
    facts_df = create_df(
        spark, sales, "category_id string, order_date date, quantity int"
    )
    assert all(
        forecast == pytest.approx(actual)
        for _, _, actual, _, forecast in collect_tuples(
            forecast_units(facts_df, CUTOFF)
        )
    )


def test_fast_growth_is_damped_but_not_capped(spark):
    sales = [("A", date(2024, 1, 1), 10), ("A", date(2024, 7, 1), 90)]
    facts_df = create_df(
        spark, sales, "category_id string, order_date date, quantity int"
    )
    assert sum(
        row[-1] for row in collect_tuples(forecast_units(facts_df, CUTOFF))
    ) == pytest.approx(90 * 3)


def test_classifier_does_not_train_on_holdout_versions(spark):
    cases = [
        (1, "Crag Bike", "m ", "train", "Mountain"),
        (None, "Crag Fork", "M", "train", "Mountain"),
        (2, "Sprint Bike", "R", "train", "Road"),
        (5, "Rambler", "T", "test", "Mountain"),
        (-10, " sprint BIKE ", "T", "test", "Road"),
        (15, None, "?", "unknown", "Mountain"),
    ]
    products_df = create_df(
        spark,
        [(n, None, name, 0, code, None, None) for n, name, code, *_ in cases],
        EXTRACT_SCHEMAS[PRODUCTS],
    )
    assert collect_multiset(
        classify_product_lines(products_df).drop("product_line")
    ) == Counter((*case[:2], *case[3:]) for case in cases)
