"""Test that only the top-k recommended products are looked up in the catalogue."""

from __future__ import annotations

from datetime import date

from starloom.models import recommendations
from tests.support import create_df, spy_on_row_counts, collect_tuples


def test_candidates_are_limited_to_top_k_before_catalogue_lookup(
    spark, as_if_long, monkeypatch
):
    purchases = {1: "ae", 2: "ae", 3: "ae", 4: "a", 5: "bcd"}
    rows = [
        (f"SO{buyer}", buyer, product, date(2024, 1, 1))
        for buyer in purchases
        for product in purchases[buyer]
    ]
    history_df = create_df(
        spark,
        rows,
        "order_number string, customer_id bigint, product_number string, order_date date",
    )
    lookup_row_counts = spy_on_row_counts(monkeypatch, recommendations, "enrich_stored")
    result_df = recommendations.recommend_products(
        history_df, date(2025, 1, 1), list_length=1
    )
    assert sorted(
        collect_tuples(result_df.select("customer_id", "product_number"))
    ) == list(enumerate("bbbea", 1))
    assert lookup_row_counts[-1] == len(purchases)
