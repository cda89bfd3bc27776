"""Test that lapsed customers are anonymized in a large sales table without a row-level shuffle."""

from __future__ import annotations

from collections import Counter

from starloom.plans.layers import open_layers
from starloom.sources.schemas import SALES
from starloom.upkeep.retention import _build_retained_reader
from tests.support import collect_multiset, create_df, get_physical_plan, write_tables


def test_packed_join_keeps_all_lines_and_nulls_only_lapsed_customer_ids(
    spark, tmp_path, as_if_long
):
    def make_sales_lines(*customer_ids: int | None) -> list[tuple]:
        return [
            ("SO1", "P1", customer_id, 20240105, 0, None, 5, 1, 5)
            for customer_id in customer_ids
        ]

    layers = open_layers(
        spark, write_tables(tmp_path, {SALES: make_sales_lines(1, 1, 2, None)})
    )
    retained_df = _build_retained_reader(
        layers, create_df(spark, [(1,), (1,), (None,)], "cst_id bigint")
    )(SALES)
    assert "MapInArrow" in get_physical_plan(retained_df)
    assert collect_multiset(retained_df) == Counter(
        make_sales_lines(None, None, 2, None)
    )
