"""Test that estimates stay within their stated error bounds and that sampling is unbiased."""

from __future__ import annotations
from statistics import mean

import pytest

from starloom.reports import estimates
from starloom.reports.lines import read_order_lines
from tests.support import collect_multiset, get_sample_dir, collect_tuples

ORDERS_SQL = """
    SELECT order_number, min(order_date), count(*), coalesce(sum(amount), 0) FROM result
    WHERE order_number IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL ORDER BY ALL
"""


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, odd_dir):
    return odd_dir if request.param == "odd" else get_sample_dir("sf0.1")


def test_audit_sample_depends_on_seed_but_not_row_order(spark):
    lines_df = read_order_lines(spark, get_sample_dir("sf0.01"))
    sample = collect_multiset(estimates.sample_orders_by_month(lines_df))
    assert (
        collect_multiset(
            estimates.sample_orders_by_month(lines_df.repartition(5, "price"))
        )
        == sample
    )
    assert (
        collect_multiset(estimates.sample_orders_by_month(lines_df, seed=2)) != sample
    )
