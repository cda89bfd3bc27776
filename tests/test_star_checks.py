"""Data quality checks detect and persist violations that a correct build never produces."""

from __future__ import annotations

from collections import Counter

import pytest

from starloom.plans.gold import Star
from starloom.quality import jobs
from starloom.quality.suites import run_gold_checks
from tests.support import collect_multiset, create_df


@pytest.mark.parametrize(
    "customer_keys", [[1, 2, 3, 3], [1, 3, 3, None]], ids=["no gaps", "a gap"]
)
def test_detects_duplicate_keys_and_orphaned_facts(spark, warehouse, customer_keys):
    fact_rows = [
        (customer_key, product_key)
        for customer_key in (None, 0, 1, 2, 4)
        for product_key in (None, 1, 2)
    ]
    star = Star(
        create_df(spark, [(key,) for key in customer_keys], "customer_key bigint"),
        create_df(spark, [(1,)], "product_key bigint"),
        create_df(spark, fact_rows, "customer_key bigint, product_key bigint"),
    )
    joined_rows = [
        (
            *fact,
            fact[0] if fact[0] in customer_keys else None,
            1 if fact[1] == 1 else None,
        )
        for fact in fact_rows
    ]
    expected_orphans = [row for row in joined_rows if None in row[2:]]

    assert collect_multiset(run_gold_checks(star, warehouse)) == Counter(
        [
            ("dim_customer_key", 4, 1, False),
            ("dim_product_key", 1, 0, True),
            ("fact_orphans", 15, len(expected_orphans), False),
        ]
    )
    assert collect_multiset(warehouse.table("quality.fact_orphans")) == Counter(
        expected_orphans
    )
    assert collect_multiset(warehouse.table("quality.dim_customer_key")) == Counter(
        [(3, 2)]
    )


@pytest.mark.parametrize(
    "job, table, key, expected",
    [
        (jobs.check_customer_id, "silver.crm_cust_info", "cst_id", [(2, 3), (None, 1)]),
        (jobs.check_dim_customer_key, "gold.dim_customers", "customer_key", [(2, 3)]),
        (jobs.check_dim_product_key, "gold.dim_products", "product_key", [(2, 3)]),
    ],
)
def test_key_check_detects_invalid_keys_in_warehouse_table(
    spark, warehouse, job, table, key, expected
):
    warehouse.refresh(
        table, create_df(spark, [(1,), (2,), (2,), (2,), (None,)], f"{key} bigint")
    )
    assert collect_multiset(job(spark, warehouse.root)) == Counter(expected)
