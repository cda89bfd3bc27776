"""Test that jobs return the same results on a built warehouse as on raw tables, and that their query plans scale."""

from __future__ import annotations

import re

import pytest
from starloom.clock import YEAR_END_CLOSE
from starloom.plans import build
from starloom.plans.layers import open_layers
from starloom.sources.schemas import CUSTOMERS, EXTRACT_SCHEMAS, PRODUCTS, SALES
from starloom.sources.tables import read_table
from starloom.sources.warehouse import Warehouse
from tests.support import get_physical_plan, get_sample_dir


@pytest.fixture(scope="module")
def built(spark, odd_dir, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("built")))
    for table in EXTRACT_SCHEMAS:
        warehouse.refresh(f"bronze.{table}", read_table(spark, odd_dir, table))
    build.refresh_silver(warehouse, YEAR_END_CLOSE)
    build.refresh_gold(warehouse, YEAR_END_CLOSE)
    return warehouse.root


def test_sales_cleansing_and_key_lookups_do_not_shuffle(spark):
    layers = open_layers(spark, get_sample_dir("sf0.001"))
    assert "Exchange" not in get_physical_plan(layers.silver(SALES))
    assert "partitioning" not in get_physical_plan(layers.star().sales)
