"""The star schema stays consistent and up to date across reloads, batches and erasure. All personal data is synthetic."""

from __future__ import annotations
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from starloom.plans import build
from starloom.quality.jobs import gold_quality_suite
from starloom.sources import views
from starloom.sources.schemas import CUSTOMERS, DEMOGRAPHICS, LOCATIONS, PRODUCTS, SALES
from starloom.sources.tables import read_table
from starloom.sources.warehouse import Warehouse
from tests.support import collect_multiset, collect_tuples

OLD, RECENT = date(2022, 12, 31), date(2023, 1, 1)


def test_nested_views_reflect_new_rows_and_columns(spark):
    warehouse = Warehouse.trial(spark)
    warehouse.publish_with_views(
        {"gold.numbers": warehouse.write("gold.numbers", spark.range(3))}
    )
    warehouse.define_view(
        "reporting.total",
        f"SELECT sum(id) AS total FROM {warehouse.qualified('gold.numbers')}",
    )
    evolved_df = spark.range(5).selectExpr("id", "-id AS negated")
    warehouse.publish_with_views(
        {"gold.numbers": warehouse.write("gold.numbers", evolved_df)}
    )
    assert collect_tuples(warehouse.view("reporting.total")) == [(10,)]
    assert (
        collect_multiset(warehouse.view("gold.numbers"))
        == collect_multiset(evolved_df)
        == collect_multiset(views.publish(evolved_df, "session_numbers"))
    )
