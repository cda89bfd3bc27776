"""Shared fixtures: a Spark session, small datasets, and overrides that force the large-data code paths."""

from __future__ import annotations

import pytest

from starloom.session import build_session
from starloom.sources.schemas import DEMOGRAPHICS, LOCATIONS
from starloom.sources.warehouse import Warehouse
from tests.odd_data import generate_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def shop_dir(tmp_path_factory):
    """Write the edge-case tables with a few synthetic ERP rows that have duplicate customers but no hot keys."""
    erp_tables = {
        DEMOGRAPHICS: [("NASKN1", None, "F")],
        LOCATIONS: [(f"KN-{n // 2}", "DE") for n in range(100)],
    }
    return write_tables(
        tmp_path_factory.mktemp("shop"), generate_edge_case_tables() | erp_tables
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def small_broadcasts(spark):
    """Lower the broadcast threshold so that a few hundred keys exceed it."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "4k")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def as_if_long(as_if_large, monkeypatch):
    """Make every stored table meet the minimum row count for packed lookups."""
    monkeypatch.setattr("starloom.operators.joins.MIN_PACKED_ROWS", 0)


@pytest.fixture
def as_if_large(spark):
    """Simulate cluster-scale query plans by disabling automatic broadcast joins and partition coalescing."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)
