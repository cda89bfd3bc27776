"""Customer identity resolution jobs. ``data_dir`` is a warehouse root or a directory of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.clock import YEAR_END_CLOSE, Clock
from starloom.identity.golden import build_golden_records
from starloom.identity.matching import (
    find_duplicate_candidates,
    build_identity_clusters,
)
from starloom.plans.layers import open_layers
from starloom.sources.schemas import CUSTOMERS, DEMOGRAPHICS, LOCATIONS


def customer_duplicate_candidates(
    spark: SparkSession, data_dir: str, clock: Clock = YEAR_END_CLOSE
) -> DataFrame:
    """Find likely duplicate customer id pairs by exact birth date and fuzzy name matching."""
    layers = open_layers(spark, data_dir, clock)
    return find_duplicate_candidates(
        layers.silver(CUSTOMERS), layers.silver(DEMOGRAPHICS)
    )


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer ids that are transitively linked by shared customer numbers."""
    return build_identity_clusters(open_layers(spark, data_dir).bronze(CUSTOMERS))


def customer_golden_records(
    spark: SparkSession, data_dir: str, clock: Clock = YEAR_END_CLOSE
) -> DataFrame:
    """Merge CRM and ERP data into one golden record per person, handling malformed keys, typos and re-registrations."""
    layers = open_layers(spark, data_dir, clock)
    return build_golden_records(
        layers.bronze(CUSTOMERS), layers.silver(DEMOGRAPHICS), layers.silver(LOCATIONS)
    )
