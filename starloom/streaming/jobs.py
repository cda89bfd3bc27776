"""Jobs that replay the tables in ``data_dir`` through a streaming query and return its output table.

Each job writes to ``warehouse``, or to a temporary warehouse if none is given. When rerun on the same
warehouse, a job resumes from its checkpoint and processes the rows added since the previous run.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starloom.clock import YEAR_END_CLOSE, Clock
from starloom.plans.build import refresh_dimension
from starloom.plans.gold import STREAMED_FACTS
from starloom.plans.layers import DIMENSION_INPUTS, open_layers
from starloom.session import run_concurrently
from starloom.sources.schemas import (
    ARCHIVED_LINES,
    CUSTOMERS,
    LOCATIONS,
    SALES,
    SALES_CHANGES,
)
from starloom.sources.tables import read_table
from starloom.sources.warehouse import Warehouse
from starloom.streaming import customers, ingest, sales
from starloom.streaming.landing import replay_as_stream
from starloom.streaming.sink import Sink


def _prepare_replay(
    spark: SparkSession, data_dir: str, table: str, warehouse: Warehouse | None
) -> tuple[Sink, DataFrame]:
    warehouse = warehouse or Warehouse.trial(spark)
    return Sink(warehouse), replay_as_stream(
        warehouse, table, read_table(spark, data_dir, table)
    )


def stream_extract_ingest(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Route incoming extract lines to their raw tables or to quarantine, and maintain a per-file ledger."""
    sink, lines_df = _prepare_replay(spark, data_dir, ARCHIVED_LINES, warehouse)
    ingest.ingest_lines(sink, lines_df).awaitTermination()
    return sink.warehouse.table(ingest.FILE_LEDGER)


def stream_fact_sales(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    clock: Clock = YEAR_END_CLOSE,
) -> DataFrame:
    """Cleanse incoming order lines and append them to a fact table with their surrogate keys.

    Surrogate keys are looked up in the published dimensions. Any missing dimension is built first.
    """
    sink, lines_df = _prepare_replay(spark, data_dir, SALES_CHANGES, warehouse)
    missing_dims = [
        name
        for name in DIMENSION_INPUTS
        if f"gold.{name}" not in sink.warehouse.snapshot()
    ]
    run_concurrently(
        spark,
        partial(refresh_dimension, sink.warehouse, open_layers(spark, data_dir, clock)),
        missing_dims,
    )
    sales.append_facts(sink, lines_df).awaitTermination()
    return sink.warehouse.table(STREAMED_FACTS)


def stream_latest_customers(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Maintain the latest cleansed record for each customer from records that arrive out of order."""
    sink, crm_df = _prepare_replay(spark, data_dir, CUSTOMERS, warehouse)
    customers.track_latest_customers(sink, crm_df).awaitTermination()
    return sink.warehouse.table(customers.CURRENT_CUSTOMERS).drop("bucket")


def stream_daily_sales(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Maintain daily sales totals, deduplicating redelivered lines and including late-arriving ones."""
    sink, lines_df = _prepare_replay(spark, data_dir, SALES, warehouse)
    sales.aggregate_daily_sales(sink, lines_df).awaitTermination()
    return sink.warehouse.table(sales.DAILY_SALES)


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Run quality checks on incoming raw order lines, and alert when a delivery's violation rate is too high."""
    sink, lines_df = _prepare_replay(spark, data_dir, SALES_CHANGES, warehouse)
    sales.monitor_quality(sink, lines_df).awaitTermination()
    return sink.warehouse.table(sales.CHECK_RESULTS_TABLE)


def stream_customer_locations(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Join the CRM record stream with the ERP location stream, regardless of which side arrives first."""
    sink, crm_df = _prepare_replay(spark, data_dir, CUSTOMERS, warehouse)
    _, locations_df = _prepare_replay(spark, data_dir, LOCATIONS, sink.warehouse)
    customers.join_customer_locations(sink, crm_df, locations_df).awaitTermination()
    return sink.warehouse.table(customers.CUSTOMER_LOCATIONS)
