"""Strict refreshes of the silver sales table, where a single invalid calendar date fails the whole load."""

from __future__ import annotations

from dataclasses import asdict, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from starloom.clock import Clock
from starloom.plans import silver
from starloom.plans.loads import Load, TableWriteResult
from starloom.plans.silver import InvalidDateError, Rules
from starloom.sources.schemas import SALES
from starloom.sources.tables import from_records
from starloom.sources.warehouse import Warehouse

SILVER_SALES_TABLE = f"silver.{SALES}"
STRICT_RULES = Rules(date_rule="error")

_ATTEMPTS_SCHEMA = "batch_no int, lines bigint, bad_lines bigint, status string, rows_after bigint, serving_batch int"


def refresh_sales_strict(
    warehouse: Warehouse, raw: DataFrame, clock: Clock, batch_no: int | None = None
) -> None:
    """Overwrite the silver sales table, or raise ``InvalidDateError`` and leave it unchanged.

    Both outcomes are audited. ``batch_no`` is published with the rows so later runs can trace their lineage.
    """

    def write_sales() -> TableWriteResult:
        version = warehouse.write(
            SILVER_SALES_TABLE, silver.cleanse(SALES, raw, clock, STRICT_RULES)
        )
        return TableWriteResult(
            replace(version, last_batch=batch_no), warehouse.count(version)
        )

    with Load(warehouse, "strict_sales_refresh", clock).pin(
        **asdict(STRICT_RULES)
    ) as load:
        load.run(SILVER_SALES_TABLE, write_sales)


def refresh_each_delivery(
    warehouse: Warehouse, deliveries_df: DataFrame, clock: Clock
) -> DataFrame:
    """Attempt a strict refresh per ``batch_no`` in order, and report the published table state after each."""
    warehouse.create_empty(
        SILVER_SALES_TABLE, silver.cleanse(SALES, deliveries_df.drop("batch_no"), clock)
    )
    batch_stats_df = deliveries_df.groupBy("batch_no").agg(
        count("*").alias("lines"),
        count_if(silver.has_invalid_date()).alias("bad_lines"),
    )
    attempts = []
    for batch in sorted(batch_stats_df.collect()):
        batch_df = deliveries_df.filter(col("batch_no") == batch.batch_no).drop(
            "batch_no"
        )
        try:
            refresh_sales_strict(warehouse, batch_df, clock, batch.batch_no)
            status = "ok"
        except InvalidDateError:
            status = "failed"
        published_version = warehouse.snapshot()[SILVER_SALES_TABLE]
        outcome = {
            "status": status,
            "rows_after": warehouse.count(published_version),
            "serving_batch": published_version.last_batch,
        }
        attempts.append(batch.asDict() | outcome)
    return from_records(warehouse.spark, attempts, _ATTEMPTS_SCHEMA)
