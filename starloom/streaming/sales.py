"""Streaming queries over raw order lines. None uses a watermark, so late data is never dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, current_timestamp, lit
from pyspark.sql.streaming import StreamingQuery

from starloom.functions.dates import parse_int_date
from starloom.functions.measures import is_inconsistent
from starloom.operators.checks import is_invalid_int_date, is_misordered
from starloom.operators.rows import project
from starloom.plans import gold, silver
from starloom.plans.gold import STREAMED_FACTS, STREAMED_LINES
from starloom.quality.checks import INT_DATE_RANGE, SALES_DATE_ORDER
from starloom.sources.schemas import SALES_MEASURE_COLUMNS
from starloom.sources.warehouse import TableVersion
from starloom.streaming.sink import Sink

DAILY_SALES = "streaming.daily_sales"
CHECK_RESULTS_TABLE = "streaming.sales_checks"


def append_facts(sink: Sink, lines_df: DataFrame) -> StreamingQuery:
    """Cleanse incoming lines and append them with their ``batch_no`` and the published dimensions' surrogate keys.

    The cleansed lines are also stored, so a load that reassigns surrogate keys can re-key the facts.
    """
    warehouse = sink.warehouse

    def write_batch(batch_df: DataFrame) -> dict[str, TableVersion]:
        new_versions = {STREAMED_LINES: warehouse.write(STREAMED_LINES, batch_df)}
        products_df, customers_df = (
            warehouse.table(f"gold.{name}")
            for name in (gold.DIM_PRODUCTS, gold.DIM_CUSTOMERS)
        )
        facts_df = gold.fact_sales(
            warehouse.read(new_versions[STREAMED_LINES]),
            products_df,
            customers_df,
            keep=["batch_no"],
        )
        new_versions[STREAMED_FACTS] = warehouse.write(STREAMED_FACTS, facts_df)
        return {
            name: sink.appended(name, version) for name, version in new_versions.items()
        }

    return sink.start(STREAMED_FACTS, silver.sales(lines_df), write_batch)


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears. Requires the update output mode.

    Unlike ``dropDuplicates``, an aggregation combines duplicates before the shuffle, so a heavily
    redelivered line does not skew a single task. The timestamp is fixed per micro-batch, even on replay.
    """
    grouped = df.withColumn("_seen", current_timestamp()).groupBy(*df.columns)
    return (
        grouped.agg((F.min("_seen") == F.max("_seen")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


def aggregate_daily_sales(sink: Sink, lines_df: DataFrame) -> StreamingQuery:
    """Maintain line count, units and revenue per order date, deduplicating redelivered lines."""
    measures_df = project(
        silver.sales(deduplicate_stream(lines_df)),
        {
            "order_date": "sls_order_dt",
            "lines": lit(1),
            "units": "sls_quantity",
            "revenue": "sls_sales",
        },
    )
    return sink.start(
        DAILY_SALES,
        measures_df,
        lambda batch_df: {
            DAILY_SALES: sink.accumulated(DAILY_SALES, batch_df, ["order_date"])
        },
        "update",
    )


def monitor_quality(
    sink: Sink, lines_df: DataFrame, alert_percent: int = 1
) -> StreamingQuery:
    """Count violations per ``batch_no`` and rule, and alert when they exceed ``alert_percent`` of the raw lines."""
    rules = {
        "due_date": is_invalid_int_date("sls_due_dt", *INT_DATE_RANGE),
        "date_order": is_misordered(
            [
                (parse_int_date(earlier), parse_int_date(later))
                for earlier, later in SALES_DATE_ORDER
            ]
        ),
        "measures": is_inconsistent(*SALES_MEASURE_COLUMNS),
    }
    results_df = (
        lines_df.groupBy("batch_no")
        .agg(
            count("*").alias("lines"),
            *(
                count_if(is_violation).alias(rule)
                for rule, is_violation in rules.items()
            ),
        )
        .unpivot(["batch_no", "lines"], list(rules), "check_name", "violations")
        .select("batch_no", "check_name", "lines", "violations")
        .withColumn("alert", col("violations") * 100 > col("lines") * alert_percent)
    )
    return sink.start(
        CHECK_RESULTS_TABLE,
        results_df,
        lambda totals_df: {
            CHECK_RESULTS_TABLE: sink.warehouse.write(CHECK_RESULTS_TABLE, totals_df)
        },
        "complete",
    )
