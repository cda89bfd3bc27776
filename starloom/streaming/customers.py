"""Streaming queries over raw customer records, which may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, struct, unix_date
from pyspark.sql.streaming import StreamingQuery

from starloom.functions.text import normalize_for_comparison
from starloom.operators.rows import require_keys, union_all
from starloom.operators.skew import skew_join
from starloom.plans import silver
from starloom.plans.silver import CUSTOMER_ATTRIBUTES
from starloom.session import run_concurrently
from starloom.sources.warehouse import TableVersion
from starloom.streaming.sink import Sink

CURRENT_CUSTOMERS = "streaming.current_customers"
CUSTOMER_LOCATIONS = "streaming.customer_locations"
RECORDS_SEEN = "streaming.records_seen"
LOCATIONS_SEEN = "streaming.locations_seen"

_RECORD_COLUMNS = ["cst_id", "cst_key", "cst_create_date"]


def track_latest_customers(sink: Sink, records_df: DataFrame) -> StreamingQuery:
    """Upsert each customer's latest cleansed record and record count. The state holds one row per customer."""
    create_date = col("cst_create_date")
    recency_keys = create_date.isNull().alias("undated"), (
        -unix_date(create_date)
    ).alias("age")
    sort_key = struct(*recency_keys, *CUSTOMER_ATTRIBUTES, create_date)
    latest_df = (
        require_keys(records_df, ["cst_id"])
        .groupBy("cst_id")
        .agg(F.min(sort_key).alias("newest"), count("*").alias("records_seen"))
        .select("cst_id", "newest.*", "records_seen")
        .drop("undated", "age")
    )
    return sink.start(
        CURRENT_CUSTOMERS,
        silver.standardise_customers(latest_df),
        lambda updates_df: {
            CURRENT_CUSTOMERS: sink.upserted(CURRENT_CUSTOMERS, updates_df, "cst_id")
        },
        "update",
    )


def join_customer_locations(
    sink: Sink, records_df: DataFrame, locations_df: DataFrame
) -> StreamingQuery:
    """Join CRM records to ERP locations on customer number and append the matches, regardless of arrival order.

    A match can arrive arbitrarily late, so state can never be evicted. Spark's stream-stream join would keep
    all rows of a hot key in one task's state. Instead, both sides are stored as bucketed tables, and each
    micro-batch joins its new rows to the matching buckets with a skew join that splits hot keys.
    """
    warehouse = sink.warehouse
    keyed_records_df = require_keys(records_df, ["cst_id"]).select(
        normalize_for_comparison("cst_key").alias("number"), *_RECORD_COLUMNS
    )
    keyed_locations_df = silver.locations(locations_df).select(
        normalize_for_comparison("cid").alias("number"), col("cntry").alias("country")
    )

    def join_new_rows(
        state_version: TableVersion, new_version: TableVersion
    ) -> DataFrame:
        join_inputs = (
            warehouse.read(version).drop("bucket")
            for version in (
                state_version.split(new_version.partitions())[0],
                new_version,
            )
        )
        return skew_join(*join_inputs, "number").select(*_RECORD_COLUMNS, "country")

    def write_batch(batch_df: DataFrame) -> dict[str, TableVersion]:
        previous_locations = warehouse.snapshot().get(LOCATIONS_SEEN)
        dfs_by_table = {
            RECORDS_SEEN: batch_df.filter(isnotnull("cst_id")).select(
                keyed_records_df.columns
            ),
            LOCATIONS_SEEN: batch_df.filter(isnull("cst_id")).select(
                keyed_locations_df.columns
            ),
        }
        new_records, new_locations = run_concurrently(
            warehouse.spark,
            lambda table: sink.write_bucketed(table, dfs_by_table[table], "number"),
            dfs_by_table,
        )
        all_records = sink.appended(RECORDS_SEEN, new_records)
        joined_dfs = [join_new_rows(all_records, new_locations)]
        if previous_locations:
            joined_dfs.append(join_new_rows(previous_locations, new_records))
        new_matches = warehouse.write(CUSTOMER_LOCATIONS, union_all(joined_dfs))
        return {
            RECORDS_SEEN: all_records,
            LOCATIONS_SEEN: sink.appended(LOCATIONS_SEEN, new_locations),
            CUSTOMER_LOCATIONS: sink.appended(CUSTOMER_LOCATIONS, new_matches),
        }

    combined_df = require_keys(
        keyed_records_df.unionByName(keyed_locations_df, allowMissingColumns=True),
        ["number"],
    )
    return sink.start(CUSTOMER_LOCATIONS, combined_df, write_batch)
