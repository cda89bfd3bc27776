"""Streaming ingestion of extract lines into the bronze layer."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from starloom.plans.bronze import REJECTED_LINES, write_extract_lines
from starloom.session import run_concurrently
from starloom.sources.extracts import get_archived_lines
from starloom.sources.schemas import EXTRACT_SCHEMAS
from starloom.sources.warehouse import TableVersion
from starloom.streaming.sink import Sink

FILE_LEDGER = "streaming.file_ledger"
SORTED_LINES = "streaming.sorted_lines"


def ingest_lines(sink: Sink, lines_df: DataFrame) -> StreamingQuery:
    """Append each incoming line to its bronze table or the quarantine table, and count both per file.

    Each micro-batch publishes all eight tables atomically, so the file ledger is always consistent with the data.
    """
    warehouse = sink.warehouse

    def write_batch(batch_df: DataFrame) -> dict[str, TableVersion]:
        # Partition by source table so that each line is re-read only once, not once per extract.
        partitioned_df = warehouse.read(
            warehouse.write(SORTED_LINES, batch_df.drop("line_id"), "source_table")
        )
        write_results = run_concurrently(
            warehouse.spark,
            lambda table: write_extract_lines(
                warehouse, table, get_archived_lines(partitioned_df, table)
            ),
            EXTRACT_SCHEMAS,
        )
        new_versions = {
            f"bronze.{table}": accepted
            for table, (accepted, _) in zip(EXTRACT_SCHEMAS, write_results)
        }
        new_versions[REJECTED_LINES] = reduce(
            TableVersion.plus, (rejected for _, rejected in write_results)
        )
        entries_df = _build_ledger_entries(
            partitioned_df, warehouse.read(new_versions[REJECTED_LINES])
        )
        ledger_version = sink.accumulated(
            FILE_LEDGER, entries_df, ["table_name", "file_name"]
        )
        return {
            name: sink.appended(name, version) for name, version in new_versions.items()
        } | {FILE_LEDGER: ledger_version}

    return sink.start(
        FILE_LEDGER,
        lines_df.filter(col("source_table").isin(*EXTRACT_SCHEMAS)),
        write_batch,
    )


def _build_ledger_entries(lines_df: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Count every non-header line as loaded, then offset the rejected lines, to avoid parsing lines twice."""
    loaded_df = lines_df.selectExpr(
        "source_table AS table_name",
        "file_name",
        "bigint(line_no != 1) AS rows_loaded",
        "0 AS rows_rejected",
    )
    return loaded_df.unionByName(
        rejected_df.selectExpr(
            "table_name", "file_name", "-1 AS rows_loaded", "1 AS rows_rejected"
        )
    )
