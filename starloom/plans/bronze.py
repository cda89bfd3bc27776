"""The bronze layer: typed, uncleansed copies of the extracts, with invalid lines quarantined."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit, when

from starloom.plans.loads import Load, TableWriteResult
from starloom.sources.extracts import (
    validate_archive,
    validate_lines,
    list_extract_files,
    read_lines,
)
from starloom.sources.schemas import EXTRACT_SCHEMAS
from starloom.sources.sizes import fingerprint_input_files
from starloom.sources.warehouse import TableVersion, Warehouse

REJECTED_LINES = "quarantine.rejected_lines"
REJECT_COLUMNS = ["table_name", "file_name", "line_text", "reason"]


class RejectLimitExceededError(Exception):
    """Raised when an extract has more rejected lines than the load allows."""


def write_extract_lines(
    warehouse: Warehouse, table: str, lines_df: DataFrame
) -> tuple[TableVersion, TableVersion]:
    """Parse an extract's lines once, writing the typed rows and the rejects without publishing them."""
    schema = EXTRACT_SCHEMAS[table]
    is_valid = isnull("reason")
    validated_df = validate_lines(lines_df, schema).withColumns(
        {"table_name": lit(table), "line_text": when(~is_valid, col("line_text"))}
    )
    return warehouse.write_gated(
        f"bronze.{table}", validated_df, is_valid, schema.names, REJECT_COLUMNS
    )


def store_raw_table(
    load: Load, delivery: str, table: str, max_rejects: int | None = None
) -> DataFrame:
    """Ingest a bronze table from a directory of extract files.

    The load fails if the extract is missing or has more than ``max_rejects`` rejected lines.
    """
    warehouse = load.warehouse
    spark = load.warehouse.spark
    lines_df = read_lines(spark, list_extract_files(spark, delivery, table))

    def write() -> TableWriteResult:
        valid_version, rejects_version = write_extract_lines(warehouse, table, lines_df)
        loaded_count = warehouse.count(valid_version)
        rejected_count = warehouse.count(rejects_version)
        if max_rejects is not None and rejected_count > max_rejects:
            raise RejectLimitExceededError(
                f"{table} has {rejected_count} bad lines, over the limit of {max_rejects}"
            )
        return TableWriteResult(
            valid_version,
            loaded_count,
            loaded_count + rejected_count,
            rejects_version,
            rejected_count,
        )

    return warehouse.read(
        load.run(
            f"bronze.{table}", write, {"files": fingerprint_input_files(lines_df)}
        ).version
    )


def write_quarantine(load: Load) -> None:
    """Write the load's bronze rejects to the quarantine table, keeping existing rejects for extracts it did not load."""
    warehouse = load.warehouse
    results_by_table = {
        table: result
        for table in EXTRACT_SCHEMAS
        if (result := load.outcome(f"bronze.{table}"))
    }

    def write() -> TableWriteResult:
        reject_versions = [result.rejects for result in results_by_table.values()]
        if (
            len(results_by_table) < len(EXTRACT_SCHEMAS)
            and REJECTED_LINES in warehouse.snapshot()
        ):
            previous_rejects_df = warehouse.table(REJECTED_LINES).filter(
                ~col("table_name").isin(*results_by_table)
            )
            reject_versions.append(warehouse.write(REJECTED_LINES, previous_rejects_df))
        return TableWriteResult(
            reduce(TableVersion.plus, reject_versions),
            sum(result.rows_rejected for result in results_by_table.values()),
        )

    load.run(REJECTED_LINES, write)


def get_rejected_lines(archive_df: DataFrame) -> DataFrame:
    """Return the lines of an archived delivery that fail validation, with the rejection reason."""
    return (
        validate_archive(archive_df).filter(isnotnull("reason")).select(REJECT_COLUMNS)
    )
