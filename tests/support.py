"""Shared test helpers."""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import takewhile
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from starloom.sources.schemas import TABLE_SCHEMAS
from starloom.sources.tables import from_records
from starloom.sources.warehouse import Warehouse

SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def get_sample_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor, such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def create_df(
    spark: SparkSession, rows: list[tuple], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a list of tuples and a schema."""
    ddl = schema if isinstance(schema, str) else schema.toDDL()
    column_names = StructType.fromDDL(ddl).names
    return from_records(
        spark, [dict(zip(column_names, row, strict=True)) for row in rows], ddl
    )


def collect_tuples(df: DataFrame) -> list[tuple]:
    """Collect all rows as plain tuples."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def collect_multiset(df: DataFrame) -> Counter:
    """Collect all rows into a Counter for order-independent comparison."""
    return Counter(collect_tuples(df))


def write_rows(path: Path, table: str, rows: list[tuple]) -> None:
    """Write rows of a source table to a single Parquet file."""
    schema = to_arrow_schema(TABLE_SCHEMAS[table])
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write all source tables to a directory and return its path. Tables missing from ``tables`` are written empty."""
    data_dir.mkdir(exist_ok=True)
    for table in TABLE_SCHEMAS:
        write_rows(data_dir / f"{table}.parquet", table, tables.get(table, []))
    return str(data_dir)


def connect_duckdb(
    data_dir: str, tables: Iterable[str] = TABLE_SCHEMAS
) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each source table."""
    connection = duckdb.connect()
    for table in tables:
        path = Path(data_dir) / f"{table}.parquet"
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{file_pattern}'")
    return connection


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is populated on exit with the physical plan of every query run inside the block."""

    def iter_executions():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = spark._jsparkSession.sharedState().statusStore().executionsList()
        return (executions.apply(index) for index in reversed(range(executions.size())))

    plans = []
    baseline_id = next((execution.executionId() for execution in iter_executions()), -1)
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    yield plans
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    plans += [
        execution.physicalPlanDescription()
        for execution in takewhile(
            lambda execution: execution.executionId() > baseline_id, iter_executions()
        )
    ]


def spy_on_row_counts(monkeypatch, module: object, function_name: str) -> list[int]:
    """Patch a function and return a list that records the row count of its first argument on each call."""
    original = getattr(module, function_name)
    row_counts = []

    def spy(df: DataFrame, *args, **kwargs):
        row_counts.append(df.count())
        return original(df, *args, **kwargs)

    monkeypatch.setattr(module, function_name, spy)
    return row_counts


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


class CrashingWarehouse(Warehouse):
    """A warehouse that simulates a crash immediately before or after publishing a given batch."""

    def __init__(
        self, spark: SparkSession, root: str, at_batch: int, after_publishing: bool
    ):
        super().__init__(spark, root)
        self._at_batch = at_batch
        self._after_publishing = after_publishing

    def publish(self, versions) -> None:
        should_crash = any(
            version.last_batch == self._at_batch for version in versions.values()
        )
        if not should_crash or self._after_publishing:
            super().publish(versions)
        if should_crash:
            raise SimulatedCrash
