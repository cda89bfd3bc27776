"""Read Parquet landing folders as streams, and replay full tables through them."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from starloom.operators.skew import skew_join
from starloom.sources.filesystem import Folder
from starloom.sources.schemas import TABLE_SCHEMAS
from starloom.sources.warehouse import Warehouse

# By default Spark ignores files over a week older than the newest, which can skip files moved into the folder.
UNLIMITED_MAX_FILE_AGE = "3650000d"

# A replay runs in a few micro-batches, or more if needed to keep the batch size bounded.
REPLAY_BATCHES = 3
REPLAY_MIN_FILES = 12
REPLAY_MAX_ROWS_PER_FILE = 1_000_000
REPLAY_MAX_FILES_PER_BATCH = 10_000


class SourceChangedError(Exception):
    """Raised when already ingested rows were changed or deleted in the source. A stream cannot retract them."""


def read_landing_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Stream a landing folder's Parquet files, regardless of file age, using the source table's declared schema."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table])
    return reader.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=UNLIMITED_MAX_FILE_AGE
    ).parquet(folder)


def replay_as_stream(
    warehouse: Warehouse, table: str, source_df: DataFrame
) -> DataFrame:
    """Stream all rows of a file-based source table, to backfill a streaming job with historical data.

    Each row is written to ``landing.<table>`` exactly once. A restarted job sees the same files, resumes
    where it stopped, and then processes any rows added to the source since.
    """
    landing_table = f"landing.{table}"
    _land_new_rows(warehouse, landing_table, source_df)
    folders = warehouse.snapshot()[landing_table].folders
    file_count = Folder(warehouse.spark, warehouse.root).count(
        f"{{{','.join(folders)}}}/*.parquet"
    )
    files_per_batch = min(
        math.ceil(file_count / REPLAY_BATCHES), REPLAY_MAX_FILES_PER_BATCH
    )
    return read_landing_stream(
        warehouse.spark,
        f"{warehouse.root}/{{{','.join(folders)}}}",
        table,
        files_per_batch,
    )


def _land_new_rows(warehouse: Warehouse, landing_table: str, df: DataFrame) -> None:
    """Append rows from new source files to the landing table. If ingested files were rewritten, diff by content."""
    ledger_table = f"{landing_table}_files"
    landing_version = warehouse.snapshot().get(landing_table)
    file_metadata = struct(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    )
    with_origin_df = df.withColumn("origin", file_metadata)
    ledger_version = warehouse.write(
        ledger_table, with_origin_df.select("origin").distinct()
    )
    if landing_version:
        ingested_files_df = (
            warehouse.table(ledger_table)
            if ledger_table in warehouse.snapshot()
            else None
        )
        if (
            ingested_files_df is not None
            and ingested_files_df.exceptAll(warehouse.read(ledger_version)).isEmpty()
        ):
            df = skew_join(with_origin_df, ingested_files_df, "origin", "anti").drop(
                "origin"
            )
        elif warehouse.read(landing_version).exceptAll(df).isEmpty():
            df = df.exceptAll(warehouse.read(landing_version))
        else:
            raise SourceChangedError(
                f"Rows of {landing_table} have been changed or removed in their source"
            )
    new_row_count = df.count()
    if new_row_count or not landing_version:
        rows_per_file = min(
            math.ceil(new_row_count / REPLAY_MIN_FILES), REPLAY_MAX_ROWS_PER_FILE
        )
        landing_version = warehouse.write(
            landing_table, df, rows_per_file=rows_per_file
        ).plus(landing_version)
    warehouse.publish({landing_table: landing_version, ledger_table: ledger_version})
