"""Read comma-separated extract files and validate each line against a declared schema.

The format has one header line and no quoting. Spark's CSV reader is not used because it silently
drops blank lines and validates only the columns that a query selects.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import pairwise
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    concat,
    create_map,
    get,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    nullif,
    size,
    split,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import StringType, StructType

from starloom.functions.columns import any_of, with_pushdown_barrier, integer_divide
from starloom.session import get_shuffle_partitions
from starloom.sources.filesystem import Folder
from starloom.sources.schemas import (
    ARCHIVED_LINES,
    EXTRACT_SCHEMAS,
    FILE_STEMS,
    MAX_TEXT_LENGTH,
)
from starloom.sources.scratch import new_scratch_path
from starloom.sources.tables import from_records, read_table

_INTEGER_PATTERN = "[+-]?[0-9]+"
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"

# Accepted format for each data type. A cast alone is too lenient and would accept "2024-1" or "12\t".
_TYPE_PATTERNS = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "date": _DATE_PATTERN,
    "timestamp_ntz": f"{_DATE_PATTERN}(?: {_TIME_PATTERN})?",
}

# The partition directory of a restored file holds its original file name, hex-encoded.
_DELIVERED_AS_PATTERN = re.compile(r"/delivered_as=x([0-9A-F]*)/")


def read_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read all files under the paths as ``file_name`` and ``line_text``, skipping each file's header.

    Requires no shuffle, and works regardless of how files are split across or packed into tasks.
    """

    def skip_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Drop the first line of each split that starts at byte 0. Lines are sliced, never decoded."""
        previous_split_key = None
        for batch in batches:
            split_ids = batch["piece"].to_numpy()
            boundaries = (
                [0, *np.flatnonzero(split_ids[1:] != split_ids[:-1]) + 1, len(batch)]
                if len(batch)
                else []
            )
            for start, end in pairwise(boundaries):
                split_key = path, is_first = (
                    batch["path"][start].as_py(),
                    batch["is_first"][start].as_py(),
                )
                lines = batch["value"][
                    start + (is_first and split_key != previous_split_key) : end
                ]
                restored_match = _DELIVERED_AS_PATTERN.search(path)
                file_name = (
                    bytes.fromhex(restored_match[1]).decode()
                    if restored_match
                    else unquote(path.rpartition("/")[2])
                )
                yield pa.record_batch(
                    {"file_name": pa.repeat(file_name, len(lines)), "line_text": lines}
                )
                previous_split_key = split_key

    lines_df = spark.read.text(paths, lineSep="\n", recursiveFileLookup=True).select(
        "value",
        col("_metadata.file_path").alias("path"),
        (col("_metadata.file_block_start") == 0).alias("is_first"),
    )
    with_split_id_df = lines_df.withColumn("piece", xxhash64("path", "is_first"))
    return with_split_id_df.mapInArrow(
        skip_headers, "file_name string, line_text string"
    )


def list_extract_files(spark: SparkSession, delivery_dir: str, table: str) -> list[str]:
    """List an extract's paths: CSV files matching its stem, and any ``source_table=<table>`` subdirectory."""
    folder = Folder(spark, delivery_dir)
    stem = FILE_STEMS[table]
    names = folder.names(f"{{{stem}.csv,{stem}_*.csv,source_table={table}}}")
    if not names:
        raise FileNotFoundError(f"The delivery in {delivery_dir} has no {stem}.csv")
    return [f"{folder.path}/{name}" for name in names]


def _build_line_pattern(schema: StructType) -> str:
    field_patterns = [
        (
            "[^,]*+"
            if column.dataType == StringType()
            else f"(?: *+{_TYPE_PATTERNS[column.dataType.simpleString()]} *+)?"
        )
        for column in schema
    ]
    return rf"\A{','.join(field_patterns)}\z"


def _split_fields(lines_df: DataFrame) -> DataFrame:
    """Strip one trailing carriage return and split each line into a ``_fields`` array column."""
    line = col("line_text")
    stripped_df = lines_df.withColumn(
        "line_text",
        when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line),
    )
    return stripped_df.withColumn("_fields", with_pushdown_barrier(split(line, ",")))


def validate_lines(
    lines_df: DataFrame, schema: StructType, max_length: int = MAX_TEXT_LENGTH
) -> DataFrame:
    """Parse lines into the schema's typed columns and add a rejection ``reason``.

    ``line_text`` is stripped of one trailing carriage return and split on every comma. Fields map to
    columns by position, empty fields become null and strings are not trimmed. The reason is the first
    failed check among ``field_count``, ``type`` and ``width``, or null for a valid line.
    """
    typed_columns = []
    type_errors = [~col("line_text").rlike(_build_line_pattern(schema))]
    length_errors = [lit(False)]
    for position, column in enumerate(schema):
        field = nullif(get("_fields", position), lit(""))
        typed_columns.append(field.try_cast(column.dataType).alias(column.name))
        if column.dataType == StringType():
            length_errors.append(length(column.name) > max_length)
        else:
            type_errors.append(isnotnull(field) & isnull(column.name))
    reason = (
        when(size("_fields") != len(schema), "field_count")
        .when(any_of(type_errors), "type")
        .when(any_of(length_errors), "width")
    )
    return (
        _split_fields(lines_df)
        .select("*", *typed_columns)
        .withColumn("reason", reason)
        .drop("_fields")
    )


def split_valid_and_rejected(
    lines_df: DataFrame, schema: StructType
) -> tuple[DataFrame, DataFrame]:
    """Return the valid lines as typed rows, and the rejected lines with their reasons."""
    validated_df = validate_lines(lines_df, schema)
    return (
        validated_df.filter(isnull("reason")).select(schema.names),
        validated_df.filter(isnotnull("reason")).select(*lines_df.columns, "reason"),
    )


def read_extract(
    spark: SparkSession, paths: str | list[str], schema: StructType
) -> DataFrame:
    """Read an extract's files and return the valid lines as typed rows."""
    return split_valid_and_rejected(read_lines(spark, paths), schema)[0]


def get_archived_lines(archive_df: DataFrame, table: str) -> DataFrame:
    """Return an extract's data lines from a line-level delivery archive, in the ``read_lines`` format."""
    return archive_df.filter(
        (col("source_table") == table) & (col("line_no") != 1)
    ).select("file_name", "line_text")


def validate_archive(archive_df: DataFrame) -> DataFrame:
    """Validate all archived extracts in a single scan, using the same rules as ``validate_lines``.

    Returns ``table_name``, ``file_name``, ``line_text`` and ``reason``.
    """

    def dispatch_by_table(build_expr: Callable[[StructType], Column]) -> Column:
        return coalesce(
            *(
                when(col("table_name") == table, build_expr(schema))
                for table, schema in EXTRACT_SCHEMAS.items()
            )
        )

    def get_field_error(field: Column, field_type: Column) -> Column:
        cast_failed = any_of(
            (field_type == type_name) & field.try_cast(type_name).isNull()
            for type_name in _TYPE_PATTERNS
        )
        is_too_long = (field_type == "string") & (length(field) > MAX_TEXT_LENGTH)
        return when((field != "") & cast_failed, "type").when(is_too_long, "width")

    lines_df = _split_fields(
        _filter_data_lines(archive_df).withColumnRenamed("source_table", "table_name")
    )
    field_types = dispatch_by_table(
        lambda schema: lit([column.dataType.simpleString() for column in schema])
    )
    reason = (
        when(size("_fields") != size(field_types), "field_count")
        .when(
            ~dispatch_by_table(
                lambda schema: col("line_text").rlike(_build_line_pattern(schema))
            ),
            "type",
        )
        .otherwise(array_min(zip_with("_fields", field_types, get_field_error)))
    )
    return lines_df.select(
        "table_name",
        "file_name",
        "line_text",
        with_pushdown_barrier(reason).alias("reason"),
    )


def _filter_data_lines(archive_df: DataFrame) -> DataFrame:
    return archive_df.filter(
        col("source_table").isin(*EXTRACT_SCHEMAS) & (col("line_no") != 1)
    )


def restore_delivery(
    archive_df: DataFrame, delivery_dir: str, block_lines: int = 1_000_000
) -> None:
    """Write an archived delivery back out as extract files in the new directory ``delivery_dir``.

    Files are partitioned into blocks of ``block_lines`` lines, so a large file is written in parallel.
    Each output file starts with the declared header, and an empty extract gets a header-only file.
    ``read_lines`` reports the original file names for restored lines.
    """
    spark = archive_df.sparkSession
    partition_columns = ["source_table", "delivered_as", "part"]
    encoded_name = concat(lit("x"), F.hex("file_name"))
    lines_df = _filter_data_lines(archive_df).select(
        "source_table",
        encoded_name,
        integer_divide("line_no", block_lines),
        "line_text",
    )
    lines_df = lines_df.toDF(*partition_columns, "line_text").withColumn(
        "is_data", lit(True)
    )
    placeholders = [
        {"source_table": table, "delivered_as": "x", "part": 0}
        for table in EXTRACT_SCHEMAS
    ]
    partitions_df = lines_df.select(partition_columns).union(
        from_records(
            spark, placeholders, lines_df.select(partition_columns).schema.toDDL()
        )
    )
    header_by_table = create_map(
        *(
            lit(x)
            for table, schema in EXTRACT_SCHEMAS.items()
            for x in (table, ",".join(schema.names))
        )
    )
    headers_df = partitions_df.distinct().withColumns(
        {"line_text": header_by_table[col("source_table")], "is_data": lit(False)}
    )
    (
        lines_df.unionByName(headers_df)
        .repartition(get_shuffle_partitions(spark), *partition_columns)
        .sortWithinPartitions(*partition_columns, "is_data")
        .drop("is_data")
        .write.partitionBy(*partition_columns)
        .text(delivery_dir)
    )


def restore_delivery_to_scratch(
    spark: SparkSession, data_dir: str, *tables: str
) -> str:
    """Restore the given tables' archived extract files to a scratch directory and return its path."""
    delivery_dir = new_scratch_path(spark, "delivery")
    archive_df = read_table(spark, data_dir, ARCHIVED_LINES)
    restore_delivery(archive_df.filter(col("source_table").isin(*tables)), delivery_dir)
    return delivery_dir
