"""Row counts, size estimates and fingerprints from a DataFrame's file metadata, without running a Spark job."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from contextlib import closing
from functools import lru_cache

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark import SparkContext
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

# Maximum number of files the driver inspects. A DataFrame with more input files is assumed to be large.
MAX_INSPECTED_FILES = 256

# Per-row overhead in a hash table: a header, plus one slot per column.
_ROW_BYTES, _SLOT_BYTES = 16, 8
_FIXED_WIDTH_TYPES = (
    NumericType,
    BooleanType,
    DateType,
    TimestampType,
    TimestampNTZType,
)


def get_footer_row_count(df: DataFrame) -> int | None:
    """Sum the footer row counts of all Parquet files that a plan reads. Returns ``None`` if unknown."""
    files = df.inputFiles()
    if len(files) > MAX_INSPECTED_FILES:
        return None
    try:
        return sum(
            reader.getRecordCount()
            for reader in _iter_parquet_readers(df.sparkSession.sparkContext, files)
        )
    except (Py4JJavaError, PySparkException):
        return None


def count_parquet_rows(df: DataFrame) -> int:
    """Count the rows of an unfiltered Parquet table. Runs a job only if there are too many files to inspect."""
    footer_count = get_footer_row_count(df)
    return df.count() if footer_count is None else footer_count


def fits_in_memory(df: DataFrame, max_bytes: int) -> bool:
    """Return whether the DataFrame is known to fit in roughly ``max_bytes`` of memory.

    Spark's estimate is based on file size, and millions of identical rows compress to almost nothing, so
    the stored row count times the decoded row width must also fit. Strings can far exceed their type's default
    size, so their decoded size is checked separately. In the worst case the two add up to twice the limit.
    """
    plan = df._jdf.queryExecution().optimizedPlan()
    # A micro-batch keeps the size estimate of its input files, but no longer lists them.
    if (
        int(str(plan.stats().sizeInBytes())) > max_bytes
        or "LogicalRDD" in plan.collectLeaves().toString()
    ):
        return False
    row_count = get_footer_row_count(df)
    row_width = _ROW_BYTES + _SLOT_BYTES * len(df.columns) + plan.schema().defaultSize()
    if row_count is None or row_count * row_width > max_bytes:
        return False
    if all(isinstance(column.dataType, _FIXED_WIDTH_TYPES) for column in df.schema):
        return True
    context = df.sparkSession.sparkContext
    files = df.inputFiles()
    return (
        sum(
            _get_decoded_string_bytes(context, *file_version)
            for file_version in zip(files, _get_modification_times(context, files))
        )
        <= max_bytes
    )


def fingerprint_input_files(df: DataFrame) -> str:
    """Return a short hash of the input file paths and modification times, for change detection."""
    files = sorted(df.inputFiles())
    modification_times = _get_modification_times(
        df.sparkSession.sparkContext, files[:MAX_INSPECTED_FILES]
    )
    return hashlib.sha256(repr((files, modification_times)).encode()).hexdigest()[:16]


@lru_cache(maxsize=16 * MAX_INSPECTED_FILES)
def _get_decoded_string_bytes(context: SparkContext, file: str, modified: int) -> int:
    """Return the decoded size of a file's string columns. ``modified`` serves only as part of the cache key.

    Falls back to the uncompressed page size for older writers, which do not record size statistics.
    """
    total_bytes = 0
    for reader in _iter_parquet_readers(context, [file]):
        for chunk in (
            chunk
            for row_group in _iter_java_list(reader.getRowGroups())
            for chunk in _iter_java_list(row_group.getColumns())
        ):
            if (size_stats := chunk.getSizeStatistics()) is not None:
                total_bytes += size_stats.getUnencodedByteArrayDataBytes().orElse(0)
            elif chunk.getType().name() == "BINARY":
                total_bytes += chunk.getTotalUncompressedSize()
    return total_bytes


def _iter_java_list(java_list: JavaObject) -> Iterator[JavaObject]:
    """Iterate by index, because a Java iterator ends with an exception that is slow to propagate through Py4J."""
    return map(java_list.get, range(java_list.size()))


def _iter_parquet_readers(
    context: SparkContext, files: list[str]
) -> Iterator[JavaObject]:
    hadoop_conf = context._jsc.hadoopConfiguration()
    to_input_file = getattr(
        context._jvm, "org.apache.parquet.hadoop.util.HadoopInputFile"
    ).fromPath
    open_file = getattr(
        context._jvm, "org.apache.parquet.hadoop.ParquetFileReader"
    ).open
    options = (
        getattr(context._jvm, "org.apache.parquet.HadoopReadOptions")
        .builder(hadoop_conf)
        .build()
    )
    for path in _to_hadoop_paths(context, files):
        with closing(open_file(to_input_file(path, hadoop_conf), options)) as reader:
            yield reader


def _get_modification_times(context: SparkContext, files: list[str]) -> list[int]:
    hadoop_conf = context._jsc.hadoopConfiguration()
    return [
        path.getFileSystem(hadoop_conf).getFileStatus(path).getModificationTime()
        for path in _to_hadoop_paths(context, files)
    ]


def _to_hadoop_paths(context: SparkContext, files: list[str]) -> list[JavaObject]:
    jvm = context._jvm
    path_class = getattr(jvm, "org.apache.hadoop.fs.Path")
    uri_class = getattr(jvm, "java.net.URI")
    return [path_class(uri_class(file)) for file in files]
