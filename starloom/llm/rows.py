"""Shared helpers for corpus operators: text sanitization, row keys, Arrow UDFs and lookup joins."""

from __future__ import annotations

import pickle
from collections.abc import Callable
from itertools import islice

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    isnull,
    lit,
    make_valid_utf8,
    octet_length,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from starloom.functions.columns import fill_null, total
from starloom.operators.skew import JoinType, broadcast_join, shuffle_join
from starloom.sources.sizes import get_footer_row_count

# Maximum decoded size of a broadcast table, and the per-row overhead of a hash table.
BROADCAST_THRESHOLD_BYTES = 32 << 20
ROW_OVERHEAD_BYTES = 48

ARROW_BATCH_BYTES = 2 << 20
_ARROW_BATCH_LIMIT_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_ROWS_PER_STEP = 128


def sanitize_text(column: str = "text") -> Column:
    """Return the column as a string, with null as empty and invalid UTF-8 bytes as replacement characters."""
    return fill_null(make_valid_utf8(col(column).cast("string")), "")


def row_key(id_column: str = "doc_id", content_column: str = "text") -> Column:
    """Build a key that distinguishes rows by content when ids are duplicated or null. Keys sort by ``id``, nulls last."""
    return struct(
        isnull(id_column).alias("unnamed"),
        col(id_column).alias("id"),
        xxhash64(content_column).alias("content"),
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless the session already sets a limit. A task holds several copies of each batch."""
    if spark.conf.get(_ARROW_BATCH_LIMIT_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_LIMIT_KEY, ARROW_BATCH_BYTES)


def make_row_udf(func: Callable, return_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` with each row's values.

    Rows are converted in small chunks, because Python objects use many times the memory of their Arrow form.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))
    limit_arrow_batch_size(SparkSession.active())

    def apply(*columns: pa.Array) -> pa.Array:
        results = (func(*(value.as_py() for value in row)) for row in zip(*columns))
        chunk_starts = range(0, max(len(columns[0]), 1), _ROWS_PER_STEP)
        return pa.concat_arrays(
            [
                pa.array(list(islice(results, _ROWS_PER_STEP)), arrow_type)
                for _ in chunk_starts
            ]
        )

    # Mark as nondeterministic so that a filter on the result is not pushed down, which would evaluate the UDF twice.
    return arrow_udf(apply, return_type).asNondeterministic()


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size together with its code, which a plain broadcast would not serialize."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


class _PickleByValue:
    def __init__(self, model: object):
        self._pickled = cloudpickle.dumps(model)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def join_lookup_table(
    df: DataFrame, lookup_df: DataFrame, key: str, how: JoinType = "left"
) -> DataFrame:
    """Join ``lookup_df``, a materialized table or a subset of one, on ``key``, which must be the only shared column.

    The lookup table is broadcast if its estimated decoded size fits within ``BROADCAST_THRESHOLD_BYTES``.
    Otherwise, or if the session disables broadcast joins, both sides are shuffled and hot keys are split.
    """
    broadcast_disabled = df.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    if (
        broadcast_disabled
        or _estimate_decoded_bytes(lookup_df) > BROADCAST_THRESHOLD_BYTES
    ):
        return shuffle_join(df, [lookup_df], key, how, long_values=True)
    return broadcast_join(df, lookup_df, key, how)


def filter_by_key(docs: DataFrame, keys: DataFrame, how: JoinType) -> DataFrame:
    """Keep documents whose ``row_key`` is (``semi``) or is not (``anti``) in a materialized single-column table."""
    keyed = docs.select(row_key().alias("key"), struct("*").alias("document"))
    return join_lookup_table(keyed, keys.toDF("key"), "key", how).select("document.*")


def _estimate_decoded_bytes(df: DataFrame) -> int:
    """Bound the decoded size from file footer row counts if the schema is fixed-width, or else scan the data."""
    num_slots = _count_fixed_width_slots(df.schema)
    if num_slots and (row_count := get_footer_row_count(df)) is not None:
        return row_count * (8 * num_slots + ROW_OVERHEAD_BYTES)
    return df.agg(
        total(_estimate_value_bytes(struct("*"), df.schema) + ROW_OVERHEAD_BYTES)
    ).first()[0]


def _count_fixed_width_slots(data_type: DataType) -> int | None:
    if isinstance(data_type, StructType):
        field_slots = [_count_fixed_width_slots(field.dataType) for field in data_type]
        return None if None in field_slots else 1 + sum(field_slots)
    return 1 if isinstance(data_type, (NumericType, BooleanType)) else None


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    slot_bytes = lit(8).cast("long")
    if isinstance(data_type, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            slot_bytes,
        )
    if isinstance(data_type, ArrayType):
        return fill_null(
            aggregate(
                value,
                slot_bytes,
                lambda acc, x: acc + _estimate_value_bytes(x, data_type.elementType),
            ),
            8,
        )
    if isinstance(data_type, (StringType, BinaryType)):
        return slot_bytes + fill_null(octet_length(value), 0)
    return slot_bytes
