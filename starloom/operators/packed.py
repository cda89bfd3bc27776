"""A lookup join for large tables that shuffles rows as compressed columnar blocks.

In a row-based shuffle, order lines take about three times their Parquet size. Each task therefore packs its
rows by bucket, and Spark co-locates a bucket's blocks with the matching shard ("share") of each lookup table.
There is one bucket per combination of shards, so several tables can be joined in a single shuffle.
Tables with the same join key are co-partitioned and count as one in those combinations.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from math import prod

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    isnotnull,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from starloom.functions.columns import integer_divide
from starloom.operators.rows import union_all
from starloom.operators.skew import KeyCounts, is_null_or_hot_key, compute_salt

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Decoded bytes of the left table that a task buffers at a time, and the maximum rows per output batch.
CHUNK_BYTES = 32 << 20
OUTPUT_BATCH_ROWS = 20_000

_KEY_TYPES = {"string", "int", "bigint"}
_VALUE_TYPES = _KEY_TYPES | {"boolean", "date", "double"}

# Dictionary encoding gets less effective as cardinality grows, so it is compared with these encodings on a sample.
ENCODING_SAMPLE_ROWS = 5_000
_ENCODINGS = {
    pa.string(): ("PLAIN", "DELTA_LENGTH_BYTE_ARRAY", "DELTA_BYTE_ARRAY"),
    pa.float64(): ("PLAIN", "BYTE_STREAM_SPLIT"),
    **dict.fromkeys(
        [pa.int32(), pa.int64(), pa.date32()],
        ("PLAIN", "BYTE_STREAM_SPLIT", "DELTA_BINARY_PACKED"),
    ),
}


@dataclass(frozen=True)
class PartitionedLookups:
    """Lookup tables to partition by ``key`` into ``shares`` shards. ``left_counts`` holds the left side's frequent keys."""

    tables: Sequence[DataFrame]
    key: str
    shares: int
    left_counts: KeyCounts


def can_pack(left: DataFrame, right: DataFrame, key: str) -> bool:
    """Return whether all columns have supported primitive types and Arrow compares the join keys as Spark does."""
    column_types = {
        field.dataType.simpleString() for field in (*left.schema, *right.schema)
    }
    key_type = left.schema[key].dataType
    return (
        column_types <= _VALUE_TYPES
        and key_type.simpleString() in _KEY_TYPES
        and key_type == right.schema[key].dataType
    )


def packed_left_join(
    left: DataFrame, lookups: Sequence[PartitionedLookups]
) -> DataFrame:
    """Left-join each lookup table and drop its join key. Null keys never match. A task holds one shard of each table.

    Left rows with a hot or null key are salted by source partition, and their matches are replicated to every shard.
    """
    num_buckets = prod(lookup.shares for lookup in lookups)
    output_schema = left.drop(*(lookup.key for lookup in lookups)).schema.toNullable()
    sides = []
    schemas = []
    bucket = lit(0)
    stride = 1
    for lookup in lookups:
        is_skewed = is_null_or_hot_key(left, lookup.key, lookup.left_counts)
        bucket += stride * when(
            is_skewed, _share_for_bucket(compute_salt(num_buckets), lookup, stride)
        ).otherwise(_share_for_key(lookup))
        for table in lookup.tables:
            sides.append(
                _replicate_packed_blocks(table, lookup, is_skewed, stride, num_buckets)
            )
            schemas.append((lookup.key, to_arrow_schema(table.schema.toNullable())))
            for field in table.drop(lookup.key).schema:
                output_schema.add(field.name, field.dataType)
        stride *= lookup.shares
    sides.append(
        left.withColumn("_bucket", bucket).mapInArrow(
            _pack_batches, "bucket int, block binary"
        )
    )
    blocks_df = union_all(
        side.withColumn("side", lit(index)) for index, side in enumerate(sides)
    )
    join_fn = partial(_join_buckets, schemas)
    return (
        blocks_df.repartitionById(num_buckets, "bucket")
        .sortWithinPartitions("bucket", "side")
        .mapInArrow(join_fn, output_schema)
    )


def _share_for_key(lookup: PartitionedLookups) -> Column:
    """Hash the key to a shard ID. The column name is included so all buckets are used even if join keys are equal."""
    return pmod(xxhash64(lookup.key, lit(lookup.key)), lit(lookup.shares)).cast("int")


def _share_for_bucket(
    bucket: Column, lookup: PartitionedLookups, stride: int
) -> Column:
    """Extract a shard ID from a mixed-radix bucket ID with one digit per lookup. ``stride`` is the digit's place value."""
    return (integer_divide(bucket, stride) % lookup.shares).cast("int")


def _replicate_packed_blocks(
    table: DataFrame,
    lookup: PartitionedLookups,
    is_skewed: Column,
    stride: int,
    num_buckets: int,
) -> DataFrame:
    """Pack each shard once and replicate its blocks to every bucket that uses it."""
    shard_ids = when(is_skewed, sequence(lit(0), lit(lookup.shares - 1))).otherwise(
        array(_share_for_key(lookup))
    )
    sharded_df = table.where(isnotnull(lookup.key)).withColumn(
        "_bucket", explode(shard_ids)
    )
    bucket_ids = sequence(lit(0), lit(num_buckets - 1))
    target_buckets = F.filter(
        bucket_ids,
        lambda bucket: _share_for_bucket(bucket, lookup, stride) == col("share"),
    )
    return sharded_df.mapInArrow(_pack_batches, "share int, block binary").select(
        explode(target_buckets).alias("bucket"), "block"
    )


def _coalesce_tables(tables: Iterable[pa.Table]) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for table in tables:
        buffer.append(table)
        buffered_bytes += table.nbytes
        if buffered_bytes >= CHUNK_BYTES:
            chunk = pa.concat_tables(buffer).combine_chunks()
            buffer = []
            buffered_bytes = 0
            yield chunk
    if buffer:
        yield pa.concat_tables(buffer).combine_chunks()


def _pack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in _coalesce_tables(pa.Table.from_batches([batch]) for batch in batches):
        bucket_ids = chunk["_bucket"].to_numpy()
        table = chunk.drop_columns("_bucket")
        sort_indices = np.argsort(bucket_ids, kind="stable")
        unique_buckets, start_offsets = np.unique(
            bucket_ids[sort_indices], return_index=True
        )
        index_groups = np.split(sort_indices, start_offsets[1:])
        encodings = _choose_encodings(
            table.take(max(index_groups, key=len)[:ENCODING_SAMPLE_ROWS])
        )
        for bucket, row_indices in zip(unique_buckets, index_groups):
            block = _serialize_to_parquet(table.take(row_indices), encodings)
            yield pa.record_batch(
                {"bucket": pa.array([bucket], pa.int32()), "block": [block]}
            )


def _choose_encodings(sample: pa.Table) -> dict[str, str | None]:
    def find_smallest_encoding(name: str) -> str | None:
        candidates = None, *_ENCODINGS.get(sample[name].type, ())
        return min(
            candidates,
            key=lambda encoding: len(
                _serialize_to_parquet(sample.select([name]), {name: encoding})
            ),
        )

    return {name: find_smallest_encoding(name) for name in sample.column_names}


def _serialize_to_parquet(table: pa.Table, encodings: dict[str, str | None]) -> bytes:
    """Serialize a table to Parquet bytes. Columns whose encoding is ``None`` are dictionary-encoded."""
    sink = pa.BufferOutputStream()
    pq.write_table(
        table,
        sink,
        use_dictionary=[name for name, encoding in encodings.items() if not encoding],
        column_encoding={
            name: encoding for name, encoding in encodings.items() if encoding
        },
        compression="zstd",
        write_statistics=False,
        store_schema=False,
    )
    return sink.getvalue().to_pybytes()


def _join_buckets(
    schemas: list[tuple[str, pa.Schema]], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Join each bucket's blocks, which must arrive in order: the lookup tables in ``schemas``, then the left side."""
    keys = [key for key, _ in schemas]
    blocks = (
        batch.slice(index, 1).to_pylist()[0]
        for batch in batches
        for index in range(len(batch))
    )
    for _, bucket_blocks in groupby(blocks, lambda block: block["bucket"]):
        right_tables = [schema.empty_table() for _, schema in schemas]
        for side_index, side_blocks in groupby(
            bucket_blocks, lambda block: block["side"]
        ):
            tables = (
                pq.ParquetFile(pa.BufferReader(block["block"])).read(use_threads=False)
                for block in side_blocks
            )
            if side_index < len(right_tables):
                right_tables[side_index] = pa.concat_tables(tables)
                continue
            for next_index, (key, right) in enumerate(zip(keys, right_tables), 1):
                tables = _left_join(
                    _coalesce_tables(tables),
                    right,
                    key,
                    keep_key=key in keys[next_index:],
                )
            for table in tables:
                yield from table.to_batches()


def _left_join(
    chunks: Iterable[pa.Table], right: pa.Table, key: str, keep_key: bool
) -> Iterator[pa.Table]:
    """Left-join each chunk. Unlike ``Table.join``, this preserves row order and caps batch size despite fan-out."""
    encoded_keys = right[key].combine_chunks().dictionary_encode()
    right_codes = encoded_keys.indices.to_numpy()
    unmatched_code = len(encoded_keys.dictionary)
    sort_indices = np.argsort(right_codes, kind="stable")
    right_values = right.take(
        pa.concat_arrays([pa.array(sort_indices), pa.nulls(1, pa.int64())])
    ).drop_columns(key)
    match_counts = np.append(np.bincount(right_codes), 1)
    right_ends = np.cumsum(match_counts)
    for chunk in chunks:
        left_codes = (
            pc.index_in(chunk[key], encoded_keys.dictionary)
            .fill_null(unmatched_code)
            .to_numpy()
        )
        left, output_ends = chunk if keep_key else chunk.drop_columns(key), np.cumsum(
            match_counts[left_codes]
        )
        for start in range(0, output_ends[-1], OUTPUT_BATCH_ROWS):
            output_indices = np.arange(
                start, min(start + OUTPUT_BATCH_ROWS, output_ends[-1])
            )
            left_indices = np.searchsorted(output_ends, output_indices, side="right")
            right_indices = right_ends[left_codes[left_indices]] - (
                output_ends[left_indices] - output_indices
            )
            columns = [column.take(left_indices) for column in left.columns] + [
                column.take(right_indices) for column in right_values.columns
            ]
            yield pa.table(columns, names=left.column_names + right_values.column_names)
