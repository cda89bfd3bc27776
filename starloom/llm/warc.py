"""Deterministic, sharded WARC writer and the corresponding reader.

Records are range-partitioned and sorted by URL and page id. Range boundaries are sampled by hash rather than
by Spark's random sampling, so the same pages produce byte-identical files on any cluster. Each task writes
to a temporary file and then renames it, so retries are idempotent. The manifest is committed last in the
same way, and readers see only the files it lists.

Tasks access the folder through PyArrow, so it can be on a shared mount, HDFS, S3, GCS or Azure storage.
"""

from __future__ import annotations

import hashlib
import io
import math
import uuid
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from itertools import count, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnull,
    left,
    length,
    lit,
    pmod,
    sha1,
    struct,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starloom.functions.columns import fill_null, total
from starloom.llm.rows import join_lookup_table, make_row_udf, sanitize_text
from starloom.llm.warc_records import (
    RECORD_SCHEMA,
    build_warcinfo_record,
    build_page_record,
    read_pages,
)
from starloom.sources.filesystem import Folder
from starloom.sources.scratch import stage

MANIFEST = "manifest"
MANIFEST_SCHEMA = "file string, records long, bytes long, sha256 string"

# The range boundary sample holds up to about MAX_SHARDS * KEYS_PER_SHARD keys, with URLs truncated to KEY_LENGTH.
MAX_SHARDS = 8192
KEYS_PER_SHARD = 24
KEY_LENGTH = 200

_HEADER_BYTES = 600
_BYTES_PER_BATCH = 8 << 20
_ROWS_PER_STEP = 256
_SORT_COLUMNS = ("url", "place", "page_id", "digest")


@dataclass(frozen=True)
class ArchiveSettings:
    """Settings for writing a WARC archive.

    ``capture_time`` is in UTC. Duplicate payloads smaller than ``min_revisit_bytes`` are stored in full rather
    than as revisit records.

    A shard holds about ``shard_bytes`` before compression, or more once ``MAX_SHARDS`` is reached. Its files
    stay within ``max_file_bytes`` after compression, unless a single record is larger.
    """

    capture_time: datetime
    min_revisit_bytes: int = 0
    shard_bytes: int = 24 << 20
    max_file_bytes: int = 1 << 30
    compression_level: int = 4


def write_warc(pages: DataFrame, folder: str, settings: ArchiveSettings) -> DataFrame:
    """Write one gzip member per row (``page_id``, ``url``, ``html``) and return the file manifest.

    Identical payloads are deduplicated: the page with the smallest id becomes the response record and the
    others become revisit records. Null ids sort last, ties are broken by the smallest URL, and the first of
    several identical rows is the response. Null HTML is an empty payload, HTML is never truncated, and a
    missing URL becomes ``about:blank``. Other columns are ignored, and empty input gives an empty manifest.

    Raises ``FileExistsError`` if the folder already has a manifest. A folder left by a failed run can be reused.
    """
    spark = pages.sparkSession
    target = Folder(spark, folder)
    if target.has(MANIFEST):
        raise FileExistsError(f"{target.path} already holds an archive")
    payload = col("payload")
    records = pages.select(
        col("page_id").cast("long"),
        sanitize_text("url").alias("url"),
        sanitize_text("html").cast("binary").alias("payload"),
        fill_null("page_id", 2**63 - 1).alias("place"),
    ).withColumns({"digest": unhex(sha1(payload)), "size": length(payload)})
    keys = stage(records.drop("payload"))

    page_key = struct("place", "page_id", "url")
    by_digest = keys.where(col("size") >= settings.min_revisit_bytes).groupBy("digest")
    duplicates = by_digest.agg(
        F.min(page_key).alias("original"), F.count("*").alias("copies")
    ).where("copies > 1")
    originals = stage(duplicates.drop("copies"))
    stores_payload = isnull("original") | (col("original") == page_key)

    estimated_bytes = (
        when(stores_payload, col("size")).otherwise(0).cast("long") + _HEADER_BYTES
    )
    boundaries = spark.sparkContext.broadcast(
        _compute_range_boundaries(
            join_lookup_table(keys, originals, "digest").withColumn(
                "weight", estimated_bytes
            ),
            settings,
        )
    )
    shard_udf = make_row_udf(
        lambda url, sort_id: bisect_right(boundaries.value, (url, sort_id)), "int"
    )
    partitioned = (
        join_lookup_table(records, originals, "digest")
        .withColumns(
            {
                "payload": when(stores_payload, payload),
                "shard": shard_udf("url", "place"),
            }
        )
        .repartitionById(len(boundaries.value) + 1, "shard")
        .sortWithinPartitions("shard", *_SORT_COLUMNS)
    )
    manifest = stage(
        partitioned.mapInArrow(
            partial(_write_shards, target.path, settings), MANIFEST_SCHEMA
        )
    )
    temp_name = f".{MANIFEST}.{uuid.uuid4().hex}.open"
    manifest.repartition(1).sortWithinPartitions("file").write.json(
        f"{target.path}/{temp_name}"
    )
    target.commit(temp_name, MANIFEST)
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return each ``file`` of a committed archive with its page count (``records``), ``bytes`` and ``sha256``."""
    return spark.read.schema(MANIFEST_SCHEMA).json(
        f"{folder}/{MANIFEST}", mode="FAILFAST"
    )


def read_warc(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read the page records of a committed archive, with the columns of ``RECORD_SCHEMA``.

    Files are streamed, and all digests and record counts are verified even when ``payloads`` is false.
    """
    schema = StructType(
        [
            field
            for field in StructType.fromDDL(RECORD_SCHEMA)
            if payloads or field.name != "payload"
        ]
    )
    manifest = read_manifest(spark, folder)
    read_partition = partial(
        _read_files, Folder(spark, folder).path, to_arrow_schema(schema)
    )
    return manifest.repartition(max(manifest.count(), 1)).mapInArrow(
        read_partition, schema
    )


def _compute_range_boundaries(
    keys: DataFrame, settings: ArchiveSettings
) -> list[tuple[str, int]]:
    """Return boundary keys that partition the records into ranges of roughly equal ``weight``."""
    total_weight = keys.agg(total("weight")).first()[0]
    num_shards = min(math.ceil(total_weight / settings.shard_bytes), MAX_SHARDS)
    if num_shards <= 1:
        return []
    stride = math.ceil(total_weight / (num_shards * KEYS_PER_SHARD))
    sampled_keys = keys.where(
        pmod(xxhash64(*_SORT_COLUMNS), lit(stride)) < col("weight")
    )
    sample = sorted(
        map(
            tuple,
            sampled_keys.select(left("url", lit(KEY_LENGTH)), "place")
            .distinct()
            .collect(),
        )
    )
    return (
        sorted(
            {
                sample[len(sample) * shard // num_shards]
                for shard in range(1, num_shards)
            }
        )
        if sample
        else []
    )


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    scheme, _, path = folder.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(f"s3:{path}" if scheme == "s3a" else folder)


def _compress(record: bytes, settings: ArchiveSettings) -> bytes:
    compressor = zlib.compressobj(settings.compression_level, wbits=zlib.MAX_WBITS + 16)
    return compressor.compress(record) + compressor.flush()


def _write_shards(
    folder: str, settings: ArchiveSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch.slice(start, _ROWS_PER_STEP)
        for batch in batches
        for start in range(0, len(batch), _ROWS_PER_STEP)
    )
    warc_date = settings.capture_time.strftime("%Y-%m-%dT%H:%M:%SZ")
    for shard, pages in groupby(
        (page for chunk in chunks for page in chunk.to_pylist()), itemgetter("shard")
    ):
        members = (
            _compress(record, settings)
            for record in _build_page_records(pages, warc_date)
        )
        member = next(members)
        for file_index in count():
            file_name = f"pages-{shard:05d}-{file_index:05d}.warc.gz"
            initial_bytes = (
                _compress(build_warcinfo_record(file_name, warc_date), settings)
                + member
            )
            entry, member = _write_file(
                folder, file_name, initial_bytes, members, settings.max_file_bytes
            )
            yield pa.RecordBatch.from_pylist([entry])
            if member is None:
                break


def _build_page_records(
    sorted_pages: Iterator[dict], warc_date: str
) -> Iterator[bytes]:
    for _, identical_pages in groupby(sorted_pages, itemgetter(*_SORT_COLUMNS)):
        for duplicate_index, page in enumerate(identical_pages):
            is_original = page["payload"] is not None and duplicate_index == 0
            yield build_page_record(
                page | {"original": None} if is_original else page,
                duplicate_index,
                warc_date,
            )


def _write_file(
    folder: str,
    file_name: str,
    initial_bytes: bytes,
    members: Iterator[bytes],
    max_bytes: int,
) -> tuple[dict, bytes | None]:
    """Write and commit one file, starting with ``initial_bytes`` (the warcinfo record and the first page).

    Return its manifest entry and the gzip member that did not fit, if any.
    """
    filesystem, path = _resolve_filesystem(folder)
    filesystem.create_dir(path)
    temp_path = f"{path}/.{file_name}.{uuid.uuid4().hex}.open"
    record_count = 1
    size = len(initial_bytes)
    checksum = hashlib.sha256(initial_bytes)
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        stream.write(initial_bytes)
        while (member := next(members, None)) and size + len(member) <= max_bytes:
            stream.write(member)
            checksum.update(member)
            record_count, size = record_count + 1, size + len(member)
    filesystem.move(temp_path, f"{path}/{file_name}")
    return {
        "file": file_name,
        "records": record_count,
        "bytes": size,
        "sha256": checksum.hexdigest(),
    }, member


def _read_files(
    folder: str, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, path = _resolve_filesystem(folder)
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        pages, buffered_bytes, record_count = [], 0, 0
        with filesystem.open_input_stream(
            f"{path}/{entry['file']}", compression="gzip"
        ) as stream:
            for page in read_pages(io.BufferedReader(stream, 1 << 20), entry["file"]):
                pages.append(page)
                buffered_bytes, record_count = (
                    buffered_bytes + len(page["payload"] or b"") + _HEADER_BYTES,
                    record_count + 1,
                )
                if buffered_bytes >= _BYTES_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(pages, schema)
                    pages, buffered_bytes = [], 0
        if record_count != entry["records"]:
            raise ValueError(
                f"{entry['file']} has {record_count} records, but the manifest lists {entry['records']}"
            )
        yield pa.RecordBatch.from_pylist(pages, schema)
