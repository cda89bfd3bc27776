"""Test that WARC archives round-trip and are byte-identical across runs. The pages and corruption are synthetic."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections import Counter
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter

from starloom.llm.jobs import archived_pages
from starloom.llm.warc import ArchiveSettings, read_manifest, read_warc, write_warc
from starloom.llm.warc_records import read_pages
from tests.llm.support import random_words, read_sample_rows, with_conflicting_columns
from tests.support import (
    SimulatedCrash,
    collect_multiset,
    create_df,
    get_sample_dir,
    collect_tuples,
)

SETTINGS = ArchiveSettings(
    datetime(2026, 1, 1), shard_bytes=150_000, max_file_bytes=20_000
)
ROWS = [
    (n, f"http://{'hot' if n % 3 else n}.example/", " ".join(random_words(n % 200, 40)))
    for n in range(300)
]
ROWS += [ROWS[7], ROWS[7], (None, None, ROWS[8][2]), (None, "x", "nameless")]
ROWS += [(-1, "", None), (-2, "z", ""), (9, "z", "9")]
ROWS += [
    (-3, "http://é.example/\r\nWARC-Type: x", "é😀\r\n\r\nWARC/1.1\r\n"),
    (-4, "long", " ".join(random_words(1, 30_000))),
]


def create_pages_df(spark, rows=ROWS):
    return with_conflicting_columns(
        create_df(spark, rows, "page_id long, url string, html string")
    )


def expected_records(rows: list[tuple], min_revisit_bytes: int = 0) -> Counter:
    records, response_id_by_payload = [], {}
    for page_id, _, html in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        payload = (html or "").encode()
        metadata = (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        if payload in response_id_by_payload and len(payload) >= min_revisit_bytes:
            records.append(
                (*metadata, "revisit", response_id_by_payload[payload], None)
            )
        else:
            records.append((*metadata, "response", None, payload))
            response_id_by_payload[payload] = page_id
    return Counter(records)


def read_warc_records(spark, archive_dir: Path) -> Counter:
    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    )
    return collect_multiset(read_warc(spark, str(archive_dir)).select(*columns))


def read_archive_bytes(archive_dir: Path) -> dict[str, bytes]:
    return {
        path.name: path.read_bytes() for path in sorted(archive_dir.glob("*.warc.gz"))
    }


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory) -> Path:
    archive_dir = tmp_path_factory.mktemp("web archive")
    write_warc(create_pages_df(spark), str(archive_dir), SETTINGS)
    return archive_dir


def test_pages_round_trip_and_revisits_reference_their_responses(spark, archive):
    assert read_warc_records(spark, archive) == expected_records(ROWS)
    records_by_id = {
        row.record_id: row
        for row in read_warc(spark, str(archive), payloads=False).collect()
    }
    assert len(records_by_id) == len(ROWS)
    for revisit in (
        row for row in records_by_id.values() if row.record_type == "revisit"
    ):
        response = records_by_id[revisit.refers_to_record]
        assert (response.record_type, response.payload_digest) == (
            "response",
            revisit.payload_digest,
        )


def test_files_are_sorted_size_limited_and_checksummed_in_manifest(spark, archive):
    files = read_archive_bytes(archive)
    records_by_file = {
        name: list(read_pages(io.BytesIO(gzip.decompress(data)), name))
        for name, data in files.items()
    }
    expected_manifest = [
        (name, len(records_by_file[name]), len(data), hashlib.sha256(data).hexdigest())
        for name, data in files.items()
    ]
    assert collect_tuples(read_manifest(spark, str(archive))) == expected_manifest
    assert all(
        size <= SETTINGS.max_file_bytes or count == 1
        for _, count, size, _ in expected_manifest
    )
    regular_pages = [
        page
        for file_records in records_by_file.values()
        for page in file_records
        if page["url"].endswith(".example/")
    ]
    assert regular_pages == sorted(
        regular_pages, key=lambda page: (page["url"], page["page_id"])
    )
    assert (
        len(
            {
                page["file"].split("-")[1]
                for page in regular_pages
                if "hot" in page["url"]
            }
        )
        > 1
    )


def test_rerun_after_failure_is_byte_identical_regardless_of_partitioning(
    spark, archive, tmp_path, as_if_large
):
    (tmp_path / "pages-00000-00000.warc.gz").write_bytes(b"left by a failed run")
    with pytest.raises(PySparkException, match="PATH_NOT_FOUND"):
        read_warc(spark, str(tmp_path))
    write_warc(
        create_pages_df(spark, ROWS[::-1]).repartition(5), str(tmp_path), SETTINGS
    )
    assert read_archive_bytes(tmp_path) == read_archive_bytes(archive)
    with pytest.raises(FileExistsError):
        write_warc(create_pages_df(spark), str(tmp_path), SETTINGS)


def test_interrupted_manifest_write_is_not_read_as_empty_archive(
    spark, tmp_path, monkeypatch
):
    def crash_during_write(writer: DataFrameWriter, path: str) -> None:
        Path(path.removeprefix("file:"), "_temporary").mkdir(parents=True)
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(DataFrameWriter, "json", crash_during_write)
        write_warc(create_pages_df(spark, ROWS[:5]), str(tmp_path), SETTINGS)
    with pytest.raises(PySparkException, match="PATH_NOT_FOUND"):
        read_warc(spark, str(tmp_path))
    write_warc(create_pages_df(spark, ROWS[:5]), str(tmp_path), SETTINGS)
    assert read_warc_records(spark, tmp_path) == expected_records(ROWS[:5])


def test_corrupt_records_raise_value_error(archive):
    warc_bytes = gzip.decompress(next(iter(read_archive_bytes(archive).values())))
    for corrupt_bytes in (
        warc_bytes[:-10],
        warc_bytes.replace(b"200 OK", b"200 KO"),
        warc_bytes[1:],
    ):
        with pytest.raises(ValueError):
            list(read_pages(io.BytesIO(corrupt_bytes), "damaged"))


@pytest.mark.parametrize("rows", [ROWS[-9:], []], ids=["small payloads", "no pages"])
def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path, rows):
    write_warc(
        create_pages_df(spark, rows),
        str(tmp_path),
        replace(SETTINGS, min_revisit_bytes=1),
    )
    assert read_warc_records(spark, tmp_path) == expected_records(
        rows, min_revisit_bytes=1
    )


def test_job_archives_sample_pages(spark):
    expected = expected_records(
        read_sample_rows("sf0.01", "pages", "page_id", "url", "html")
    )
    assert collect_multiset(archived_pages(spark, get_sample_dir("sf0.01"))) == Counter(
        record[:-1] for record in expected
    )
