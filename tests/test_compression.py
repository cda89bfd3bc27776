"""Test that warehouse tables use a high-ratio compression codec, since every load rewrites them."""

from __future__ import annotations

import pyarrow.parquet as pq


def test_tables_are_written_with_zstd_compression(spark, tmp_path, warehouse):
    assert (
        warehouse.refresh("silver.numbers", spark.range(100, numPartitions=1)).count()
        == 100
    )
    files = (tmp_path / "warehouse").rglob("*.parquet")
    assert {
        pq.read_metadata(file).row_group(0).column(0).compression for file in files
    } == {"ZSTD"}
