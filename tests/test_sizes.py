"""Table size estimates reflect the decoded size of the values, regardless of compression."""

from __future__ import annotations

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, repeat

from starloom.operators.skew import can_broadcast, skew_join
from starloom.sources.sizes import get_footer_row_count
from tests.support import get_physical_plan

ROWS = 20_000


def written_by_spark(spark, path: Path, length: int) -> DataFrame:
    spark.range(ROWS).withColumn("note", repeat(lit("x"), length)).write.parquet(
        str(path), mode="overwrite"
    )
    return spark.read.parquet(str(path))


def written_by_arrow(spark, path: Path, length: int) -> DataFrame:
    pq.write_table(pa.table({"id": range(ROWS), "note": ["x" * length] * ROWS}), path)
    return spark.read.parquet(str(path))


@pytest.mark.parametrize("written", [written_by_spark, written_by_arrow])
def test_long_repeated_strings_fall_back_to_sort_merge_join(spark, tmp_path, written):
    short_notes_df = written(spark, tmp_path / "notes", 10)
    assert "BroadcastHashJoin" in get_physical_plan(
        skew_join(spark.range(10), short_notes_df, "id")
    )

    long_notes_df = written(spark, tmp_path / "notes", 5_000)
    assert get_footer_row_count(long_notes_df) == ROWS
    assert can_broadcast(long_notes_df.select("id")) and not can_broadcast(
        long_notes_df
    )
    assert "SortMergeJoin" in get_physical_plan(
        skew_join(spark.range(10), long_notes_df, "id")
    )


def test_files_without_footers_have_no_known_size(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("one line\n")
    lines_df = spark.read.text(str(tmp_path))
    assert get_footer_row_count(lines_df) is None and not can_broadcast(lines_df)
