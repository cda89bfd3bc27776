"""Tests for reading extract files. The malformed lines are synthetic."""

from __future__ import annotations

from collections import Counter
from datetime import date

import pytest

from starloom.sources import extracts
from starloom.sources.schemas import (
    ARCHIVED_LINES,
    DEMOGRAPHICS,
    EXTRACT_SCHEMAS,
    LOCATIONS,
)
from starloom.sources.tables import read_table
from tests.support import collect_multiset, get_physical_plan, collect_tuples


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_every_line_is_either_loaded_or_rejected(spark, tmp_path, ending):
    valid_lines = {
        "AW1, 1980-01-02 , F ": ("AW1", date(1980, 1, 2), " F "),
        "AW2,,": ("AW2", None, None),
        '"AW3",1980-01-02,M\rF': ('"AW3"', date(1980, 1, 2), "M\rF"),
    }
    invalid_lines = {
        "AW4,never,M": "type",
        "cid,bdate,gen": "type",
        "AW5,1980-01-02": "field_count",
        '"A,W6",1980-01-02,M': "field_count",
        "": "field_count",
        "  ": "field_count",
        f"{'x' * 51},,": "width",
        f"{'x' * 51},1980-02-30,": "type",
    }
    (tmp_path / "cust_az12.csv").write_bytes(
        ending.join(["cid,bdate,gen", *valid_lines, *invalid_lines, ""]).encode()
    )
    valid_df, rejected_df = extracts.split_valid_and_rejected(
        extracts.read_lines(spark, str(tmp_path)), EXTRACT_SCHEMAS[DEMOGRAPHICS]
    )
    assert collect_multiset(valid_df) == Counter(valid_lines.values())
    assert collect_multiset(rejected_df) == Counter(
        ("cust_az12.csv", *reject) for reject in invalid_lines.items()
    )


@pytest.mark.parametrize(
    "open_cost", ["4m", "0"], ids=["a piece per task", "pieces packed"]
)
def test_skips_only_header_line_of_each_file_regardless_of_input_splits(
    spark, tmp_path, open_cost
):
    line_counts = {
        f"loc_a101_{index:05d}.csv": line_count
        for index, line_count in enumerate([0, 1, 2, 3, 3000] * 3)
    }
    for name, line_count in line_counts.items():
        (tmp_path / name).write_text("cid,cntry\n" * line_count)
    (tmp_path / "cust_info.csv").write_text("another\nextract\n")
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    session.conf.set("spark.sql.files.openCostInBytes", open_cost)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    lines_df = extracts.read_lines(
        session, extracts.list_extract_files(spark, str(tmp_path), LOCATIONS)
    )
    assert dict(collect_tuples(lines_df.groupBy("file_name").count())) == {
        name: n - 1 for name, n in line_counts.items() if n > 1
    }
    assert lines_df.rdd.getNumPartitions() > len(line_counts)
    assert "Exchange" not in get_physical_plan(lines_df)
    assert lines_df.sparkSession is session


def test_restored_delivery_matches_archived_lines(spark, odd_dir, tmp_path):
    archive_df = read_table(spark, odd_dir, ARCHIVED_LINES)
    delivery_dir = str(tmp_path / "delivery")
    extracts.restore_delivery(archive_df, delivery_dir, block_lines=10)
    for table in EXTRACT_SCHEMAS:
        restored_df = extracts.read_lines(
            spark, extracts.list_extract_files(spark, delivery_dir, table)
        )
        assert collect_multiset(restored_df) == collect_multiset(
            extracts.get_archived_lines(archive_df, table)
        )


def test_all_archived_extracts_are_validated_in_one_scan(spark, odd_dir):
    assert (
        get_physical_plan(
            extracts.validate_archive(read_table(spark, odd_dir, ARCHIVED_LINES))
        ).count("FileScan")
        == 1
    )
