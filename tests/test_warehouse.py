"""Tests for writing and publishing tables, and for scratch storage."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, rand

from starloom.sources.journal import Journal
from starloom.sources.scratch import get_checkpoint_dir, stage
from starloom.sources.warehouse import Warehouse
from tests.support import collect_multiset, get_physical_plan, collect_tuples


def test_refresh_replaces_rows_without_affecting_existing_readers(spark, warehouse):
    snapshot_df = warehouse.refresh("silver.numbers", spark.range(3))
    assert warehouse.refresh("silver.numbers", spark.range(5)).count() == 5
    assert Warehouse(spark, warehouse.root).table("silver.numbers").count() == 5
    assert snapshot_df.count() == 3


def test_failed_refresh_preserves_previous_rows(spark, warehouse):
    warehouse.refresh("silver.numbers", spark.range(3))
    with pytest.raises(PySparkException, match="broken"):
        warehouse.refresh(
            "silver.numbers",
            spark.range(100).selectExpr("IF(id < 99, id, raise_error('broken')) AS id"),
        )
    assert warehouse.table("silver.numbers").count() == 3


def test_written_rows_are_invisible_until_published(spark, warehouse):
    reader = Warehouse(spark, warehouse.root)
    version = warehouse.write("gold.numbers", spark.range(3))
    with pytest.raises(LookupError, match="gold.numbers"):
        reader.table("gold.numbers")
    warehouse.publish({"gold.numbers": version})
    assert reader.table("gold.numbers").count() == 3


def test_partitioned_table_supports_reads_pruning_and_compaction_across_writes(
    spark, warehouse
):
    df = spark.range(12).selectExpr(
        "date_add(DATE '2024-01-01', nullif(int(id % 3), 0)) AS day", "id"
    )
    first_version, second_version = (
        warehouse.write("sales.days", df, "day") for _ in range(2)
    )
    warehouse.publish({"sales.days": first_version.plus(second_version)})
    expected = collect_multiset(df.union(df))
    assert collect_multiset(warehouse.table("sales.days")) == expected
    assert "PartitionFilters: [isnull(day" in get_physical_plan(
        warehouse.table("sales.days").filter("day IS NULL")
    )
    warehouse.create_views("sales")
    assert collect_multiset(spark.table("sales.days")) == expected
    warehouse.compact("sales.days")
    assert collect_multiset(warehouse.table("sales.days")) == expected
    assert len(warehouse.table("sales.days").inputFiles()) == 3


def test_views_reflect_new_snapshot_and_support_empty_tables(spark, warehouse):
    warehouse.refresh("shop.good", spark.range(2))
    warehouse.create_views("shop")
    valid_version, rejected_version = warehouse.write_gated(
        "shop.good", spark.range(4), col("id") >= 0, ["id"], ["id"]
    )
    warehouse.publish({"shop.good": valid_version, "shop.bad": rejected_version})
    warehouse.create_views("shop")
    assert collect_tuples(
        spark.sql(
            "SELECT (SELECT count(id) FROM shop.good), (SELECT count(id) FROM shop.bad)"
        )
    ) == [(4, 0)]


def test_journal_rejects_append_from_stale_writer(spark, tmp_path):
    first_writer = Journal(spark, str(tmp_path))
    second_writer = Journal(spark, str(tmp_path))
    first_writer.append({"by": "first"})
    with pytest.raises(FileExistsError):
        second_writer.append({"by": "second"})
    assert second_writer.latest() == {"by": "first"}


def test_stage_materializes_rows_in_shared_checkpoint_dir(spark):
    staged_df = stage(spark.range(3).withColumn("noise", rand()))
    assert collect_multiset(staged_df) == collect_multiset(staged_df.select("*"))
    assert all(
        get_checkpoint_dir(spark).removeprefix("file:") in path
        for path in staged_df.inputFiles()
    )


def make_fake_session(master: str, settings: dict[str, str]) -> SimpleNamespace:
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_cluster_never_falls_back_to_local_checkpoint_dir():
    assert (
        get_checkpoint_dir(
            make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    assert Path(get_checkpoint_dir(make_fake_session("local[2]", {}))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_fake_session("yarn", {}))
