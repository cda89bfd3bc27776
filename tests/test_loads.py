"""End-to-end load tests covering reports, audit logging, failures and suspended loads."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime
from functools import partial

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error

from starloom.clock import YEAR_END_CLOSE, Clock
from starloom.plans import build, jobs, strict
from starloom.plans.bronze import REJECTED_LINES, RejectLimitExceededError
from starloom.plans.loads import InputChangedError, Load, read_audit_log, unused_folders
from starloom.plans.silver import Rules
from starloom.quality.suites import run_suite
from starloom.sources.extracts import restore_delivery_to_scratch
from starloom.sources.schemas import (
    CRM_TABLES,
    CUSTOMERS,
    EXTRACT_SCHEMAS,
    LOCATIONS,
    SALES,
    SALES_CHANGES,
    TABLE_SCHEMAS,
)
from starloom.sources.tables import read_table
from starloom.sources.warehouse import Warehouse
from tests.support import collect_multiset, create_df, collect_tuples

SILVER_ENTITIES = [
    "customers",
    "products",
    "sales",
    "demographics",
    "locations",
    "categories",
]
SILVER_DEFINITION_NAMES = {
    f"silver.{table}": f"silver_{name}"
    for table, name in zip(EXTRACT_SCHEMAS, SILVER_ENTITIES)
}
GOLD_TABLES = ["dim_customers", "dim_products", "fact_sales"]
PARSERS_BY_TYPE = {
    "int": int,
    "bigint": int,
    "date": date.fromisoformat,
    "timestamp_ntz": datetime.fromisoformat,
}


def make_failing_reader(failing_table: str, reader):
    def read(name: str):
        df = reader(name)
        error_col = raise_error("disk on fire").cast("string")
        return df.withColumn(df.columns[-1], error_col) if name == failing_table else df

    return read


@pytest.fixture
def raw(spark, odd_dir):
    return partial(read_table, spark, odd_dir)


def test_exceeding_reject_limit_fails_bronze_load_and_keeps_snapshot(
    spark, odd_dir, empty_dir, warehouse
):
    jobs.load_bronze(spark, empty_dir, warehouse)
    before = warehouse.snapshot()
    with pytest.raises(RejectLimitExceededError):
        build.refresh_bronze(
            warehouse,
            restore_delivery_to_scratch(spark, odd_dir, *EXTRACT_SCHEMAS),
            YEAR_END_CLOSE,
            max_rejects=3,
        )
    assert warehouse.snapshot() == before
    assert (
        read_audit_log(warehouse)
        .filter("table_name IS NULL AND error LIKE 'TooManyRejects%'")
        .count()
        == 1
    )


def test_missing_extract_fails_bronze_load(tmp_path, warehouse):
    (tmp_path / "cust_info.csv").write_text("header\n")
    with pytest.raises(FileNotFoundError, match="prd_info.csv"):
        build.refresh_bronze(warehouse, str(tmp_path), YEAR_END_CLOSE)
    assert warehouse.snapshot() == {}


def test_no_tables_are_published_when_one_fails(raw, warehouse):
    build.refresh_silver(warehouse, YEAR_END_CLOSE, raw)
    before = warehouse.snapshot()
    with pytest.raises(PySparkException, match="disk on fire"):
        build.refresh_silver(
            warehouse, YEAR_END_CLOSE, make_failing_reader(LOCATIONS, raw)
        )
    assert warehouse.snapshot() == before
    failures_df = read_audit_log(warehouse).filter(
        "status = 'failed' AND error LIKE '%disk on fire%'"
    )
    assert collect_multiset(failures_df.select("table_name")) == Counter(
        [(LOCATIONS,), (None,)]
    )


def test_load_timestamp_and_cleansing_use_injected_clock(spark, odd_dir):
    clock = Clock(datetime(2030, 5, 6, 7, 8, 9), date(1986, 1, 1))
    silver_df = jobs.silver_demographics(spark, odd_dir, clock=clock)
    assert collect_tuples(silver_df.groupBy("dwh_create_date").agg(F.max("bdate"))) == [
        (clock.run_time, clock.as_of)
    ]


def test_strict_refresh_raises_logs_failure_and_keeps_last_good_version(
    spark, warehouse
):
    row = ("SO1", "P1", 1, 20240229, 0, None, 10, 1, 10)
    strict.refresh_sales_strict(
        warehouse, create_df(spark, [row], EXTRACT_SCHEMAS[SALES]), YEAR_END_CLOSE
    )
    invalid_df = create_df(
        spark, [row, (*row[:5], 20230231, *row[6:])], EXTRACT_SCHEMAS[SALES]
    )
    with pytest.raises(strict.InvalidDateError, match="20230231"):
        strict.refresh_sales_strict(warehouse, invalid_df, YEAR_END_CLOSE)
    assert warehouse.table(strict.SILVER_SALES_TABLE).count() == 1
    assert (
        read_audit_log(warehouse)
        .filter(f"table_name = '{SALES}' AND error LIKE '%20230231%'")
        .count()
        == 1
    )


def test_suite_persists_other_results_when_one_check_raises(spark, warehouse):
    checks = {
        "broken": lambda: spark.table("missing"),
        "failing": lambda: spark.range(2),
        "fine": lambda: spark.range(0),
    }
    with pytest.raises(PySparkException, match="missing"):
        run_suite(warehouse, "trial", checks)
    assert collect_multiset(warehouse.table("quality.trial_summary")) == Counter(
        [("broken", None, False), ("failing", 2, False), ("fine", 0, True)]
    )
    assert warehouse.table("quality.failing").count() == 2


def test_loading_one_extract_preserves_rejects_from_other_extracts(
    spark, odd_dir, empty_dir, warehouse
):
    jobs.load_bronze(spark, odd_dir, warehouse)
    other_rejects = collect_multiset(
        warehouse.table(REJECTED_LINES).filter(col("table_name") != SALES)
    )
    jobs.bronze_sales_ingest(spark, empty_dir, warehouse)
    assert (
        collect_multiset(warehouse.table(REJECTED_LINES)) == other_rejects != Counter()
    )


def test_only_superseded_and_orphaned_folders_are_unused(spark, warehouse):
    superseded, orphaned = (
        warehouse.write("silver.numbers", spark.range(3)) for _ in range(2)
    )
    warehouse.publish({"silver.numbers": superseded})
    warehouse.refresh("silver.numbers", spark.range(4))
    warehouse.publish(
        {
            "silver.parts": warehouse.write(
                "silver.parts", spark.range(2).withColumn("x", lit(1)), "id"
            )
        }
    )
    with Load(warehouse, "nightly", YEAR_END_CLOSE) as load:
        load.store("silver.numbers", lambda: spark.range(5))
        load.suspend("night window closed")
    expected = [
        f"{warehouse.root}/{version.folders[0]}" for version in (superseded, orphaned)
    ]
    assert unused_folders(warehouse) == sorted(expected)


def test_resume_fails_when_input_files_or_rules_change(
    spark, raw, empty_dir, warehouse
):
    with Load(warehouse, build.REFINE_JOB, YEAR_END_CLOSE).pin(
        price_rule="standard"
    ) as initial_load:
        build.write_silver(initial_load, raw, [LOCATIONS])
        initial_load.suspend("night window closed")
    with pytest.raises(InputChangedError, match="price_rule standard"):
        build.run_silver_and_gold_load(
            Load.resume(warehouse, build.REFINE_JOB),
            raw,
            Rules(price_rule="consistent"),
        )
    with pytest.raises(InputChangedError, match=LOCATIONS):
        build.run_silver_and_gold_load(
            Load.resume(warehouse, build.REFINE_JOB),
            partial(read_table, spark, empty_dir),
        )
    assert warehouse.snapshot() == {}


def test_subsequent_strict_run_reports_currently_published_batch(spark, warehouse):
    def run_batch(batch_no: int, due_date: int) -> list[tuple]:
        batch_df = create_df(
            spark,
            [("SO1", "P1", 1, 0, 0, due_date, 10, 1, 10, batch_no)],
            TABLE_SCHEMAS[SALES_CHANGES],
        )
        return collect_tuples(
            strict.refresh_each_delivery(
                Warehouse(spark, warehouse.root), batch_df, YEAR_END_CLOSE
            )
        )

    assert run_batch(1, 20240229) == [(1, 1, 0, "ok", 1, 1)]
    assert run_batch(2, 20230229) == [(2, 1, 1, "failed", 1, 1)]
