"""An incremental batch looks up surrogate keys only for changed orders and copies the rest of the fact table."""

from __future__ import annotations
from functools import partial
from starloom.sources.schemas import CUSTOMERS, EXTRACT_SCHEMAS, PRODUCTS, SALES
from starloom.sources.tables import read_table
from tests.support import collect_multiset


def test_chunked_table_rewrite_does_not_drop_or_duplicate_rows(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("starloom.sources.warehouse.SORTED_BYTES_PER_TASK", 1)
    df = spark.range(30).selectExpr("id", "int(id % 3) AS part")
    write = partial(warehouse.write, "silver.numbers", partition_by="part")
    revised_version = warehouse.write_revised(
        write(df),
        lambda existing_df: existing_df.filter("id >= 10"),
        df.filter("id < 5"),
        write,
    )
    assert len(revised_version.writes()) == 3
    assert collect_multiset(warehouse.read(revised_version)) == collect_multiset(
        df.filter("id < 5 OR id >= 10")
    )
