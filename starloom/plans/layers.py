"""Access to the three layers by name, whether they are stored or derived as they are read.

Checks and reports are written against ``Layers``. So they run on a built warehouse, and just as well
on a folder of raw Parquet tables that has never been loaded.
"""

from __future__ import annotations

import copy
import threading
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from starloom.clock import YEAR_END_CLOSE, Clock
from starloom.functions.columns import with_pushdown_barrier
from starloom.operators.checks import find_duplicate_key_rows
from starloom.operators.joins import enrich
from starloom.operators.rows import project
from starloom.operators.skew import can_broadcast
from starloom.plans import gold, silver
from starloom.plans.gold import DIM_CUSTOMERS, DIM_PRODUCTS, FACT_SALES, Star
from starloom.session import run_concurrently
from starloom.sources.filesystem import Folder
from starloom.sources.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
)
from starloom.sources.scratch import stage
from starloom.sources.tables import read_table
from starloom.sources.warehouse import SNAPSHOTS_DIR, TableVersion, Warehouse

# The cleansed tables that each dimension is made from, in the order that its functions take them.
DIMENSION_INPUTS = {
    DIM_CUSTOMERS: (CUSTOMERS, DEMOGRAPHICS, LOCATIONS),
    DIM_PRODUCTS: (PRODUCTS, CATEGORIES),
}
# Through the dimensions' keys, the fact depends on their inputs too.
STAR_INPUTS = DIMENSION_INPUTS | {
    FACT_SALES: (SALES, CUSTOMERS, DEMOGRAPHICS, LOCATIONS, PRODUCTS, CATEGORIES)
}


class StaleStarSchemaError(Exception):
    """A table of the star was built from cleansed tables that have been loaded again since."""


def stale_inputs(snapshot: Mapping[str, TableVersion], name: str) -> list[str]:
    """The stored cleansed tables behind a table of the star that it was not built from, in sorted order."""
    built = snapshot.get(f"gold.{name}")
    stored = sorted(
        table for table in STAR_INPUTS[name] if f"silver.{table}" in snapshot
    )
    return [
        table
        for table in stored
        if not built or built.sources.get(table) != snapshot[f"silver.{table}"].load_id
    ]


def build_dimension(
    spark: SparkSession, name: str, silver_table: Callable[[str], DataFrame]
) -> DataFrame:
    """Either dimension, from cleansed tables that are fetched by name, side by side."""
    build = {DIM_CUSTOMERS: gold.dim_customers, DIM_PRODUCTS: gold.dim_products}[name]
    return build(*run_concurrently(spark, silver_table, DIMENSION_INPUTS[name]))


class Layers(ABC):
    """One consistent state of the bronze, silver and gold tables."""

    def __init__(self, spark: SparkSession, clock: Clock):
        self.spark = spark
        self.clock = clock

    @abstractmethod
    def bronze(self, table: str) -> DataFrame:
        """A raw table."""

    @abstractmethod
    def silver(self, table: str) -> DataFrame:
        """A cleansed table."""

    def settled(self, table: str) -> DataFrame:
        """A cleansed table that is cheap to read more than once."""
        return self.silver(table)

    def load_id(self, table: str) -> str | None:
        """Which load stored a cleansed table, if any did."""
        return None

    @abstractmethod
    def with_sales_where(self, raw_test: Column, cleansed_test: Column) -> Layers:
        """The same layers, cheap to read for the order lines that pass either test. Other lines may be missing."""

    @abstractmethod
    def dimension(self, name: str) -> DataFrame:
        """A dimension with its surrogate key."""

    @abstractmethod
    def members(self, name: str) -> DataFrame:
        """A dimension without its surrogate key."""

    @abstractmethod
    def star(self) -> Star:
        """The fact and both dimensions."""

    @abstractmethod
    def flat_sales(
        self, customer_columns: Sequence[str] = (), product_columns: Sequence[str] = ()
    ) -> DataFrame:
        """Every fact row with the chosen dimension columns. It has surrogate keys only if they are chosen."""


class StoredLayers(Layers):
    """The snapshot of a warehouse that was current when it was opened. A stale star is refused."""

    def __init__(self, warehouse: Warehouse, clock: Clock):
        super().__init__(warehouse.spark, clock)
        self._warehouse = warehouse
        self._versions = warehouse.snapshot()
        self._sales: DataFrame | None = None

    def _read(self, name: str) -> DataFrame:
        if name not in self._versions:
            raise LookupError(
                f"The warehouse at {self._warehouse.root} has no table {name}"
            )
        return self._warehouse.read(self._versions[name])

    def bronze(self, table: str) -> DataFrame:
        return self._read(f"bronze.{table}")

    def silver(self, table: str) -> DataFrame:
        return (
            self._sales
            if table == SALES and self._sales is not None
            else self._read(f"silver.{table}")
        )

    def load_id(self, table: str) -> str | None:
        return self._versions[f"silver.{table}"].load_id

    def with_sales_where(self, raw_test: Column, cleansed_test: Column) -> Layers:
        narrowed = copy.copy(self)
        narrowed._sales = stage(
            _filter_without_pushdown(self.silver(SALES), cleansed_test)
        )
        return narrowed

    def _gold(self, name: str) -> DataFrame:
        rows = self._read(f"gold.{name}")
        stale = stale_inputs(self._versions, name)
        if stale:
            raise StaleStarSchemaError(
                f"{name} was not built from the stored {', '.join(stale)}; refresh the star first"
            )
        return rows

    def dimension(self, name: str) -> DataFrame:
        return self._gold(name)

    def members(self, name: str) -> DataFrame:
        return self.dimension(name).drop(gold.SURROGATE_KEYS[name])

    def star(self) -> Star:
        return Star(
            self.dimension(DIM_CUSTOMERS),
            self.dimension(DIM_PRODUCTS),
            self._gold(FACT_SALES),
        )

    def flat_sales(
        self, customer_columns: Sequence[str] = (), product_columns: Sequence[str] = ()
    ) -> DataFrame:
        facts = self.star().flat(customer_columns, product_columns)
        return facts.select(*gold.LINE_COLUMNS, *customer_columns, *product_columns)


class DerivedLayers(Layers):
    """Layers planned on demand from a folder of raw Parquet tables."""

    def __init__(self, spark: SparkSession, data_dir: str, clock: Clock):
        super().__init__(spark, clock)
        self._data_dir = data_dir
        self._planned: dict[str, DataFrame] = {}
        self._sales: DataFrame | None = None
        self._settled: dict[str, DataFrame] = {}
        self._settling = {table: threading.Lock() for table in (CUSTOMERS, PRODUCTS)}

    def bronze(self, table: str) -> DataFrame:
        if table == SALES and self._sales is not None:
            return self._sales
        return read_table(self.spark, self._data_dir, table)

    def silver(self, table: str) -> DataFrame:
        if table in self._settled:
            return self._settled[table]
        if table not in self._planned:
            self._planned[table] = silver.cleanse(table, self.bronze(table), self.clock)
        return self._planned[table]

    def settled(self, table: str) -> DataFrame:
        """Cleansing customers and products takes a shuffle. Unless they are small, it is done once and stored."""
        if table in self._settling:
            with self._settling[table]:
                if table not in self._settled:
                    rows = self.silver(table)
                    self._settled[table] = (
                        rows if can_broadcast(self.bronze(table)) else stage(rows)
                    )
        return self.silver(table)

    def with_sales_where(self, raw_test: Column, cleansed_test: Column) -> Layers:
        lines = silver.sales(
            self.bronze(SALES).withColumns({"raw": struct("*"), "raw_passes": raw_test})
        )
        narrowed = copy.copy(self)
        narrowed._planned = {
            name: rows for name, rows in self._planned.copy().items() if name != SALES
        }
        narrowed._sales = stage(
            _filter_without_pushdown(lines, col("raw_passes") | cleansed_test).select(
                "raw.*"
            )
        )
        return narrowed

    def dimension(self, name: str) -> DataFrame:
        if name not in self._planned:
            self._planned[name] = build_dimension(self.spark, name, self.settled)
        return self._planned[name]

    def members(self, name: str) -> DataFrame:
        merge = {
            DIM_CUSTOMERS: gold.merge_customers,
            DIM_PRODUCTS: gold.merge_products,
        }[name]
        return merge(*map(self.settled, DIMENSION_INPUTS[name]))

    def star(self) -> Star:
        customers, products = run_concurrently(
            self.spark, self.dimension, DIMENSION_INPUTS
        )
        return Star(
            customers,
            products,
            gold.fact_sales(self.silver(SALES), products, customers),
        )

    def flat_sales(
        self, customer_columns: Sequence[str] = (), product_columns: Sequence[str] = ()
    ) -> DataFrame:
        """Joins on the business keys, which spares joining the lines to each dimension twice."""
        needs = [
            (DIM_CUSTOMERS, "customer_id", customer_columns),
            (DIM_PRODUCTS, "product_number", product_columns),
        ]
        customers, products = run_concurrently(
            self.spark, lambda need: self._least_of(*need), needs
        )
        lines = enrich(
            self.silver(SALES),
            gold.build_product_lookup(products, product_columns),
            gold.build_customer_lookup(customers, customer_columns),
        )
        return project(
            lines,
            gold.LINE_COLUMNS
            | {name: name for name in (*customer_columns, *product_columns)},
        )

    def _least_of(
        self, name: str, business_key: str, columns: Sequence[str]
    ) -> DataFrame:
        """The least of a dimension that gives the lines these columns and repeats them as the fact does."""
        if gold.SURROGATE_KEYS[name] in columns:
            return self.dimension(name)
        members = stage(self.members(name).select(sorted({business_key, *columns})))
        if columns or can_broadcast(members):
            return members
        return stage(find_duplicate_key_rows(members, business_key))


def _filter_without_pushdown(rows: DataFrame, test: Column) -> DataFrame:
    return (
        rows.withColumn("_passes", with_pushdown_barrier(test))
        .filter("_passes")
        .drop("_passes")
    )


def open_layers(
    spark: SparkSession, data_dir: str, clock: Clock = YEAR_END_CLOSE
) -> Layers:
    """Open the root of a warehouse, or a folder of raw Parquet tables."""
    if Folder(spark, data_dir).has(SNAPSHOTS_DIR):
        return StoredLayers(Warehouse(spark, data_dir), clock)
    return DerivedLayers(spark, data_dir, clock)
