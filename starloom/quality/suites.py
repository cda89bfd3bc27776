"""Running the checks as suites, and storing their findings in the warehouse's ``quality`` layer."""

from __future__ import annotations

import threading
from collections.abc import Callable, Mapping
from functools import cache, partial

from pyspark.sql import DataFrame

from starloom.plans.gold import Star
from starloom.plans.layers import Layers
from starloom.quality import checks
from starloom.session import Result, run_concurrently
from starloom.sources.schemas import CUSTOMERS, PRODUCTS
from starloom.sources.tables import from_records
from starloom.sources.warehouse import TableVersion, Warehouse

QueryBuilders = Mapping[str, Callable[[], DataFrame]]

_SUMMARY_SCHEMA = (
    "check_name string, rows_checked bigint, violations bigint, passed boolean"
)

SALES_CHECKS = (checks.sales_measures, checks.sales_date_order, checks.raw_due_date)
OTHER_CHECKS = (
    checks.customer_id,
    checks.customer_key_padding,
    checks.product_id,
    checks.product_name_padding,
    checks.product_cost,
    checks.product_interval,
    checks.birthdate,
    checks.category_padding,
)


def run_suite(
    warehouse: Warehouse,
    suite: str,
    findings: QueryBuilders,
    profiles: QueryBuilders | None = None,
    checked: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Store each check's findings and each profile as ``quality.<name>``, and return the stored summary.

    All checks run side by side, whatever the others find. One that cannot run counts as failed, and
    its error is raised once everything else is stored. ``checked`` gives each check's input, to be
    counted as ``rows_checked``.
    """
    plans = {**findings, **(profiles or {})}
    results = {name: {"check_name": name, "passed": False} for name in findings}
    versions: dict[str, TableVersion] = {}

    def run(name: str) -> None:
        version = versions[f"quality.{name}"] = warehouse.write(
            f"quality.{name}", plans[name]()
        )
        if name in findings:
            violations = warehouse.count(version)
            results[name] |= {"violations": violations, "passed": violations == 0}
        if checked:
            results[name]["rows_checked"] = checked[name].count()

    summary = f"quality.{suite}_summary"
    try:
        run_concurrently(warehouse.spark, run, plans)
    finally:
        rows = from_records(
            warehouse.spark, results.values(), _SUMMARY_SCHEMA
        ).coalesce(1)
        versions[summary] = warehouse.write(
            summary, rows if checked else rows.drop("rows_checked")
        )
        warehouse.publish(versions)
    return warehouse.table(summary)


def _once(compute: Callable[[], Result]) -> Callable[[], Result]:
    """A step that several checks need. The first to ask computes it, while checks that do not need it go ahead."""
    lock = threading.Lock()
    remembered = cache(compute)

    def result() -> Result:
        with lock:
            return remembered()

    return result


def _build_silver_queries(layers: Layers) -> tuple[QueryBuilders, QueryBuilders]:
    """Findings and profiles. One pass over the sales serves their checks; customers and products are cleansed once."""

    @_once
    def settled() -> Layers:
        run_concurrently(layers.spark, layers.settled, [CUSTOMERS, PRODUCTS])
        return layers

    def plan(
        check: Callable[[Layers], DataFrame], source: Callable[[], Layers]
    ) -> Callable[[], DataFrame]:
        return lambda: check(source())

    suspects = _once(partial(checks.with_suspect_sales, layers))
    findings = {check.__name__: plan(check, suspects) for check in SALES_CHECKS}
    findings |= {check.__name__: plan(check, settled) for check in OTHER_CHECKS}
    return findings, {"coded_values": plan(checks.all_coded_values, settled)}


def _build_gold_queries(star: Callable[[], Star]) -> QueryBuilders:
    return {
        "fact_orphans": lambda: checks.fact_orphans(star()),
        "dim_customer_key": lambda: checks.find_duplicate_surrogate_keys(
            star().customers
        ),
        "dim_product_key": lambda: checks.find_duplicate_surrogate_keys(
            star().products
        ),
    }


def run_silver_checks(layers: Layers, warehouse: Warehouse) -> DataFrame:
    """Run the eleven checks of the cleansed layer, and profile its coded columns."""
    return run_suite(warehouse, "silver", *_build_silver_queries(layers))


def run_gold_checks(star: Star, warehouse: Warehouse) -> DataFrame:
    """Run the three integrity checks of the star."""
    checked = {
        "fact_orphans": star.sales,
        "dim_customer_key": star.customers,
        "dim_product_key": star.products,
    }
    return run_suite(
        warehouse, "gold", _build_gold_queries(lambda: star), checked=checked
    )


def run_all_checks(layers: Layers, warehouse: Warehouse) -> DataFrame:
    """Run the checks of both layers as one suite."""
    findings, profiles = _build_silver_queries(layers)
    return run_suite(
        warehouse,
        "warehouse",
        {**_build_gold_queries(_once(layers.star)), **findings},
        profiles,
    )
