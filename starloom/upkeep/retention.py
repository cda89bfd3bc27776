"""Erase long-inactive customers from all three layers, keeping their sales with a null customer id."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnull, lit, struct, when

from starloom.clock import Clock
from starloom.identity.golden import (
    build_erp_profiles,
    link_customer_records,
    normalize_customer_number,
)
from starloom.operators.checks import make_existence_lookup
from starloom.operators.joins import Lookup, enrich_stored
from starloom.operators.skew import skew_join
from starloom.plans import build
from starloom.plans.layers import STAR_INPUTS, Layers, StoredLayers
from starloom.plans.loads import Load
from starloom.plans.silver import cleanse
from starloom.sources.schemas import (
    CUSTOMERS,
    DEMOGRAPHICS,
    EXTRACT_SCHEMAS,
    LOCATIONS,
    SALES,
)
from starloom.sources.scratch import stage
from starloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

ERASED_TABLES = (
    *(
        f"{layer}.{table}"
        for layer in ("bronze", "silver")
        for table in EXTRACT_SCHEMAS
    ),
    *(f"gold.{name}" for name in STAR_INPUTS),
)


def erase_inactive_customers(
    warehouse: Warehouse, cutoff: date, clock: Clock
) -> list[str]:
    """Erase customers whose latest record or order is dated before ``cutoff``. Customers with no dates are kept.

    A customer comprises all records that resolve to one golden record. The three layers are published atomically,
    and the audit log holds only counts. Superseded folders are deleted if this ``Warehouse`` instance wrote them.

    Returns the paths that may still hold erased records, for the operator to remove: folders from earlier
    runs, which the library never deletes, and tables outside the three layers, such as stored findings.
    The erasure is complete only once that list is empty.
    """
    with Load(warehouse, "erase_lapsed_customers", clock).pin(
        cutoff=cutoff.isoformat()
    ) as load:
        layers = StoredLayers(warehouse, clock)
        read_retained = _build_retained_reader(
            layers, _find_inactive_records(layers, cutoff)
        )
        build.write_silver_and_gold(
            load,
            lambda table: load.store(
                f"bronze.{table}",
                lambda: read_retained(table),
                read=layers.bronze(table),
            ),
        )
    warehouse.discard_own_unused()
    other_versions = [
        version
        for name, version in warehouse.snapshot().items()
        if name not in ERASED_TABLES
    ]
    residual_paths = warehouse.unused_folders() + [
        f"{warehouse.root}/{folder}"
        for version in other_versions
        for folder in version.folders
    ]
    if residual_paths:
        log.warning(
            "The erasure is not complete: %d folders may still hold erased records",
            len(residual_paths),
        )
    return residual_paths


def _find_inactive_records(layers: Layers, cutoff: date) -> DataFrame:
    """Return inactive customers' CRM records, with ``cst_id``, the normalized ``number`` and the full ``record``."""
    cleansed_dfs = {
        table: cleanse(table, layers.bronze(table), layers.clock)
        for table in (DEMOGRAPHICS, LOCATIONS, SALES)
    }
    profiles_df = stage(
        build_erp_profiles(cleansed_dfs[DEMOGRAPHICS], cleansed_dfs[LOCATIONS])
    )
    linked_df = link_customer_records(
        layers.bronze(CUSTOMERS).withColumn("record", struct("*")), profiles_df
    )
    last_order_df = (
        cleansed_dfs[SALES]
        .groupBy(col("sls_cust_id").alias("cst_id"))
        .agg(F.max("sls_order_dt").alias("ordered"))
    )
    last_active = greatest("cst_create_date", "ordered").alias("active")
    with_orders_df = skew_join(linked_df, stage(last_order_df), "cst_id", "left")
    activity_df = stage(
        with_orders_df.select("person", "cst_id", "number", "record", last_active)
    )
    inactive_df = (
        activity_df.groupBy("person")
        .agg(F.max("active").alias("active"))
        .filter(col("active") < lit(cutoff))
    )
    return stage(skew_join(activity_df, inactive_df, "person", "semi"))


def _build_retained_reader(
    layers: Layers, inactive_df: DataFrame
) -> Callable[[str], DataFrame]:
    join_keys = {CUSTOMERS: ("record", struct("*"))}
    join_keys |= dict.fromkeys(
        (DEMOGRAPHICS, LOCATIONS), ("number", normalize_customer_number("cid"))
    )

    def read_retained(table: str) -> DataFrame:
        bronze_df = layers.bronze(table)
        if table == SALES:
            flagged_df = enrich_stored(
                bronze_df,
                make_existence_lookup(
                    Lookup(inactive_df, "sls_cust_id", "cst_id"), "erased"
                ),
            )
            return flagged_df.withColumn(
                "sls_cust_id", when(isnull("erased"), col("sls_cust_id"))
            ).drop("erased")
        if table in join_keys:
            key_name, key_expr = join_keys[table]
            return skew_join(
                bronze_df.withColumn(key_name, key_expr), inactive_df, key_name, "anti"
            ).drop(key_name)
        return bronze_df

    return read_retained
