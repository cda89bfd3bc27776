"""A data quality gate that accepts valid order lines and quarantines the rest with their rejection reasons."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, isnull, when

from starloom.functions.measures import is_inconsistent
from starloom.functions.text import normalize_for_comparison
from starloom.operators.checks import is_misordered, make_existence_lookup
from starloom.operators.joins import Lookup, enrich
from starloom.quality.checks import SALES_DATE_ORDER
from starloom.sources.schemas import SALES_MEASURE_COLUMNS
from starloom.sources.warehouse import Warehouse

ACCEPTED_SALES = "silver.accepted_sales"
QUARANTINED_SALES = "quarantine.sales_lines"


def add_rejection_reasons(
    sales: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Add a ``reasons`` column to cleansed order lines: the violated rules, comma-separated, or an empty string."""
    enriched_df = enrich(
        sales,
        make_existence_lookup(
            Lookup(customers, "sls_cust_id", "cst_id"), "has_customer"
        ),
        make_existence_lookup(
            Lookup(
                products,
                normalize_for_comparison("sls_prd_key"),
                normalize_for_comparison("prd_key"),
            ),
            "has_product",
        ),
    )
    rejection_rules = {
        "no_order_date": isnull("sls_order_dt"),
        "date_order": is_misordered(SALES_DATE_ORDER),
        "measures": is_inconsistent(*SALES_MEASURE_COLUMNS),
        "unknown_customer": isnull("has_customer"),
        "unknown_product": isnull("has_product"),
    }
    reasons = concat_ws(
        ",",
        *(
            when(is_violated, rule_name)
            for rule_name, is_violated in rejection_rules.items()
        ),
    )
    return enriched_df.select(*sales.columns, reasons.alias("reasons"))


def apply_sales_quality_gate(
    warehouse: Warehouse, sales: DataFrame, customers: DataFrame, products: DataFrame
) -> None:
    """Overwrite the accepted and quarantine tables together, in a single pass over the sales."""
    validated_df = add_rejection_reasons(sales, customers, products)
    accepted_version, quarantined_version = warehouse.write_gated(
        ACCEPTED_SALES,
        validated_df,
        col("reasons") == "",
        sales.columns,
        validated_df.columns,
    )
    warehouse.publish(
        {ACCEPTED_SALES: accepted_version, QUARANTINED_SALES: quarantined_version}
    )
