"""The star schema: customer and product dimensions, and the sales fact table that references them."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from starloom.functions.columns import ColumnOrName
from starloom.functions.text import normalize_for_comparison, coalesce_known
from starloom.operators.joins import Lookup, enrich, enrich_stored
from starloom.operators.ordering import with_row_number
from starloom.operators.rows import project
from starloom.operators.versions import filter_current_versions

DIM_CUSTOMERS = "dim_customers"
DIM_PRODUCTS = "dim_products"
FACT_SALES = "fact_sales"

# Cleansed order lines appended by a stream, and the same lines with the published dimensions' surrogate keys.
STREAMED_LINES = "streaming.order_lines"
STREAMED_FACTS = "streaming.fact_sales"

SURROGATE_KEYS = {DIM_CUSTOMERS: "customer_key", DIM_PRODUCTS: "product_key"}

# Mappings from gold column names to their silver source columns.
CUSTOMER_COLUMNS = {
    "customer_id": "cst_id",
    "customer_number": "cst_key",
    "first_name": "cst_firstname",
    "last_name": "cst_lastname",
    "country": "cntry",
    "marital_status": "cst_marital_status",
    "gender": "cst_gndr",
    "birthdate": "bdate",
    "create_date": "cst_create_date",
}
PRODUCT_COLUMNS = {
    "product_id": "prd_id",
    "product_number": "prd_key",
    "product_name": "prd_nm",
    "category_id": "cat_id",
    "category": "cat",
    "subcategory": "subcat",
    "maintenance_required": "maintenance",
    "cost": "prd_cost",
    "product_line": "prd_line",
    "start_date": "prd_start_dt",
}
LINE_COLUMNS = {
    "order_number": "sls_ord_num",
    "order_date": "sls_order_dt",
    "shipping_date": "sls_ship_dt",
    "due_date": "sls_due_dt",
    "sales_amount": "sls_sales",
    "quantity": "sls_quantity",
    "price": "sls_price",
}


def build_erp_customer_lookup(
    erp_table: DataFrame, columns: Sequence[ColumnOrName]
) -> Lookup:
    """Build the lookup that joins silver CRM customers to a silver ERP table on the normalized customer number."""
    return Lookup(
        erp_table,
        normalize_for_comparison("cst_key"),
        normalize_for_comparison("cid"),
        columns,
    )


def build_product_lookup(
    products: DataFrame, columns: Sequence[ColumnOrName]
) -> Lookup:
    """Build the lookup that joins order lines to current product versions on the normalized product number."""
    return Lookup(
        products,
        normalize_for_comparison("sls_prd_key"),
        normalize_for_comparison("product_number"),
        columns,
    )


def build_customer_lookup(
    customers: DataFrame, columns: Sequence[ColumnOrName]
) -> Lookup:
    """Build the lookup that joins order lines to customers on the customer id."""
    return Lookup(customers, "sls_cust_id", "customer_id", columns)


def merge_customers(
    customers: DataFrame,
    demographics: DataFrame,
    locations: DataFrame,
    join: Callable[..., DataFrame] = enrich,
) -> DataFrame:
    """Build the customer dimension without its surrogate key. Gender comes from the CRM, falling back to the ERP.

    A customer number duplicated in the ERP produces duplicate customer rows, which the fan-out report lists.
    When every column is needed, ``enrich_stored`` is the cheaper ``join``.
    """
    crm_df = customers.select(
        *(name for name in customers.columns if name in CUSTOMER_COLUMNS.values())
    )
    joined_df = join(
        crm_df,
        build_erp_customer_lookup(demographics, ["bdate", "gen"]),
        build_erp_customer_lookup(locations, ["cntry"]),
    )
    return project(
        joined_df, CUSTOMER_COLUMNS | {"gender": coalesce_known("cst_gndr", "gen")}
    )


def merge_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Build the product dimension without its surrogate key by joining current versions to their ERP category."""
    category_lookup = Lookup(
        categories,
        normalize_for_comparison("cat_id"),
        normalize_for_comparison("id"),
        ["cat", "subcat", "maintenance"],
    )
    return project(
        enrich(filter_current_versions(products, "prd_end_dt"), category_lookup),
        PRODUCT_COLUMNS,
    )


def dim_customers(
    customers: DataFrame, demographics: DataFrame, locations: DataFrame
) -> DataFrame:
    """Build the customer dimension, with surrogate keys 1..N ordered by customer id."""
    merged_df = merge_customers(customers, demographics, locations, enrich_stored)
    return with_row_number(
        merged_df, ["customer_id", "country", "gender", "birthdate"], "customer_key"
    )


def dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Build the product dimension, with surrogate keys 1..N ordered by product id and product number."""
    product_id, *attributes = PRODUCT_COLUMNS
    order_by = [product_id, normalize_for_comparison("product_number"), *attributes]
    return with_row_number(
        merge_products(products, categories), order_by, "product_key"
    )


def fact_sales(
    sales: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Build the sales fact table by replacing the business keys of cleansed order lines with surrogate keys.

    Columns in ``keep`` are passed through. Unmatched lines are retained with a null surrogate key.
    """
    business_keys = "sls_prd_key", "sls_cust_id"
    lines_df = sales.select(
        *dict.fromkeys([*LINE_COLUMNS.values(), *business_keys, *keep])
    )
    lookups = build_product_lookup(products, ["product_key"]), build_customer_lookup(
        customers, ["customer_key"]
    )
    joined_df = enrich_stored(
        lines_df,
        *lookups,
        spent=[None if name in keep else name for name in business_keys],
    )
    order_number, *detail_columns = LINE_COLUMNS
    renamed_df = joined_df.withColumnsRenamed(
        {source: name for name, source in LINE_COLUMNS.items()}
    )
    return renamed_df.select(
        order_number, "product_key", "customer_key", *detail_columns, *keep
    )


@dataclass(frozen=True)
class Star:
    """A fact table and the two dimensions that its surrogate keys reference."""

    customers: DataFrame
    products: DataFrame
    sales: DataFrame

    def flat(
        self, customer_columns: Sequence[str] = (), product_columns: Sequence[str] = ()
    ) -> DataFrame:
        """Return every fact row, denormalized with the requested customer and product columns."""
        join_specs = [
            (self.customers, "customer_key", customer_columns),
            (self.products, "product_key", product_columns),
        ]
        lookups = [
            Lookup(dim_df, key, key, [name for name in columns if name != key])
            for dim_df, key, columns in join_specs
        ]
        return enrich_stored(
            self.sales, *(lookup for lookup in lookups if lookup.columns)
        )
