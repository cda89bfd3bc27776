"""Explicit schemas for the source tables and the cleansed layer. No types are inferred and all columns are nullable."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

CUSTOMERS = "crm_cust_info"
PRODUCTS = "crm_prd_info"
SALES = "crm_sales_details"
DEMOGRAPHICS = "erp_cust_az12"
LOCATIONS = "erp_loc_a101"
CATEGORIES = "erp_px_cat_g1v2"

CUSTOMER_CHANGES = "crm_cust_delta"
PRODUCT_CHANGES = "crm_prd_delta"
SALES_CHANGES = "crm_sales_delta"
ARCHIVED_LINES = "extract_lines"

CRM_TABLES = (CUSTOMERS, PRODUCTS, SALES)
CHANGE_TABLES = {
    CUSTOMERS: CUSTOMER_CHANGES,
    PRODUCTS: PRODUCT_CHANGES,
    SALES: SALES_CHANGES,
}

# Maximum length, in characters, of a string column in an extract.
MAX_TEXT_LENGTH = 50

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_DATE = DateType()
_MOMENT = TimestampNTZType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Schemas of the six extracts, with columns in file order.
EXTRACT_SCHEMAS = {
    CUSTOMERS: _build_schema(
        cst_id=_LONG,
        cst_key=_TEXT,
        cst_firstname=_TEXT,
        cst_lastname=_TEXT,
        cst_marital_status=_TEXT,
        cst_gndr=_TEXT,
        cst_create_date=_DATE,
    ),
    PRODUCTS: _build_schema(
        prd_id=_LONG,
        prd_key=_TEXT,
        prd_nm=_TEXT,
        prd_cost=_INT,
        prd_line=_TEXT,
        prd_start_dt=_MOMENT,
        prd_end_dt=_MOMENT,
    ),
    SALES: _build_schema(
        sls_ord_num=_TEXT,
        sls_prd_key=_TEXT,
        sls_cust_id=_LONG,
        sls_order_dt=_INT,
        sls_ship_dt=_INT,
        sls_due_dt=_INT,
        sls_sales=_INT,
        sls_quantity=_INT,
        sls_price=_INT,
    ),
    DEMOGRAPHICS: _build_schema(cid=_TEXT, bdate=_DATE, gen=_TEXT),
    LOCATIONS: _build_schema(cid=_TEXT, cntry=_TEXT),
    CATEGORIES: _build_schema(id=_TEXT, cat=_TEXT, subcat=_TEXT, maintenance=_TEXT),
}

# File name prefix of each extract, followed by an optional sequence number and ".csv".
FILE_STEMS = {
    CUSTOMERS: "cust_info",
    PRODUCTS: "prd_info",
    SALES: "sales_details",
    DEMOGRAPHICS: "cust_az12",
    LOCATIONS: "loc_a101",
    CATEGORIES: "px_cat_g1v2",
}

SALES_DATE_COLUMNS = ("sls_order_dt", "sls_ship_dt", "sls_due_dt")
SALES_MEASURE_COLUMNS = ("sls_sales", "sls_quantity", "sls_price")
LOAD_TIMESTAMP_COLUMN = "dwh_create_date"


def _build_cleansed_schema(table: str, **type_overrides: DataType) -> StructType:
    return _build_schema(
        **{column.name: column.dataType for column in EXTRACT_SCHEMAS[table]}
        | type_overrides
        | {LOAD_TIMESTAMP_COLUMN: _MOMENT}
    )


# Cleansed layer schemas. Each extends its extract schema with the load timestamp and may override column types.
CLEANSED_SCHEMAS = {
    CUSTOMERS: _build_cleansed_schema(CUSTOMERS),
    PRODUCTS: _build_schema(
        prd_id=_LONG,
        cat_id=_TEXT,
        prd_key=_TEXT,
        prd_nm=_TEXT,
        prd_cost=_INT,
        prd_line=_TEXT,
        prd_start_dt=_DATE,
        prd_end_dt=_DATE,
        **{LOAD_TIMESTAMP_COLUMN: _MOMENT},
    ),
    SALES: _build_cleansed_schema(
        SALES,
        sls_order_dt=_DATE,
        sls_ship_dt=_DATE,
        sls_due_dt=_DATE,
        sls_sales=_LONG,
        sls_price=_LONG,
    ),
    DEMOGRAPHICS: _build_cleansed_schema(DEMOGRAPHICS),
    LOCATIONS: _build_cleansed_schema(LOCATIONS),
    CATEGORIES: _build_cleansed_schema(CATEGORIES),
}


def _build_batched_schema(table: str) -> StructType:
    return StructType([*EXTRACT_SCHEMAS[table].fields, StructField("batch_no", _INT)])


TABLE_SCHEMAS = EXTRACT_SCHEMAS | {
    CUSTOMER_CHANGES: _build_batched_schema(CUSTOMERS),
    PRODUCT_CHANGES: _build_batched_schema(PRODUCTS),
    SALES_CHANGES: _build_batched_schema(SALES),
    ARCHIVED_LINES: _build_schema(
        line_id=_LONG,
        source_table=_TEXT,
        file_name=_TEXT,
        line_no=_LONG,
        line_text=_TEXT,
    ),
}
