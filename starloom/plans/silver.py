"""The silver (cleansed) layer: one DataFrame transformation per extract.

Only customers and products require a shuffle. The other four, including the large sales table, are a
single projection each. Extra input columns, such as a batch number, pass through.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct

from starloom.clock import Clock
from starloom.functions.columns import any_of, fill_null
from starloom.functions.dates import (
    OnInvalid,
    as_date,
    parse_int_date,
    is_invalid_calendar_date,
    nullify_future_date,
)
from starloom.functions.measures import PriceRule, derive_price, repair_amount
from starloom.functions.text import (
    canonicalize,
    decode,
    normalize_for_comparison,
    remove_characters,
    split_key,
    strip_prefix,
)
from starloom.operators.rows import require_keys, add_load_timestamp, trim_columns
from starloom.operators.versions import close_intervals, latest
from starloom.sources import schemas
from starloom.sources.schemas import SALES_DATE_COLUMNS, SALES_MEASURE_COLUMNS

# Mappings from source system codes and spellings to warehouse labels.
MARITAL_STATUSES = {"S": "Single", "M": "Married"}
CRM_GENDERS = {"F": "Female", "M": "Male"}
ERP_GENDERS = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}
PRODUCT_LINES = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}
COUNTRIES = {"DE": "Germany", "US": "United States", "USA": "United States"}

# Source key formats: the prefix and separator in ERP customer numbers, and the length of the
# category id at the start of a CRM product key.
ERP_PREFIX = "NAS"
ERP_SEPARATOR = "-"
CATEGORY_ID_LENGTH = 5

# Raw columns that break ties between records with equal dates, so results never depend on row order.
CUSTOMER_ATTRIBUTES = (
    "cst_key",
    "cst_firstname",
    "cst_lastname",
    "cst_marital_status",
    "cst_gndr",
)


@dataclass(frozen=True)
class Rules:
    """Whether an invalid sales date becomes null or fails the load, and how prices are repaired."""

    date_rule: OnInvalid = "null"
    price_rule: PriceRule = "standard"


class InvalidDateError(ValueError):
    """Raised when a delivery has date-length integers that are not valid calendar dates.

    ``bad_lines`` is the number of affected lines.
    """

    def __init__(self, bad_lines: int, example: dict):
        super().__init__(
            f"{bad_lines} lines have an impossible date, such as {example}"
        )
        self.bad_lines = bad_lines


def has_invalid_date() -> Column:
    """Return whether a raw order line has any invalid calendar date, such as 20230231."""
    return any_of(is_invalid_calendar_date(name) for name in SALES_DATE_COLUMNS)


def validate_sales_dates(raw_sales: DataFrame) -> None:
    """Raise ``InvalidDateError`` if any line has an invalid calendar date.

    The check is cheap because it reads only the three date columns.
    """
    invalid_count, example = (
        raw_sales.filter(has_invalid_date())
        .agg(count("*"), F.min(struct(*SALES_DATE_COLUMNS)))
        .first()
    )
    if invalid_count:
        raise InvalidDateError(invalid_count, example.asDict())


def get_latest_customers(
    df: DataFrame, order_by: Sequence[str] = ("cst_create_date",)
) -> DataFrame:
    """Return the latest record for each customer, unmodified. Records with a null id are dropped."""
    return latest(
        require_keys(df, ["cst_id"]), ["cst_id"], order_by, CUSTOMER_ATTRIBUTES
    )


def standardise_customers(df: DataFrame) -> DataFrame:
    """Trim the names and decode marital status and gender."""
    return trim_columns(df, ["cst_firstname", "cst_lastname"]).withColumns(
        {
            "cst_marital_status": decode("cst_marital_status", MARITAL_STATUSES),
            "cst_gndr": decode("cst_gndr", CRM_GENDERS),
        }
    )


def customers(raw: DataFrame) -> DataFrame:
    """Deduplicate and cleanse customers, returning one row per customer id."""
    return standardise_customers(get_latest_customers(raw))


def product_number() -> Column:
    """Extract the product number, the join key used by sales, from a raw product key."""
    return split_key("prd_key", CATEGORY_ID_LENGTH)[1]


def rebuild_product_intervals(raw: DataFrame) -> DataFrame:
    """Replace each raw version's unreliable end date with one derived from the next version's start.

    Versions are partitioned by the full raw key, so a product that changes category starts a new history.
    Ties on the start date are broken by the remaining columns.
    """
    tiebreak_columns = [
        name for name in raw.columns if name not in ("prd_start_dt", "prd_end_dt")
    ]
    return close_intervals(
        raw,
        [normalize_for_comparison("prd_key")],
        "prd_start_dt",
        tiebreak_columns,
        "prd_end_dt",
    )


def products(raw: DataFrame) -> DataFrame:
    """Cleanse each product version: split its key, decode its product line and rebuild its validity interval."""
    category_id, product_number = split_key("prd_key", CATEGORY_ID_LENGTH)
    cleansed_df = rebuild_product_intervals(raw).withColumns(
        {
            "cat_id": category_id,
            "prd_key": product_number,
            "prd_cost": fill_null("prd_cost", 0),
            "prd_line": decode("prd_line", PRODUCT_LINES),
            "prd_start_dt": as_date("prd_start_dt"),
        }
    )
    return cleansed_df.select(
        "prd_id", "cat_id", *(name for name in raw.columns if name != "prd_id")
    )


def repair_line_amount() -> Column:
    """Return the repaired amount of a raw order line."""
    return repair_amount(*SALES_MEASURE_COLUMNS)


def sales(
    raw: DataFrame,
    on_invalid_date: OnInvalid = "null",
    price_rule: PriceRule = "standard",
) -> DataFrame:
    """Parse each order line's integer dates, and repair its amount and price from the raw values."""
    parsed_dates = {
        name: parse_int_date(name, on_invalid_date) for name in SALES_DATE_COLUMNS
    }
    return raw.withColumns(
        parsed_dates
        | {
            "sls_sales": repair_line_amount(),
            "sls_price": derive_price(*SALES_MEASURE_COLUMNS, price_rule),
        }
    )


def normalize_demographics_id() -> Column:
    """Normalize a raw demographics id to the CRM customer number format."""
    return strip_prefix("cid", ERP_PREFIX)


def cleanse_demographics(raw: DataFrame, as_of: date) -> DataFrame:
    """Cleanse ERP demographics: normalize the join key, set future birth dates to null and decode gender."""
    return raw.withColumns(
        {
            "cid": normalize_demographics_id(),
            "bdate": nullify_future_date("bdate", as_of),
            "gen": decode("gen", ERP_GENDERS),
        }
    )


def normalize_location_id() -> Column:
    """Normalize a raw location id to the CRM customer number format."""
    return remove_characters("cid", ERP_SEPARATOR)


def locations(raw: DataFrame) -> DataFrame:
    """Cleanse ERP locations: normalize the join key and canonicalize the country name."""
    return raw.withColumns(
        {"cid": normalize_location_id(), "cntry": canonicalize("cntry", COUNTRIES)}
    )


def cleanse(
    table: str, raw: DataFrame, clock: Clock, rules: Rules = Rules()
) -> DataFrame:
    """Cleanse any of the six raw tables, add the load timestamp and conform it to its silver schema."""
    if table == schemas.SALES and rules.date_rule == "error":
        validate_sales_dates(raw)
    transforms = {
        schemas.CUSTOMERS: customers,
        schemas.PRODUCTS: products,
        schemas.SALES: lambda df: sales(df, rules.date_rule, rules.price_rule),
        schemas.DEMOGRAPHICS: lambda df: cleanse_demographics(df, clock.as_of),
        schemas.LOCATIONS: locations,
        schemas.CATEGORIES: lambda df: df,
    }
    return add_load_timestamp(transforms[table](raw), clock.run_time).to(
        schemas.CLEANSED_SCHEMAS[table]
    )
