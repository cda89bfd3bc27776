"""Date parsing and cleansing helpers, including support for the CRM's yyyymmdd integer dates."""

from __future__ import annotations

from datetime import date, datetime
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    dayofmonth,
    dayofyear,
    expr,
    get,
    lit,
    make_date,
    raise_error,
    trunc,
    when,
)

from starloom.functions.columns import ColumnOrName, as_column

OnInvalid = Literal["null", "error"]

INVALID_DATE_MESSAGE = "Impossible calendar date: "

# Days per month in a non-leap year, indexed by month number. Index 0 is a placeholder.
_MONTH_LENGTHS = "array(0, 31, 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31)"


def parse_int_date(column: ColumnOrName, on_invalid: OnInvalid = "null") -> Column:
    """Parse an 8-digit yyyymmdd integer as a date, returning null for any other value.

    With ``on_invalid="error"``, an eight-character value that is not a valid date fails the job.
    Dates are validated arithmetically, which is many times faster than parsing strings or catching errors.
    """
    if on_invalid not in ("null", "error"):
        raise ValueError(f"on_invalid must be 'null' or 'error', not {on_invalid!r}")
    value = as_column(column)
    month_day = value % 10_000
    year, month, day = (
        part.cast("int") for part in (value / 10_000, month_day / 100, value % 100)
    )
    is_valid_day = (value - 1) % 100 < get(expr(_MONTH_LENGTHS), month)
    is_leap_day = (month_day == 229) & (
        dayofyear(make_date(year, lit(12), lit(31))) == 366
    )
    parsed = when(
        value.between(10_000_000, 99_999_999) & (is_valid_day | is_leap_day),
        make_date(year, month, day),
    )
    if on_invalid == "null":
        return parsed
    error_message = concat(lit(INVALID_DATE_MESSAGE), value.cast("string"))
    return coalesce(parsed, when(has_date_length(value), raise_error(error_message)))


def has_date_length(column: ColumnOrName) -> Column:
    """Check whether an integer is eight characters long, including any minus sign."""
    value = as_column(column)
    return value.between(10_000_000, 99_999_999) | value.between(-9_999_999, -1_000_000)


def is_invalid_calendar_date(column: ColumnOrName) -> Column:
    """Check whether an integer has eight characters but is not a valid date, e.g. 20230231."""
    return has_date_length(column) & parse_int_date(column).isNull()


def as_date(column: ColumnOrName) -> Column:
    """Cast to date, dropping the time of day."""
    return as_column(column).cast("date")


def nullify_future_date(column: ColumnOrName, as_of: date) -> Column:
    """Replace dates strictly after ``as_of`` with null."""
    value = as_column(column)
    return when(value <= lit(as_of), value)


def month_start(column: ColumnOrName) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(column, "month")


def completed_years(start_date: ColumnOrName, as_of: date) -> Column:
    """Return the number of full years from ``start_date`` to ``as_of``, as in an age calculation."""
    is_before_anniversary = (
        F.month(start_date) * 100 + dayofmonth(start_date)
        > as_of.month * 100 + as_of.day
    )
    return as_of.year - F.year(start_date) - is_before_anniversary.cast("int")


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal, which is unaffected by time zone settings."""
    return lit(timestamp.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")


def shift_months(start_date: date, months: int) -> date:
    """Add ``months`` to ``start_date`` and return the first day of the resulting month."""
    year, month = divmod(start_date.year * 12 + start_date.month - 1 + months, 12)
    return date(year, month + 1, 1)
