"""Cleansing rules for order line amount, quantity and price. All arithmetic uses 64-bit integers."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, nullif, when

from starloom.functions.columns import (
    ColumnOrName,
    as_column,
    fill_null,
    integer_divide,
)

PriceRule = Literal["standard", "consistent"]


def _cast_to_bigint(*columns: ColumnOrName) -> list[Column]:
    return [as_column(column).cast("bigint") for column in columns]


def repair_amount(
    amount: ColumnOrName, quantity: ColumnOrName, price: ColumnOrName
) -> Column:
    """Return quantity times absolute price, falling back to the source amount if it is positive."""
    amount, quantity, price = _cast_to_bigint(amount, quantity, price)
    return coalesce(quantity * F.abs(price), when(amount > 0, amount))


def derive_price(
    amount: ColumnOrName,
    quantity: ColumnOrName,
    price: ColumnOrName,
    rule: PriceRule = "standard",
) -> Column:
    """Return the unit price, deriving it from amount and quantity where the source price is unreliable.

    ``standard`` divides the source amount by the quantity when the price is null or the amount is not
    positive; it passes negative prices through for the data quality checks to report. ``consistent`` keeps
    positive prices and derives all others from the repaired amount. Dividing by a zero quantity yields null.
    """
    amount, quantity, price = _cast_to_bigint(amount, quantity, price)
    nonzero_quantity = nullif(quantity, lit(0))
    if rule == "standard":
        return when(
            price.isNull() | (amount <= 0), integer_divide(amount, nonzero_quantity)
        ).otherwise(price)
    if rule == "consistent":
        return when(price > 0, price).otherwise(
            integer_divide(repair_amount(amount, quantity, price), nonzero_quantity)
        )
    raise ValueError(f"rule must be 'standard' or 'consistent', not {rule!r}")


def is_inconsistent(
    amount: ColumnOrName, quantity: ColumnOrName, price: ColumnOrName
) -> Column:
    """Return true unless all three values are positive and amount equals quantity times price. Never null."""
    amount, quantity, price = _cast_to_bigint(amount, quantity, price)
    return ~fill_null(
        (quantity > 0) & (price > 0) & (amount == quantity * price), False
    )
