"""Small helpers for building column expressions."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, call_function, coalesce, col, explode, lit

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Return a ``Column`` for a column or column name."""
    return col(column) if isinstance(column, str) else column


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with OR, using SQL three-valued logic."""
    return reduce(operator.or_, conditions)


def with_pushdown_barrier(column: Column) -> Column:
    """Wrap a ``withColumn`` expression to block predicate pushdown without changing its value.

    A pushed-down filter inlines a copy of every expression it depends on. An expensive expression is
    then evaluated repeatedly, and the generated code can grow too large for the JVM to compile.
    """
    return explode(array(column))


def fill_null(column: ColumnOrName, value: object) -> Column:
    """Replace null with ``value``."""
    return coalesce(column, lit(value))


def total(column: ColumnOrName) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return fill_null(F.sum(column), 0)


def integer_divide(dividend: ColumnOrName, divisor: ColumnOrName | int) -> Column:
    """Perform 64-bit integer division, truncating toward zero."""
    divisor_col = lit(divisor) if isinstance(divisor, int) else divisor
    return call_function("div", dividend, divisor_col)


def widen_to_decimal(column: ColumnOrName) -> Column:
    """Cast an integer to decimal so that multiplication stays exact beyond 64 bits."""
    return as_column(column).cast("decimal(19,0)")
