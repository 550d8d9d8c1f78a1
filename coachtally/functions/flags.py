"""Indicators, flags and sums with explicit null handling."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(column: str) -> Column:
    """Replace NaN, which represents an empty spreadsheet cell, with null."""
    return F.when(~F.isnan(column), F.col(column))


def is_finite(column: str) -> Column:
    """Check whether a number is neither NaN nor infinite. Spark orders NaN above infinity."""
    return F.abs(column) < float("inf")


def threshold_indicator(column: str) -> Column:
    """Return 1 if a count is at least one, otherwise 0. Null and NaN map to 0."""
    return F.when((F.col(column) >= 1) & ~F.isnan(column), 1).otherwise(0)


def boolean_to_int(column: str) -> Column:
    """Cast a flag to 1 or 0, preserving nulls."""
    return F.col(column).cast("int")


def flag_equals(column: str, value: bool) -> Column:
    """Check whether a boolean or string flag equals `value`. Null flags return false."""
    return F.col(column).try_cast("boolean").eqNullSafe(value)


def is_one_of(column: str, values: Iterable) -> Column:
    """Check for an exact match in `values`. Unlike `isin`, return false for null input."""
    return F.col(column).isNotNull() & F.col(column).isin(*values)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with OR."""
    return reduce(operator.or_, conditions)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(operator.and_, conditions)


def any_not_null(*columns: str) -> Column:
    """Check whether any column is non-null. A null date means the event never occurred."""
    return any_of(F.col(column).isNotNull() for column in columns)


def any_equals(columns: Iterable[str], value: int) -> Column:
    """Check whether any column equals `value`, using null-safe equality."""
    return any_of(F.col(column).eqNullSafe(value) for column in columns)


def sum_expressions(expressions: Iterable[Column]) -> Column:
    """Sum one or more expressions."""
    return reduce(operator.add, expressions)


def row_sum(columns: Iterable[str]) -> Column:
    """Sum columns row-wise, treating nulls as 0."""
    return sum_expressions(F.zeroifnull(column) for column in columns)


def total(value: Column | str) -> Column:
    """Sum the values in a group, returning 0 if all of them are null."""
    return F.coalesce(F.sum(value), F.lit(0))
