"""Progress metrics against an annual target prorated evenly over the year."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from coachtally.functions.dates import DateLike, calendar_days_between

DAYS_PER_YEAR = 365


def year_fraction(period_start: DateLike, as_of: DateLike) -> Column:
    """Return calendar days since `period_start` divided by 365. The result is not capped at 1."""
    return calendar_days_between(period_start, as_of) / DAYS_PER_YEAR


def prorated_target(
    annual_target: Column | int, period_start: DateLike, as_of: DateLike
) -> Column:
    """Return the portion of an annual target due by `as_of`."""
    return year_fraction(period_start, as_of) * annual_target


def progress(actual: Column | str, expected: Column) -> Column:
    """Return `actual / expected`, where 1.0 is on target, or null if `expected` is 0."""
    return F.try_divide(actual, expected)


def delta(actual: Column | str, expected: Column) -> Column:
    """Return the relative deviation from `expected`: positive if ahead, negative if behind."""
    return progress(actual, expected) - 1.0
