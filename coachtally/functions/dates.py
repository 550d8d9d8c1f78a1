"""Date arithmetic on timezone-naive timestamps (`timestamp_ntz`).

The source systems store wall-clock times. These functions never convert to timezone-aware
timestamps, so results are independent of the session time zone, even across DST transitions.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
MICROSECONDS = 1_000_000
EPOCH = date(1970, 1, 1)
WEEK_ANCHOR = date(1970, 1, 5)

DateLike = Column | str | date


def previous_quarter_start(as_of: date) -> date:
    """Return the first day of the last complete calendar quarter before `as_of`."""
    year, quarter = divmod(as_of.year * 4 + (as_of.month - 1) // 3 - 1, 4)
    return date(year, 3 * quarter + 1, 1)


def to_day(value: DateLike) -> Column:
    """Convert a column, column name or Python date to a date column."""
    return (F.col(value) if isinstance(value, str) else F.lit(value)).cast("date")


def midnight(value: DateLike) -> Column:
    """Return the start of the day as a `timestamp_ntz`."""
    return to_day(value).cast("timestamp_ntz")


def start_of_month(value: DateLike) -> Column:
    """Return the first day of the month."""
    return F.trunc(to_day(value), "month")


def start_of_interval(value: DateLike, days: int, anchor: date = EPOCH) -> Column:
    """Floor a date to an interval of `days` days, counted in either direction from `anchor`."""
    return F.date_sub(
        to_day(value), F.pmod(calendar_days_between(anchor, value), F.lit(days))
    )


def start_of_week(value: DateLike) -> Column:
    """Return the Monday that starts the week."""
    return start_of_interval(value, 7, WEEK_ANCHOR)


def calendar_days_between(start: DateLike, end: DateLike) -> Column:
    """Return the number of calendar days from `start` to `end`, ignoring time of day."""
    return F.datediff(to_day(end), to_day(start))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed time from `start` to `end`, truncated to whole seconds."""
    return (end - start).cast("bigint")


def fractional_days_between(start: Column, end: Column) -> Column:
    """Return the elapsed time in fractional 24-hour days; negative if `end` precedes `start`."""
    # Integer arithmetic is exact and much faster than casting to decimal.
    seconds = seconds_between(start, end)
    fraction = (end - start) - seconds.cast("interval second")
    microseconds = seconds * MICROSECONDS + (fraction * MICROSECONDS).cast("bigint")
    return microseconds / (SECONDS_PER_DAY * MICROSECONDS)


def in_date_range(
    column: str, start: date | None = None, end: date | None = None
) -> Column:
    """Check whether a date or timestamp is in `[start, end)`, with both bounds at midnight.

    Either bound may be omitted. Null values always return false.
    """
    value = F.col(column)
    condition = value.isNotNull()
    if start is not None:
        condition &= value >= F.lit(start)
    if end is not None:
        condition &= value < F.lit(end)
    return condition
