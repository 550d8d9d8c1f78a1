"""Ascending sort keys for selecting a row with an aggregate instead of an ordered window."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from coachtally.functions.dates import EPOCH, midnight


def nulls_last(column: str) -> Column:
    """Return a sort key that orders the column ascending with nulls last."""
    return F.struct(F.isnull(column), column)


def newest_first(column: str) -> Column:
    """Return a sort key that orders dates or timestamps from latest to earliest."""
    return midnight(EPOCH) - F.col(column).cast("timestamp_ntz")
