"""Monthly coach totals, maintained incrementally from a stream of updates and deletes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coachtally.functions.dates import start_of_month, in_date_range
from coachtally.functions.meetings import count_areas_reached, attended
from coachtally.maintenance.ledger import LedgerTotals


class EditedTotals(LedgerTotals):
    """Totals of attended meetings and their outcomes by coach id and month."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder, ("coach_id", "month_start"), _with_entry)


def _with_entry(meetings: DataFrame) -> DataFrame:
    is_eligible = (
        attended() & in_date_range("date_time_c") & F.isnotnull("coach_met_with_c")
    )
    entry = F.struct(
        F.col("coach_met_with_c").alias("coach_id"),
        start_of_month("date_time_c").alias("month_start"),
        count_areas_reached().alias("total_outcomes"),
    )
    return meetings.withColumn("entry", F.when(is_eligible, entry))
