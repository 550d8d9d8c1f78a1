"""Meeting filters shared across analyses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coachtally.functions.dates import in_date_range
from coachtally.functions.meetings import attended
from coachtally.plans.roster import with_coach
from coachtally.settings import Settings
from coachtally.sources.tables import Source, read_table


def get_coached_meetings(meetings: DataFrame, coaches: DataFrame) -> DataFrame:
    """Return dated, attended meetings for coaches on the roster, adding a `coach` column."""
    return with_coach(
        meetings.filter(attended() & F.col("date_time_c").isNotNull()), coaches
    )


def visits(meetings: DataFrame) -> DataFrame:
    """Return attended meetings with a non-null customer, renaming `customer_c` to `customer_id`."""
    renamed_meetings = meetings.withColumnRenamed("customer_c", "customer_id")
    return renamed_meetings.filter(attended() & F.col("customer_id").isNotNull())


def get_past_visits(
    spark: SparkSession, source: Source, settings: Settings
) -> DataFrame:
    """Return visits dated before the run date."""
    all_visits = visits(read_table(spark, source, "meetings"))
    return all_visits.filter(in_date_range("date_time_c", end=settings.run_date))
