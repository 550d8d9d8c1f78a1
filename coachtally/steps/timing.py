"""Steps that compare rows with the run date, reporting period and targets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coachtally.functions.dates import (
    to_day,
    fractional_days_between,
    midnight,
    in_date_range,
)
from coachtally.functions.targets import delta, progress, prorated_target, year_fraction
from coachtally.settings import DEFAULT_SETTINGS, Settings
from coachtally.sources.tables import Source, read_table
from coachtally.steps.combining import attendance_counts


def _read_meeting_times(spark: SparkSession, source: Source) -> DataFrame:
    return read_table(spark, source, "meetings").select("id", "date_time_c")


def meetings_as_of_run(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add the run date and flag meetings on or after it as upcoming."""
    is_upcoming = in_date_range("date_time_c", start=settings.run_date)
    new_columns = {"run_date": to_day(settings.run_date), "upcoming": is_upcoming}
    return _read_meeting_times(spark, source).withColumns(new_columns)


def meetings_with_period_flag(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add the reporting period's start timestamp and flag meetings within the period."""
    in_period = in_date_range("date_time_c", settings.period_start, settings.period_end)
    new_columns = {
        "period_start_ts": midnight(settings.period_start),
        "in_period": in_period,
    }
    return _read_meeting_times(spark, source).withColumns(new_columns)


def recent_window_at_meeting(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the start of the trailing window as of each meeting date."""
    window_start = F.date_sub(to_day("date_time_c"), settings.trailing_days)
    return _read_meeting_times(spark, source).withColumn("window_start", window_start)


def contact_ages(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each touchpoint's age in fractional days at the run date (negative if after it)."""
    age_days = fractional_days_between(F.col("date_taken"), midnight(settings.run_date))
    return read_table(spark, source, "touchpoints").select(
        "participant_site_identifier", "date_taken", age_days.alias("age_days")
    )


def year_elapsed_at_meeting(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the fraction of the reporting year elapsed as of each meeting date."""
    elapsed = year_fraction(settings.period_start, "date_time_c")
    return _read_meeting_times(spark, source).withColumn("year_fraction", elapsed)


def targets_due_at_meeting(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Prorate the per-coach meeting and outcome targets to each meeting date."""
    targets = {
        "meetings_due": settings.meetings_target,
        "outcomes_due": settings.outcomes_target,
    }
    return _read_meeting_times(spark, source).withColumns(
        {
            name: prorated_target(target, settings.period_start, "date_time_c")
            for name, target in targets.items()
        }
    )


def attendance_pace(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare attended meetings per coach id with the target prorated to the run date."""
    target = prorated_target(
        settings.meetings_target, settings.period_start, settings.run_date
    )
    pace_columns = {
        "progress": progress("attended", target),
        "delta": delta("attended", target),
    }
    return attendance_counts(spark, source).withColumns(pace_columns)
