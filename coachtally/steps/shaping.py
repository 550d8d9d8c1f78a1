"""Steps that select, rename and reorder columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coachtally.functions.meetings import AREA_COLUMNS, area_indicator
from coachtally.operators.columns import (
    drop_column_range,
    drop_columns,
    insert_column,
    without_nan,
)
from coachtally.operators.joins import recode
from coachtally.plans.outcomes import CASE_DETAIL_RANGE, ENROLMENT_COLUMNS, REPORT_NAMES
from coachtally.plans.pulls import is_pull
from coachtally.plans.service import MISSION_FLAGS, SERVICE_INPUTS
from coachtally.settings import DEFAULT_SETTINGS, Settings
from coachtally.sources.tables import Source, read_table, read_tables


def reported_meeting_columns(spark: SparkSession, source: Source) -> DataFrame:
    """Return all meetings with only the columns used by the service report."""
    return read_table(spark, source, "meetings").select(*SERVICE_INPUTS["meetings"])


def outcomes_under_report_names(spark: SparkSession, source: Source) -> DataFrame:
    """Rename the outcomes export's columns to the names used in the outcome report."""
    return without_nan(read_table(spark, source, "outcomes")).withColumnsRenamed(
        REPORT_NAMES
    )


def outcomes_without_enrolment(spark: SparkSession, source: Source) -> DataFrame:
    """Drop the enrolment columns from the outcomes export."""
    return drop_columns(
        without_nan(read_table(spark, source, "outcomes")), *ENROLMENT_COLUMNS
    )


def outcomes_without_case_details(spark: SparkSession, source: Source) -> DataFrame:
    """Drop the variable-length range of case detail columns from the outcomes export."""
    return drop_column_range(read_table(spark, source, "outcomes"), *CASE_DETAIL_RANGE)


def debt_indicator_beside_count(spark: SparkSession, source: Source) -> DataFrame:
    """Select the meeting outcome columns and insert the debt indicator after the debt count."""
    meetings = read_table(spark, source, "meetings").select(
        "id", *AREA_COLUMNS.values()
    )
    position = meetings.columns.index(AREA_COLUMNS["debt"]) + 1
    return insert_column(meetings, position, "debt", area_indicator("debt"))


def classified_touchpoints(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return all touchpoints with NaN amounts replaced by null and a `pulled` flag appended."""
    touchpoints = without_nan(read_table(spark, source, "touchpoints"))
    return touchpoints.withColumn("pulled", is_pull(settings))


def meeting_placeholders(spark: SparkSession, source: Source) -> DataFrame:
    """Return each meeting with placeholder values: zero goals and null mission flags."""
    null_flags = {flag: F.lit(None).cast("boolean") for flag in MISSION_FLAGS}
    meetings = read_table(spark, source, "meetings").select("id", "customer_c")
    return meetings.withColumns({"goals": F.lit(0), **null_flags})


def meetings_with_coach_names(spark: SparkSession, source: Source) -> DataFrame:
    """Replace each meeting's coach id with the coach's name. Unmatched ids are left unchanged."""
    meetings, coaches = read_tables(spark, source, "meetings", "coaches")
    projected = meetings.select("id", "date_time_c", "coach_met_with_c")
    return recode(
        projected, "coach_met_with_c", coaches.select("coach_id", "coach_name")
    )
