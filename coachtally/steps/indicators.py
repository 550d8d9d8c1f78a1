"""Steps that derive indicators and flags from source columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coachtally.functions.flags import (
    all_of,
    any_equals,
    any_not_null,
    boolean_to_int,
    row_sum,
    threshold_indicator,
)
from coachtally.functions.meetings import (
    AREA_COLUMNS,
    AREAS,
    ASSET_AREAS,
    COUNTED_AREAS,
    DEFICIT_AREAS,
    area_indicator,
)
from coachtally.plans.outcomes import CASE_OUTCOME_DATES
from coachtally.plans.pulls import is_pull
from coachtally.settings import DEFAULT_SETTINGS, Settings
from coachtally.sources.tables import Source, read_table

_ORIENTATION_AREAS = {"deficit_oriented": DEFICIT_AREAS, "asset_oriented": ASSET_AREAS}


def _read_indicators(spark: SparkSession, source: Source) -> DataFrame:
    indicators = (area_indicator(area).alias(area) for area in AREAS)
    return read_table(spark, source, "meetings").select("id", *indicators)


def counts_as_indicators(spark: SparkSession, source: Source) -> DataFrame:
    """Return each meeting's debt and tax counts with their 0/1 indicators."""
    columns = {area: AREA_COLUMNS[area] for area in COUNTED_AREAS}
    indicators = (
        threshold_indicator(column).alias(area) for area, column in columns.items()
    )
    return read_table(spark, source, "meetings").select(
        "id", *columns.values(), *indicators
    )


def flags_as_indicators(spark: SparkSession, source: Source) -> DataFrame:
    """Return each meeting's three outcome flags with their nullable 0/1 indicators."""
    columns = {area: AREA_COLUMNS[area] for area in AREAS if area not in COUNTED_AREAS}
    indicators = (
        boolean_to_int(column).alias(area) for area, column in columns.items()
    )
    return read_table(spark, source, "meetings").select(
        "id", *columns.values(), *indicators
    )


def meeting_orientation(spark: SparkSession, source: Source) -> DataFrame:
    """Return each meeting's indicators with its deficit-oriented and asset-oriented flags."""
    flags = {flag: any_equals(areas, 1) for flag, areas in _ORIENTATION_AREAS.items()}
    return _read_indicators(spark, source).withColumns(flags)


def mission_in_one_meeting(spark: SparkSession, source: Source) -> DataFrame:
    """Flag meetings that achieve the mission by being both deficit- and asset-oriented."""
    achieved = all_of(F.col(flag) for flag in _ORIENTATION_AREAS)
    return meeting_orientation(spark, source).select(
        "id", *_ORIENTATION_AREAS, achieved.alias("achieved")
    )


def outcomes_per_meeting(spark: SparkSession, source: Source) -> DataFrame:
    """Return each meeting's indicators and their sum, treating nulls as zero."""
    return _read_indicators(spark, source).withColumn("total_outcomes", row_sum(AREAS))


def single_date_outcomes(spark: SparkSession, source: Source) -> DataFrame:
    """Return each enrolment's outcome flags that depend on a single date being non-null."""
    flags = (
        any_not_null(*date_columns).alias(flag)
        for flag, date_columns in CASE_OUTCOME_DATES.items()
        if len(date_columns) == 1
    )
    return read_table(spark, source, "outcomes").select(
        "subject_unique_identifier", *flags
    )


def asset_outcome_sources(spark: SparkSession, source: Source) -> DataFrame:
    """Return each enrolment's two asset dates and an outcome flag, set if either is non-null."""
    date_columns = CASE_OUTCOME_DATES["asset_outcome"]
    return read_table(spark, source, "outcomes").select(
        "subject_unique_identifier",
        *date_columns,
        any_not_null(*date_columns).alias("asset_outcome")
    )


def pull_statuses(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each touchpoint's credit history status and whether it indicates a credit pull."""
    return read_table(spark, source, "touchpoints").select(
        "participant_site_identifier",
        "date_taken",
        "credit_history_status",
        is_pull(settings).alias("pulled"),
    )
