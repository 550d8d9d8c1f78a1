"""Transformations that work on both streaming and batch DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coachtally.analytics.selections import get_coached_meetings, visits
from coachtally.functions.dates import start_of_week, in_date_range
from coachtally.functions.meetings import (
    ASSET_AREAS,
    DEFICIT_AREAS,
    mission_achieved_at,
    count_areas_reached,
    first_reached_at,
)
from coachtally.plans.pulls import active_pulls, last_pulls
from coachtally.plans.service import CLEANED_COLUMNS, clean_meetings, extract_meetings
from coachtally.settings import DEFAULT_SETTINGS, Settings


def meeting_intake(
    meetings: DataFrame,
    customers: DataFrame,
    coaches: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Clean incoming meetings with the service report's rules. This is stateless."""
    cleaned = clean_meetings(extract_meetings(meetings, customers, settings), coaches)
    return cleaned.select(*CLEANED_COLUMNS).drop("goals")


def trailing_totals(meetings: DataFrame, coaches: DataFrame) -> DataFrame:
    """Compute each coach's totals over 14-day sliding windows that start every Monday.

    State holds two counters per coach and week.
    """
    week_start = start_of_week("date_time_c")
    return (
        get_coached_meetings(meetings, coaches)
        .withColumn(
            "window_start", F.explode(F.array(F.date_sub(week_start, 7), week_start))
        )
        .groupBy("coach", "window_start")
        .agg(
            F.count("*").alias("total_meetings"),
            F.sum(count_areas_reached()).alias("total_outcomes"),
        )
    )


def mission_status(meetings: DataFrame) -> DataFrame:
    """Compute each customer's progress toward the mission: both a deficit and an asset outcome.

    State holds a count and two minimum timestamps per customer, so late data corrects the dates.
    """
    return (
        visits(meetings)
        .filter(in_date_range("date_time_c"))
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("total_meetings"),
            first_reached_at(DEFICIT_AREAS).alias("first_deficit_ts"),
            first_reached_at(ASSET_AREAS).alias("first_asset_ts"),
            mission_achieved_at().alias("achieved_ts"),
        )
    )


def latest_pulls(
    touchpoints: DataFrame, coaches: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each participant's latest credit pull by an active coach; state holds only that row."""
    return last_pulls(active_pulls(touchpoints, coaches, settings))
