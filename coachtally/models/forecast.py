"""Forecast of weekly meeting volume per coach."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coachtally.analytics.selections import get_coached_meetings
from coachtally.functions.dates import (
    calendar_days_between,
    to_day,
    previous_quarter_start,
    in_date_range,
)
from coachtally.functions.flags import total
from coachtally.plans.roster import coach_names
from coachtally.settings import DEFAULT_SETTINGS, Settings
from coachtally.sources.storage import materialize_with_metrics
from coachtally.sources.tables import Source, read_tables

# Exponential decay factor per week, giving a half-life of about six weeks.
WEEKLY_DISCOUNT = 0.9
# Programme-wide growth is measured between the last two periods of this many weeks.
GROWTH_WEEKS = 13
# Growth slows over time, so only this fraction of it is extrapolated.
GROWTH_DAMPING = 0.5


def meeting_volume_forecast(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    first_week: date | None = None,
    weeks: int = 13,
) -> DataFrame:
    """Return forecast and actual attended meetings per coach and week, starting at `first_week`.

    `first_week` defaults to the first Monday of the last complete quarter, so the forecast can be
    backtested immediately. Only earlier meetings are used for fitting. A coach's level is the
    exponentially weighted mean of their weekly counts since their first meeting. It grows at a
    damped programme-wide rate, since a single coach's trend is mostly noise.
    """
    if first_week is None:
        quarter_start = previous_quarter_start(settings.run_date)
        first_week = quarter_start + timedelta(days=-quarter_start.weekday() % 7)
    meetings, coaches = read_tables(spark, source, "meetings", "coaches")
    week, count = F.col("week"), F.col("count")
    weekly_counts, metrics = materialize_with_metrics(
        get_coached_meetings(meetings, coaches)
        .filter(in_date_range("date_time_c", end=first_week + timedelta(weeks=weeks)))
        .groupBy(
            "coach",
            F.floor(calendar_days_between(first_week, "date_time_c") / 7).alias("week"),
        )
        .count(),
        "weekly-meetings",
        last=total(F.when(week.between(-GROWTH_WEEKS, -1), count)),
        before=total(F.when(week.between(-2 * GROWTH_WEEKS, -GROWTH_WEEKS - 1), count)),
    )
    recent = metrics["last"]
    previous = metrics["before"]
    growth = (
        GROWTH_DAMPING * (recent - previous) / max(recent, previous, 1) / GROWTH_WEEKS
    )

    # Weeks without meetings have no row, so sum the weights as a geometric series.
    total_weight = (1 - F.pow(F.lit(WEEKLY_DISCOUNT), -F.min(week))) / (
        1 - WEEKLY_DISCOUNT
    )
    level = F.sum(count * F.pow(F.lit(WEEKLY_DISCOUNT), -week - 1)) / total_weight
    levels = weekly_counts.filter(week < 0).groupBy("coach").agg(level.alias("level"))
    weeks_since_level = week + 1 / (1 - WEEKLY_DISCOUNT)
    return (
        coach_names(coaches)
        .join(levels, "coach", "left")
        .withColumn("week", F.explode(F.sequence(F.lit(0), F.lit(weeks - 1))))
        .join(weekly_counts, ["coach", "week"], "left")
        .select(
            "coach",
            F.date_add(to_day(first_week), week * 7).alias("week_start"),
            F.zeroifnull(count).alias("actual"),
            (F.zeroifnull("level") * F.pow(F.lit(1 + growth), weeks_since_level)).alias(
                "forecast"
            ),
        )
    )
