"""Coach and site activity trends over time."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coachtally.analytics.selections import get_coached_meetings
from coachtally.functions.dates import (
    calendar_days_between,
    to_day,
    start_of_month,
    start_of_interval,
    in_date_range,
)
from coachtally.functions.flags import is_one_of, row_sum, total
from coachtally.functions.meetings import (
    AREAS,
    ATTENDED,
    NO_SHOW,
    SERVICE_TYPES,
    count_areas_reached,
    attended,
    reached,
    type_label,
)
from coachtally.operators.joins import outer_join_on_key, lookup_join
from coachtally.plans.pulls import is_pull
from coachtally.plans.roster import staff_spellings, with_coach
from coachtally.plans.service import tally_counted_meetings, read_service_inputs
from coachtally.settings import DEFAULT_SETTINGS, Settings
from coachtally.sources.tables import Source, read_tables


def _period_start(column: str, settings: Settings) -> Column:
    """Return the start of the reporting period, with period boundaries aligned to the run date."""
    return start_of_interval(column, settings.trailing_days, settings.run_date).alias(
        "period_start"
    )


def biweekly_scorecard_history(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each coach's scorecard for every reporting period with counted meetings.

    A customer is new in the period of their first counted meeting with any coach.
    `meetings_change` is relative to the immediately preceding period, even if it had no meetings.
    """
    meetings, customers, coaches = read_service_inputs(spark, source)
    dated_meetings = meetings.filter(F.col("date_time_c").isNotNull())
    period = _period_start("meeting_ts", settings)
    first_period = F.min("period_start").over(Window.partitionBy("customer_id"))
    period_totals = (
        tally_counted_meetings(dated_meetings, customers, coaches, settings, period)
        .withColumn("is_new", F.col("period_start") == first_period)
        .groupBy("customer_id", "coach", "period_start", "is_new")
        .agg(*(F.sum(column).alias(column) for column in (*AREAS, "meetings")))
        .groupBy("coach", "period_start")
        .agg(
            *(F.sum(area).alias(area) for area in AREAS),
            F.sum(row_sum(AREAS)).alias("total_outcomes"),
            F.count("*").alias("total_customers"),
            F.sum("meetings").alias("total_meetings"),
            F.count_if("is_new").alias("new_customers"),
        )
    )
    previous_period_window = (
        Window.partitionBy("coach")
        .orderBy(F.unix_date("period_start"))
        .rangeBetween(-settings.trailing_days, -1)
    )
    previous_meetings = F.zeroifnull(
        F.sum("total_meetings").over(previous_period_window)
    )
    return period_totals.withColumn(
        "meetings_change", F.col("total_meetings") - previous_meetings
    )


def trailing_activity_by_day(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return daily rolling counts of meetings, outcomes and distinct customers per coach.

    A visit counts toward the customer total only until that customer's next visit to the same
    coach, so each window counts a customer once. Visits are pre-aggregated by day before being
    exploded into windows, so the explode scales with the number of days rather than visits.
    """
    window_days = settings.trailing_days
    next_visit = F.lead("day").over(
        Window.partitionBy("coach", "customer_c").orderBy("day")
    )
    daily_totals = (
        get_coached_meetings(*read_tables(spark, source, "meetings", "coaches"))
        .groupBy("coach", "customer_c", to_day("date_time_c").alias("day"))
        .agg(
            F.count("*").alias("meetings"),
            F.sum(count_areas_reached()).alias("outcomes"),
        )
        .withColumn(
            "stands_for",
            F.least(calendar_days_between("day", next_visit), F.lit(window_days)),
        )
        .groupBy("coach", "day", "stands_for")
        .agg(
            F.sum("meetings").alias("meetings"),
            F.sum("outcomes").alias("outcomes"),
            F.count("customer_c").alias("customers"),
        )
    )
    is_latest_visit = F.col("age") < F.col("stands_for")
    return (
        daily_totals.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1)))
        )
        .groupBy("coach", F.date_add("day", "age").alias("window_end"))
        .agg(
            F.sum("meetings").alias("total_meetings"),
            F.sum("outcomes").alias("total_outcomes"),
            total(F.when(is_latest_visit, F.col("customers"))).alias("total_customers"),
        )
    )


def site_coach_rollup(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Roll up counted meetings, outcomes and distinct customers by coach, site and programme."""
    meetings, customers, coaches = read_service_inputs(spark, source)
    meeting_totals = tally_counted_meetings(
        meetings, customers, coaches, settings, "coach_id"
    )
    level = (
        F.when(F.grouping("site") == 1, "programme")
        .when(F.grouping("coach") == 1, "site")
        .otherwise("coach")
    )
    sites = coaches.select("coach_id", "site")
    metrics = {
        "total_meetings": F.sum("meetings"),
        "total_outcomes": F.sum(row_sum(AREAS)),
        "total_customers": F.count_distinct("customer_id"),
    }
    return (
        lookup_join(meeting_totals, sites, "coach_id", spread_by=["customer_id"])
        .rollup("site", "coach")
        .agg(
            level.alias("rollup_level"),
            *(expr.alias(name) for name, expr in metrics.items()),
        )
        .select("rollup_level", "site", "coach", *metrics)
    )


def meeting_type_mix(spark: SparkSession, source: Source) -> DataFrame:
    """Return attended meeting counts by type and the no-show rate, per coach and month."""
    meetings, coaches = read_tables(spark, source, "meetings", "coaches")
    due_meetings = meetings.filter(
        F.col("status_c").isin(ATTENDED, NO_SHOW) & in_date_range("date_time_c")
    )
    counts_by_type = (
        F.count_if(attended() & (F.col("type_c") == name)).alias(type_label(name))
        for name in SERVICE_TYPES
    )
    return (
        with_coach(due_meetings, coaches)
        .groupBy("coach", start_of_month("date_time_c").alias("month_start"))
        .agg(
            *counts_by_type,
            F.count_if(attended() & ~is_one_of("type_c", SERVICE_TYPES)).alias(
                "other_types"
            ),
            F.count_if(attended()).alias("attended"),
            F.count_if(~attended()).alias("no_shows"),
        )
        .withColumn(
            "no_show_rate", F.col("no_shows") / (F.col("no_shows") + F.col("attended"))
        )
    )


def monthly_top_coaches(
    spark: SparkSession, source: Source, *, places: int = 3
) -> DataFrame:
    """Return the top coaches for each month and outcome area. Tied coaches share a rank."""
    month_area_window = Window.partitionBy("month_start", "area")
    outcome_count = F.col("outcome_count")
    return (
        get_coached_meetings(*read_tables(spark, source, "meetings", "coaches"))
        .groupBy(start_of_month("date_time_c").alias("month_start"), "coach")
        .agg(*(F.count_if(reached(area)).alias(area) for area in AREAS))
        .unpivot(["month_start", "coach"], list(AREAS), "area", "outcome_count")
        .filter(outcome_count > 0)
        .select(
            "month_start",
            "area",
            "coach",
            "outcome_count",
            F.rank()
            .over(month_area_window.orderBy(outcome_count.desc()))
            .alias("place"),
            (outcome_count / F.sum(outcome_count).over(month_area_window)).alias(
                "share"
            ),
        )
        .filter(F.col("place") <= places)
    )


def late_entry_restatement(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Split each coach's period totals into reported and late-arriving meetings and outcomes."""
    period_end = F.date_add("period_start", settings.trailing_days)
    is_late = to_day("created_date") >= period_end
    days_late = calendar_days_between(period_end, "created_date")
    return (
        get_coached_meetings(*read_tables(spark, source, "meetings", "coaches"))
        .select("*", _period_start("date_time_c", settings))
        .groupBy("coach", "period_start")
        .agg(
            F.count_if(~is_late).alias("reported_meetings"),
            F.count_if(is_late).alias("late_meetings"),
            total(F.when(~is_late, count_areas_reached())).alias("reported_outcomes"),
            total(F.when(is_late, count_areas_reached())).alias("late_outcomes"),
            F.max(F.when(is_late, days_late)).alias("days_to_complete"),
        )
    )


def two_system_coach_summary(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarise each coach's workload for the period in the customer database and case system.

    Metrics are null for a system where the coach has no rows, to distinguish no data from zero.
    """
    meetings, touchpoints, coaches = read_tables(
        spark, source, "meetings", "touchpoints", "coaches"
    )
    period = (settings.period_start, settings.period_end)
    meeting_totals = (
        get_coached_meetings(
            meetings.filter(in_date_range("date_time_c", *period)), coaches
        )
        .groupBy("coach")
        .agg(
            F.count("*").alias("total_meetings"),
            F.count_distinct("customer_c").alias("total_customers"),
        )
    )
    contacts = touchpoints.filter(in_date_range("date_taken", *period))
    touchpoint_totals = (
        lookup_join(
            contacts,
            staff_spellings(coaches),
            "last_updated_by",
            spread_by=["date_taken"],
        )
        .groupBy("coach")
        .agg(
            F.count("*").alias("total_touchpoints"),
            F.count_distinct("participant_site_identifier").alias("total_participants"),
            F.count_if(is_pull(settings)).alias("pulls"),
        )
    )
    return outer_join_on_key("coach", meeting_totals, touchpoint_totals)
