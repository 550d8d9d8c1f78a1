"""Analyses of customer credit progress, income changes and credit pull compliance."""

import operator
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coachtally.analytics.selections import visits
from coachtally.functions.dates import (
    calendar_days_between,
    to_day,
    fractional_days_between,
    start_of_month,
)
from coachtally.functions.flags import flag_equals, is_finite
from coachtally.operators.ordering import with_previous
from coachtally.plans.credit import BASELINE_DATE, is_valid_score, real_customers
from coachtally.plans.pulls import (
    filter_valid_touchpoints,
    overdue_cutoff,
    is_pull,
    latest_touchpoint_staff,
)
from coachtally.plans.roster import with_coach
from coachtally.settings import DEFAULT_SETTINGS, Settings
from coachtally.sources.tables import Source, read_table, read_tables


def monthly_pull_compliance(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    active_days: int = 90,
) -> DataFrame:
    """Return the share of each staff member's active participants with a current credit pull.

    Compliance is evaluated on the first of each month, from a year before the reporting period
    to the run date, using only touchpoints before the check date. Participants are attributed
    to the staff member on their latest touchpoint. Touchpoints are aggregated to one row per
    participant and month, and each row covers the check dates up to the participant's next
    month of contact.
    """
    monthly_contacts = (
        filter_valid_touchpoints(read_table(spark, source, "touchpoints"))
        .groupBy("participant_id", start_of_month("date_taken").alias("month"))
        .agg(
            F.max(to_day("date_taken")).alias("last_contact"),
            F.max(F.when(is_pull(settings), to_day("date_taken"))).alias("pull_day"),
            latest_touchpoint_staff().alias("coach"),
        )
    )
    participant_window = Window.partitionBy("participant_id").orderBy("month")
    first_check_date = F.add_months(start_of_month(settings.period_start), -12)
    validity_intervals = monthly_contacts.select(
        "coach",
        F.max("pull_day").over(participant_window).alias("last_pull"),
        F.greatest(F.add_months("month", 1), first_check_date).alias("valid_from"),
        F.least(
            F.lead("month").over(participant_window),
            F.date_add("last_contact", active_days),
            to_day(settings.run_date),
        ).alias("valid_to"),
    ).filter(F.col("valid_from") <= F.col("valid_to"))
    check_dates = F.sequence(
        "valid_from", "valid_to", F.make_ym_interval(months=F.lit(1))
    )
    compliant_count = F.count_if(
        F.col("last_pull") >= overdue_cutoff("check_date", settings)
    )
    return (
        validity_intervals.withColumn("check_date", F.explode(check_dates))
        .groupBy("check_date", "coach")
        .agg(
            F.count("*").alias("active_participants"),
            compliant_count.alias("current_participants"),
            (compliant_count / F.count("*")).alias("compliance"),
        )
    )


def pull_age_at_touchpoint(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return days since the previous credit pull per contact, and flag `missed` due pulls."""
    touchpoints = filter_valid_touchpoints(read_table(spark, source, "touchpoints"))
    touchpoints = touchpoints.withColumnRenamed("date_taken", "contact_ts")
    contacts = touchpoints.groupBy("participant_id", "contact_ts").agg(
        F.bool_or(is_pull(settings)).alias("pulled")
    )
    contact_ts = F.col("contact_ts")
    prev_pull_ts = F.col("previous_pull_ts")
    is_due = prev_pull_ts.isNull() | (
        to_day(prev_pull_ts) < overdue_cutoff(contact_ts, settings)
    )
    return with_previous(
        contacts,
        "participant_id",
        ["contact_ts"],
        F.when(F.col("pulled"), contact_ts),
        "previous_pull_ts",
        probe=touchpoints,
    ).withColumns(
        {
            "days_since_pull": fractional_days_between(prev_pull_ts, contact_ts),
            "missed": is_due & ~F.col("pulled"),
        }
    )


def credit_funnel(spark: SparkSession, source: Source) -> DataFrame:
    """Count each coach's real customers at each funnel stage, from enrolment to credit outcome."""
    customers, meetings, coaches = read_tables(
        spark, source, "customers", "meetings", "coaches"
    )
    attendance = (
        visits(meetings)
        .groupBy(F.col("customer_id").alias("id"))
        .agg(F.count("*").alias("visits"), F.max("date_time_c").alias("last_visit"))
    )
    stage_conditions = {
        "met": F.col("visits") > 0,
        "baselined": F.col(BASELINE_DATE).isNotNull(),
        "followed_up": calendar_days_between(BASELINE_DATE, "last_visit") > 0,
        "reached_outcome": flag_equals("credit_outcome_c", True),
    }
    cumulative_conditions = accumulate(stage_conditions.values(), operator.and_)
    return (
        with_coach(real_customers(customers), coaches, "primary_coach_c")
        .join(attendance, "id", "left")
        .groupBy("coach")
        .agg(
            F.count("*").alias("enrolled"),
            *(
                F.count_if(cond).alias(stage)
                for stage, cond in zip(stage_conditions, cumulative_conditions)
            ),
        )
        .withColumn("outcome_rate", F.try_divide("reached_outcome", "baselined"))
    )


def credit_band_migration(
    spark: SparkSession, source: Source, *, band_width: int = 50
) -> DataFrame:
    """Summarise customer transitions from baseline to latest credit score band for each coach."""
    customers, coaches = read_tables(spark, source, "customers", "coaches")
    baseline_col = "credit_baseline_amount_c"
    latest_col = "credit_active_meeting_amount_c"
    scored_customers = real_customers(customers).filter(
        is_valid_score(baseline_col) & is_valid_score(latest_col)
    )

    def to_score_band(score_col: str) -> Column:
        return (F.col(score_col) - F.col(score_col) % band_width).cast("int")

    baseline_band_total = F.sum(F.count("*")).over(
        Window.partitionBy("coach", "baseline_band")
    )
    return (
        with_coach(scored_customers, coaches, "primary_coach_c")
        .withColumns(
            {
                "baseline_band": to_score_band(baseline_col),
                "active_band": to_score_band(latest_col),
            }
        )
        .groupBy("coach", "baseline_band", "active_band")
        .agg(
            F.count("*").alias("total_customers"),
            (F.count("*") / baseline_band_total).alias("share"),
            F.avg(F.col(latest_col) - F.col(baseline_col)).alias("mean_change"),
        )
    )


def income_change(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each participant's first and latest recorded monthly income.

    Readings with the same timestamp are deduplicated by keeping the highest income.
    """

    def is_valid_amount(amount_col: str) -> Column:
        return is_finite(amount_col) & (F.col(amount_col) >= 0)

    other_income = F.when(
        is_valid_amount("monthly_nonearned_income"), F.col("monthly_nonearned_income")
    )
    return (
        filter_valid_touchpoints(read_table(spark, source, "touchpoints"))
        .filter(is_valid_amount("monthly_net_wages"))
        .groupBy("participant_id", "date_taken")
        .agg(
            F.max(F.col("monthly_net_wages") + F.zeroifnull(other_income)).alias(
                "income"
            )
        )
        .groupBy("participant_id")
        .agg(
            F.count("*").alias("readings"),
            F.min("date_taken").alias("first_ts"),
            F.max("date_taken").alias("last_ts"),
            F.min_by("income", "date_taken").alias("first_income"),
            F.max_by("income", "date_taken").alias("last_income"),
        )
        .filter(F.col("readings") > 1)
        .withColumn("income_change", F.col("last_income") - F.col("first_income"))
        .withColumn("change_ratio", F.try_divide("income_change", "first_income"))
    )
