"""Classifiers that predict meeting no-shows and mission achievement.

Each model can be trained on an earlier period and score a later one alongside the actual labels,
which shows its out-of-sample performance.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coachtally.analytics.selections import visits
from coachtally.functions.dates import (
    calendar_days_between,
    to_day,
    start_of_month,
    previous_quarter_start,
    in_date_range,
)
from coachtally.functions.meetings import (
    AREAS,
    ASSET_AREAS,
    ATTENDED,
    DEFICIT_AREAS,
    NO_SHOW,
    SCHEDULED,
    SERVICE_TYPES,
    mission_achieved_at,
    reached,
    reached_any,
    type_label,
)
from coachtally.models.classifier import fit_predict_probability
from coachtally.operators.joins import lookup_join
from coachtally.settings import DEFAULT_SETTINGS, Settings
from coachtally.sources.storage import materialize
from coachtally.sources.tables import Source, read_table

# Pseudo-counts added to each customer's attendance history to smooth the no-show odds.
PRIOR_ATTENDED = 4.0
PRIOR_NO_SHOWS = 1.0


def _with_no_show_probability(
    meetings: DataFrame, scoring_df: DataFrame, learn_before: date
) -> DataFrame:
    """Train on attended and no-show meetings before `learn_before`, then score `scoring_df`.

    The features are the meeting's type, coach, weekday and hour, and the customer's no-show
    log-odds before that date.
    """
    train_df, no_show = _get_labelled_meetings(meetings, None, learn_before), F.col(
        "no_show"
    )
    before_cutoff = in_date_range("date_time_c", end=learn_before)
    attendance = meetings.groupBy("customer_c").agg(
        F.count_if(before_cutoff & (F.col("status_c") == NO_SHOW)).alias("missed"),
        F.count_if(before_cutoff & (F.col("status_c") == ATTENDED)).alias("kept"),
        F.count("*").alias("meetings"),
    )
    attendance = materialize(attendance, "attendance")
    odds = (F.zeroifnull("missed") + PRIOR_NO_SHOWS) / (
        F.zeroifnull("kept") + PRIOR_ATTENDED
    )
    features = {
        "type": F.col("type_c"),
        "coach_id": F.col("coach_met_with_c"),
        "weekday": F.weekday(to_day("date_time_c")).cast("string"),
        "hour": F.hour("date_time_c").cast("string"),
        "past_odds": F.round(F.log(odds), 1),
    }
    train_df, scoring_df = (
        lookup_join(
            df,
            attendance,
            "customer_c",
            "left",
            row_id="id",
            probe=attendance,
            probe_rows="meetings",
        )
        for df in (train_df, scoring_df)
    )
    # Exclude each training meeting from its customer's counts to avoid target leakage.
    train_df = train_df.withColumns(
        {
            "missed": F.col("missed") - no_show.cast("int"),
            "kept": F.col("kept") - (~no_show).cast("int"),
        }
    )
    return fit_predict_probability(
        train_df.withColumns(features),
        scoring_df.withColumns(features),
        "no_show",
        list(features),
    )


def _get_labelled_meetings(
    meetings: DataFrame, start: date | None, end: date
) -> DataFrame:
    is_eligible = F.col("status_c").isin(ATTENDED, NO_SHOW) & in_date_range(
        "date_time_c", start, end
    )
    return meetings.filter(is_eligible).withColumn(
        "no_show", F.col("status_c") == NO_SHOW
    )


def no_show_model(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    learn_before: date | None = None,
) -> DataFrame:
    """Return the no-show probability and actual label for meetings since `learn_before`.

    `learn_before` defaults to the start of the last complete quarter.
    """
    learn_before = learn_before or previous_quarter_start(settings.run_date)
    meetings = read_table(spark, source, "meetings")
    holdout_df = _get_labelled_meetings(meetings, learn_before, settings.run_date)
    predictions = _with_no_show_probability(meetings, holdout_df, learn_before)
    return predictions.select(F.col("id").alias("meeting_id"), "no_show", "probability")


def no_show_reminders(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return meetings scheduled on or after the run date, with their no-show probability.

    Uses the same model as `no_show_model`, trained on the full history.
    """
    meetings = read_table(spark, source, "meetings")
    is_upcoming = (F.col("status_c") == SCHEDULED) & in_date_range(
        "date_time_c", start=settings.run_date
    )
    return _with_no_show_probability(
        meetings, meetings.filter(is_upcoming), settings.run_date
    ).select(
        F.col("id").alias("meeting_id"),
        F.col("date_time_c").alias("meeting_ts"),
        F.col("customer_c").alias("customer_id"),
        "coach_id",
        "probability",
    )


def mission_likelihood_model(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    observed_days: int = 30,
    horizon_days: int = 180,
) -> DataFrame:
    """Predict each customer's probability of achieving the mission within `horizon_days`.

    Features come from the customer's first `observed_days`. The model is trained on customers who
    started before the run date's month of the previous year. It scores those who started since,
    up to six months before the run date. Customers who achieve the mission within the observation
    window need no prediction and are excluded.
    """
    attended = visits(read_table(spark, source, "meetings")).filter(
        in_date_range("date_time_c")
    )
    start = to_day(F.min("date_time_c"))
    days_needed = F.col("days_needed")
    cohort = (
        attended.groupBy("customer_id")
        .agg(
            start.alias("start_date"),
            calendar_days_between(start, mission_achieved_at()).alias("days_needed"),
        )
        .filter(days_needed.isNull() | (days_needed >= observed_days))
        .filter(F.col("start_date") < F.add_months(to_day(settings.run_date), -6))
    )

    days_since_start = calendar_days_between("start_date", "date_time_c")
    outcome_category = (
        F.when(F.bool_or(reached_any(DEFICIT_AREAS)), "deficit")
        .when(F.bool_or(reached_any(ASSET_AREAS)), "asset")
        .otherwise("neither")
    )
    features = {
        "side": outcome_category,
        "meetings": F.log(F.count("*")),
        "came_back": (F.max(days_since_start) > 0).cast("double"),
        "last_seen": F.max(days_since_start) / observed_days,
        **{
            f"reached_{area}": F.bool_or(reached(area)).cast("double") for area in AREAS
        },
        **{
            f"used_{type_label(name)}": F.log1p(F.count_if(F.col("type_c") == name))
            for name in SERVICE_TYPES
        },
    }
    achieved = (days_needed < horizon_days).eqNullSafe(True).alias("achieved")
    features_df = materialize(
        lookup_join(attended, cohort, "customer_id", row_id="id")
        .filter(days_since_start < observed_days)
        .groupBy("customer_id", "start_date", achieved)
        .agg(*(value.alias(name) for name, value in features.items())),
        "first-months",
    )
    is_train = F.col("start_date") < F.add_months(
        start_of_month(settings.run_date), -12
    )
    train_df = features_df.filter(is_train)
    scoring_df = features_df.filter(~is_train)
    predictions = fit_predict_probability(
        train_df, scoring_df, "achieved", list(features)
    )
    return predictions.select("customer_id", "start_date", "achieved", "probability")
