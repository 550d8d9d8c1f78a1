"""Credit pulls: when each participant's credit report was last pulled, and who is overdue."""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coachtally.functions.dates import (
    DateLike,
    calendar_days_between,
    to_day,
    fractional_days_between,
    midnight,
    in_date_range,
)
from coachtally.functions.flags import is_one_of, nan_to_null
from coachtally.functions.sort_keys import newest_first, nulls_last
from coachtally.operators.joins import with_group_max
from coachtally.operators.ordering import first_per_key
from coachtally.plans.roster import filter_by_active_staff
from coachtally.settings import DEFAULT_SETTINGS, Settings
from coachtally.sources.schemas import EXPORT_HEADERS
from coachtally.sources.tables import (
    Source,
    read_validated_tables,
    read_table,
    read_tables,
)

log = logging.getLogger(__name__)

PULL_INPUTS = {
    "touchpoints": tuple(EXPORT_HEADERS["touchpoints"].values()),
    "coaches": ("staff_name", "is_active"),
}


def is_pull(settings: Settings = DEFAULT_SETTINGS) -> Column:
    """Check whether a credit report was pulled at the touchpoint, with or without a score."""
    return is_one_of("credit_history_status", settings.pull_statuses)


def warn_if_no_pulls(touchpoints: DataFrame, settings: Settings) -> None:
    """Log a warning if no row has a pull status, which usually means the status labels changed."""
    if touchpoints.filter(is_pull(settings)).isEmpty():
        log.warning(
            "no touchpoint has a status among pull_statuses %s, so the report is empty; "
            "give the export's own texts with --pull-statuses",
            settings.pull_statuses,
        )


def overdue_cutoff(
    as_of_date: DateLike, settings: Settings = DEFAULT_SETTINGS
) -> Column:
    """Return the earliest pull date that is not overdue on `as_of_date`."""
    return F.add_months(to_day(as_of_date), -settings.pull_interval_months)


def days_since_last_pull(run_date: DateLike) -> Column:
    """Return the fractional days from `last_pull_ts` to the start of the run date."""
    return fractional_days_between(F.col("last_pull_ts"), midnight(run_date)).alias(
        "days_since_last_pull"
    )


def latest_touchpoint_staff() -> Column:
    """Return an aggregate for the latest touchpoint's staff, breaking ties by name ascending."""
    sort_key = F.struct(newest_first("date_taken"), nulls_last("last_updated_by"))
    return F.min_by("last_updated_by", sort_key)


def filter_valid_touchpoints(touchpoints: DataFrame) -> DataFrame:
    """Rename the participant key to `participant_id` and drop rows with a null key or timestamp."""
    renamed_df = touchpoints.withColumnRenamed(
        "participant_site_identifier", "participant_id"
    )
    return renamed_df.filter(
        F.col("participant_id").isNotNull() & F.col("date_taken").isNotNull()
    )


def active_pulls(
    touchpoints: DataFrame, coaches: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the pulls made by active coaches, with `participant_id`, `coach` and `pull_ts`."""
    return filter_by_active_staff(
        touchpoints.filter(is_pull(settings)), coaches
    ).withColumnsRenamed(
        {
            "participant_site_identifier": "participant_id",
            "last_updated_by": "coach",
            "date_taken": "pull_ts",
        }
    )


def last_pulls(pulls: DataFrame) -> DataFrame:
    """Return each participant's latest pull, breaking ties by coach, then status, ascending."""
    valid_df = pulls.filter(
        F.col("participant_id").isNotNull() & F.col("pull_ts").isNotNull()
    )
    projected_df = valid_df.select(
        "participant_id",
        F.col("pull_ts").alias("last_pull_ts"),
        "coach",
        F.col("credit_history_status").alias("pull_status"),
    )
    sort_keys = [newest_first("last_pull_ts"), "coach", "pull_status"]
    return first_per_key(projected_df, ["participant_id"], sort_keys)


def pull_recency(pulls: DataFrame, run_date: date, **join_options) -> DataFrame:
    """Build the credit-pull report: each pull, with the participant's latest pull and its age.

    `join_options` are passed to `lookup_join`, e.g. a `probe` for detecting hot participant keys.
    """
    report_df = pulls.select(
        "participant_id",
        "name",
        "coach",
        nan_to_null("monthly_net_wages").alias("monthly_wages"),
        nan_to_null("monthly_nonearned_income").alias("monthly_nonearned_income"),
        "pull_ts",
    )
    enriched_df = with_group_max(
        report_df, "participant_id", "pull_ts", "last_pull_ts", **join_options
    )
    return enriched_df.select("*", days_since_last_pull(run_date))


def credit_pull_recency(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return every pull by an active coach, with the participant's latest such pull and its age."""
    touchpoints, coaches = read_validated_tables(spark, source, PULL_INPUTS).values()
    return pull_recency(active_pulls(touchpoints, coaches, settings), settings.run_date)


def overdue_pulls(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return participants whose latest pull is older than the pull interval, with its coach."""
    pulls = active_pulls(
        *read_tables(spark, source, "touchpoints", "coaches"), settings
    )
    return (
        last_pulls(pulls)
        .filter(F.col("last_pull_ts") < overdue_cutoff(settings.run_date, settings))
        .select(
            "participant_id",
            "coach",
            "last_pull_ts",
            days_since_last_pull(settings.run_date),
        )
    )


def overdue_list_changes(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Diff the overdue list against the previous run, labelling rows `new`, `cleared` or `still`.

    Each run is evaluated point-in-time, using only the pulls entered before its run date.
    """
    pulls = active_pulls(
        *read_tables(spark, source, "touchpoints", "coaches"), settings
    )

    def last_pull_as_of(run_date: date) -> Column:
        return F.max(
            F.when(in_date_range("date_entered", end=run_date), F.col("pull_ts"))
        )

    def is_overdue_as_of(run_date: date, last_pull_col: str) -> Column:
        return (F.col(last_pull_col) < overdue_cutoff(run_date, settings)).eqNullSafe(
            True
        )

    was_overdue = is_overdue_as_of(settings.recent_start, "last_pull_before")
    is_overdue = is_overdue_as_of(settings.run_date, "last_pull_after")
    status = (
        F.when(was_overdue & is_overdue, "still")
        .when(is_overdue, "new")
        .otherwise("cleared")
    )
    return (
        pulls.filter(F.col("participant_id").isNotNull())
        .groupBy("participant_id")
        .agg(
            last_pull_as_of(settings.recent_start).alias("last_pull_before"),
            last_pull_as_of(settings.run_date).alias("last_pull_after"),
        )
        .filter(was_overdue | is_overdue)
        .select(
            "participant_id",
            status.alias("movement"),
            "last_pull_before",
            "last_pull_after",
        )
    )


def never_pulled_participants(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    active_days: int = 90,
) -> DataFrame:
    """Return active participants with no credit pull, and the coach of their latest touchpoint.

    The overdue list is derived from pulls, so it never includes these participants.
    """
    return (
        filter_valid_touchpoints(read_table(spark, source, "touchpoints"))
        .filter(in_date_range("date_taken", end=settings.run_date))
        .groupBy("participant_id")
        .agg(
            latest_touchpoint_staff().alias("coach"),
            F.min("date_taken").alias("first_contact_ts"),
            F.max("date_taken").alias("last_contact_ts"),
            F.bool_or(is_pull(settings)).alias("pulled"),
        )
        .filter(~F.col("pulled"))
        .filter(
            calendar_days_between("last_contact_ts", settings.run_date) <= active_days
        )
        .drop("pulled")
    )
