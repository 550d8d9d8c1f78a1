"""The service-delivery report: from meetings to mission flags and coach scorecards.

    meetings + customers -> extract -> cleaned -> master
                                          \\-> tallies -> mission flags -> scorecards

The meeting-level stages are published for inspection, but no total is computed from them.
Meetings are first pre-aggregated into *tallies*, one row per customer and coach. Even a hot key
such as a walk-in record has at most one row per roster coach, which prevents skew in the join
to `customers` and in the per-customer window.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from coachtally.functions.dates import in_date_range
from coachtally.functions.flags import any_of, flag_equals, row_sum, total
from coachtally.functions.meetings import (
    AREA_COLUMNS,
    AREAS,
    ASSET_AREAS,
    DEFICIT_AREAS,
    IN_PERSON,
    LIGHT_TOUCH,
    SERVICE_TYPES,
    area_indicator,
    attended,
)
from coachtally.operators.joins import lookup_join
from coachtally.plans.roster import with_coach
from coachtally.settings import DEFAULT_SETTINGS, Settings
from coachtally.sources.storage import materialize
from coachtally.sources.tables import (
    Source,
    read_validated_tables,
    read_table,
    read_tables,
)

INDICATORS = (*AREAS, "goals")
MISSION_FLAGS = ("deficit_oriented", "asset_oriented", "achieved")
EXTRACT_COLUMNS = (
    "meeting_id",
    "meeting_ts",
    "customer_id",
    "coach_id",
    *AREA_COLUMNS.values(),
)
CLEANED_COLUMNS = ("meeting_id", "meeting_ts", "customer_id", "coach", *INDICATORS)
MASTER_COLUMNS = (
    "customer_id",
    "meeting_id",
    "meeting_ts",
    "coach",
    *INDICATORS,
    *MISSION_FLAGS,
)

SERVICE_INPUTS = {
    "meetings": (
        "id",
        "date_time_c",
        "customer_c",
        "coach_met_with_c",
        "status_c",
        "type_c",
        *AREA_COLUMNS.values(),
    ),
    "customers": ("id", "fake_customer_c"),
    "coaches": ("coach_id", "coach_name"),
}


def read_service_inputs(spark: SparkSession, source: Source) -> list[DataFrame]:
    """Read and validate the `meetings`, `customers` and `coaches` tables."""
    return list(read_validated_tables(spark, source, SERVICE_INPUTS).values())


def qualifying_rule(settings: Settings) -> tuple[Column, Column]:
    """Return two predicates: the meeting qualifies, and it also requires a real customer.

    By default, only in-person meetings must be attended and only light-touch ones require a
    real customer. The strict rule applies both conditions to every meeting.
    """
    meeting_type = F.col("type_c")
    is_service = meeting_type.isin(*SERVICE_TYPES)
    if settings.strict_filter:
        return is_service & attended(), F.lit(True)
    return (
        is_service & (attended() | (meeting_type != IN_PERSON)),
        meeting_type == LIGHT_TOUCH,
    )


def _filter_candidate_meetings(meetings: DataFrame, settings: Settings) -> DataFrame:
    """Filter meetings by type and status, adding `needs_real` for the later customer check."""
    qualifies, needs_real = qualifying_rule(settings)
    return meetings.filter(qualifies).select(
        F.col("id").alias("meeting_id"),
        F.col("date_time_c").alias("meeting_ts"),
        F.col("customer_c").alias("customer_id"),
        F.col("coach_met_with_c").alias("coach_id"),
        *AREA_COLUMNS.values(),
        needs_real.alias("needs_real"),
    )


def known_customers(customers: DataFrame) -> DataFrame:
    """Select `customer_id` and `is_real`, which is false if `fake_customer_c` is true or null."""
    return customers.select(
        F.col("id").alias("customer_id"),
        flag_equals("fake_customer_c", False).alias("is_real"),
    )


def _customer_qualifies() -> Column:
    return F.col("is_real") | ~F.col("needs_real")


def extract_meetings(
    meetings: DataFrame, customers: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the qualifying meetings of known customers, with their raw outcome columns."""
    candidates = _filter_candidate_meetings(meetings, settings)
    lookup = known_customers(customers)
    joined = lookup_join(candidates, lookup, "customer_id", row_id="meeting_id")
    return joined.filter(_customer_qualifies()).select(*EXTRACT_COLUMNS)


def clean_meetings(
    extract: DataFrame, coaches: DataFrame, goals: DataFrame | None = None
) -> DataFrame:
    """Filter to meetings with roster coaches and add `coach` and a 0/1 indicator per outcome area.

    `goals` is 1 for a meeting at which a goal was reached, and 0 if no goals table is given.
    """
    indicators = {area: area_indicator(area) for area in AREAS}
    cleaned = with_coach(extract, coaches, "coach_id", row_id="meeting_id").withColumns(
        indicators
    )
    if goals is None:
        return cleaned.withColumn("goals", F.lit(0))
    goal_meetings = goals.select("meeting_id", F.lit(1).alias("goals")).distinct()
    return cleaned.join(goal_meetings, "meeting_id", "left").fillna({"goals": 0})


def with_null_mission_flags(cleaned: DataFrame) -> DataFrame:
    """Select the output columns of the cleaned stage, with null mission flags."""
    null_flags = (F.lit(None).cast("boolean").alias(flag) for flag in MISSION_FLAGS)
    return cleaned.select(*CLEANED_COLUMNS, *null_flags)


def tally_meetings(cleaned: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Sum the indicators and count `meetings` per customer and coach.

    `group_cols` are extra grouping keys and must have low cardinality, such as a period or site.
    """
    return cleaned.groupBy("customer_id", "coach", *group_cols).agg(
        *(total(indicator).alias(indicator) for indicator in INDICATORS),
        F.count("*").alias("meetings"),
    )


def tally_counted_meetings(
    meetings: DataFrame,
    customers: DataFrame,
    coaches: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    *group_cols: Column | str,
    goals: DataFrame | None = None,
) -> DataFrame:
    """Return tallies of the counted meetings, aggregating before the join with `customers`.

    Each combination of customer, coach and `group_cols` can have two rows, which callers must sum.
    """
    cleaned = clean_meetings(
        _filter_candidate_meetings(meetings, settings), coaches, goals
    )
    return of_counted_customers(
        tally_meetings(cleaned, "needs_real", *group_cols), customers
    )


def of_counted_customers(tallies: DataFrame, customers: DataFrame) -> DataFrame:
    """Filter aggregated rows to known customers, who must be real where `needs_real` is set."""
    return tallies.join(known_customers(customers), "customer_id").filter(
        _customer_qualifies()
    )


def mission_columns(
    settings: Settings, window: WindowSpec | None = None
) -> list[Column]:
    """Return the three mission flags as aggregates over a customer's tallies or indicators.

    By default, an area counts only if it was reached exactly once.
    """

    def area_qualifies(area: str) -> Column:
        outcome_count = F.sum(area) if window is None else F.sum(area).over(window)
        return outcome_count >= 1 if settings.at_least_once else outcome_count == 1

    deficit = any_of(map(area_qualifies, DEFICIT_AREAS))
    asset = any_of(map(area_qualifies, (*ASSET_AREAS, "goals")))
    flags = (deficit, asset, deficit & asset)
    return [flag.alias(name) for flag, name in zip(flags, MISSION_FLAGS)]


def mission_flags(
    tallies: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate the tallies into one row of mission flags per customer."""
    return tallies.groupBy("customer_id").agg(*mission_columns(settings))


def build_master_table(
    cleaned: DataFrame, tallies: DataFrame, settings: Settings
) -> DataFrame:
    """Join cleaned meetings to customer mission flags computed from the materialized tallies."""
    flags = mission_flags(tallies, settings)
    return _join_by_customer(cleaned, flags, counted_in=tallies).select(*MASTER_COLUMNS)


def _join_by_customer(
    cleaned: DataFrame, lookup: DataFrame, counted_in: DataFrame
) -> DataFrame:
    """Join on `customer_id`, detecting skew from materialized `meetings` counts in `counted_in`."""
    return lookup_join(
        cleaned,
        lookup,
        "customer_id",
        row_id="meeting_id",
        probe=counted_in,
        probe_rows="meetings",
    )


def is_recent(settings: Settings) -> Column:
    """Return a predicate for cleaned meetings in the recent window."""
    return in_date_range("meeting_ts", settings.recent_start, settings.recent_end)


def build_scorecard(
    tallies: DataFrame, settings: Settings = DEFAULT_SETTINGS, only: str | None = None
) -> DataFrame:
    """Aggregate the tallies by coach.

    `only` names a boolean column to filter the tallies on. Mission achievement is computed
    before that filter, from all of a customer's meetings with all coaches.
    """
    *_, achieved = mission_columns(settings, Window.partitionBy("customer_id"))
    flagged = tallies.select("*", achieved)
    sums = [F.sum(indicator).alias(indicator) for indicator in INDICATORS]
    per_customer = (
        (flagged.filter(only) if only else flagged)
        .groupBy("customer_id", "coach", "achieved")
        .agg(*sums, F.sum("meetings").alias("meetings"))
    )
    weight = F.lit(1) if settings.count_customers else F.col("meetings")
    per_coach = per_customer.groupBy("coach").agg(
        *sums,
        total(F.when(F.col("achieved"), weight)).alias("achieving_mission"),
        F.count("*").alias("total_customers"),
        F.sum("meetings").alias("total_meetings"),
    )
    return per_coach.select(
        "coach",
        *INDICATORS,
        row_sum(INDICATORS).alias("total_outcomes"),
        "achieving_mission",
        "total_customers",
        "total_meetings",
    )


def counted_meetings(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the meetings included in the service report, with coach names and indicators."""
    meetings, customers, coaches = read_service_inputs(spark, source)
    cleaned = clean_meetings(extract_meetings(meetings, customers, settings), coaches)
    return cleaned.select(*CLEANED_COLUMNS)


def meeting_extract(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the raw stage: qualifying meetings of known customers, for all coaches and dates."""
    meetings, customers = read_tables(spark, source, "meetings", "customers")
    return extract_meetings(meetings, customers, settings)


def cleaned_meetings(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the cleaned stage: roster coaches' meetings with indicators and null mission flags."""
    return with_null_mission_flags(counted_meetings(spark, source, settings))


def goal_outcomes(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the counted meetings with the goals indicator populated from the `goals` table."""
    meetings, customers, coaches = read_service_inputs(spark, source)
    extract = extract_meetings(meetings, customers, settings)
    cleaned = clean_meetings(extract, coaches, read_table(spark, source, "goals"))
    return cleaned.select(*CLEANED_COLUMNS)


def customer_mission(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Flag each customer for a deficit outcome, an asset outcome, and both (mission achieved)."""
    return mission_flags(
        tally_counted_meetings(*read_service_inputs(spark, source), settings), settings
    )


def meeting_master(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the master stage: every counted meeting with its customer's mission flags.

    The flags include `is_real`, so the meetings are joined on `customer_id` only once.
    """
    meetings, customers, coaches = read_service_inputs(spark, source)
    tallies = tally_counted_meetings(meetings, customers, coaches, settings)
    flags = tallies.groupBy("customer_id", "is_real").agg(
        *mission_columns(settings), F.sum("meetings").alias("meetings")
    )
    flags = materialize(flags, "mission-flags")
    cleaned = clean_meetings(_filter_candidate_meetings(meetings, settings), coaches)
    joined = _join_by_customer(cleaned, flags, counted_in=flags)
    return joined.filter(_customer_qualifies()).select(*MASTER_COLUMNS)


def coach_scorecard(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return all-time outcome, customer and meeting totals per coach.

    `achieving_mission` counts the meetings of customers who achieved the mission, or the
    customers themselves if `settings.count_customers` is set.
    """
    return build_scorecard(
        tally_counted_meetings(*read_service_inputs(spark, source), settings), settings
    )


def recent_scorecard(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the scorecard for the recent window, excluding coaches with no meetings in it."""
    recent = is_recent(settings).alias("recent")
    tallies = tally_counted_meetings(
        *read_service_inputs(spark, source), settings, recent
    )
    return build_scorecard(tallies, settings, only="recent")


def scorecard_with_goals(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the scorecard with reached goals counted as a sixth, asset-oriented outcome area."""
    goals = read_table(spark, source, "goals")
    tallies = tally_counted_meetings(
        *read_service_inputs(spark, source), settings, goals=goals
    )
    return build_scorecard(tallies, settings)


def strict_scorecard(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the scorecard from real customers' attended meetings, counting distinct achievers."""
    strict_settings = replace(
        settings, strict_filter=True, at_least_once=True, count_customers=True
    )
    return coach_scorecard(spark, source, strict_settings)


def mission_achieved_date(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the meeting at which each customer first achieved the mission.

    This is the later of their first deficit and first asset meeting. `meeting_number` is computed
    by counting the meetings up to and including it, which avoids sorting each customer's history.
    """
    meetings, customers, coaches = read_service_inputs(spark, source)
    dated_meetings = clean_meetings(
        _filter_candidate_meetings(meetings, settings), coaches
    ).filter(in_date_range("meeting_ts"))
    meeting_key = F.struct("meeting_ts", "meeting_id", "coach")

    def first_outcome_meeting(areas: tuple[str, ...]) -> Column:
        return F.min(F.when(row_sum(areas) > 0, meeting_key))

    first_outcomes = (
        dated_meetings.groupBy("customer_id", "needs_real")
        .agg(
            first_outcome_meeting(DEFICIT_AREAS).alias("deficit"),
            first_outcome_meeting(ASSET_AREAS).alias("asset"),
            F.count("*").alias("meetings"),
        )
        .transform(of_counted_customers, customers)
        .groupBy("customer_id", "is_real")
        .agg(
            *(F.min(c).alias(c) for c in ("deficit", "asset")),
            F.sum("meetings").alias("meetings"),
        )
    )
    first_outcomes = materialize(first_outcomes, "first-outcomes")
    achievers = first_outcomes.dropna(subset=["deficit", "asset"]).select(
        "customer_id", "is_real", F.greatest("deficit", "asset").alias("achieving")
    )
    return (
        _join_by_customer(dated_meetings, achievers, counted_in=first_outcomes)
        .filter(_customer_qualifies() & (meeting_key <= F.col("achieving")))
        .groupBy(
            "customer_id",
            "achieving.meeting_id",
            F.col("achieving.meeting_ts").alias("achieved_ts"),
            "achieving.coach",
        )
        .agg(F.count("*").alias("meeting_number"))
    )
