"""Customer database audits for rows the service report drops, double-counts or misclassifies."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coachtally.functions.dates import to_day, seconds_between
from coachtally.functions.flags import all_of, flag_equals, is_one_of, row_sum
from coachtally.functions.meetings import (
    AREAS,
    IN_PERSON,
    LIGHT_TOUCH,
    SERVICE_TYPES,
    attended,
    reached,
)
from coachtally.operators.columns import stack_column_groups
from coachtally.operators.joins import lookup_join
from coachtally.plans.service import (
    INDICATORS,
    SERVICE_INPUTS,
    coach_scorecard,
    counted_meetings,
    known_customers,
    mission_columns,
    read_service_inputs,
    strict_scorecard,
)
from coachtally.settings import DEFAULT_SETTINGS, Settings
from coachtally.sources.storage import materialize
from coachtally.sources.tables import (
    Source,
    read_validated_tables,
    read_table,
    read_tables,
)


def meeting_exclusion_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Label each meeting as counted, or with its first exclusion reason under the default filter.

    The verdicts `counted_unattended` and `counted_fake` mark meetings that pass the lenient
    default filter but would be dropped by `strict_filter`.
    """
    meetings, customers, coaches = read_service_inputs(spark, source)
    customer_lookup = known_customers(customers).withColumnRenamed(
        "customer_id", "customer_c"
    )
    roster = coaches.select(F.col("coach_id").alias("coach_met_with_c"), "coach_name")
    joined = lookup_join(meetings, customer_lookup, "customer_c", "left", row_id="id")
    joined = lookup_join(joined, roster, "coach_met_with_c", "left", row_id="id")
    is_real = F.col("is_real")
    verdict = (
        F.when(is_real.isNull(), "unknown_customer")
        .when(~is_one_of("type_c", SERVICE_TYPES), "unlisted_type")
        .when((F.col("type_c") == IN_PERSON) & ~attended(), "not_attended")
        .when((F.col("type_c") == LIGHT_TOUCH) & ~is_real, "fake_customer")
        .when(F.isnull("coach_name"), "off_roster")
        .when(~attended(), "counted_unattended")
        .when(~is_real, "counted_fake")
        .otherwise("counted")
    )
    classified = joined.select(
        F.col("id").alias("meeting_id"), verdict.alias("verdict")
    )
    return classified.withColumn("in_report", F.col("verdict").startswith("counted"))


def repeated_outcome_audit(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find outcome areas that a customer reached in more than one counted meeting.

    The default mission rule ignores these areas. `mission_lost` flags customers who fail that
    rule but would pass if reaching an area at least once were enough.
    """
    *_, exactly_once = mission_columns(replace(settings, at_least_once=False))
    *_, at_least_once = mission_columns(replace(settings, at_least_once=True))
    outcome_meetings = counted_meetings(spark, source, settings).filter(
        row_sum(AREAS) > 0
    )

    def build_area_aggregates(area: str) -> dict:
        reached_at = F.when(F.col(area) == 1, F.col("meeting_ts"))
        return {
            "times_reached": F.sum(area),
            "first_ts": F.min(reached_at),
            "last_ts": F.max(reached_at),
        }

    return (
        outcome_meetings.fillna(0, list(INDICATORS))
        .groupBy("customer_id")
        .agg(
            stack_column_groups(
                "area", {area: build_area_aggregates(area) for area in AREAS}
            ),
            (at_least_once & ~exactly_once).alias("mission_lost"),
        )
        .filter(F.col("times_reached") > 1)
    )


def scorecard_rule_impact(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare each coach's key metrics between the published and strict scorecards."""
    tables = read_validated_tables(spark, source, SERVICE_INPUTS)
    published = coach_scorecard(spark, tables, settings).alias("published")
    strict = strict_scorecard(spark, tables, settings).alias("strict")
    measures = {
        measure: {
            "published": F.col(f"published.{measure}"),
            "strict": F.zeroifnull(f"strict.{measure}"),
        }
        for measure in (
            "total_meetings",
            "total_outcomes",
            "total_customers",
            "achieving_mission",
        )
    }
    comparison = published.join(strict, "coach", "left").select(
        "coach", stack_column_groups("measure", measures)
    )
    return comparison.withColumn("difference", F.col("strict") - F.col("published"))


def double_entered_meetings(
    spark: SparkSession, source: Source, *, max_gap_seconds: int = 300
) -> DataFrame:
    """Find meetings that duplicate an earlier one with the same customer, coach and type.

    Entries form a session while each is within `max_gap_seconds` of the previous one. The first
    is treated as the original, and the rest are returned with its ID. Timestamps are bucketed
    into slots of `max_gap_seconds`. Entries in a slot always share a session, so only the slots
    need sorting, regardless of how many entries they contain.
    """
    dedup_keys = ["customer_c", "coach_met_with_c", "type_c"]
    meeting_ts = F.col("date_time_c")
    origin_ts = F.lit("0001-01-01").cast("timestamp_ntz")
    slot = F.floor(seconds_between(origin_ts, meeting_ts) / max_gap_seconds)
    entries = (
        read_table(spark, source, "meetings")
        .filter(
            all_of(F.col(column).isNotNull() for column in (*dedup_keys, "date_time_c"))
        )
        .select("id", "date_time_c", *dedup_keys, slot.alias("slot"))
    )
    slots = entries.groupBy(*dedup_keys, "slot").agg(
        F.min(F.struct("date_time_c", "id")).alias("first"),
        F.max(meeting_ts).alias("last_ts"),
        F.count("*").alias("entries"),
    )

    slot_window = Window.partitionBy(*dedup_keys).orderBy("slot")
    gap = F.col("first.date_time_c") - F.lag("last_ts").over(slot_window)
    session_start = F.when(~F.col("continues"), F.col("first"))
    slots_with_duplicates = (
        slots.withColumn(
            "continues", (gap <= timedelta(seconds=max_gap_seconds)).eqNullSafe(True)
        )
        .withColumn("kept", F.last(session_start, ignorenulls=True).over(slot_window))
        .filter(F.col("continues") | (F.col("entries") > 1))
        .select(*dedup_keys, "slot", "kept")
    )
    # Few slots have duplicates. Materialize them so their actual size drives the join strategy.
    slots_with_duplicates = materialize(slots_with_duplicates, "repeated-slots")
    return (
        lookup_join(entries, slots_with_duplicates, [*dedup_keys, "slot"], row_id="id")
        .filter(F.col("id") != F.col("kept.id"))
        .select(
            F.col("id").alias("meeting_id"),
            F.col("kept.id").alias("kept_meeting_id"),
            F.col("customer_c").alias("customer_id"),
            seconds_between(F.col("kept.date_time_c"), meeting_ts).alias(
                "seconds_after"
            ),
        )
    )


def customer_rollup_mismatches(spark: SparkSession, source: Source) -> DataFrame:
    """Find customers whose stored meeting count or credit outcome does not match their meetings."""
    customers, meetings = read_tables(spark, source, "customers", "meetings")
    actuals = (
        meetings.filter(attended())
        .groupBy(F.col("customer_c").alias("id"))
        .agg(
            F.count("*").alias("meetings"),
            F.bool_or(reached("credit")).alias("outcome"),
            F.min(F.when(reached("credit"), to_day("date_time_c"))).alias(
                "outcome_date"
            ),
        )
    )
    comparison = customers.join(actuals, "id", "left").select(
        F.col("id").alias("customer_id"),
        F.col("total_meetings_c").alias("stored_meetings"),
        F.zeroifnull("meetings").alias("actual_meetings"),
        F.col("credit_outcome_c").alias("stored_outcome"),
        flag_equals("outcome", True).alias("actual_outcome"),
        F.col("credit_outcome_meeting_date_c").alias("stored_outcome_date"),
        F.col("outcome_date").alias("actual_outcome_date"),
    )
    all_fields_match = all_of(
        F.col(f"stored_{field}").eqNullSafe(F.col(f"actual_{field}"))
        for field in ("meetings", "outcome", "outcome_date")
    )
    return comparison.filter(~all_fields_match)
