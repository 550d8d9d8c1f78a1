"""Join and aggregation steps. They skip the report filters, to show what those filters exclude."""

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from coachtally.functions.flags import total
from coachtally.functions.meetings import AREAS, area_indicator, attended
from coachtally.operators.joins import (
    outer_join_on_key,
    attach_column,
    join_group_summary,
    lookup_join,
    merge,
    with_group_max,
)
from coachtally.operators.ordering import first_per_key
from coachtally.sources.tables import Source, read_table, read_tables


def _group_by_coach_id(df: DataFrame, column: str = "coach_met_with_c") -> GroupedData:
    """Group by coach id, excluding rows where it is null."""
    return df.filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("coach_id"))


def _caseload_sizes(spark: SparkSession, source: Source) -> DataFrame:
    customers = read_table(spark, source, "customers")
    return _group_by_coach_id(customers, "primary_coach_c").agg(
        F.count("*").alias("caseload")
    )


def meetings_with_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Join meetings to known customers, adding the primary coach and test customer flag."""
    meetings, customers = read_tables(spark, source, "meetings", "customers")
    customer_lookup = customers.select(
        F.col("id").alias("customer_c"), "primary_coach_c", "fake_customer_c"
    )
    projected = meetings.select("customer_c", "id", "coach_met_with_c")
    return lookup_join(projected, customer_lookup, "customer_c", row_id="id")


def meeting_and_customer_credit(spark: SparkSession, source: Source) -> DataFrame:
    """Return each meeting's credit indicator and its sum over all of the customer's meetings."""
    meetings = read_table(spark, source, "meetings").select(
        "id", "customer_c", area_indicator("credit").alias("credit")
    )
    sums = meetings.groupBy("customer_c").agg(total("credit").alias("credit"))
    return join_group_summary(
        meetings, sums, "customer_c", ("_meeting", "_customer"), row_id="id"
    )


def export_dates_side_by_side(spark: SparkSession, source: Source) -> DataFrame:
    """Join both unfiltered exports on subject id to compare the dates used to filter them."""
    outcomes, cash_value = read_tables(spark, source, "outcomes", "cash_value")
    return merge(
        outcomes.select(
            F.col("subject_unique_identifier").alias("subject_id"), "date_taken"
        ),
        cash_value.select(
            F.col("subject_identifier").alias("subject_id"), "date_taken"
        ),
        "subject_id",
    )


def indicator_sums(spark: SparkSession, source: Source) -> DataFrame:
    """Sum each area's outcome indicator per coach id, over all meetings."""
    sums = (total(area_indicator(area)).alias(area) for area in AREAS)
    return _group_by_coach_id(read_table(spark, source, "meetings")).agg(*sums)


def distinct_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Return exact distinct customer and meeting counts per coach id. Meeting ids are unique."""
    return _group_by_coach_id(read_table(spark, source, "meetings")).agg(
        F.count_distinct("customer_c").alias("total_customers"),
        F.count("id").alias("total_meetings"),
    )


def attendance_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count attended meetings per coach id."""
    meetings = read_table(spark, source, "meetings")
    return _group_by_coach_id(meetings).agg(F.count_if(attended()).alias("attended"))


def attendance_and_caseloads(spark: SparkSession, source: Source) -> DataFrame:
    """Full outer join attendance counts and caseload sizes on coach id."""
    aggregates = attendance_counts(spark, source), _caseload_sizes(spark, source)
    return outer_join_on_key("coach_id", *aggregates)


def indicator_sums_with_caseload(spark: SparkSession, source: Source) -> DataFrame:
    """Return `indicator_sums` with the caseload size inserted after the coach id."""
    caseloads = _caseload_sizes(spark, source)
    return attach_column(
        indicator_sums(spark, source), caseloads, "coach_id", position=1
    )


def sorted_indicator_sums(spark: SparkSession, source: Source) -> DataFrame:
    """Return `indicator_sums` sorted by its grouping key, the display order for summaries."""
    return indicator_sums(spark, source).orderBy("coach_id")


def first_entered_meetings(spark: SparkSession, source: Source) -> DataFrame:
    """Return the earliest created meeting for each customer."""
    meetings = read_table(spark, source, "meetings").filter(
        F.col("customer_c").isNotNull()
    )
    projected = meetings.select("customer_c", "id", "created_date", "coach_met_with_c")
    return first_per_key(projected, ["customer_c"], ["created_date", "id"])


def contacts_with_latest(spark: SparkSession, source: Source) -> DataFrame:
    """Return each touchpoint's timestamp with the participant's latest touchpoint timestamp."""
    key = "participant_site_identifier"
    contacts = read_table(spark, source, "touchpoints").select(key, "date_taken")
    return with_group_max(contacts, key, "date_taken", "latest_contact_ts")
