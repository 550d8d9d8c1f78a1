"""Outcomes as defined by the programme, built from the case system's two exports.

The `outcomes` export has the dates of five outcome areas and `cash_value` has the banking
outcome. Each is filtered to the reporting period before the join, so a subject with only
banking records in the period appears without a name, a coach or other outcomes.
"""

from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coachtally.functions.dates import in_date_range
from coachtally.functions.flags import any_of, any_not_null, row_sum, total
from coachtally.functions.sort_keys import newest_first, nulls_last
from coachtally.operators.columns import drop_column_range, drop_columns
from coachtally.operators.joins import merge
from coachtally.settings import DEFAULT_SETTINGS, Settings
from coachtally.sources.schemas import EXPORT_HEADERS
from coachtally.sources.tables import Source, read_validated_tables, read_table

EXPORT_INPUTS = {
    name: tuple(EXPORT_HEADERS[name].values()) for name in ("outcomes", "cash_value")
}

# Columns of the outcomes export to drop or rename for the report.
CASE_DETAIL_RANGE = ("attributed_staff_name", "debt_active_amount")
ENROLMENT_COLUMNS = (
    "participant_site_identifier",
    "assigned_staff",
    "total_meetings",
    "max_time_with_coach",
)
REPORT_NAMES = {
    "subject_unique_identifier": "subject_id",
    "name": "customer_name",
    "last_updated_by": "coach",
    "date_taken": "most_recent_meeting_date",
}

# An outcome is achieved if any of its date columns is non-null.
CASE_OUTCOME_DATES = {
    "asset_outcome": ("autodeduction_date", "saved_twice_date"),
    "credit_outcome": ("credit_outcome_date",),
    "debt_outcome": ("debt_outcome_date",),
    "goal_outcome": ("goal_outcome_date",),
    "tax_outcome": ("tax_outcome_date",),
}
OUTCOME_DATES = {**CASE_OUTCOME_DATES, "banking_outcome": ("banking_outcome_date",)}


def in_period(settings: Settings) -> Column:
    """Check whether `date_taken` falls in the reporting period. Applies to both exports."""
    return in_date_range("date_taken", settings.period_start, settings.period_end)


def trim_outcomes(
    outcomes: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return subjects last met in the period, with that meeting's coach and all outcome dates."""
    period_df = outcomes.filter(in_period(settings))
    pruned_df = drop_columns(
        drop_column_range(period_df, *CASE_DETAIL_RANGE), *ENROLMENT_COLUMNS
    )
    return pruned_df.withColumnsRenamed(REPORT_NAMES)


def trim_banking(
    cash_value: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the subject id and outcome date of each banking record in the period."""
    period_df = cash_value.filter(in_period(settings))
    pruned_df = drop_columns(
        drop_column_range(period_df, "subject_name", "banking_binary"),
        "banking_outcome_min_date",
    )
    return pruned_df.withColumnRenamed("subject_identifier", "subject_id")


def flag_outcomes(
    merged_df: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Replace the seven outcome dates with six flags, appended after the remaining columns."""
    flag_type = "int" if settings.flags_as_int else "boolean"
    flags = {
        flag: any_not_null(*dates).cast(flag_type)
        for flag, dates in OUTCOME_DATES.items()
    }
    date_cols = (column for dates in OUTCOME_DATES.values() for column in dates)
    return drop_columns(merged_df.withColumns(flags), *date_cols)


def _load_trimmed_exports(
    spark: SparkSession, source: Source, settings: Settings
) -> list[DataFrame]:
    outcomes, cash_value = read_validated_tables(spark, source, EXPORT_INPUTS).values()
    return [trim_outcomes(outcomes, settings), trim_banking(cash_value, settings)]


def outcome_dates(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Read the outcomes export and prepare it for the join."""
    return trim_outcomes(read_table(spark, source, "outcomes"), settings)


def banking_dates(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Read the banking export and prepare it for the join."""
    return trim_banking(read_table(spark, source, "cash_value"), settings)


def merged_outcomes(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Combine the outcome dates of both exports with a full outer join on `subject_id`.

    A subject has one row for each pair of an outcomes row and a banking record.
    """
    exports = _load_trimmed_exports(spark, source, settings)
    return merge(*exports, "subject_id", null_keys_match=settings.null_keys_match)


def outcome_flags(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the merged outcomes with each outcome's dates replaced by a flag."""
    return flag_outcomes(merged_outcomes(spark, source, settings), settings)


def coach_outcome_totals(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the merged outcome flags per coach, using the coach name as spelt in the export.

    Banking-only rows are grouped under a null coach. To avoid materializing the row-level join,
    each side is pre-aggregated by subject and the counts are multiplied.
    """
    cases, banking = _load_trimmed_exports(spark, source, settings)
    case_counts = cases.groupBy("subject_id", "coach").agg(
        F.count("*").alias("case_rows"),
        *(
            F.count_if(any_not_null(*d)).alias(flag)
            for flag, d in CASE_OUTCOME_DATES.items()
        ),
    )
    banking_counts = banking.groupBy(F.col("subject_id").alias("banking_subject")).agg(
        F.count("*").alias("banking_rows"),
        F.count("banking_outcome_date").alias("banking_outcome"),
    )
    case_key = F.col("subject_id")
    bank_key = F.col("banking_subject")
    join_cond = (
        case_key.eqNullSafe(bank_key)
        if settings.null_keys_match
        else case_key == bank_key
    )
    case_rows = F.coalesce("case_rows", F.lit(1))
    banking_rows = F.coalesce("banking_rows", F.lit(1))
    return (
        case_counts.join(banking_counts, join_cond, "full")
        .groupBy("coach")
        .agg(
            F.sum(case_rows * banking_rows).alias("merged_rows"),
            F.count_distinct(F.coalesce(case_key, bank_key)).alias("subjects"),
            *(
                total(F.col(flag) * banking_rows).alias(f"{flag}s")
                for flag in CASE_OUTCOME_DATES
            ),
            total(F.col("banking_outcome") * case_rows).alias("banking_outcomes"),
        )
    )


def subject_outcomes_in_year(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row per subject with a 0/1 flag for each outcome in the period's calendar year.

    Unlike the merged table, this deduplicates subjects and excludes outcomes from other years.
    `coach` comes from the subject's latest meeting.
    """
    year = settings.period_start.year
    start = date(year, 1, 1)
    end = date(year + 1, 1, 1)
    cases, banking = _load_trimmed_exports(
        spark, source, replace(settings, period_start=start, period_end=end)
    )

    def achieved_in_year(dates: tuple[str, ...]) -> Column:
        return F.bool_or(
            any_of(in_date_range(column, start, end) for column in dates)
        ).cast("int")

    date_col = "most_recent_meeting_date"
    sort_key = F.when(
        F.col(date_col).isNotNull(),
        F.struct(newest_first(date_col), nulls_last("coach")),
    )
    return (
        cases.unionByName(banking, allowMissingColumns=True)
        .filter(F.col("subject_id").isNotNull())
        .groupBy("subject_id")
        .agg(
            F.min_by("coach", sort_key).alias("coach"),
            *(
                achieved_in_year(dates).alias(flag)
                for flag, dates in OUTCOME_DATES.items()
            ),
        )
        .withColumn("total_outcomes", row_sum(OUTCOME_DATES))
    )
