"""Credit rosters: a coach's non-test customers with their credit baselines and outcomes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coachtally.functions.flags import flag_equals
from coachtally.operators.columns import without_nan
from coachtally.operators.joins import recode
from coachtally.plans.roster import with_coach
from coachtally.settings import DEFAULT_SETTINGS, Settings
from coachtally.sources.tables import Source, read_validated_tables

BASELINE_DATE = "credit_score_baseline_meeting_date_c"
BASELINE_COLUMNS = (
    BASELINE_DATE,
    "credit_baseline_amount_c",
    "credit_active_meeting_amount_c",
    "credit_score_change_c",
)
OUTCOME_COLUMNS = (
    "credit_outcome_c",
    "credit_outcome_meeting_number_c",
    "credit_outcome_meeting_date_c",
    "credit_score_baseline_meeting_c",
    "credit_active_meeting_amount_c",
    "total_meetings_c",
)

# Valid credit score range. The database also holds placeholders such as 0 and 999.
MIN_CREDIT_SCORE = 300
MAX_CREDIT_SCORE = 850

_CASELOAD_COLUMNS = ("name", "primary_coach_c", "fake_customer_c")
_ROSTER_COLUMNS = ("coach_id", "coach_name")
BASELINE_INPUTS = {
    "customers": (*_CASELOAD_COLUMNS, *BASELINE_COLUMNS),
    "coaches": _ROSTER_COLUMNS,
}
OUTCOME_INPUTS = {
    "customers": (*_CASELOAD_COLUMNS, *OUTCOME_COLUMNS),
    "coaches": _ROSTER_COLUMNS,
}


def is_valid_score(column: str) -> Column:
    """Check whether a score is in the valid range. NaN yields false and null yields null."""
    return F.col(column).between(MIN_CREDIT_SCORE, MAX_CREDIT_SCORE)


def real_customers(customers: DataFrame) -> DataFrame:
    """Keep customers explicitly flagged as non-test records. Rows with a null flag are dropped."""
    return customers.filter(flag_equals("fake_customer_c", False))


def caseload(
    customers: DataFrame, coaches: DataFrame, coach_id: str, columns: Sequence[str]
) -> DataFrame:
    """Return a coach id's non-test customers. `coach` falls back to the id if not on the roster."""
    assigned_df = real_customers(customers).filter(F.col("primary_coach_c") == coach_id)
    report_df = assigned_df.select(
        "name", F.col("primary_coach_c").alias("coach"), *columns
    )
    return without_nan(recode(report_df, "coach", coaches.select(*_ROSTER_COLUMNS)))


def credit_baseline_roster(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one coach's customers with baseline and latest scores, including those with none."""
    customers, coaches = read_validated_tables(spark, source, BASELINE_INPUTS).values()
    return caseload(customers, coaches, settings.coach_id, BASELINE_COLUMNS)


def baselined_roster(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one coach's baselined customers, identified by a non-null baseline date."""
    return credit_baseline_roster(spark, source, settings).dropna(
        subset=[BASELINE_DATE]
    )


def credit_outcome_roster(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one coach's customers who achieved a credit outcome, with the outcome meeting."""
    customers, coaches = read_validated_tables(spark, source, OUTCOME_INPUTS).values()
    achieved_df = customers.filter(flag_equals("credit_outcome_c", True))
    return caseload(achieved_df, coaches, settings.coach_id, OUTCOME_COLUMNS)


def baselined_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Return the baselined non-test customers of every coach on the roster."""
    required_cols = {
        **BASELINE_INPUTS,
        "customers": ("id", *BASELINE_INPUTS["customers"]),
    }
    customers, coaches = read_validated_tables(spark, source, required_cols).values()
    baselined_df = real_customers(customers).filter(F.col(BASELINE_DATE).isNotNull())
    report_df = with_coach(baselined_df, coaches, "primary_coach_c").select(
        F.col("id").alias("customer_id"), "name", "coach", *BASELINE_COLUMNS
    )
    return without_nan(report_df)
