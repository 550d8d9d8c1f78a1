"""Row-level data quality rules for the report inputs. Failing rows are quarantined."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coachtally.functions.flags import any_of, flag_equals, total
from coachtally.functions.meetings import AREA_COLUMNS, COUNTED_AREAS
from coachtally.operators.columns import quoted, stack_column_groups
from coachtally.operators.joins import lookup_join
from coachtally.plans import credit
from coachtally.plans.outcomes import EXPORT_INPUTS
from coachtally.plans.pulls import PULL_INPUTS
from coachtally.plans.service import SERVICE_INPUTS
from coachtally.session import run_concurrently
from coachtally.sources.storage import materialize, output_folder, write_table
from coachtally.sources.tables import Source, merge_requirements, read_validated_tables

QUALITY_INPUTS = merge_requirements(
    SERVICE_INPUTS,
    credit.BASELINE_INPUTS,
    credit.OUTCOME_INPUTS,
    PULL_INPUTS,
    EXPORT_INPUTS,
)

Tables = Mapping[str, DataFrame]
CheckResult = tuple[list[str], DataFrame]


def _find_rule_violations(
    df: DataFrame, rules: Mapping[str, Column], enriched: DataFrame | None = None
) -> CheckResult:
    """Return the rule names and the failing rows, with one output row per violation.

    `enriched`, if given, is `df` with any additional columns that the rules reference.
    """
    violated_rules = F.array_compact(
        F.array(*(F.when(cond, name) for name, cond in rules.items()))
    )
    failing_rows = (df if enriched is None else enriched).filter(any_of(rules.values()))
    return list(rules), failing_rows.select(
        F.explode(violated_rules).alias("rule_name"),
        F.lit(1).cast("bigint").alias("copies"),
        *map(quoted, df.columns),
    )


def build_meeting_rules(
    meetings: DataFrame, customers: DataFrame, coaches: DataFrame
) -> tuple[DataFrame, dict[str, Column]]:
    """Return the meetings enriched with lookup columns, and each rule's violation condition."""
    # Orphaned IDs are rare. Anti-join on the IDs alone to avoid shuffling full meeting rows.
    referenced_ids = meetings.select(F.col("customer_c").alias("id")).distinct()
    orphaned_ids = referenced_ids.join(customers, "id", "left_anti").select(
        F.col("id").alias("customer_c"), F.lit(True).alias("dangles")
    )
    roster = coaches.select(F.col("coach_id").alias("coach_met_with_c"), "coach_id")
    enriched = meetings
    for lookup in (materialize(orphaned_ids, "dangling-customers"), roster):
        enriched = lookup_join(enriched, lookup, lookup.columns[0], "left", row_id="id")
    rules = {
        "unknown_customer": F.isnull("customer_c") | F.col("dangles"),
        "unknown_coach": F.isnull("coach_id"),
        "undated_meeting": F.isnull("date_time_c"),
        "negative_count": any_of(
            F.col(AREA_COLUMNS[area]) < 0 for area in COUNTED_AREAS
        ),
    }
    return enriched, rules


def _check_meetings(tables: Tables) -> CheckResult:
    enriched, rules = build_meeting_rules(
        tables["meetings"], tables["customers"], tables["coaches"]
    )
    return _find_rule_violations(tables["meetings"], rules, enriched)


def _check_customers(tables: Tables) -> CheckResult:
    score_columns = ("credit_baseline_amount_c", "credit_active_meeting_amount_c")
    no_baseline = F.isnull(credit.BASELINE_DATE)
    # Check NaN explicitly: Parquet statistics omit it, so predicate pushdown would skip its rows.
    has_invalid_score = any_of(
        F.isnan(c) | ~credit.is_valid_score(c) for c in score_columns
    )
    rules = {
        "missing_fake_flag": F.isnull("fake_customer_c"),
        "score_out_of_range": has_invalid_score,
        "outcome_without_baseline": flag_equals("credit_outcome_c", True) & no_baseline,
    }
    return _find_rule_violations(tables["customers"], rules)


def _check_touchpoints(tables: Tables) -> CheckResult:
    touchpoints = tables["touchpoints"]
    rule_names, missing_participant_rows = _find_rule_violations(
        touchpoints, {"missing_participant": F.isnull("participant_site_identifier")}
    )
    duplicates = (
        touchpoints.groupBy(*map(quoted, touchpoints.columns))
        .agg((F.count("*") - 1).alias("copies"))
        .filter(F.col("copies") > 0)
        .withColumn("rule_name", F.lit("repeated_touchpoint"))
    )
    return [*rule_names, "repeated_touchpoint"], missing_participant_rows.unionByName(
        duplicates
    )


def _check_outcomes(tables: Tables) -> CheckResult:
    outcomes = tables["outcomes"]
    key = "subject_unique_identifier"
    is_duplicate = F.col("subject_rows") > 1
    duplicates = (
        outcomes.groupBy(key)
        .agg(F.count("*").alias("subject_rows"))
        .filter(is_duplicate)
    )
    enriched = lookup_join(
        outcomes, duplicates, key, spread_by=["participant_site_identifier"]
    )
    return _find_rule_violations(outcomes, {"repeated_subject": is_duplicate}, enriched)


def _check_cash_value(tables: Tables) -> CheckResult:
    is_missing_date = (F.col("banking_binary") == 1) & F.isnull("banking_outcome_date")
    return _find_rule_violations(
        tables["cash_value"], {"banking_without_date": is_missing_date}
    )


_CHECKS = {
    "meetings": _check_meetings,
    "customers": _check_customers,
    "touchpoints": _check_touchpoints,
    "outcomes": _check_outcomes,
    "cash_value": _check_cash_value,
}


def _quarantine(tables: Tables, name: str, folder: str) -> DataFrame:
    """Quarantine one table's failing rows and compute per-rule counts from the written output."""
    rules, failures = _CHECKS[name](tables)
    quarantined = write_table(failures, f"{folder}/quarantine/{name}")
    # Add the total row count under a null rule name so one aggregation yields both counts.
    row_count = tables[name].select(F.lit(None).cast("string"), F.count("*"))

    def sum_copies(condition: Column) -> Column:
        return total(F.when(condition, F.col("copies")))

    counts = (
        quarantined.select("rule_name", "copies")
        .union(row_count)
        .agg(
            sum_copies(F.isnull("rule_name")).alias("checked_rows"),
            *(sum_copies(F.col("rule_name") == rule).alias(rule) for rule in rules),
        )
    )
    rule_counts = {
        rule: {"checked_rows": F.col("checked_rows"), "failed_rows": F.col(rule)}
        for rule in rules
    }
    return counts.select(
        F.lit(name).alias("table_name"), stack_column_groups("rule_name", rule_counts)
    )


def source_quality_checks(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Validate the input schemas and rows, and return checked and failed row counts per rule.

    Failing rows are written to `quarantine/TABLE` with their `rule_name`. Duplicates of a
    touchpoint are stored as one row, with the number of extra occurrences in `copies`.
    """
    tables = read_validated_tables(spark, source, QUALITY_INPUTS, check_types=True)
    folder = output_folder(spark, output)
    checks = [partial(_quarantine, tables, name, folder) for name in _CHECKS]
    return reduce(DataFrame.union, run_concurrently(spark, checks))
