"""Audit of the reports' filter values against the values present in the source data."""

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coachtally.functions.meetings import ATTENDED, SERVICE_TYPES
from coachtally.functions.text import squeezed
from coachtally.operators.columns import stack_column_groups
from coachtally.settings import DEFAULT_SETTINGS, Settings
from coachtally.sources.storage import materialize_with_metrics
from coachtally.sources.tables import Source, read_validated_tables

log = logging.getLogger(__name__)

FILTERED_COLUMNS = {
    "meetings": ("status_c", "type_c"),
    "touchpoints": ("credit_history_status",),
}
# The two pull statuses as they appear when the case system exports full labels instead of codes.
PULL_STATUS_VALUES = (
    "Pulled credit report and file too thin to generate TU FICO 4 score",
    "Pulled credit report and obtained TU FICO 4 score",
)


def filter_value_audit(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    meeting_statuses: Sequence[str] = (ATTENDED,),
    meeting_types: Sequence[str] = SERVICE_TYPES,
    pull_sentences: Sequence[str] = PULL_STATUS_VALUES,
) -> DataFrame:
    """Compare the expected and observed values of each report filter and flag mismatches.

    `nothing_matches` marks a rule that matches no rows, which produces an empty report and is
    also logged. `absent` marks a single expected value that does not occur, and `near_miss` a
    value that differs from an expected one only in case and spaces.
    """
    rules = {
        "meeting_status": ("status_c", list(meeting_statuses)),
        "meeting_type": ("type_c", list(meeting_types)),
        "pull_code": ("credit_history_status", list(settings.pull_statuses)),
        "pull_sentence": ("credit_history_status", list(pull_sentences)),
    }
    rule = F.col("rule_name")
    value = F.col("text_value")
    expected = F.coalesce(
        *(
            F.when(rule == name, F.lit(values).cast("array<string>"))
            for name, (_, values) in rules.items()
        )
    )
    rules_df = spark.range(1).select(F.explode(F.lit(list(rules))).alias("rule_name"))
    dfs = [
        rules_df.select(
            rule, F.explode(expected).alias("text_value"), F.lit(0).alias("rows")
        )
    ]
    for table, df in read_validated_tables(spark, source, FILTERED_COLUMNS).items():
        rule_columns = {
            name: {"text_value": F.col(column)}
            for name, (column, _) in rules.items()
            if column in FILTERED_COLUMNS[table]
        }
        dfs.append(df.select(stack_column_groups("rule_name", rule_columns), F.lit(1)))
    is_present = F.col("row_count") > 0
    is_expected = F.col("is_expected")
    counts, has_match = materialize_with_metrics(
        reduce(DataFrame.union, dfs)
        .groupBy(rule, value)
        .agg(F.sum("rows").alias("row_count"))
        .withColumn("is_expected", F.array_contains(expected, value).eqNullSafe(True)),
        "filter-values",
        **{
            name: F.bool_or((rule == name) & is_expected & is_present) for name in rules
        },
    )
    unmatched_rules = [name for name in rules if not has_match[name]]
    for name in unmatched_rules:
        log.warning("rule %s: no row has %s equal to any of %s", name, *rules[name])
    warning = (
        F.when(is_expected & rule.isin(unmatched_rules), "nothing_matches")
        .when(is_expected, F.when(~is_present, "absent"))
        .when(
            F.array_contains(F.transform(expected, squeezed), squeezed(value)),
            "near_miss",
        )
    )
    return counts.withColumn("warning", warning)
