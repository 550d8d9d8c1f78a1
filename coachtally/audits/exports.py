"""Audits of the case system's exports: freshness, merge keys, staff names and outcome evidence."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coachtally.functions.dates import calendar_days_between, to_day, in_date_range
from coachtally.functions.text import normalize_nfc, squeezed
from coachtally.operators.joins import lookup_join
from coachtally.operators.similarity import edit_distance, find_candidate_pairs
from coachtally.plans.outcomes import in_period
from coachtally.plans.pulls import filter_valid_touchpoints
from coachtally.settings import DEFAULT_SETTINGS, Settings
from coachtally.sources.storage import materialize
from coachtally.sources.tables import Source, read_tables


def stale_outcome_rows(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find participants with contacts after their latest meeting in the outcomes export.

    A large result means the export should be refreshed before the outcome report is run.
    """
    outcomes, touchpoints = read_tables(spark, source, "outcomes", "touchpoints")
    exported_dates = outcomes.groupBy(
        F.col("participant_site_identifier").alias("participant_id")
    ).agg(F.max("date_taken").alias("exported_date"))
    contacts = filter_valid_touchpoints(touchpoints).filter(
        in_date_range("date_taken", end=settings.run_date)
    )
    is_unexported = F.isnull("exported_date") | (
        to_day("date_taken") > F.col("exported_date")
    )
    latest_day = to_day(F.max("date_taken"))
    return (
        lookup_join(
            contacts, exported_dates, "participant_id", "left", spread_by=["date_taken"]
        )
        .filter(is_unexported)
        .groupBy("participant_id", "exported_date")
        .agg(
            latest_day.alias("latest_contact_date"),
            calendar_days_between("exported_date", latest_day).alias("days_behind"),
            F.count_distinct("date_taken").alias("missed_contacts"),
        )
    )


def merge_key_audit(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find subjects that fan out in the outcome merge or end up with only a banking date.

    Rows with a null subject are grouped as one subject because the merge join is null-safe.
    """
    outcomes, cash_value = read_tables(spark, source, "outcomes", "cash_value")
    kinds = ("outcome_rows", "banking_rows", "filtered_outcome_rows")
    outcome_keys = outcomes.select(
        F.col("subject_unique_identifier").alias("subject_id"),
        F.when(in_period(settings), "outcome_rows")
        .otherwise("filtered_outcome_rows")
        .alias("kind"),
    )
    banking_keys = cash_value.filter(in_period(settings)).select(
        "subject_identifier", F.lit("banking_rows")
    )
    merged_rows = F.greatest("outcome_rows", F.lit(1)) * F.greatest(
        "banking_rows", F.lit(1)
    )
    is_banking_only = (F.col("outcome_rows") == 0) & (F.col("banking_rows") > 0)
    return (
        outcome_keys.union(banking_keys)
        .groupBy("subject_id")
        .agg(*(F.count_if(F.col("kind") == kind).alias(kind) for kind in kinds))
        .withColumn("merged_rows", merged_rows)
        .filter((F.col("merged_rows") > 1) | is_banking_only)
    )


def staff_name_matches(spark: SparkSession, source: Source) -> DataFrame:
    """Fuzzy-match each staff name in the touchpoints to the closest name on the roster.

    The reports join on exact names, so they drop rows with any other `match_kind`: `normalised`
    differs only in case, spaces or Unicode form, `near` is one edit away after normalisation,
    and `none` has no likely match.
    """
    touchpoints, coaches = read_tables(spark, source, "touchpoints", "coaches")
    spellings = (
        touchpoints.filter(F.col("last_updated_by").isNotNull())
        .groupBy(F.col("last_updated_by").alias("spelling"))
        .agg(F.count("*").alias("row_count"))
    )
    roster = coaches.select("staff_name").dropna().distinct()
    spelling_norm, staff_name_norm = (
        squeezed(normalize_nfc(F.col(c))) for c in ("spelling", "staff_name")
    )
    # Each key is replicated once per character of its string, so use hashes as compact keys.
    spellings = materialize(
        spellings.withColumn("left_key", F.xxhash64("spelling")), "spellings"
    )
    roster = roster.withColumn("right_key", F.xxhash64("staff_name"))
    pairs = find_candidate_pairs(
        spellings.select("left_key", spelling_norm).toDF("key", "text"),
        roster.select("right_key", staff_name_norm).toDF("key", "text"),
    )
    candidates = pairs.join(spellings, "left_key").join(roster, "right_key")
    match_kinds = F.lit(["exact", "normalised", "near"])
    rank = F.when(F.col("spelling") == F.col("staff_name"), 0).otherwise(
        edit_distance(spelling_norm, staff_name_norm) + 1
    )
    best_matches = (
        candidates.withColumn("rank", rank)
        .dropna(subset=["rank"])
        .groupBy("spelling")
        .agg(F.min(F.struct("rank", "staff_name")).alias("best"))
    )
    return spellings.join(best_matches, "spelling", "left").select(
        "spelling",
        "row_count",
        F.coalesce(F.get(match_kinds, "best.rank"), F.lit("none")).alias("match_kind"),
        "best.staff_name",
    )


def credit_outcome_evidence(
    spark: SparkSession,
    source: Source,
    *,
    max_days: int = 30,
    scored_status: str = "scored"
) -> DataFrame:
    """Check each exported credit outcome for a nearby scored pull and an earlier baseline pull.

    Verifying a score increase requires two scores. Outcomes and pulls are unioned into a daily
    timeline per participant, which is scanned with one ascending and one descending window.
    """
    outcomes, touchpoints = read_tables(spark, source, "outcomes", "touchpoints")
    credit_outcomes = outcomes.select(
        F.col("participant_site_identifier").alias("participant_id"),
        F.col("credit_outcome_date").alias("day"),
        F.lit(True).alias("is_claim"),
    ).dropna()
    scored_pulls = (
        filter_valid_touchpoints(touchpoints)
        .filter(F.col("credit_history_status") == scored_status)
        .select("participant_id", to_day("date_taken"), F.lit(False))
    )
    timeline = (
        credit_outcomes.union(scored_pulls)
        .groupBy("participant_id", "day")
        .agg(
            F.bool_or("is_claim").alias("claimed"),
            F.bool_or(~F.col("is_claim")).alias("scored"),
        )
    )

    score_day = F.when(F.col("scored"), F.col("day"))
    asc_window = Window.partitionBy("participant_id").orderBy("day")
    desc_window = Window.partitionBy("participant_id").orderBy(F.desc("day"))
    gaps = timeline.withColumns(
        {
            "since_first": calendar_days_between(
                F.min(score_day).over(asc_window), "day"
            ),
            "since_last": calendar_days_between(
                F.max(score_day).over(asc_window), "day"
            ),
            "until_next": calendar_days_between(
                "day", F.min(score_day).over(desc_window)
            ),
        }
    ).filter("claimed")

    min_gap = F.least("since_last", "until_next")
    signed_gap = F.when(min_gap == F.col("since_last"), -min_gap).otherwise(min_gap)
    days_apart = F.when(min_gap <= max_days, signed_gap)
    has_baseline = (F.col("since_first") > max_days).eqNullSafe(True)
    return gaps.select(
        "participant_id",
        F.col("day").alias("credit_outcome_date"),
        F.date_add("day", days_apart).alias("nearest_pull_date"),
        days_apart.alias("days_apart"),
        has_baseline.alias("has_baseline"),
        (has_baseline & days_apart.isNotNull()).alias("supported"),
    )
