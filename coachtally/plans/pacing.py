"""Coach progress against annual targets, prorated by day."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coachtally.functions.dates import to_day, in_date_range
from coachtally.functions.flags import row_sum
from coachtally.functions.meetings import ASSET_AREAS
from coachtally.functions.targets import delta, progress, prorated_target
from coachtally.operators.columns import stack_column_groups
from coachtally.plans.roster import coach_names
from coachtally.plans.service import (
    INDICATORS,
    clean_meetings,
    tally_counted_meetings,
    extract_meetings,
    read_service_inputs,
)
from coachtally.settings import DEFAULT_SETTINGS, Settings
from coachtally.sources.tables import Source, read_table


def counts_toward_targets(settings: Settings) -> Column:
    """Check whether a cleaned meeting counts toward the targets. By default all meetings do."""
    if settings.period_only:
        return in_date_range("meeting_ts", settings.period_start, settings.period_end)
    return F.lit(True)


def compute_pacing(
    counts_df: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare each coach's meeting and outcome totals with targets prorated to the run date."""
    totals_df = counts_df.groupBy("coach").agg(
        F.sum("meetings").alias("total_meetings"),
        F.sum(row_sum(INDICATORS)).alias("total_outcomes"),
    )
    columns = []
    for measure, target in _targets(settings).items():
        actual = f"total_{measure}"
        expected = prorated_target(target, settings.period_start, settings.run_date)
        columns += [
            actual,
            progress(actual, expected).alias(f"{measure}_progress"),
            delta(actual, expected).alias(f"{measure}_delta"),
        ]
    return totals_df.select("coach", *columns)


def _targets(settings: Settings) -> dict[str, int]:
    return {"meetings": settings.meetings_target, "outcomes": settings.outcomes_target}


def target_pacing(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each coach's totals, progress (actual / prorated target) and delta (progress - 1).

    The full target applies to each coach. Totals are all-time unless `period_only` is set.
    """
    in_scope = counts_toward_targets(settings).alias("paced")
    counts_df = tally_counted_meetings(
        *read_service_inputs(spark, source), settings, in_scope
    )
    return compute_pacing(counts_df.filter("paced"), settings)


def period_pacing_by_measure(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare period-to-date actuals with each row of `annual_targets`.

    Coaches with no activity are included. The supported measures are meetings, outcomes,
    customers and asset_outcomes.
    """
    period_to_date = in_date_range(
        "date_time_c", settings.period_start, settings.run_date
    )
    return _pacing_by_measure(spark, source, settings, period_to_date)


def all_time_pacing_by_measure(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Like `period_pacing_by_measure`, but with the all-time totals that `target_pacing` uses."""
    return _pacing_by_measure(spark, source, settings, F.lit(True))


def _pacing_by_measure(
    spark: SparkSession, source: Source, settings: Settings, predicate: Column
) -> DataFrame:
    meetings, customers, coaches = read_service_inputs(spark, source)
    measures = {
        "meetings": F.sum("meetings"),
        "outcomes": F.sum(row_sum(INDICATORS)),
        "customers": F.count_distinct("customer_id"),
        "asset_outcomes": F.sum(row_sum(ASSET_AREAS)),
    }
    totals_df = (
        tally_counted_meetings(meetings.filter(predicate), customers, coaches, settings)
        .groupBy("coach")
        .agg(*(agg_expr.alias(name) for name, agg_expr in measures.items()))
    )
    unpivoted = stack_column_groups(
        "measure_name", {m: {"actual": F.zeroifnull(m)} for m in measures}
    )
    actuals_df = (
        coach_names(coaches).join(totals_df, "coach", "left").select("coach", unpivoted)
    )
    expected = prorated_target(
        F.col("annual_target"), settings.period_start, settings.run_date
    )
    return actuals_df.join(
        read_table(spark, source, "annual_targets"), "measure_name"
    ).select(
        "coach",
        "measure_name",
        "actual",
        expected.alias("expected"),
        progress("actual", expected).alias("progress"),
        delta("actual", expected).alias("delta"),
    )


def pacing_by_day(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each coach's start-of-day progress for every day from period start to run date."""
    meetings, customers, coaches = read_service_inputs(spark, source)
    period_df = meetings.filter(
        in_date_range("date_time_c", settings.period_start, settings.run_date)
    )
    # Totals are as of the start of the day, so a meeting is first counted on the following day.
    daily_df = (
        clean_meetings(extract_meetings(period_df, customers, settings), coaches)
        .groupBy("coach", F.date_add(to_day("meeting_ts"), 1).alias("as_of_date"))
        .agg(
            F.count("*").alias("meetings"), F.sum(row_sum(INDICATORS)).alias("outcomes")
        )
    )
    date_range = F.sequence(to_day(settings.period_start), to_day(settings.run_date))
    date_spine = coach_names(coaches).withColumn("as_of_date", F.explode(date_range))

    window = Window.partitionBy("coach").orderBy("as_of_date")
    targets = _targets(settings)
    cumulative_df = date_spine.join(daily_df, ["coach", "as_of_date"], "left").select(
        "coach",
        "as_of_date",
        *(F.sum(F.zeroifnull(m)).over(window).alias(f"{m}_to_date") for m in targets),
    )
    return cumulative_df.withColumns(
        {
            f"{measure}_progress": progress(
                f"{measure}_to_date",
                prorated_target(target, settings.period_start, "as_of_date"),
            )
            for measure, target in targets.items()
        }
    )
