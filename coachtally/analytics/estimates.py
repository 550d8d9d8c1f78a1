"""Approximate analytics using sketches and samples whose size is independent of the input size."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coachtally.analytics.selections import get_coached_meetings
from coachtally.functions.dates import to_day, start_of_month, in_date_range
from coachtally.functions.flags import is_finite
from coachtally.functions.meetings import reached_any
from coachtally.operators.columns import stack_column_groups
from coachtally.plans.roster import with_coach
from coachtally.sources.storage import output_folder, write_table
from coachtally.sources.tables import Source, read_table, read_tables

# 2^14 registers give a standard error of 0.8% in at most 16 kB.
REACH_PRECISION = 14
# Limits the rank error to 1/2000 of the row count.
QUANTILE_ACCURACY = 2_000


def reach_sketches(meetings: DataFrame, coaches: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of the customers served per coach and month."""
    return (
        get_coached_meetings(meetings.filter(F.col("customer_c").isNotNull()), coaches)
        .groupBy("coach", start_of_month("date_time_c").alias("month_start"))
        .agg(
            F.count("*").alias("meetings"),
            F.hll_sketch_agg("customer_c", REACH_PRECISION).alias("customers"),
        )
    )


def reach_from_sketches(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches to estimate coach and programme reach by month and year."""
    scopes = {"coach": F.col("coach"), "programme": F.lit(None).cast("string")}
    periods = {"month": F.col("month_start"), "year": F.trunc("month_start", "year")}
    rollup_levels = {
        f"{scope}_{period}": {"coach": coach, "period_start": period_start}
        for scope, coach in scopes.items()
        for period, period_start in periods.items()
    }
    return (
        sketches.select(
            stack_column_groups("rollup_level", rollup_levels), "meetings", "customers"
        )
        .groupBy("rollup_level", "coach", "period_start")
        .agg(
            F.sum("meetings").alias("total_meetings"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
                "approx_customers"
            ),
        )
    )


def approx_customer_reach(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write the monthly sketches to `reach_sketches` and estimate distinct customers from them."""
    sketches = reach_sketches(*read_tables(spark, source, "meetings", "coaches"))
    stored_sketches = write_table(
        sketches, f"{output_folder(spark, output)}/reach_sketches"
    )
    return reach_from_sketches(stored_sketches)


def approx_wage_quantiles(
    spark: SparkSession,
    source: Source,
    *,
    percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99),
) -> DataFrame:
    """Estimate percentiles of the positive monthly wages recorded in each quarter."""
    wages_col = "monthly_net_wages"
    probabilities = [percentile / 100 for percentile in percentiles]
    return (
        read_table(spark, source, "touchpoints")
        .filter(
            in_date_range("date_taken") & is_finite(wages_col) & (F.col(wages_col) > 0)
        )
        .groupBy(F.trunc(to_day("date_taken"), "quarter").alias("quarter_start"))
        .agg(
            F.count("*").alias("readings"),
            F.percentile_approx(wages_col, probabilities, QUANTILE_ACCURACY).alias(
                "values"
            ),
        )
        .select(
            "quarter_start", "readings", F.posexplode("values").alias("index", "wages")
        )
        .withColumn("percentile", F.lit(list(percentiles))[F.col("index")])
        .select("quarter_start", "percentile", "readings", "wages")
    )


def approx_frequent_customers(
    spark: SparkSession,
    source: Source,
    *,
    min_share: float = 0.01,
    min_meetings: int = 20,
) -> DataFrame:
    """Find heavy-hitter customers, such as walk-in records, in each coach ID's meetings.

    A frequent-items sketch per coach avoids shuffling by customer. It never underestimates
    counts, so no customer above both thresholds is missed. A customer's share is overestimated
    by less than `min_share / 5`.
    """
    top_k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(20 / min_share)
    heavy_hitters = F.call_function(
        "approx_top_k", F.col("customer_c"), F.lit(top_k), F.lit(max_items_tracked)
    )
    count = F.col("count")
    return (
        read_table(spark, source, "meetings")
        .filter(F.col("coach_met_with_c").isNotNull() & F.col("customer_c").isNotNull())
        .groupBy(F.col("coach_met_with_c").alias("coach_id"))
        .agg(heavy_hitters.alias("heaviest"), F.count("*").alias("coach_meetings"))
        .select("coach_id", F.inline("heaviest"), "coach_meetings")
        .filter(
            (count >= min_meetings) & (count / F.col("coach_meetings") >= min_share)
        )
        .withColumnsRenamed({"item": "customer_id", "count": "approx_meetings"})
    )


def case_review_sample(
    spark: SparkSession, source: Source, *, size: int = 25, seed: int = 42
) -> DataFrame:
    """Return a uniform sample of each coach's meetings with an outcome, plus sampling weights.

    Meetings are ranked by a seeded hash of their ID, so the sample is deterministic for a seed.
    For `size` up to 1,000, Spark applies the rank limit in each task before the shuffle.
    """
    meetings, coaches = read_tables(spark, source, "meetings", "coaches")
    eligible_meetings = with_coach(meetings.filter(reached_any()), coaches)
    sample_window = Window.partitionBy("coach").orderBy(
        F.xxhash64(F.lit(seed), "id"), "id"
    )
    sampled_meetings = eligible_meetings.select(
        "coach",
        F.row_number().over(sample_window).alias("draw_number"),
        F.col("id").alias("meeting_id"),
    ).filter(F.col("draw_number") <= size)
    pool_sizes = eligible_meetings.groupBy("coach").agg(F.count("*").alias("pool_size"))
    weight = F.col("pool_size") / F.least("pool_size", F.lit(size))
    return sampled_meetings.join(pool_sizes, "coach").withColumn("weight", weight)
