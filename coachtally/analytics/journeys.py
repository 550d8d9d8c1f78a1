"""Customer journey analyses.

These analyses depend on the order of each customer's meetings. The customer key can be heavily
skewed, because a single walk-in record can account for a large share of all meetings. To avoid
sorting all of a customer's meetings in one task, each analysis pre-aggregates them to first
occurrences, counts or time buckets before ordering.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coachtally.analytics.selections import get_past_visits, visits
from coachtally.functions.dates import (
    calendar_days_between,
    to_day,
    start_of_month,
    start_of_interval,
    in_date_range,
)
from coachtally.functions.flags import sum_expressions, total
from coachtally.functions.meetings import (
    AREAS,
    ASSET_AREAS,
    DEFICIT_AREAS,
    SCHEDULED,
    mission_achieved_at,
    count_areas_reached,
    attended,
    reached,
    reached_any,
)
from coachtally.functions.sort_keys import nulls_last
from coachtally.operators.columns import stack_column_groups
from coachtally.operators.joins import lookup_join
from coachtally.operators.ordering import first_per_key, with_previous
from coachtally.plans.credit import real_customers
from coachtally.plans.roster import with_coach
from coachtally.settings import DEFAULT_SETTINGS, Settings
from coachtally.sources.tables import Source, read_table, read_tables


def first_meeting_per_customer(spark: SparkSession, source: Source) -> DataFrame:
    """Return each customer's first meeting of any status, by timestamp (nulls last), then ID."""
    meetings = (
        read_table(spark, source, "meetings")
        .filter(F.col("customer_c").isNotNull())
        .select(
            F.col("customer_c").alias("customer_id"),
            F.col("id").alias("meeting_id"),
            F.col("date_time_c").alias("meeting_ts"),
            F.col("coach_met_with_c").alias("coach_id"),
            "status_c",
            "type_c",
        )
    )
    return first_per_key(
        meetings, ["customer_id"], [nulls_last("meeting_ts"), "meeting_id"]
    )


def cohort_retention(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute monthly retention up to the run date, with cohorts defined by first visit month."""
    months_ago = F.months_between(
        start_of_month(settings.run_date), start_of_month("date_time_c")
    ).cast("int")
    # The collected set is bounded: at most one entry per calendar month for each customer.
    active_counts = (
        get_past_visits(spark, source, settings)
        .groupBy("customer_id")
        .agg(F.collect_set(months_ago).alias("months"))
        .select(
            F.array_max("months").alias("cohort_age"),
            F.explode("months").alias("months_ago"),
        )
        .groupBy(
            "cohort_age",
            (F.col("cohort_age") - F.col("months_ago")).alias("months_since"),
        )
        .count()
    )
    counts_by_month = F.map_from_entries(
        F.collect_list(F.struct("months_since", "count"))
    )
    cohort_size = F.col("active")[0]
    retained_count = F.zeroifnull(F.try_element_at("active", "months_since"))
    return (
        active_counts.groupBy("cohort_age")
        .agg(counts_by_month.alias("active"))
        .withColumn("months_since", F.explode(F.sequence(F.lit(0), "cohort_age")))
        .select(
            F.add_months(start_of_month(settings.run_date), -F.col("cohort_age")).alias(
                "cohort_month"
            ),
            "months_since",
            cohort_size.alias("cohort_size"),
            retained_count.alias("active_customers"),
            (retained_count / cohort_size).alias("retention"),
        )
    )


def time_to_first_outcome(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarise meetings and days to the first outcome in each area, by initial coach ID.

    The median and 90th percentile are exact, computed from a histogram of elapsed days.
    """
    past_visits = get_past_visits(spark, source, settings)
    sort_key = F.struct("date_time_c", "id")
    first_outcomes = (
        past_visits.groupBy("customer_id")
        .agg(
            F.min(F.struct("date_time_c", "id", "coach_met_with_c")).alias("start"),
            *(F.min(F.when(reached(area), sort_key)).alias(area) for area in AREAS),
        )
        .dropna(how="all", subset=list(AREAS))
    )

    def build_outcome_aggs(area: str) -> dict[str, Column]:
        return {
            "position": F.count_if(sort_key <= F.col(area)),
            "days": F.max(
                calendar_days_between("start.date_time_c", f"{area}.date_time_c")
            ),
        }

    histogram = (
        lookup_join(past_visits, first_outcomes, "customer_id", row_id="id")
        .groupBy("customer_id", F.col("start.coach_met_with_c").alias("coach_id"))
        .agg(
            stack_column_groups(
                "area", {area: build_outcome_aggs(area) for area in AREAS}
            )
        )
        .filter(F.col("days").isNotNull())
        .groupBy("coach_id", "area", "days")
        .agg(F.count("*").alias("customers"), F.sum("position").alias("positions"))
    )
    coach_area_window = Window.partitionBy("coach_id", "area")
    cumulative_histogram = histogram.withColumns(
        {
            "so_far": F.sum("customers").over(coach_area_window.orderBy("days")),
            "in_all": F.sum("customers").over(coach_area_window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(F.col("so_far") * 100 >= F.col("in_all") * percent, F.col("days"))
        )

    return cumulative_histogram.groupBy("coach_id", "area").agg(
        F.sum("customers").alias("total_customers"),
        (F.sum("positions") / F.sum("customers")).alias("mean_meetings"),
        percentile(50).alias("median_days"),
        percentile(90).alias("p90_days"),
    )


def engagement_episodes(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    max_gap_days: int = 90,
) -> DataFrame:
    """Sessionise each customer's meetings into episodes, splitting on gaps over `max_gap_days`.

    A time bucket of `max_gap_days + 1` days cannot contain such a gap, so meetings are
    pre-aggregated per bucket and coach, and only the aggregated rows are sorted.
    """
    time_bucket = start_of_interval("date_time_c", max_gap_days + 1).alias("span")
    bucket_totals = (
        get_past_visits(spark, source, settings)
        .groupBy("customer_id", time_bucket, "coach_met_with_c")
        .agg(
            F.min("date_time_c").alias("start_ts"),
            F.max("date_time_c").alias("end_ts"),
            F.count("*").alias("meetings"),
            F.sum(count_areas_reached()).alias("outcomes"),
        )
    )
    customer_window = Window.partitionBy("customer_id").orderBy(
        "start_ts", "coach_met_with_c"
    )
    prev_end_ts = F.max("end_ts").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_episode = (
        calendar_days_between(prev_end_ts, "start_ts") <= max_gap_days
    ).eqNullSafe(True)
    return (
        bucket_totals.withColumn("opens", ~is_same_episode)
        .withColumn(
            "episode_number", F.count_if("opens").over(customer_window).cast("int")
        )
        .groupBy("customer_id", "episode_number")
        .agg(
            F.min("start_ts").alias("start_ts"),
            F.max("end_ts").alias("end_ts"),
            F.sum("meetings").alias("total_meetings"),
            F.sum("outcomes").alias("total_outcomes"),
            F.count_distinct("coach_met_with_c").alias("coach_count"),
        )
    )


def coach_handoffs(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count coach changes between a customer's consecutive meetings, with the mean gap in days."""
    past_visits = with_coach(
        get_past_visits(spark, source, settings), read_table(spark, source, "coaches")
    )
    visits_with_previous = with_previous(
        past_visits.select("customer_id", "date_time_c", "id", "coach"),
        "customer_id",
        ["date_time_c", "id"],
        F.struct("coach", to_day("date_time_c").alias("day")),
        "previous",
    )
    return (
        visits_with_previous.filter(F.col("previous.coach") != F.col("coach"))
        .groupBy(
            F.col("previous.coach").alias("from_coach"),
            F.col("coach").alias("to_coach"),
        )
        .agg(
            F.count("*").alias("handoffs"),
            F.count_distinct("customer_id").alias("total_customers"),
            F.avg(calendar_days_between("previous.day", "date_time_c")).alias(
                "mean_gap_days"
            ),
        )
    )


def lapsed_customers(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    after_days: int = 90,
) -> DataFrame:
    """Return inactive real customers with no upcoming meeting, flagging their missing outcomes."""
    customers, meetings = read_tables(spark, source, "customers", "meetings")
    is_past_visit = attended() & in_date_range("date_time_c", end=settings.run_date)
    is_upcoming = (F.col("status_c") == SCHEDULED) & in_date_range(
        "date_time_c", start=settings.run_date
    )
    last_meeting_ts = F.max("date_time_c")
    # An upcoming meeting makes `days_lapsed` zero or negative, so the filter excludes the customer.
    lapsed = (
        meetings.filter(is_past_visit | is_upcoming)
        .groupBy(F.col("customer_c").alias("customer_id"))
        .agg(
            last_meeting_ts.alias("last_meeting_ts"),
            calendar_days_between(last_meeting_ts, settings.run_date).alias(
                "days_lapsed"
            ),
            (~F.bool_or(reached_any(DEFICIT_AREAS))).alias("needs_deficit"),
            (~F.bool_or(reached_any(ASSET_AREAS))).alias("needs_asset"),
        )
        .filter(F.col("days_lapsed") > after_days)
    )
    caseloads = real_customers(customers).select(
        F.col("id").alias("customer_id"), F.col("primary_coach_c").alias("coach_id")
    )
    return caseloads.join(lapsed, "customer_id")


def goal_completion(spark: SparkSession, source: Source) -> DataFrame:
    """Compute goal counts and completion rates for real customers, by coach and category.

    A goal counts as reached when its `meeting_id` is not null.
    """
    goals, customers, coaches = read_tables(
        spark, source, "goals", "customers", "coaches"
    )
    customer_goal_counts = goals.groupBy(
        F.col("customer_c").alias("id"), F.col("category_c").alias("category")
    ).agg(F.count("*").alias("goals"), F.count("meeting_id").alias("reached"))
    return (
        with_coach(real_customers(customers), coaches, "primary_coach_c")
        .join(customer_goal_counts, "id")
        .groupBy("coach", "category")
        .agg(
            F.count("*").alias("total_customers"),
            F.sum("goals").alias("goals_set"),
            F.sum("reached").alias("goals_reached"),
            (F.sum("reached") / F.sum("goals")).alias("completion_rate"),
        )
    )


def outcome_association_rules(spark: SparkSession, source: Source) -> DataFrame:
    """Compute support, confidence and lift for association rules between outcome areas.

    Each customer's areas are encoded as a bitmask, so customers aggregate to at most 32 itemset
    counts. Every candidate rule is evaluated against those counts.
    """
    area_bits = {area: 1 << index for index, area in enumerate(sorted(AREAS))}
    areas_mask = F.bit_or(
        sum_expressions(reached(area).cast("int") * area_bits[area] for area in AREAS)
    )
    itemset_counts = (
        visits(read_table(spark, source, "meetings"))
        .groupBy("customer_id")
        .agg(areas_mask.alias("held"))
        .groupBy("held")
        .count()
    )

    def count_support(mask: Column) -> Column:
        return total(F.when(F.col("held").bitwiseAND(mask) == mask, F.col("count")))

    def format_itemset(mask: Column) -> Column:
        return F.concat_ws(
            "+",
            *(
                F.when(mask.bitwiseAND(bit) > 0, area)
                for area, bit in area_bits.items()
            ),
        )

    antecedent = F.col("given")
    consequent = F.col("further")
    joint_count = count_support(antecedent + consequent)
    customer_count = F.sum("count")
    confidence = F.try_divide(joint_count, count_support(antecedent))
    return (
        itemset_counts.withColumn(
            "given", F.explode(F.sequence(F.lit(1), F.lit(sum(area_bits.values()))))
        )
        .withColumn("further", F.explode(F.lit(list(area_bits.values()))))
        .filter(antecedent.bitwiseAND(consequent) == 0)
        .groupBy(
            format_itemset(antecedent).alias("antecedent"),
            format_itemset(consequent).alias("consequent"),
        )
        .agg(
            joint_count.alias("total_customers"),
            (joint_count / customer_count).alias("support"),
            confidence.alias("confidence"),
            F.try_divide(confidence, count_support(consequent) / customer_count).alias(
                "lift"
            ),
        )
        .filter(F.col("total_customers") > 0)
    )


def mission_survival_curve(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the Kaplan-Meier cumulative mission achievement rate by start year and elapsed days.

    Customers who have not achieved the mission are right-censored at their last meeting.
    """
    start_ts = F.min("date_time_c")
    achieved_ts = mission_achieved_at()
    durations = (
        get_past_visits(spark, source, settings)
        .groupBy("customer_id")
        .agg(
            F.year(start_ts).alias("start_year"),
            calendar_days_between(
                start_ts, F.coalesce(achieved_ts, F.max("date_time_c"))
            ).alias("days"),
            achieved_ts.isNotNull().alias("achieved"),
        )
        .groupBy("start_year", F.col("days").alias("duration_days"))
        .agg(F.count("*").alias("leaving"), F.count_if("achieved").alias("achievers"))
    )
    cohort_window = Window.partitionBy("start_year")
    at_risk = F.sum("leaving").over(cohort_window.orderBy(F.desc("duration_days")))
    survival_prob = F.product(1 - F.col("achievers") / F.col("at_risk"))
    return (
        durations.select(
            "start_year", "duration_days", at_risk.alias("at_risk"), "achievers"
        )
        .filter(F.col("achievers") > 0)
        .withColumn(
            "achieved_share",
            1 - survival_prob.over(cohort_window.orderBy("duration_days")),
        )
    )
