"""Tests that compare sketch estimates and samples with exact results."""

from bisect import bisect_left, bisect_right
from statistics import mean

import pytest

from coachtally.analytics import estimates
from coachtally.analytics.sql import COACHED_MEETINGS
from coachtally.plans.sql import AREAS_REACHED
from coachtally.sources.tables import read_table
from tests.support import collect_sorted_rows, run_sql


@pytest.fixture(params=["large_sample", "awkward", "empty"])
def source(request):
    return request.getfixturevalue(request.param)


def test_approx_reach_is_within_tolerance_for_all_grouping_sets(spark, source):
    query = f"""
        SELECT if(grouping(coach) = 0, 'coach', 'programme')
                   || if(grouping(month) = 0, '_month', '_year'),
               coach, coalesce(month, year), count(*), count(DISTINCT customer_id)
        FROM (SELECT *, date_trunc('month', ts)::DATE AS month, date_trunc('year', ts)::DATE AS year
              FROM ({COACHED_MEETINGS}) WHERE customer_id IS NOT NULL)
        GROUP BY GROUPING SETS ((coach, month), (coach, year), (month), (year))
    """
    exact = collect_sorted_rows(run_sql(source, query))
    estimated = collect_sorted_rows(estimates.approx_customer_reach(spark, source))
    assert [row[:4] for row in estimated] == [row[:4] for row in exact]
    for (*_, estimate), (*_, exact_count) in zip(estimated, exact):
        assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_wage_quantile_rank_error_is_within_half_a_percent(
    spark, source, shifting_clocks
):
    query = """
        SELECT date_trunc('quarter', date_taken)::DATE, list_sort(list(monthly_net_wages))
        FROM touchpoints
        WHERE date_taken IS NOT NULL AND isfinite(monthly_net_wages) AND monthly_net_wages > 0
        GROUP BY ALL
    """
    wages_by_quarter = dict(collect_sorted_rows(run_sql(source, query)))
    estimated = collect_sorted_rows(estimates.approx_wage_quantiles(spark, source))
    assert len(estimated) == 6 * len(wages_by_quarter)
    assert estimated == sorted(estimated, key=lambda row: (row[0], row[3]))
    for quarter, percentile, count, estimate in estimated:
        wages = wages_by_quarter[quarter]
        lower_rank = bisect_left(wages, estimate)
        upper_rank = bisect_right(wages, estimate)
        assert count == len(wages) and lower_rank < upper_rank
        assert lower_rank <= (percentile / 100 + 0.005) * count + 1
        assert upper_rank >= (percentile / 100 - 0.005) * count - 1


def assert_frequent_customers(estimated, exact):
    estimates_by_key = {
        (coach, customer): rest
        for coach, customer, *rest in collect_sorted_rows(estimated)
    }
    for coach, customer, meeting_count, coach_total in collect_sorted_rows(exact):
        estimate = estimates_by_key.pop((coach, customer), None)
        if estimate is None:
            assert meeting_count < max(20, 0.01 * coach_total)
        else:
            assert meeting_count >= max(10, 0.005 * coach_total)
            assert estimate[1] == coach_total
            assert 0 <= estimate[0] - meeting_count <= 0.002 * coach_total
    assert not estimates_by_key


MEETINGS_PER_COACH_AND_CUSTOMER = """
    SELECT coach_met_with_c, customer_c, count(*),
           CAST(sum(count(*)) OVER (PARTITION BY coach_met_with_c) AS BIGINT)
    FROM {meetings} WHERE coach_met_with_c IS NOT NULL AND customer_c IS NOT NULL GROUP BY 1, 2
"""


def test_frequent_customers(spark, source):
    exact = run_sql(source, MEETINGS_PER_COACH_AND_CUSTOMER.format(meetings="meetings"))
    assert_frequent_customers(estimates.approx_frequent_customers(spark, source), exact)


def test_frequent_customers_when_cardinality_exceeds_sketch_capacity(spark):
    meetings = spark.range(100_000).selectExpr(
        "'K0' AS coach_met_with_c",
        "if(id % 100 < 30, id % 100, 1000 + id) AS customer_c",
    )
    estimated = estimates.approx_frequent_customers(spark, {"meetings": meetings})
    assert estimated.count() == 30
    assert_frequent_customers(
        estimated, spark.sql(MEETINGS_PER_COACH_AND_CUSTOMER, meetings=meetings)
    )


def test_review_sample_is_uniform_within_each_stratum(spark, source):
    query = f"""
        SELECT coach_name, list(id ORDER BY id)
        FROM (SELECT *, {AREAS_REACHED} FROM meetings m)
        JOIN coaches ON coach_id = coach_met_with_c WHERE areas > 0 GROUP BY ALL
    """
    sampled_rows = collect_sorted_rows(estimates.case_review_sample(spark, source))
    relative_ranks = []
    for coach, stratum in collect_sorted_rows(run_sql(source, query)):
        coach_rows, sample_size = [row for row in sampled_rows if row[0] == coach], min(
            25, len(stratum)
        )
        assert [row[1] for row in coach_rows] == list(range(1, sample_size + 1))
        assert len({row[2] for row in coach_rows}) == sample_size
        assert {row[3:] for row in coach_rows} == {
            (len(stratum), len(stratum) / sample_size)
        }
        relative_ranks += [
            (stratum.index(row[2]) + 0.5) / len(stratum) for row in coach_rows
        ]
    assert len(relative_ranks) == len(sampled_rows)
    assert len(relative_ranks) < 1_000 or 0.45 < mean(relative_ranks) < 0.55


def test_review_sample_depends_on_seed_not_partitioning(spark, awkward):
    sampled_rows = collect_sorted_rows(estimates.case_review_sample(spark, awkward))
    repartitioned = {
        "meetings": read_table(spark, awkward, "meetings").repartition(7),
        "coaches": read_table(spark, awkward, "coaches"),
    }
    assert (
        collect_sorted_rows(estimates.case_review_sample(spark, repartitioned))
        == sampled_rows
    )
    assert (
        collect_sorted_rows(estimates.case_review_sample(spark, awkward, seed=7))
        != sampled_rows
    )
