"""Test physical plan properties that affect performance on a cluster."""

import inspect
import re

import pytest

from coachtally import catalog
from coachtally.analytics.credit import pull_age_at_touchpoint
from coachtally.analytics.estimates import case_review_sample
from coachtally.analytics.journeys import coach_handoffs
from coachtally.jobs.archive import credit_pull_archive_rerun
from coachtally.models.predictions import no_show_model, no_show_reminders
from coachtally.plans import credit, outcomes, pacing, pulls, service
from coachtally.sources.tables import resolve_table_locations, read_table
from tests.support import get_physical_plan, session_settings

TABLE_QUERIES = {
    name: query
    for name, query in catalog.all_queries().items()
    if "output" not in inspect.signature(query).parameters
}


@pytest.mark.parametrize("name", TABLE_QUERIES)
def test_plan_has_no_python_udf_cross_join_single_partition_or_forced_broadcast(
    spark, awkward, no_broadcast, name
):
    plan = get_physical_plan(TABLE_QUERIES[name](spark, awkward))
    assert not re.findall(
        "Python|Pandas|CartesianProduct|SinglePartition|Broadcast", plan
    )


@pytest.mark.parametrize(
    ("query", "pushed", "unread"),
    [
        (
            credit.credit_outcome_roster,
            "EqualTo(primary_coach_c,K0)",
            "master_record_id",
        ),
        (service.coach_scorecard, "In(type_c", "date_time_c"),
        (pacing.pacing_by_day, "GreaterThanOrEqual(date_time_c", "notes_c"),
        (pulls.overdue_pulls, "In(credit_history_status", "monthly_net_wages"),
        (outcomes.outcome_flags, "GreaterThanOrEqual(date_taken", "case_notes"),
    ],
)
def test_scans_use_predicate_pushdown_and_column_pruning(
    spark, sample, query, pushed, unread
):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_physical_plan(query(spark, sample))
    assert any(pushed in line for line in re.findall("PushedFilters: .*", plan))
    assert not any(unread in line for line in re.findall("ReadSchema: .*", plan))


@pytest.mark.parametrize("query", [service.coach_scorecard, service.recent_scorecard])
def test_scorecard_scans_meetings_once_without_expand(spark, sample, query):
    plan = get_physical_plan(query(spark, sample))
    assert plan.count("meetings.parquet") == 1
    assert "Expand" not in plan


def test_review_sample_applies_group_limit_before_shuffle(spark, sample):
    assert "row_number(), 25, Partial" in get_physical_plan(
        case_review_sample(spark, sample)
    )


@pytest.mark.parametrize(
    ("query", "table", "most"),
    [
        (pacing.target_pacing, "meetings", 1),
        (credit_pull_archive_rerun, "touchpoints", 1),
        (service.meeting_master, "meetings", 2),
        (service.mission_achieved_date, "meetings", 2),
        (coach_handoffs, "meetings", 2),
        (pull_age_at_touchpoint, "touchpoints", 2),
        (no_show_model, "meetings", 3),
        (no_show_reminders, "meetings", 3),
    ],
)
def test_scan_count_is_bounded_when_only_roster_is_broadcast(
    spark, sample, query, table, most
):
    scans = spark.sparkContext.accumulator(0)
    df = read_table(spark, sample, table)

    def count_scans(batches):
        scans.add(1)
        return batches

    source = resolve_table_locations(spark, sample) | {
        table: df.mapInArrow(count_scans, df.schema)
    }
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "8000"}):
        query(spark, source).toArrow()
    assert 0 < scans.value <= most * df.rdd.getNumPartitions()


def test_as_of_join_plan_stays_small_with_many_shuffle_partitions(spark, large_sample):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "4000"}):
        assert (
            len(get_physical_plan(pull_age_at_touchpoint(spark, large_sample))) < 50_000
        )
