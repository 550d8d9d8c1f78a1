"""Boundary tests for analysis thresholds, with hand-computed expected results."""

import random
import string
from datetime import date

from coachtally.analytics.credit import pull_age_at_touchpoint
from coachtally.analytics.journeys import engagement_episodes, lapsed_customers
from coachtally.audits.exports import credit_outcome_evidence, staff_name_matches
from coachtally.audits.meetings import double_entered_meetings
from coachtally.functions.flags import any_equals
from coachtally.steps.combining import sorted_indicator_sums
from tests.support import at, meeting, collect_sorted_rows


def make_touchpoint(participant_id: int, taken_at: str, status: str = "scored") -> dict:
    return {
        "participant_site_identifier": participant_id,
        "date_taken": at(taken_at),
        "credit_history_status": status,
    }


def test_indicator_sums_are_sorted_by_key(spark, sample):
    keys = [row[0] for row in sorted_indicator_sums(spark, sample).collect()]
    assert len(keys) > 100 and keys == sorted(keys)


def test_any_equals_requires_exact_match(spark):
    df = spark.createDataFrame([(2, 0), (2, 1), (2, None)], "a int, b int")
    flags = df.select(any_equals(["a", "b"], 1))
    assert [row[0] for row in flags.collect()] == [False, True, False]


def test_double_entry_gap_is_at_most_300_seconds(spark, make_source):
    times = ["10:00:00", "10:05:00", "10:10:00", "10:15:01"]
    source = make_source(
        meetings=[meeting(i, f"2018-05-01 {t}") for i, t in enumerate(times)]
    )
    assert collect_sorted_rows(double_entered_meetings(spark, source)) == [
        (1, 0, 1, 300),
        (2, 0, 1, 600),
    ]


def test_new_episode_starts_when_gap_exceeds_90_days(spark, make_source):
    times = ["2018-01-01 00:00", "2018-04-01 23:59", "2018-07-01 00:00"]
    source = make_source(meetings=[meeting(i, time) for i, time in enumerate(times)])
    episodes = engagement_episodes(spark, source).select(
        "episode_number", "total_meetings"
    )
    assert collect_sorted_rows(episodes) == [(1, 2), (2, 1)]


def test_customer_lapses_after_91_days(spark, make_source):
    source = make_source(
        customers=[
            {"id": customer_id, "fake_customer_c": False} for customer_id in (1, 2)
        ],
        meetings=[
            meeting(1, "2018-07-17 00:00"),
            meeting(2, "2018-07-16 23:59", customer_c=2),
        ],
    )
    lapsed = lapsed_customers(spark, source).select("customer_id", "days_lapsed")
    assert collect_sorted_rows(lapsed) == [(2, 91)]


def test_credit_evidence_30_day_window_baseline_and_tie_break(spark, make_source):
    pulls = {
        1: ["06-10", "06-20"],
        2: ["05-16"],
        3: ["05-15", "07-15"],
        4: ["05-15", "07-16"],
    }
    outcome = {"credit_outcome_date": date(2018, 6, 15)}
    source = make_source(
        outcomes=[
            {"participant_site_identifier": participant_id, **outcome}
            for participant_id in pulls
        ],
        touchpoints=[
            make_touchpoint(participant_id, f"2018-{day} 12:00")
            for participant_id, days in pulls.items()
            for day in days
        ],
    )
    evidence = credit_outcome_evidence(spark, source)
    assert collect_sorted_rows(
        evidence.drop("credit_outcome_date", "nearest_pull_date")
    ) == [
        (1, -5, False, False),
        (2, -30, False, False),
        (3, 30, True, True),
        (4, None, True, False),
    ]


def test_six_month_lookback_clamps_to_end_of_february(spark, make_source):
    touchpoints = [
        make_touchpoint(1, "2018-02-28 00:00"),
        make_touchpoint(2, "2018-02-27 18:00"),
    ]
    touchpoints += [
        make_touchpoint(participant_id, "2018-08-31 12:00", "declined")
        for participant_id in (1, 2)
    ]
    ages = pull_age_at_touchpoint(spark, make_source(touchpoints=touchpoints)).filter(
        "not pulled"
    )
    assert collect_sorted_rows(ages.select("days_since_pull", "missed")) == [
        (184.5, False),
        (184.75, True),
    ]


def test_long_staff_name_is_matched_without_truncation(spark, make_source):
    name = "".join(random.Random(0).choices(string.ascii_lowercase, k=200_000))
    source = make_source(
        coaches=[{"coach_id": "K0", "coach_name": "A", "staff_name": name}],
        touchpoints=[{"last_updated_by": name[:-n] + "?" * n} for n in (1, 2)],
    )
    matches = collect_sorted_rows(
        staff_name_matches(spark, source).select("match_kind", "staff_name")
    )
    assert matches == [("near", name), ("none", None)]
