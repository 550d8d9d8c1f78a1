"""Test the standard reports on small datasets against hand-calculated results."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F

from coachtally import Settings
from coachtally.errors import SchemaError
from coachtally.functions.meetings import AREA_COLUMNS
from coachtally.plans import credit, outcomes, pacing, pulls, service
from coachtally.sources.tables import read_table
from tests.support import assert_tables_equal, at, meeting, collect_sorted_rows

MID_MARCH_SETTINGS = Settings.on(date(2018, 3, 15))
ROSTER = [
    {
        "coach_id": coach_id,
        "coach_name": name,
        "staff_name": coach_id,
        "is_active": True,
    }
    for coach_id, name in {"K0": "A", "K1": "B", "K2": "C", "K3": "C"}.items()
]


def met(
    meeting_id, timestamp, customer, coach, status, meeting_type, **outcome
) -> dict:
    fields = {
        "customer_c": customer,
        "coach_met_with_c": coach,
        "status_c": status,
        "type_c": meeting_type,
    }
    return meeting(
        meeting_id,
        timestamp,
        **fields,
        **{AREA_COLUMNS[a]: v for a, v in outcome.items()},
    )


@pytest.fixture
def service_source(make_source):
    return make_source(
        coaches=ROSTER,
        customers=[{"id": i, "fake_customer_c": i == 3} for i in (1, 2, 3, 4)],
        goals=[{"id": 1, "meeting_id": 6}, {"id": 2, "meeting_id": 6}, {"id": 3}],
        meetings=[
            met(1, "2018-01-10 09:00", 1, "K0", "Attended", "In-person", debt=2),
            met(2, "2018-03-01 00:00", 1, "K0", "Attended", "Phone Call", banking=True),
            met(3, "2018-03-20 10:00", 1, "K2", "No-show", "Workshop"),
            met(
                4,
                "2018-02-01 10:00",
                2,
                "K2",
                "Attended",
                "In-person",
                debt=1,
                assets=True,
            ),
            met(
                5, "2018-02-28 23:59:59", 2, "K3", "Attended", "Taxes", debt=1, taxes=1
            ),
            met(6, "2018-03-05 10:00", 3, "K1", "Attended", "In-person", credit=True),
            met(
                7, "2018-03-06 10:00", 3, "K1", "Attended", "Light-touch", banking=True
            ),
            met(8, "2018-03-07 10:00", 4, "K1", "No-show", "In-person", debt=1),
            met(9, "2018-03-08 10:00", 4, "K4", "Attended", "Inquiry", debt=1),
            met(
                10, "2018-03-09 10:00", 4, "K1", "No-show", "Light-touch", banking=True
            ),
            met(
                11,
                "2018-03-10 10:00",
                9,
                "K0",
                "Attended",
                "In-person",
                debt=1,
                banking=True,
            ),
            met(12, "2018-03-11 10:00", 1, "K0", "Attended", "Email", debt=1),
        ],
    )


def test_default_filter_includes_some_unattended_and_fake_customer_meetings(
    spark, service_source
):
    def collect_ids(df):
        return [row[0] for row in collect_sorted_rows(df.select("meeting_id"))]

    assert collect_ids(service.meeting_extract(spark, service_source)) == [
        1,
        2,
        3,
        4,
        5,
        6,
        9,
        10,
    ]
    assert collect_ids(service.meeting_master(spark, service_source)) == [
        1,
        2,
        3,
        4,
        5,
        6,
        10,
    ]
    settings = replace(MID_MARCH_SETTINGS, strict_filter=True)
    assert collect_ids(service.meeting_extract(spark, service_source, settings)) == [
        1,
        2,
        4,
        5,
        9,
    ]


def test_repeated_outcome_area_counts_only_with_at_least_once_enabled(
    spark, service_source
):
    assert collect_sorted_rows(service.customer_mission(spark, service_source)) == [
        (1, True, True, True),
        (2, False, True, False),
        (3, True, False, False),
        (4, False, True, False),
    ]
    settings = replace(MID_MARCH_SETTINGS, at_least_once=True)
    flags = collect_sorted_rows(
        service.customer_mission(spark, service_source, settings)
    )
    assert flags[1] == (2, True, True, True)


def test_scorecards(spark, service_source):
    assert collect_sorted_rows(
        service.coach_scorecard(spark, service_source, MID_MARCH_SETTINGS)
    ) == [
        ("A", 1, 0, 1, 0, 0, 0, 2, 2, 1, 2),
        ("B", 0, 1, 1, 0, 0, 0, 2, 0, 2, 2),
        ("C", 2, 0, 0, 1, 1, 0, 4, 1, 2, 3),
    ]
    assert collect_sorted_rows(
        service.strict_scorecard(spark, service_source, MID_MARCH_SETTINGS)
    ) == [
        ("A", 1, 0, 1, 0, 0, 0, 2, 1, 1, 2),
        ("C", 2, 0, 0, 1, 1, 0, 4, 1, 1, 2),
    ]
    with_goals = collect_sorted_rows(
        service.scorecard_with_goals(spark, service_source, MID_MARCH_SETTINGS)
    )
    assert with_goals[1] == ("B", 0, 1, 1, 0, 0, 1, 3, 1, 2, 2)


def test_recent_window_starts_at_midnight_and_mission_uses_full_history(
    spark, service_source
):
    assert collect_sorted_rows(
        service.recent_scorecard(spark, service_source, MID_MARCH_SETTINGS)
    ) == [
        ("A", 0, 0, 1, 0, 0, 0, 1, 1, 1, 1),
        ("B", 0, 1, 1, 0, 0, 0, 2, 0, 2, 2),
        ("C", 0, 0, 0, 0, 0, 0, 0, 1, 1, 1),
    ]
    settings = replace(MID_MARCH_SETTINGS, recent_end=MID_MARCH_SETTINGS.run_date)
    rows = collect_sorted_rows(
        service.recent_scorecard(spark, service_source, settings)
    )
    assert [row[0] for row in rows] == ["A", "B"]


def test_pacing_after_a_fifth_of_the_year(spark, service_source):
    rows = collect_sorted_rows(
        pacing.target_pacing(spark, service_source, MID_MARCH_SETTINGS)
    )
    assert rows[0] == pytest.approx(("A", 2, 2 / 128, -126 / 128, 2, 2 / 47, -45 / 47))
    assert rows[2] == pytest.approx(("C", 3, 3 / 128, -125 / 128, 4, 4 / 47, -43 / 47))


def test_pacing_is_null_on_first_day_and_respects_period_only(spark, service_source):
    settings = Settings(
        date(2018, 3, 1), period_start=date(2018, 3, 1), period_only=True
    )
    assert collect_sorted_rows(
        pacing.target_pacing(spark, service_source, settings)
    ) == [
        ("A", 1, None, None, 1, None, None),
        ("B", 2, None, None, 2, None, None),
        ("C", 1, None, None, 0, None, None),
    ]


@pytest.mark.parametrize(
    "query", [service.coach_scorecard, service.scorecard_with_goals]
)
def test_ids_and_fake_customer_flag_can_be_strings(
    spark, service_source, no_broadcast, query
):
    string_columns = {
        "meetings": ("id", "customer_c"),
        "customers": ("id", "fake_customer_c"),
        "goals": ("meeting_id",),
        "coaches": (),
    }
    tables = {
        name: read_table(spark, service_source, name).withColumns(
            {column: F.initcap(F.col(column).cast("string")) for column in columns}
        )
        for name, columns in string_columns.items()
    }
    assert_tables_equal(query(spark, tables), query(spark, service_source))


def test_coach_name_falls_back_to_id_when_missing_from_roster(spark, make_source):
    customers = [
        {"id": 1, "name": "real", "primary_coach_c": "K9", "fake_customer_c": False},
        {"id": 2, "name": "unmarked", "primary_coach_c": "K9"},
        {
            "id": 3,
            "name": "other case",
            "primary_coach_c": "k9",
            "fake_customer_c": False,
        },
    ]
    source = make_source(customers=customers, coaches=ROSTER)
    roster = credit.credit_baseline_roster(
        spark, source, replace(MID_MARCH_SETTINGS, coach_id="K9")
    )
    assert collect_sorted_rows(roster) == [("real", "K9", None, None, None, None)]


def test_credit_pull_recency(spark, make_source):
    columns = ("participant_site_identifier", "last_updated_by", "date_taken")
    touchpoints = [
        dict(
            zip(columns, (participant, staff, at(timestamp))),
            credit_history_status=status,
        )
        for participant, staff, timestamp, status in [
            (1, "K0", "2017-06-01", "thin"),
            (1, "K1", "2017-09-01 12:00", "scored"),
            (1, "K5", "2018-01-05", "scored"),
            (2, "K0", "2018-03-15 06:00", "scored"),
            (2, "K0", "2018-02-01", "not pulled"),
            (3, "K0", "2018-01-01", None),
            (None, "K1", "2018-01-02", "thin"),
        ]
    ]
    source = make_source(touchpoints=touchpoints, coaches=ROSTER)
    recency = pulls.credit_pull_recency(spark, source, MID_MARCH_SETTINGS)
    assert collect_sorted_rows(
        recency.select("participant_id", "coach", "days_since_last_pull")
    ) == [
        (1, "K0", 194.5),
        (1, "K1", 194.5),
        (2, "K0", -0.25),
        (None, "K1", None),
    ]
    settings = replace(MID_MARCH_SETTINGS, pull_statuses=("not pulled",))
    assert pulls.credit_pull_recency(spark, source, settings).count() == 1


@pytest.fixture
def export_source(make_source):
    def make_outcome_row(subject, last_meeting_date, *outcome_names):
        dates = {f"{name}_date": date(2016, 5, 1) for name in outcome_names}
        return {
            "subject_unique_identifier": subject,
            "date_taken": at(last_meeting_date).date(),
            **dates,
        }

    def make_banking_row(subject, day):
        date_taken = at(day).date()
        return {
            "subject_identifier": subject,
            "date_taken": date_taken,
            "banking_outcome_date": date_taken,
        }

    return make_source(
        outcomes=[
            make_outcome_row(1, "2018-02-01", "saved_twice", "credit_outcome"),
            make_outcome_row(2, "2017-12-31", "debt_outcome"),
            make_outcome_row(3, "2019-01-05", "tax_outcome"),
            make_outcome_row(None, "2018-03-01", "goal_outcome"),
        ],
        cash_value=[
            make_banking_row(1, "2018-01-01"),
            make_banking_row(1, "2018-02-10"),
            make_banking_row(2, "2018-03-01"),
            make_banking_row(3, "2017-11-01"),
            make_banking_row(None, "2018-03-02"),
        ],
    )


def collect_outcome_flags(spark, source, **overrides):
    flags = outcomes.outcome_flags(
        spark, source, replace(MID_MARCH_SETTINGS, flags_as_int=True, **overrides)
    )
    return collect_sorted_rows(flags.select("subject_id", *outcomes.OUTCOME_DATES))


def test_outcome_flags(spark, export_source):
    assert collect_outcome_flags(spark, export_source) == [
        (1, 1, 1, 0, 0, 0, 1),
        (1, 1, 1, 0, 0, 0, 1),
        (2, 0, 0, 0, 0, 0, 1),
        (3, 0, 0, 0, 0, 1, 0),
        (None, 0, 0, 0, 1, 0, 1),
    ]


def test_outcome_flags_with_period_end_and_null_key_matching_disabled(
    spark, export_source
):
    overrides = {"period_end": date(2019, 1, 1), "null_keys_match": False}
    assert collect_outcome_flags(spark, export_source, **overrides)[2:] == [
        (2, 0, 0, 0, 0, 0, 1),
        (None, 0, 0, 0, 0, 0, 1),
        (None, 0, 0, 0, 1, 0, 0),
    ]
    totals = outcomes.coach_outcome_totals(
        spark, export_source, replace(MID_MARCH_SETTINGS, **overrides)
    )
    assert collect_sorted_rows(totals) == [(None, 5, 2, 2, 2, 0, 1, 0, 4)]


def test_trim_outcomes_drops_every_column_in_range(spark, export_source):
    export = read_table(spark, export_source, "outcomes")
    widened = export.select(
        *export.columns[:5], F.lit(1).alias("New.Field"), *export.columns[5:]
    )
    assert (
        outcomes.trim_outcomes(widened).columns
        == outcomes.trim_outcomes(export).columns
    )
    with pytest.raises(SchemaError, match="debt_active_amount"):
        outcomes.trim_outcomes(export.drop("debt_active_amount"))
