"""Tests for record linkage across the two source systems. All names are synthetic."""

import random
import re
import string
from collections import Counter
from datetime import date

import pytest

from coachtally.identity.linkage import (
    MATCH_RULES,
    cross_system_person_linkage,
    link_persons,
)
from coachtally.identity.sql import MERGED_CUSTOMER_SURVIVORS, SUBJECT_IDENTITY_CLUSTERS
from coachtally.operators import similarity
from tests.support import at, meeting, get_physical_plan, collect_sorted_rows, run_sql

ROSTER = [
    {"coach_id": f"K{n}", "coach_name": f"Coach {n}", "staff_name": f"Staff, No{n}"}
    for n in range(5)
]


def customer(customer_id, name, coach=0, **overrides):
    identity = {"id": customer_id, "name": name, "primary_coach_c": f"K{coach}"}
    return {**identity, "fake_customer_c": False, **overrides}


def make_subject(subject_id, name, coach=0, **overrides):
    identity = {
        "subject_unique_identifier": subject_id,
        "participant_site_identifier": subject_id,
    }
    return {
        **identity,
        "name": name,
        "assigned_staff": f"STAFF , No{coach}",
        **overrides,
    }


def make_touchpoint(participant_id, date_taken, **overrides):
    return {
        "participant_site_identifier": participant_id,
        "date_taken": at(date_taken),
        **overrides,
    }


def records(spark, names):
    """Build a DataFrame with one person per name, all with the same coach and month."""
    rows = [
        (person_id, name, ["Coach 0"], [date(2018, 5, 1)])
        for person_id, name in enumerate(names)
    ]
    schema = "person long, name string, coaches array<string>, months array<date>"
    return spark.createDataFrame(rows, schema)


def collect_links(persons_df):
    return collect_sorted_rows(
        persons_df.select("customer_id", "subject_id", "match_rule").dropna()
    )


def test_match_rules_link_only_eligible_unambiguous_records(spark, make_source):
    source = make_source(
        coaches=ROSTER,
        customers=[
            customer(1, "Zoé Abel (moved, twice)"),
            customer(2, "Bartol Quennick"),
            customer(3, "Cam Twin"),
            customer(4, "Cam Twin"),
            customer(5, "Dee Namesake", coach=1),
            customer(6, "Eli Uncoached", coach=99),
            customer(7, "Fay Double"),
            customer(8, "Fay Double"),
            customer(9, "Test Record", fake_customer_c=True),
            customer(10, ""),
        ],
        meetings=[
            meeting(1, "2018-05-01", customer_c=3),
            meeting(2, "2017-01-01", customer_c=4),
            meeting(3, "2018-05-01", customer_c=2),
        ],
        outcomes=[
            make_subject(101, "ABEL, Zoe"),
            make_subject(102, "Quenick, Bartol"),
            make_subject(103, "Twin, Cam"),
            make_subject(105, "Namesake, Dee", coach=2),
            make_subject(106, "Uncoached, Eli"),
            make_subject(107, "Double, Fay"),
            make_subject(109, "Record, Test"),
            make_subject(110, ""),
        ],
        touchpoints=[
            make_touchpoint(102, "2018-05-20"),
            make_touchpoint(103, "2018-05-20"),
        ],
    )
    assert collect_links(cross_system_person_linkage(spark, source)) == [
        (1, 101, "name_coach"),
        (2, 102, "similar_name_coach"),
        (3, 103, "name_coach_month"),
        (6, 106, "name_only"),
    ]


def test_linkage_handles_typos_and_name_collisions(spark, make_source):
    names = {
        1: ("Dana Miller", "Miller, Anna"),
        2: ("Al Wu", "Wuu, Al"),
        3: ("Gus Otherwhen", "Otherwen, Gus"),
        4: ("Hal Namesake", "Namesake, Hal"),
        5: ("Ida Handedover", "Handedover, Ida"),
        6: ("Jo Ng", "Ng, Ja"),
    }
    source = make_source(
        coaches=ROSTER,
        customers=[customer(n, name) for n, (name, _) in names.items()],
        outcomes=[
            make_subject(n, name, coach=int(n in (4, 5)))
            for n, (_, name) in names.items()
        ],
        meetings=[
            meeting(n, customer_c=n, coach_met_with_c=f"K{int(n == 5)}") for n in names
        ],
        touchpoints=[
            make_touchpoint(n, "2016-01-01" if n == 3 else "2018-05-20") for n in names
        ],
    )
    assert collect_links(cross_system_person_linkage(spark, source)) == [
        (2, 2, "similar_name_coach"),
        (5, 5, "name_coach_month"),
        (6, 6, "similar_name_coach"),
    ]


def test_shuffle_row_count_does_not_grow_with_name_length(spark, no_broadcast):
    def count_shuffled_rows(name_length):
        rng = random.Random(name_length)
        names = [
            "".join(rng.choices(string.ascii_lowercase, k=name_length))
            for _ in range(300)
        ]
        names_with_typos = [name[n % 2 :] for n, name in enumerate(names)]
        links_df = link_persons(records(spark, names), records(spark, names_with_typos))
        rules = ["name_coach_month", "similar_name_coach"]
        assert sorted(links_df.collect()) == [(n, n, rules[n % 2]) for n in range(300)]
        row_counts = re.findall(
            r"ShuffleQueryStage .* rowCount=([^,)]+)", get_physical_plan(links_df)
        )
        return sum(map(float, row_counts))

    assert 0 < count_shuffled_rows(60) < 1.1 * count_shuffled_rows(12)


@pytest.mark.parametrize("crowd", [0, 2_000])
def test_ambiguous_matches_are_rejected_at_any_typo_position(spark, monkeypatch, crowd):
    monkeypatch.setattr(similarity, "DELETIONS_PER_TASK", 2_000)
    left_names = [
        "annabell",
        "bobmarsh",
        "cyrilfox",
        "doralane",
        "edgarpoe",
        "edgarpoo",
    ]
    right_names = [
        "xannabell",
        "annabellx",
        "bobmarshx",
        "xcyrilfox",
        "doralana",
        "edgarpoa",
    ]
    right_names += [f"anna{n:05}" for n in range(crowd)]
    links_df = link_persons(records(spark, left_names), records(spark, right_names))
    assert collect_sorted_rows(links_df) == [
        (n, n + 1, "similar_name_coach") for n in (1, 2, 3)
    ]


def test_outcomes_are_deduplicated_per_person(spark, make_source):
    outcome_date = date(2018, 6, 1)
    source = make_source(
        coaches=ROSTER,
        customers=[
            customer(1, "Ana Lopel"),
            customer(2, "Ana Lopel", master_record_id=1),
        ],
        meetings=[
            meeting(1, debt_outcomes_c=1),
            meeting(2, customer_c=2, banking_outcome_c=True),
        ],
        outcomes=[
            make_subject(
                101,
                "Lopel, Ana",
                debt_outcome_date=outcome_date,
                date_taken=outcome_date,
            ),
            make_subject(
                102,
                "Lopel, Ana",
                goal_outcome_date=outcome_date,
                participant_site_identifier=101,
            ),
        ],
    )
    assert collect_sorted_rows(cross_system_person_linkage(spark, source)) == [
        (
            1,
            101,
            "name_coach",
            2,
            2,
            date(2018, 5, 1),
            outcome_date,
            1,
            0,
            1,
            0,
            0,
            1,
            3,
        )
    ]


def test_per_rule_precision_and_overall_recall_on_known_pairs(spark, make_source):
    rng = random.Random(9)
    # Like real names, many of these are within an edit distance of one or two.
    given_names = """Al Ali Ana Anna Dana Dan Don Eva Ava Ida Jan Jon Joan John Juan Kim Tim Tom
        Lea Leo Lisa Luis Mara Maria Mario Marta Nina Tina Omar Rosa Rose Sam Sara Sarah""".split()
    stems = "Mill Hill Will Wal Hal Ander Sander Mart Bart Lop Gom Ram Per Ber Har Carl".split()
    infixes = ["", "an", "el", "ing", "or"]
    suffixes = "er ez son sen ton man is a o s berg".split()
    tables = {name: [] for name in ("customers", "meetings", "outcomes", "touchpoints")}
    for person_id in range(3_000):
        given_name = rng.choice(given_names)
        surname = "".join(map(rng.choice, (stems, infixes, suffixes)))
        coach = person_id % 5
        dates = [
            f"{rng.randint(2016, 2018)}-{rng.randint(1, 12):02}-15" for _ in range(2)
        ]
        if person_id < 2_500:
            tables["customers"].append(
                customer(person_id, f"{given_name} {surname}", coach)
            )
            meeting_fields = {"customer_c": person_id, "coach_met_with_c": f"K{coach}"}
            tables["meetings"].append(meeting(person_id, dates[0], **meeting_fields))
        if person_id >= 500:
            surname = rng.choice(
                [surname] * 7 + [surname.upper(), surname[:-1], "X" + surname[1:]]
            )
            coach = rng.choice([coach] * 9 + ["body known"])
            tables["outcomes"].append(
                make_subject(person_id, f"{surname}, {given_name}", coach)
            )
            tables["touchpoints"].append(
                make_touchpoint(person_id, dates[rng.random() < 0.1])
            )
    tables["customers"] += [
        customer(person_id, "Walk In") for person_id in range(5_000, 6_000)
    ]
    tables["outcomes"] += [
        make_subject(person_id, "In, Walk") for person_id in range(6_000, 7_000)
    ]

    links = collect_links(
        cross_system_person_linkage(spark, make_source(coaches=ROSTER, **tables))
    )
    link_counts = Counter(rule for _, _, rule in links)
    true_positives = Counter(
        rule for customer_id, subject_id, rule in links if customer_id == subject_id
    )
    precision = {rule: true_positives[rule] / link_counts[rule] for rule in MATCH_RULES}
    min_precision = dict(zip(MATCH_RULES, (0.995, 0.97, 0.99, 0.99, 0.85)))
    assert all(
        precision[rule] >= min_precision[rule] for rule in MATCH_RULES
    ), precision
    assert true_positives.total() / link_counts.total() > 0.99
    assert true_positives.total() / 2_000 > 0.93


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_every_person_from_either_system_appears_once(spark, request, tables):
    source = request.getfixturevalue(tables)
    persons_df = cross_system_person_linkage(spark, source)
    reference_queries = {
        "customer_id": f"""
            SELECT DISTINCT coalesce(survivor_id, id) FROM ({MERGED_CUSTOMER_SURVIVORS})
            JOIN customers ON id = customer_id WHERE NOT fake_customer_c
        """,
        "subject_id": f"SELECT DISTINCT person_id FROM ({SUBJECT_IDENTITY_CLUSTERS})",
    }
    for column, sql in reference_queries.items():
        assert collect_sorted_rows(
            persons_df.select(column).dropna()
        ) == collect_sorted_rows(run_sql(source, sql))
