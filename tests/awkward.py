"""Generate small test tables in which nearly every row is an edge case.

All names, notes and deliberately malformed export lines are synthetic. Values are sampled from
short lists to cover combinations of ties, duplicates, nulls and boundary timestamps. Keys are
skewed: one customer, one participant and one subject each account for about a third of their table.
"""

import csv
import io
import random
from datetime import date, datetime, timedelta

from coachtally.functions.meetings import SERVICE_TYPES
from coachtally.jobs.deliveries import REQUIRED_HEADERS

NAN, INFINITY = float("nan"), float("inf")
MICROSECOND = timedelta(microseconds=1)
COMBINING_ACUTE = "\N{COMBINING ACUTE ACCENT}"
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
ASTRAL = "\N{DESERET SMALL LETTER LONG I}"
HIGH_BMP = "\N{FULLWIDTH LATIN SMALL LETTER A}"

BOUNDARIES = [
    datetime(2017, 1, 1),
    datetime(2017, 10, 1),
    datetime(2018, 1, 1),
    datetime(2018, 2, 28),
    datetime(2018, 3, 11, 2, 30),
    datetime(2018, 4, 1),
    datetime(2018, 4, 15),
    datetime(2018, 7, 3),
    datetime(2018, 7, 17),
    datetime(2018, 8, 31),
    datetime(2018, 9, 17),
    datetime(2018, 10, 1),
    datetime(2018, 10, 15),
    datetime(2018, 11, 4, 1, 30),
    datetime(2019, 1, 1),
]
BOUNDARY_OFFSETS = [
    timedelta(0),
    timedelta(0),
    -MICROSECOND,
    timedelta(seconds=300),
    timedelta(seconds=600) + MICROSECOND,
    timedelta(days=-30),
    timedelta(days=31),
    timedelta(days=-90),
    timedelta(days=-91),
]
TEXTS = [
    None,
    "",
    " ",
    " edge ",
    'say "hi", \\',
    "a\r\nb\nc\r",
    "#1",
    "null",
    "é" + ASTRAL,
]
NAMES = [
    *TEXTS,
    "Ana Lopel",
    "ANA  LOPEL",
    "Ana Lopell",
    "Ana Lopal",
    "Aan Lopel",
    "na Lopel",
    f"Ana Lope{ASTRAL}",
    f"Ana Lope{COMBINING_ACUTE}l",
    "Ana Lopél",
    "Bo Li",
    "Long " * 60,
    "Long " * 60 + "x",
]
COACHES = [
    ("K0", "Coach A", "Abel, Zoé", True, "North"),
    ("K1", "Coach B", "Brand , Yu", True, None),
    ("K2", "Coach C/é=%", "Cole, Xan", False, "North"),
    ("K3", "Coach C/é=%", "Cole, Xan", True, "South"),
    ("K4", "coach a", "Abel, Zoé", None, "South"),
    ("K5", f"Coach {ASTRAL}", f"D{ASTRAL}, Wen", True, ""),
    ("K6", "", f"D{HIGH_BMP}, Wen", True, None),
    ("K7", "Idle Coach", None, False, "West"),
]
COACH_IDS = [
    None,
    "",
    "k0",
    "K0 ",
    "K9",
    "K0",
    "K0",
    *(coach[0] for coach in COACHES[:-1]),
]
STAFF = [
    *(coach[2] for coach in COACHES),
    *(
        "",
        f"Abel, Zoe{COMBINING_ACUTE}",
        "brand, yu",
        "Cole, Xen",
        "D, Wen",
        "Nobody, Known",
    ),
]
AMOUNTS = [None, NAN, INFINITY, -5.0, 0.0, 0.0, 1200.5, 1200.5, 900.0, 3e7]
SCORES = [None, NAN, 0.0, 999.0, 300.0, 850.0, 549.99, 550.0, 612.0, 612.0, 701.0]
FLAGS = [None, True, False, False, False, False, False]
COUNTS = [None, -1, 0, 0, 0, 0, 0, 0, 1, 3]
CUSTOMER_IDS = range(-5, 400)
MEETING_IDS = range(-10, 3000)


class _RandomDataGenerator(random.Random):
    def moment(self, nullable: bool = True) -> datetime | None:
        random_value = self.random()
        if random_value < 0.05 and nullable:
            return None
        if random_value < 0.6:
            return self.choice(BOUNDARIES) + self.choice(BOUNDARY_OFFSETS)
        return datetime(2016, 6, 1) + timedelta(hours=self.randrange(24 * 950))

    def day(self, non_null_rate: float = 0.95) -> date | None:
        return self.moment(False).date() if self.random() < non_null_rate else None

    def key(self, upper_bound: int) -> int | None:
        return self.choices([7, None, self.randrange(-8, upper_bound)], [30, 4, 66])[0]

    def meeting(self, meeting_id: int) -> dict:
        return {
            "id": meeting_id,
            "date_time_c": self.moment(),
            "customer_c": self.key(420),
            "coach_met_with_c": self.choice(COACH_IDS),
            "status_c": self.choice(
                [None, "attended", "No-show", "Scheduled", *["Attended"] * 8]
            ),
            "type_c": self.choice([None, "", "Email", "Taxes ", *SERVICE_TYPES * 2]),
            "debt_outcomes_c": self.choice(COUNTS),
            "credit_outcome_c": self.choice(FLAGS),
            "banking_outcome_c": self.choice(FLAGS),
            "assets_outcome_c": self.choice(FLAGS),
            "taxes_outcomes_c": self.choice(COUNTS),
            "created_date": self.moment(False),
            "notes_c": "x, " * 10_000 if meeting_id == 5 else self.choice(TEXTS),
        }

    def customer(self, customer_id: int) -> dict:
        master_ids = [
            None,
            None,
            None,
            7,
            999,
            customer_id,
            customer_id - 1,
            customer_id + 1,
        ]
        return {
            "id": customer_id,
            "name": self.choice(NAMES),
            "primary_coach_c": self.choice(COACH_IDS),
            "fake_customer_c": self.choice(FLAGS),
            "credit_score_baseline_meeting_date_c": self.day(0.6),
            "credit_score_baseline_meeting_c": self.choice(COUNTS),
            "credit_baseline_amount_c": self.choice(SCORES),
            "credit_active_meeting_amount_c": self.choice(SCORES),
            "credit_score_change_c": self.choice(
                [None, NAN, -INFINITY, *range(-20, 40, 5)]
            ),
            "credit_outcome_c": self.choice([None, True, False]),
            "credit_outcome_meeting_number_c": self.choice(COUNTS),
            "credit_outcome_meeting_date_c": self.day(0.2),
            "total_meetings_c": self.choice([None, 0, 1, 2, 3, 4]),
            "master_record_id": (
                customer_id - 1 if customer_id > 360 else self.choice(master_ids)
            ),
        }

    def edit(self, edit_id: int) -> dict:
        meeting_id = self.choice(
            [11, self.randrange(2800, 3100), self.randrange(2800, 3100)]
        )
        is_deleted = self.random() < 0.25
        version = {
            "edit_id": edit_id,
            "modified_date": datetime(2018, 10, self.randrange(15, 19)),
        }
        row = {"id": meeting_id} if is_deleted else self.meeting(meeting_id)
        return {**version, "is_deleted": is_deleted, **row}

    def goal(self, goal_id: int, meetings: list[dict]) -> dict:
        meeting = self.choice(
            [meetings[20], self.choice(meetings), self.choice(meetings)]
        )
        lower = timedelta(hours=-24)
        upper = timedelta(days=14)
        delay = self.choice(
            [lower - MICROSECOND, lower, timedelta(0), upper, upper + MICROSECOND]
        )
        held_at = meeting["date_time_c"]
        return {
            "id": goal_id,
            "customer_c": self.key(420),
            "category_c": self.choice(TEXTS),
            "meeting_id": self.choice([None, 99_999, *[meeting["id"]] * 6]),
            "reached_date": (
                held_at + delay if held_at and self.random() < 0.9 else self.moment()
            ),
        }

    def touchpoint(self) -> dict:
        return {
            "participant_site_identifier": self.key(400),
            "name": self.choice(NAMES),
            "last_updated_by": self.choice(STAFF),
            "date_taken": self.moment(),
            "monthly_net_wages": self.choice(AMOUNTS),
            "monthly_nonearned_income": self.choice(AMOUNTS),
            "credit_history_status": self.choice(
                [None, "", "Thin", "thin", "scored", "scored"]
            ),
            "date_entered": self.moment(),
        }

    def enrolment(self) -> dict:
        events = (
            "autodeduction",
            "saved_twice",
            "credit_outcome",
            "debt_outcome",
            "goal_outcome",
        )
        return {
            "subject_unique_identifier": self.choice(
                [None, 7, *self.sample(range(300), 60)]
            ),
            "participant_site_identifier": self.choice(
                [None, 7, *self.sample(range(500), 20)]
            ),
            "name": self.choice(NAMES),
            "assigned_staff": self.choice(STAFF),
            "case_notes": self.choice(TEXTS),
            "debt_active_amount": self.choice(AMOUNTS),
            "last_updated_by": self.choice(STAFF),
            "date_taken": self.day(),
            **{f"{name}_date": self.day(0.4) for name in (*events, "tax_outcome")},
        }

    def banking_record(self) -> dict:
        return {
            "subject_identifier": self.key(500),
            "subject_name": self.choice(NAMES),
            "date_taken": self.day(),
            "banking_binary": self.choice([None, 0, 1]),
            "banking_outcome_date": self.day(0.5),
            "banking_outcome_min_date": self.day(0.5),
        }

    def export_text(self) -> str | None:
        headers = self.choice(
            [list(REQUIRED_HEADERS), self.sample(REQUIRED_HEADERS, 7)]
        )
        headers = self.choice(
            [headers] * 4
            + [
                headers[1:],
                [*headers, "Name"],
                ['a, "b"', "", *headers],
                [*headers, "name"],
            ]
        )
        amounts = ["", "12", "-1.50"] * 6 + ["1.", ".5", "1e3", " 1", "NaN", "1,200"]
        times = ["", "2018-03-11 02:30:00", "2016-02-29 23:59:59"] * 6
        times += [
            "2018-02-30 10:00:00",
            "2018-1-01 10:00:00",
            "2018-01-01",
            "2018-01-01 24:00:00",
        ]
        choices = {
            REQUIRED_HEADERS[0]: ["", "007", "9" * 18] * 6
            + ["9" * 19, "-1", "1.0", "12 "],
            REQUIRED_HEADERS[3]: times,
            REQUIRED_HEADERS[4]: amounts,
            REQUIRED_HEADERS[5]: amounts,
        }
        texts = [
            "",
            " edge ",
            'Lopel, Ana ("Nan")',
            '"',
            "back\\",
            "é" + ASTRAL,
            "y" * 5000,
        ]
        lines = [self._csv_line(headers)]
        for _ in range(self.randrange(12)):
            line = self._csv_line(
                [self.choice(choices.get(header, texts)) for header in headers]
            )
            bad_lines = [
                "",
                "," * (len(headers) - 1),
                line[: len(line) // 2],
                line + ",",
                lines[0],
            ]
            lines.append(line if self.random() < 0.75 else self.choice(bad_lines))
        eol = self.choice(["\n", "\r\n"])
        text = (
            self.choice(["", BYTE_ORDER_MARK])
            + eol.join(lines)
            + self.choice(["", eol])
        )
        return self.choice([None, "", BYTE_ORDER_MARK, "\n" + text, *[text] * 20])

    def _csv_line(self, values: list[str]) -> str:
        buffer = io.StringIO()
        quoting = self.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(values)
        return buffer.getvalue()

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows_with_duplicates = rows + self.choices(rows, k=len(rows) // 10)
        self.shuffle(rows_with_duplicates)
        return rows_with_duplicates


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all input tables as lists of rows, keyed by table name."""
    rng = _RandomDataGenerator(seed)
    meetings = [rng.meeting(meeting_id) for meeting_id in MEETING_IDS]
    roster_columns = ("coach_id", "coach_name", "staff_name", "is_active", "site")
    targets = {"meetings": 640, "customers": 0, "asset_outcomes": 110, "unheard_of": 5}
    file_metadata = {
        "file_name": "touchpoints.csv",
        "delivered_at": datetime(2018, 10, 20),
    }
    return {
        "coaches": [dict(zip(roster_columns, coach)) for coach in COACHES],
        "annual_targets": [
            {"measure_name": m, "annual_target": t} for m, t in targets.items()
        ],
        "customers": [rng.customer(customer_id) for customer_id in CUSTOMER_IDS],
        "meetings": rng.sample(meetings, len(meetings)),
        "meeting_edits": rng.with_copies([rng.edit(edit_id) for edit_id in range(600)]),
        "goals": [rng.goal(goal_id, meetings) for goal_id in range(600)],
        "touchpoints": rng.with_copies([rng.touchpoint() for _ in range(4000)]),
        "outcomes": rng.with_copies([rng.enrolment() for _ in range(400)]),
        "cash_value": rng.with_copies([rng.banking_record() for _ in range(1500)]),
        "export_files": [
            {"file_id": file_id, **file_metadata, "csv_text": rng.export_text()}
            for file_id in range(150)
        ],
    }
