"""Tests for column expression edge cases and for settings defaults and validation."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from coachtally import Settings
from coachtally.functions import csv_text, dates, flags, text


def apply_to_values(spark, column_fn, values, data_type):
    df = spark.createDataFrame(list(enumerate(values)), f"place int, value {data_type}")
    return [row[0] for row in df.orderBy("place").select(column_fn("value")).collect()]


def test_flag_functions_handle_missing_values(spark):
    counts = [None, float("nan"), -1.0, 0.5, 1.0, 3.0]
    assert apply_to_values(spark, flags.threshold_indicator, counts, "double") == [
        0,
        0,
        0,
        0,
        1,
        1,
    ]
    assert apply_to_values(
        spark, flags.boolean_to_int, [None, True, False], "boolean"
    ) == [None, 1, 0]
    flag_values = [None, "False", "True", "?"]
    is_false = apply_to_values(
        spark, lambda c: flags.flag_equals(c, False), flag_values, "string"
    )
    assert is_false == [False, True, False, False]


def test_fractional_days_ignore_dst_transitions(spark, shifting_clocks):
    def compute_age_days(column):
        timestamp = F.col(column).cast("timestamp_ntz")
        return dates.fractional_days_between(
            timestamp, dates.midnight(date(2018, 3, 12))
        )

    assert apply_to_values(
        spark, compute_age_days, ["2018-03-11", "2018-03-11 02:24:00"], "string"
    ) == [1.0, 0.9]


def test_intervals_align_before_and_after_anchor_date(spark):
    days = [
        date(1969, 12, 31),
        date(2018, 9, 30),
        date(2018, 10, 1),
        date(2018, 10, 15),
    ]
    starts = apply_to_values(
        spark, lambda c: dates.start_of_interval(c, 14, date(2018, 10, 1)), days, "date"
    )
    assert starts == [
        date(1969, 12, 29),
        date(2018, 9, 17),
        date(2018, 10, 1),
        date(2018, 10, 15),
    ]


@pytest.mark.parametrize(
    ("day", "start"),
    [
        (date(2018, 10, 1), date(2018, 7, 1)),
        (date(2018, 9, 30), date(2018, 4, 1)),
        (date(2019, 2, 28), date(2018, 10, 1)),
    ],
)
def test_previous_quarter_start(day, start):
    assert dates.previous_quarter_start(day) == start


def test_person_key_normalizes_name_formats_from_both_systems(spark):
    # The names are synthetic.
    name_variants = [
        "Zoé D'Abel",
        " d'abel ,  ZOE\N{COMBINING ACUTE ACCENT}",
        'D\'Abel, Zoe (moved, "twice")',
        "Zoe DAbel (note cut o",
    ]
    keys = apply_to_values(
        spark,
        lambda c: text.person_key(F.col(c)),
        [*name_variants, " , ", None],
        "string",
    )
    assert keys == ["zoedabel"] * 4 + [None, None]


def test_csv_field_parsing_and_quote_validation(spark):
    long_text = 'x""' * 50_000
    lines = [
        'a,"b,c",,"say ""hi""", d ',
        ",",
        '""',
        f'"{long_text}"',
        'a,"cut',
        '"a"b,c',
    ]
    fields = apply_to_values(
        spark, lambda c: csv_text.Dialect().fields_of(F.col(c)), lines, "string"
    )
    assert fields[:4] == [
        ["a", "b,c", "", 'say "hi"', " d "],
        ["", ""],
        [""],
        ['x"' * 50_000],
    ]
    quotes_closed = apply_to_values(
        spark, lambda c: csv_text.Dialect().quotes_closed(F.col(c)), lines, "string"
    )
    assert quotes_closed == [True, True, True, True, False, False]


def test_settings_default_to_year_to_date():
    settings = Settings.on()
    assert (date.today() - settings.run_date).days in (0, 1)
    assert settings.period_start == date(settings.run_date.year, 1, 1)


@pytest.mark.parametrize(
    "changes",
    [
        {"period_start": date(2019, 1, 1)},
        {"period_end": date(2018, 1, 1)},
        {"trailing_days": 0},
    ],
)
def test_invalid_settings_raise_value_error(changes):
    with pytest.raises(ValueError):
        Settings.on(date(2018, 6, 1), **changes)
