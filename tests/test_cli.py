"""Tests for the CLI, run in-process with the shared Spark session."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from coachtally import Settings, catalog
from coachtally.analytics.trends import monthly_top_coaches
from coachtally.cli import main
from coachtally.plans.service import recent_scorecard
from coachtally.sources.publishing import read_published
from coachtally.sources.schemas import EXPORT_HEADERS
from tests.support import assert_tables_equal, at, csv_records, collect_sorted_rows


def test_list_prints_each_query_once_with_description(capsys):
    main(["list"])
    entries = [
        line.split() for line in capsys.readouterr().out.splitlines() if line[0] == " "
    ]
    assert [words[0] for words in entries] == list(catalog.all_queries())
    assert all(len(words) > 3 for words in entries)


def test_catalog_markdown_documents_every_query():
    markdown = (Path(__file__).parents[1] / "CATALOG.md").read_text(encoding="utf-8")
    for name, query in catalog.all_queries().items():
        assert f"`{name}`: {catalog.summary(query)}" in markdown


def test_settings_are_exposed_as_cli_options(spark, awkward, tmp_path):
    options = "--run-date 2018-04-20 --trailing-days 30 --strict-filter"
    main(
        f"run recent_scorecard --source {awkward} --output {tmp_path} {options}".split()
    )
    settings = replace(
        Settings.on(date(2018, 4, 20)), trailing_days=30, strict_filter=True
    )
    actual = read_published(spark, f"{tmp_path}/recent_scorecard")
    assert_tables_equal(actual, recent_scorecard(spark, awkward, settings))


def test_keyword_parameters_are_exposed_as_cli_options(spark, awkward, tmp_path):
    options = f"--source {awkward} --output {tmp_path} --format parquet --places 1"
    main(f"run monthly_top_coaches {options}".split())
    actual = spark.read.parquet(f"{tmp_path}/monthly_top_coaches")
    assert_tables_equal(actual, monthly_top_coaches(spark, awkward, places=1))


def test_table_option_overrides_individual_table_paths(spark, empty, awkward, tmp_path):
    table_args = [
        f"--table={name}={awkward}/{name}.parquet"
        for name in ("touchpoints", "coaches")
    ]
    options = f"--source {empty} --output {tmp_path} --run-date 2018-05-01 --pull-statuses Thin"
    main(["run", "credit_pull_report", *table_args, *options.split()])
    assert csv_records(tmp_path / "credit_pulls_2018-05-01")[1]


def test_publishes_report_from_spreadsheet_export(spark, tmp_path):
    # The export data is synthetic.
    lines = [";".join(EXPORT_HEADERS["touchpoints"])]
    lines += [
        f"7;Ana;Cole, Xan;{day};;;thin" for day in ("4/2/2018 10:00", "12/1/2017")
    ]
    (tmp_path / "touchpoints.csv").write_text("\n".join(lines))
    (tmp_path / "coaches.csv").write_text("staff_name;is_active\nCole, Xan;true\n")
    command = f"run credit_pull_report --source {tmp_path} --output {tmp_path} --run-date 2018-05-01"
    main(
        [
            *command.split(),
            "--csv-separator",
            ";",
            "--csv-date-format",
            "M/d/yyyy[ H:mm]",
        ]
    )
    pulls = read_published(spark, f"{tmp_path}/credit_pulls_2018-05-01").select(
        "pull_ts"
    )
    assert collect_sorted_rows(pulls) == [
        (at("2017-12-01"),),
        (at("2018-04-02 10:00"),),
    ]


@pytest.mark.parametrize(
    ("options", "message"),
    [
        ([], "no table meetings"),
        (["--period-start", "9999-01-01"], "after the run date"),
    ],
)
def test_invalid_input_exits_with_error_message(
    spark, tmp_path, capsys, options, message
):
    with pytest.raises(SystemExit, match="1"):
        main(["run", "coach_scorecard", "--source", str(tmp_path), *options])
    assert message in capsys.readouterr().err
