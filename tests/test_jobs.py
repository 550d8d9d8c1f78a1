"""Tests for job outputs: files, headers, reruns, restarts and quarantine tables."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from coachtally import DEFAULT_SETTINGS, Settings
from coachtally.audits.quality import source_quality_checks
from coachtally.audits.wording import filter_value_audit
from coachtally.errors import SchemaError
from coachtally.jobs import archive, cycle, deliveries, exports, refresh, reports
from coachtally.jobs.headers import PULL_HEADERS
from coachtally.jobs.sql import CYCLE_ROW_COUNTS, CYCLE_TABLES
from coachtally.plans import pacing, service
from coachtally.sources.publishing import OUTPUT_MARKER, read_bundle, read_published
from coachtally.sources.tables import read_validated_tables, read_table
from tests.support import (
    assert_matches_sql,
    assert_tables_equal,
    at,
    csv_records,
    get_file_mtimes,
    meeting,
    collect_sorted_rows,
    session_settings,
    with_string_ids,
)

EARLIER_SETTINGS = Settings.on(date(2018, 10, 1))


@pytest.mark.parametrize(
    ("job", "table", "column"),
    [
        (reports.credit_baseline_report, "customers", "credit_score_change_c"),
        (reports.credit_outcome_report, "coaches", "coach_name"),
        (reports.service_delivery_report, "meetings", "taxes_outcomes_c"),
        (reports.credit_pull_report, "touchpoints", "name"),
        (reports.outcome_standards_report, "cash_value", "banking_binary"),
        (cycle.report_cycle, "outcomes", "tax_outcome_date"),
        (source_quality_checks, "customers", "credit_outcome_c"),
    ],
)
def test_missing_column_fails_before_any_write(
    spark, awkward, tmp_path, job, table, column
):
    tables = read_validated_tables(spark, awkward, cycle.CYCLE_INPUTS)
    tables[table] = tables[table].drop(column)
    with pytest.raises(SchemaError, match=f"{table} lacks required columns: {column}"):
        job(spark, tables, tmp_path)
    assert not list(tmp_path.iterdir())


def test_rerun_overwrites_only_the_report(spark, awkward, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    reports.credit_baseline_report(spark, awkward, tmp_path)
    other_coach_settings = replace(DEFAULT_SETTINGS, coach_id="K1")
    rerun_df = reports.credit_baseline_report(
        spark, awkward, tmp_path, other_coach_settings
    )
    header, records = csv_records(tmp_path / "credit_baselines")
    assert (header, len(records)) == (rerun_df.columns, rerun_df.count())
    assert {record[1] for record in records} == {"Coach B"}
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_job_does_not_overwrite_unmanaged_files(spark, awkward, tmp_path):
    (tmp_path / "credit_baselines").mkdir()
    (tmp_path / "credit_baselines" / "part-0.csv").write_text("keep me")
    with pytest.raises(FileExistsError):
        reports.credit_baseline_report(spark, awkward, tmp_path)
    assert (tmp_path / "credit_baselines" / "part-0.csv").read_text() == "keep me"


def test_service_report_applies_all_options(spark, awkward, tmp_path):
    switches = ("strict_filter", "at_least_once", "count_customers", "period_only")
    settings = replace(
        EARLIER_SETTINGS, display_headers=True, **dict.fromkeys(switches, True)
    )
    reports.service_delivery_report(spark, awkward, tmp_path, settings)
    output_names = {path.name for path in tmp_path.glob("[!.]*")}
    assert output_names == set(reports.SERVICE_DELIVERY.output_names)
    summary_queries = (
        service.coach_scorecard,
        service.recent_scorecard,
        pacing.target_pacing,
    )
    for query in (service.meeting_master, *summary_queries):
        published_df = read_published(spark, f"{tmp_path}/{query.__name__}")
        assert_tables_equal(published_df, query(spark, awkward, settings))
    for query in summary_queries:
        header, records = csv_records(tmp_path / query.__name__)
        assert header[0] == "Mgr. of SD"
        assert records == sorted(records)


def test_detail_tables_support_row_labels(spark, awkward, tmp_path):
    cycle.report_cycle(
        spark, awkward, tmp_path, replace(DEFAULT_SETTINGS, row_labels=True)
    )
    for name in cycle.CYCLE_OUTPUTS[:6]:
        df = read_published(spark, f"{tmp_path}/cycle_2018-10-15/{name}")
        assert [row[0] for row in collect_sorted_rows(df)] == list(range(df.count()))
        assert_matches_sql(df.drop("row_label"), awkward, CYCLE_TABLES[name])


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (reports.credit_pull_report, "credit_pulls"),
        (reports.outcome_standards_report, "outcome_standards"),
    ],
)
def test_rerun_preserves_outputs_for_other_run_dates(
    spark, awkward, tmp_path, job, name
):
    job(spark, awkward, tmp_path, EARLIER_SETTINGS)
    earlier_mtimes = get_file_mtimes(tmp_path / f"{name}_2018-10-01")
    first_result = job(spark, awkward, tmp_path).toArrow()
    assert_tables_equal(job(spark, awkward, tmp_path), first_result)
    assert (
        earlier_mtimes
        and get_file_mtimes(tmp_path / f"{name}_2018-10-01") == earlier_mtimes
    )
    assert len(list(tmp_path.glob("[!.]*"))) == 2


def test_published_headers_and_bundle_tables(spark, awkward, tmp_path):
    reports.credit_pull_report(spark, awkward, tmp_path)
    assert csv_records(tmp_path / "credit_pulls_2018-10-15")[0] == list(
        PULL_HEADERS.values()
    )
    reports.outcome_standards_report(spark, awkward, tmp_path)
    bundle = read_bundle(spark, f"{tmp_path}/outcome_standards_2018-10-15")
    assert list(bundle) == ["all_outcomes", "01_outcomes"]
    for name, df in bundle.items():
        assert_matches_sql(df, awkward, CYCLE_TABLES[name])


def test_cycle_resumes_after_interruption(spark, awkward, tmp_path):
    cycle_dir = tmp_path / "cycle_2018-10-15"
    run_date = DEFAULT_SETTINGS.run_date
    # The last run stops between the two outcome tables, so neither is published.
    for steps, published_count in [(0, 0), (1, 1), (3, 4), (4, 8), (3, 10)]:
        previous_mtimes = get_file_mtimes(cycle_dir)
        assert (
            cycle.report_cycle(spark, awkward, tmp_path, stop_after=steps).count()
            == published_count
        )
        assert previous_mtimes.items() <= get_file_mtimes(cycle_dir).items()

    # Simulate a crash mid-write, which leaves data files without an output marker.
    (cycle_dir / "meeting_master" / OUTPUT_MARKER).unlink()
    (cycle_dir / "meeting_master" / "part-99999.csv").write_text("customer_id,meet")
    assert (
        len(cycle.output_paths(spark, str(cycle_dir), run_date)) == published_count - 1
    )

    assert_matches_sql(
        cycle.report_cycle(spark, awkward, tmp_path), awkward, CYCLE_ROW_COUNTS
    )
    paths = cycle.output_paths(spark, str(cycle_dir), run_date)
    for name, sql in CYCLE_TABLES.items():
        assert_matches_sql(read_published(spark, paths[name]), awkward, sql)
    assert len(read_bundle(spark, f"{cycle_dir}/outcome_standards_2018-10-15")) == 2


EDGE_CASE_MEETINGS = [
    *(meeting(n, "2018-10-01", coach_met_with_c=f"K{n}") for n in range(4)),
    *[meeting(5, "2018-10-02 10:00:00.000001", customer_c=2, debt_outcomes_c=1)] * 2,
    meeting(6, "2018-09-30 23:59:59.999999", credit_outcome_c=True),
    meeting(None, None, assets_outcome_c=True),
    meeting(7, customer_c=None),
]


@pytest.mark.parametrize(
    ("meetings", "switches"),
    [
        (EDGE_CASE_MEETINGS, ()),
        (EDGE_CASE_MEETINGS, ("row_labels", "display_headers", "period_only")),
        ([], ()),
    ],
)
def test_cycle_resumes_from_published_master_table(
    spark, make_source, tmp_path, meetings, switches
):
    # Synthetic names that exercise CSV edge cases.
    names = [' A, "B"\r\n', "", None]
    source = make_source(
        meetings=meetings,
        customers=[{"id": customer_id} for customer_id in (1, 2, 2, None)],
        coaches=[
            {"coach_id": f"K{n}", "coach_name": name} for n, name in enumerate(names)
        ],
    )
    tables = read_validated_tables(spark, source, cycle.CYCLE_INPUTS)
    settings = replace(DEFAULT_SETTINGS, **dict.fromkeys(switches, True))
    cycle.report_cycle(spark, tables, tmp_path, settings, stop_after=9)
    downstream_dirs = [
        tmp_path / "cycle_2018-10-15" / name for name in cycle.CYCLE_OUTPUTS[5:9]
    ]

    def read_outputs() -> list:
        return [
            (header, sorted(records))
            for header, records in map(csv_records, downstream_dirs)
        ]

    expected = read_outputs()
    for output_dir in downstream_dirs:
        (output_dir / OUTPUT_MARKER).unlink()
    for name in ("meetings", "customers"):
        Path(source, f"{name}.parquet").write_text(
            "spoilt on purpose: reading this fails the test"
        )
    assert (
        cycle.report_cycle(spark, tables, tmp_path, settings, stop_after=4).count() == 9
    )
    assert read_outputs() == expected


def test_cycle_rejects_resume_with_different_settings(spark, awkward, tmp_path):
    cycle.report_cycle(spark, awkward, tmp_path, stop_after=1)
    with pytest.raises(ValueError, match="was begun with"):
        cycle.report_cycle(
            spark, awkward, tmp_path, replace(DEFAULT_SETTINGS, strict_filter=True)
        )


def test_empty_archive_rerun_clears_only_its_partition(spark, awkward, empty, tmp_path):
    archive.credit_pull_archive(spark, awkward, tmp_path)
    rerun_df = archive.credit_pull_archive(
        spark, empty, tmp_path, run_dates=[EARLIER_SETTINGS.run_date]
    )
    remaining_dates = collect_sorted_rows(rerun_df.select("run_date").distinct())
    assert remaining_dates == [(date(2018, 9, 17),), (date(2018, 10, 15),)]


def test_archive_ignores_incomplete_partition(spark, awkward, tmp_path):
    expected_df = archive.credit_pull_archive(
        spark, awkward, tmp_path, run_dates=[EARLIER_SETTINGS.run_date]
    )
    incomplete_dir = tmp_path / "credit_pull_archive" / "run_date=2018-10-15"
    incomplete_dir.mkdir()
    (incomplete_dir / "part-0.parquet").write_text("cut off")
    assert_tables_equal(
        archive.archived_participants(spark, str(incomplete_dir.parent)), expected_df
    )


def test_refresh_parses_spreadsheet_dates_and_deduplicates_deliveries(
    spark, make_source, tmp_path
):
    # Synthetic files. The last three dates are invalid.
    dates = [
        "43376",
        "3/11/2018 2:30",
        "10/05/2018",
        "2/30/2018",
        "1/2/18",
        "1/2/2018 24:00",
    ]
    lines = [f"{i};Ana;Cole, Xan;{date_str};;;thin" for i, date_str in enumerate(dates)]
    csv_text = "\n".join([";".join(deliveries.REQUIRED_HEADERS), *lines])
    file_fields = {
        "file_name": "x.csv",
        "delivered_at": at("2018-10-20"),
        "csv_text": csv_text,
    }
    pull_fields = {"last_updated_by": "Cole, Xan", "credit_history_status": "scored"}
    source = make_source(
        export_files=[{"file_id": file_id, **file_fields} for file_id in (1, 2)],
        coaches=[{"coach_id": "K0", "staff_name": "Cole, Xan", "is_active": True}],
        touchpoints=[
            {
                "participant_site_identifier": 0,
                "date_taken": at("2018-01-01"),
                **pull_fields,
            }
        ],
    )
    with session_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        for _ in range(2):
            changed_df = refresh.delivered_pull_refresh(
                spark, source, tmp_path, separator=";"
            )
    assert collect_sorted_rows(changed_df.drop("days_since_last_pull")) == [
        (0, 2, 1, at("2018-01-01"), at("2018-10-03")),
        (1, 1, 1, None, at("2018-03-11 02:30")),
        (2, 1, 1, None, at("2018-10-05")),
    ]
    assert read_published(spark, f"{tmp_path}/credit_pulls_2018-10-29").count() == 4
    for name, row_count in {
        "skipped_files": 1,
        "rejected_lines": 3,
        "refused_files": 0,
    }.items():
        assert spark.read.parquet(f"{tmp_path}/quarantine/{name}").count() == row_count


def test_unmatched_filter_value_logs_warning(spark, awkward, caplog):
    reports.credit_pull_report(spark, awkward)
    assert "--pull-statuses" not in caplog.text
    reports.credit_pull_report(
        spark, awkward, settings=replace(EARLIER_SETTINGS, pull_statuses=("new",))
    )
    assert "--pull-statuses" in caplog.text
    filter_value_audit(spark, awkward)
    assert "rule pull_sentence" in caplog.text and "rule pull_code" not in caplog.text


def test_quality_checks_accept_string_ids(spark, awkward):
    assert_tables_equal(
        source_quality_checks(spark, with_string_ids(spark, awkward)),
        source_quality_checks(spark, awkward),
    )


def test_rosters_partition_by_coach_and_remove_stale_partitions(
    spark, sample, awkward, tmp_path
):
    exports.baselined_rosters(spark, sample, tmp_path)
    rosters_df = exports.baselined_rosters(spark, awkward, tmp_path)
    counts_by_coach = {}
    for partition_dir in (tmp_path / "baselined_rosters").glob("roster=*"):
        _, records = csv_records(partition_dir)
        (coach,) = {record[2] for record in records}
        counts_by_coach[coach] = len(records)
    assert counts_by_coach == dict(
        collect_sorted_rows(rosters_df.groupBy("coach").count())
    )


def test_numbered_export_writes_row_label_first(spark, awkward, tmp_path):
    exported_df = exports.numbered_meeting_export(spark, awkward, tmp_path)
    header, records = csv_records(tmp_path / "numbered_meetings")
    assert (header[0], header[-1]) == ("No.", "Coach's Notes")
    notes = {
        label: text or ""
        for label, text in collect_sorted_rows(exported_df.select("row_label", "notes"))
    }
    assert {int(record[0]): record[-1] for record in records} == notes


def test_invalid_files_and_lines_are_quarantined_with_reasons(
    spark, make_source, tmp_path
):
    # Synthetic files, intentionally malformed.
    header = ",".join(reversed(deliveries.REQUIRED_HEADERS))
    reasons_by_line = {
        'thin,-1.50,,2018-10-03 16:45:00," Cole, Xan",Ana,12': None,
        "": None,
        ",,,,,,": None,
        'thin,1,2,2018-10-03 16:45:00,"Cole, X': "unclosed_quote",
        "thin,1,2,2018-10-03 16:45:00,Cole, Xan,Ana,12": "wrong_field_count",
        "thin,1,2,2018-02-30 16:45:00,Cole,Ana,12": "invalid_date_taken",
        "thin,1,2.,2018-10-03 16:45:00,Cole,Ana,12": "invalid_monthly_net_wages",
        header: "invalid_participant_site_identifier",
    }
    contents = [
        "\r\n".join([header, *reasons_by_line]),
        None,
        header.lower(),
        header + ",Name",
    ]
    files = [
        {"file_id": i, "file_name": "x.csv", "csv_text": text}
        for i, text in enumerate(contents)
    ]
    loaded_df = deliveries.touchpoint_export_load(
        spark, make_source(export_files=files), tmp_path
    )

    date_taken = at("2018-10-03 16:45")
    assert collect_sorted_rows(loaded_df) == [
        (0, 2, 12, "Ana", " Cole, Xan", date_taken, None, -1.5, "thin")
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/quarantine/rejected_lines")
    ) == [
        (0, line_no, line, reason)
        for line_no, (line, reason) in enumerate(reasons_by_line.items(), 2)
        if reason
    ]
    rejected_files_df = spark.read.parquet(f"{tmp_path}/quarantine/refused_files")
    assert collect_sorted_rows(rejected_files_df.select("file_id", "reason")) == [
        (1, "no_header"),
        (2, "missing_headers"),
        (3, "repeated_headers"),
    ]


def test_large_file_parsing_matches_small_file_parsing(spark, awkward):
    files_df = read_table(spark, awkward, "export_files")
    distributed_df = deliveries.parse_lines(files_df, large_file_bytes=600)
    assert_tables_equal(distributed_df, deliveries.parse_lines(files_df))


def test_quarantine_counts_match_failed_row_counts(spark, awkward, tmp_path):
    for table, rule, _, failed_count in collect_sorted_rows(
        source_quality_checks(spark, awkward, tmp_path)
    ):
        quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine/{table}")
        assert quarantine_df.columns[2:] == read_table(spark, awkward, table).columns
        copies_df = quarantine_df.filter(quarantine_df.rule_name == rule).select(
            "copies"
        )
        assert sum(row[0] for row in collect_sorted_rows(copies_df)) == failed_count > 0
