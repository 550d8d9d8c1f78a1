"""Test streaming jobs with late data, duplicate deliveries, restarts and crash recovery."""

import csv
import os
import uuid
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from coachtally import catalog
from coachtally.errors import SchemaError
from coachtally.plans import sql as plans_sql
from coachtally.sources.keyed_table import KeyedTable
from coachtally.sources.schemas import SCHEMAS
from coachtally.sources.tables import read_table, read_tables
from coachtally.streaming import flows, jobs
from coachtally.streaming import sql as streaming_sql
from coachtally.streaming.corrections import EditedTotals
from coachtally.streaming.gate import meeting_quality_gate
from coachtally.streaming.runtime import SinkConfig, read_landing_stream
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    at,
    edit,
    meeting,
    collect_sorted_rows,
    run_sql,
    with_string_ids,
)


def write_landing_file(landing_dir: Path, table: str, *rows: dict) -> Path:
    (landing_dir / table).mkdir(parents=True, exist_ok=True)
    filename = f"{uuid.uuid4().hex}.parquet"
    pq.write_table(make_arrow_table(table, list(rows)), landing_dir / filename)
    return (landing_dir / filename).rename(landing_dir / table / filename)


def delete_last_commit(output_dir: Path) -> None:
    """Simulate a crash between writing a batch and committing it to the checkpoint."""
    (commits_dir,) = output_dir.glob("*/progress/commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.fixture
def catch_up(spark, tmp_path):
    """Return a function that runs a job on all available landing files in `tmp_path`."""
    return lambda job, source={}: job(
        spark, source, tmp_path / "out", landing=str(tmp_path)
    )


@pytest.mark.parametrize(
    ("job", "tables", "statement"),
    [
        (jobs.stream_meeting_intake, ["meetings"], plans_sql.MEETING_INDICATORS),
        (jobs.stream_trailing_totals, ["meetings"], streaming_sql.TRAILING_TOTALS),
        (jobs.stream_mission_status, ["meetings"], streaming_sql.MISSION_STATUS),
        (
            jobs.stream_touchpoint_dedup,
            ["touchpoints"],
            streaming_sql.DISTINCT_TOUCHPOINTS,
        ),
        (jobs.stream_last_pull_upsert, ["touchpoints"], plans_sql.LAST_PULLS),
        (
            jobs.stream_goal_meeting_join,
            ["goals", "meetings"],
            streaming_sql.ATTRIBUTED_GOALS,
        ),
        (jobs.stream_edited_totals, ["meeting_edits"], streaming_sql.EDITED_TOTALS),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_batch_replay_after_crash_is_idempotent(
    awkward, tmp_path, catch_up, job, tables, statement
):
    rows = {table: run_sql(awkward, f"FROM {table}").to_pylist() for table in tables}
    for table in tables:
        write_landing_file(tmp_path, table, *rows[table][::2])
    catch_up(job, awkward)
    delete_last_commit(tmp_path / "out")
    for table in tables:
        write_landing_file(tmp_path, table, *rows[table][1::2])
    assert_matches_sql(catch_up(job, awkward), awkward, statement)


def test_late_meeting_updates_dates_for_affected_customer_only(
    spark, tmp_path, catch_up
):
    write_landing_file(
        tmp_path,
        "meetings",
        meeting(1, "2018-09-01", debt_outcomes_c=1),
        meeting(2, "2018-02-01", banking_outcome_c=True),
        meeting(3, customer_c=2),
    )
    assert collect_sorted_rows(catch_up(jobs.stream_mission_status))[0][-1] == at(
        "2018-09-01"
    )
    write_landing_file(
        tmp_path, "meetings", meeting(4, "2016-01-01", credit_outcome_c=True)
    )
    assert collect_sorted_rows(catch_up(jobs.stream_mission_status)) == [
        (1, 3, at("2016-01-01"), at("2018-02-01"), at("2018-02-01")),
        (2, 1, None, None, None),
    ]
    status_table = KeyedTable(
        spark, f"{tmp_path}/out/mission_status/table", ["customer_id"]
    )
    assert collect_sorted_rows(status_table.changes(1).select("customer_id")) == [(1,)]


def test_file_with_old_modification_time_is_not_skipped(tmp_path, catch_up):
    write_landing_file(
        tmp_path, "touchpoints", {"name": "a", "monthly_net_wages": float("nan")}
    )
    catch_up(jobs.stream_touchpoint_dedup)
    old_file = write_landing_file(tmp_path, "touchpoints", {"name": "a"}, {"name": "A"})
    os.utime(old_file, (1e9, 1e9))
    assert collect_sorted_rows(
        catch_up(jobs.stream_touchpoint_dedup).select("name")
    ) == [("A",), ("a",)]


def test_stream_join_matches_rows_in_either_arrival_order(tmp_path, catch_up):
    def make_goal(goal_id):
        return {
            "id": goal_id,
            "meeting_id": goal_id,
            "reached_date": at("2018-04-30 10:00"),
        }

    write_landing_file(tmp_path, "goals", make_goal(1))
    write_landing_file(tmp_path, "meetings", meeting(2), meeting(3, "2030-01-01"))
    assert catch_up(jobs.stream_goal_meeting_join).count() == 0
    write_landing_file(tmp_path, "goals", make_goal(2))
    write_landing_file(tmp_path, "meetings", meeting(1))
    assert collect_sorted_rows(
        catch_up(jobs.stream_goal_meeting_join).select("goal_id")
    ) == [(1,), (2,)]


def test_meeting_edit_retracts_previous_contribution_to_totals(
    spark, make_source, tmp_path
):
    source = make_source(
        meetings=[meeting(1, debt_outcomes_c=1), meeting(2, "2018-06-01")],
        meeting_edits=[
            edit(
                1,
                "2018-10-16",
                meeting(1, "2018-06-02", debt_outcomes_c=1, taxes_outcomes_c=1),
            )
        ],
    )
    edited_totals = EditedTotals(spark, str(tmp_path))
    edited_totals.initialise(read_table(spark, source, "meetings"))
    edited_totals.apply(read_table(spark, source, "meeting_edits"), 0)
    # Simulate a crash after the ledger is written but before the totals are committed.
    (tmp_path / "table" / "changes" / "_version=1" / "_SUCCESS").unlink()
    assert edited_totals.totals.read().count() == 2
    edited_totals.apply(read_table(spark, source, "meeting_edits"), 0)
    assert collect_sorted_rows(edited_totals.totals.read()) == [
        ("K0", date(2018, 6, 1), 2, 2)
    ]


def test_uncommitted_batch_is_not_read(spark, tmp_path):
    sink = SinkConfig(str(tmp_path))
    schema = spark.range(0).schema
    for batch_id in (0, 1):
        sink.append_batch(spark.range(3), batch_id)
    assert sink.appended(spark, schema).count() == 6
    (tmp_path / "table" / "batch=1" / "_SUCCESS").unlink()
    assert sink.appended(spark, schema).count() == 3


def test_meeting_intake_accepts_streaming_dataframe(
    spark, awkward, no_broadcast, tmp_path
):
    write_landing_file(
        tmp_path, "meetings", *run_sql(awkward, "FROM meetings").to_pylist()
    )
    stream_df = read_landing_stream(spark, f"{tmp_path}/meetings", "meetings")
    cleaned = flows.meeting_intake(
        stream_df, *read_tables(spark, awkward, "customers", "coaches")
    )
    sink = SinkConfig(f"{tmp_path}/out")
    sink.for_each_batch(cleaned, sink.append_batch).awaitTermination()
    result = sink.appended(spark, cleaned.schema)
    assert_matches_sql(result, awkward, plans_sql.MEETING_INDICATORS)


def test_replay_runs_in_multiple_batches_and_is_idempotent(spark, awkward, tmp_path):
    for _ in range(2):
        result = jobs.stream_meeting_intake(spark, awkward, tmp_path)
        assert_matches_sql(result, awkward, plans_sql.MEETING_INDICATORS)
        assert len(list(tmp_path.glob("*/progress/commits/[0-9]"))) == 3


def test_backfilled_job_resumes_from_landing_dir(
    spark, make_source, tmp_path, catch_up
):
    history = make_source(meetings=[meeting(meeting_id) for meeting_id in range(20)])
    jobs.stream_mission_status(spark, history, tmp_path / "out")
    write_landing_file(tmp_path, "meetings", meeting(20))
    assert collect_sorted_rows(catch_up(jobs.stream_mission_status)) == [
        (1, 21, None, None, None)
    ]


@pytest.mark.parametrize("job", catalog.discover_queries("streaming").values())
def test_job_returns_empty_table_without_input(catch_up, empty, job):
    assert catch_up(job, empty).count() == 0


def test_flow_runs_with_processing_time_trigger_and_rocksdb_state_store(
    spark, tmp_path
):
    write_landing_file(tmp_path, "meetings", meeting(1))
    sink = SinkConfig(f"{tmp_path}/out", {"processingTime": "100 milliseconds"})
    stream_df = read_landing_stream(spark, f"{tmp_path}/meetings", "meetings")
    query = sink.upsert(flows.mission_status(stream_df), ["customer_id"])
    try:
        query.processAllAvailable()
        write_landing_file(tmp_path, "meetings", meeting(2))
        query.processAllAvailable()
        assert "rocksdbPutCount" in query.lastProgress.stateOperators[0].customMetrics
    finally:
        query.stop()
    status_table = KeyedTable(spark, sink.table_path, ["customer_id"])
    assert collect_sorted_rows(status_table.read()) == [(1, 2, None, None, None)]
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_stream_accepts_string_ids(spark, awkward):
    totals = jobs.stream_edited_totals(spark, with_string_ids(spark, awkward))
    assert_matches_sql(totals, awkward, streaming_sql.EDITED_TOTALS)


def test_quality_gate_preserves_string_ids_and_resumes_after_crash(spark, tmp_path):
    def write_csv_file(
        relative_path: str, *rows: dict, columns=tuple(SCHEMAS["meetings"])
    ) -> None:
        (tmp_path / relative_path).parent.mkdir(parents=True, exist_ok=True)
        with (tmp_path / relative_path).open("w", newline="") as file:
            writer = csv.DictWriter(file, columns)
            writer.writeheader()
            writer.writerows(rows)

    (tmp_path / "customers.csv").write_text("id\n007\naB\n")
    (tmp_path / "coaches.csv").write_text("coach_id\nK0\n")
    write_csv_file("short/meetings/1.csv", columns=list(SCHEMAS["meetings"])[:-1])
    with pytest.raises(SchemaError, match="notes_c"):
        meeting_quality_gate(
            spark, tmp_path, tmp_path / "out", landing=f"{tmp_path}/short"
        )

    write_csv_file(
        "meetings.csv/1.csv", meeting("01", customer_c="007", notes_c="two\nlines")
    )
    meeting_quality_gate(spark, tmp_path, tmp_path / "out")
    delete_last_commit(tmp_path / "out")
    write_csv_file(
        "meetings.csv/2.csv",
        meeting("1", customer_c="7"),
        meeting("x", None, customer_c="ab"),
    )
    validation_results = meeting_quality_gate(spark, tmp_path, tmp_path / "out").drop(
        "meeting_ts"
    )
    assert collect_sorted_rows(validation_results) == [
        ("01", "007", True, None),
        ("1", "7", False, "unknown_customer"),
        ("x", "ab", False, "unknown_customer+undated_meeting"),
    ]
