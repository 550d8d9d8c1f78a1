"""Tests for table maintenance with late, duplicate and arbitrarily batched edits."""

import random
from pathlib import Path

import pytest

from coachtally.maintenance.edits import MeetingStore, meeting_upsert
from coachtally.maintenance.history import MeetingHistory
from coachtally.maintenance.mission import REFRESH_INPUTS, incremental_mission_refresh
from coachtally.maintenance.sql import (
    EDITED_CUSTOMER_MISSION,
    EDITED_MEETINGS,
    MEETING_VERSIONS,
)
from coachtally.sources.keyed_table import KeyedTable
from coachtally.sources.tables import read_validated_tables, read_table
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_tables_equal,
    at,
    edit,
    meeting,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
)


def make_edits_df(spark, *rows):
    return spark.createDataFrame(make_arrow_table("meeting_edits", list(rows)))


def test_stale_edits_do_not_overwrite_updates_or_undo_deletes(
    spark, make_source, tmp_path
):
    source = make_source(meetings=[meeting(n, notes_c="original") for n in (1, 2, 3)])
    store = MeetingStore(spark, str(tmp_path / "store"))
    store.initialise(read_table(spark, source, "meetings"))
    newer_edits = [
        edit(5, "2018-10-20", meeting(1)),
        edit(6, "2018-10-20", {"id": 2}),
        edit(7, "2018-10-20", {"id": 9}),
    ]
    older_edits = [
        edit(10 + n, "2018-10-16", meeting(n, notes_c="old")) for n in (1, 2, 9)
    ]
    for batch in (newer_edits, older_edits, newer_edits):
        store.merge(make_edits_df(spark, *batch))
    assert collect_sorted_rows(store.read().select("id", "notes_c")) == [
        (1, None),
        (3, "original"),
    ]
    assert [store.table.changes(version).count() for version in (1, 2, 3)] == [3, 0, 0]


@pytest.mark.parametrize("seed", [1, 2])
def test_merge_is_independent_of_batching_and_order(spark, awkward, tmp_path, seed):
    edits = run_sql(awkward, "FROM meeting_edits").to_pylist()
    random.Random(seed).shuffle(edits)
    store = MeetingStore(spark, str(tmp_path))
    store.table.compact_after = 2
    store.initialise(read_table(spark, awkward, "meetings"))
    for start in range(0, len(edits), 150):
        store.merge(make_edits_df(spark, *edits[start : start + 200]))
    assert_matches_sql(store.read(), awkward, EDITED_MEETINGS)


def test_upsert_job_is_idempotent(spark, awkward, tmp_path):
    meeting_upsert(spark, awkward, tmp_path)
    rerun_df = meeting_upsert(spark, awkward, tmp_path, batches=2)
    assert_matches_sql(rerun_df, awkward, EDITED_MEETINGS)


def test_incremental_refresh_matches_full_recomputation(spark, awkward, tmp_path):
    mission_table = KeyedTable(spark, f"{tmp_path}/customer_mission", ["customer_id"])
    assert incremental_mission_refresh(spark, awkward, tmp_path).count() > 0
    assert_matches_sql(mission_table.read(), awkward, EDITED_CUSTOMER_MISSION)
    assert incremental_mission_refresh(spark, awkward, tmp_path).count() == 0
    assert_matches_sql(mission_table.read(), awkward, EDITED_CUSTOMER_MISSION)


def test_incremental_refresh_processes_only_new_edits(spark, awkward, tmp_path):
    tables = read_validated_tables(spark, awkward, REFRESH_INPUTS)
    initial_tables = {
        **tables,
        "meeting_edits": tables["meeting_edits"].filter("edit_id <= 500"),
    }
    incremental_mission_refresh(spark, initial_tables, tmp_path)
    incremental_mission_refresh(spark, tables, tmp_path, after_edit_id=500)
    mission_table = KeyedTable(spark, f"{tmp_path}/customer_mission", ["customer_id"])
    assert_matches_sql(mission_table.read(), awkward, EDITED_CUSTOMER_MISSION)
    assert mission_table.changes(2).count() < mission_table.changes(1).count()


def test_reassigned_meeting_updates_only_old_and_new_customer(
    spark, make_source, tmp_path
):
    mission_outcomes = {"credit_outcome_c": True, "assets_outcome_c": True}
    source = make_source(
        coaches=[{"coach_id": "K0", "coach_name": "A"}],
        customers=[{"id": customer_id} for customer_id in (1, 2, 3)],
        meetings=[
            meeting(1, **mission_outcomes),
            meeting(2, customer_c=3, **mission_outcomes),
        ],
        meeting_edits=[
            edit(1, "2018-10-16", meeting(1, customer_c=2, **mission_outcomes))
        ],
    )
    changed_df = incremental_mission_refresh(spark, source, tmp_path)
    assert collect_sorted_rows(changed_df) == [(1, True, False), (2, False, True)]
    mission_table = KeyedTable(spark, f"{tmp_path}/customer_mission", ["customer_id"])
    assert collect_sorted_rows(mission_table.changes(1).select("customer_id")) == [
        (1,),
        (2,),
    ]
    assert collect_sorted_rows(mission_table.read().select("customer_id")) == [
        (2,),
        (3,),
    ]


def test_single_edit_reads_one_bucket_per_table(spark, make_source, tmp_path):
    mission_outcomes = {"credit_outcome_c": True, "assets_outcome_c": True}
    source = make_source(
        coaches=[{"coach_id": "K0", "coach_name": "A"}],
        customers=[{"id": n} for n in range(200)],
        meetings=[meeting(n, customer_c=n) for n in range(200)],
    )
    incremental_mission_refresh(spark, source, tmp_path)
    store = MeetingStore(spark, str(tmp_path / "store"))
    store.initialise(read_table(spark, source, "meetings"))
    bucket = spark.sql("SELECT pmod(hash(7L), 8)").first()[0]
    other_bucket_files = [
        f
        for f in tmp_path.rglob("snapshots/*/part-*")
        if f"_{bucket:05}." not in f.name
    ]
    assert len(other_bucket_files) == 4 * 7
    for file in [*other_bucket_files, Path(source, "meetings.parquet")]:
        file.write_text("spoilt on purpose: reading this fails the test")

    edits_df = make_edits_df(
        spark, edit(1, "2018-10-16", meeting(7, customer_c=7, **mission_outcomes))
    )
    store.merge(edits_df)
    inputs = {name: f"{source}/{name}.parquet" for name in ("customers", "coaches")}
    inputs |= {"meetings": edits_df.limit(0), "meeting_edits": edits_df}
    assert collect_sorted_rows(
        incremental_mission_refresh(spark, inputs, tmp_path)
    ) == [(7, False, True)]

    # Simulate a crash after the counts are written but before the flags are committed.
    (tmp_path / "customer_mission" / "changes" / "_version=2" / "_SUCCESS").unlink()
    assert collect_sorted_rows(
        incremental_mission_refresh(spark, inputs, tmp_path)
    ) == [(7, False, True)]


def test_history_handles_late_and_duplicate_edits(spark, awkward, tmp_path):
    history = MeetingHistory(spark, str(tmp_path))
    edits_df = read_table(spark, awkward, "meeting_edits")
    history.initialise(read_table(spark, awkward, "meetings"))
    for batch_filter in ("edit_id >= 300", "edit_id < 400"):
        history.merge(edits_df.filter(batch_filter))
    assert_matches_sql(history.versions(), awkward, MEETING_VERSIONS)
    assert_matches_sql(history.as_of(at("2100-01-01")), awkward, EDITED_MEETINGS)
    as_of_df = history.as_of(at("2018-10-15"))
    assert 0 < as_of_df.count() == as_of_df.select("id").distinct().count()


def test_history_read_after_merge_scans_snapshot_once(spark, make_source, tmp_path):
    source = make_source(
        meetings=[meeting(1), meeting(2)],
        meeting_edits=[edit(1, "2018-10-16", meeting(1))],
    )
    history = MeetingHistory(spark, str(tmp_path / "history"))
    history.initialise(read_table(spark, source, "meetings"))
    edits_df = read_table(spark, source, "meeting_edits")
    history.merge(edits_df)
    for df in (history.versions(), history.table.read(among=edits_df)):
        assert get_physical_plan(df).count(") Scan parquet spark_catalog") == 1
    assert_matches_sql(history.versions(), source, MEETING_VERSIONS)


def test_per_meeting_replacement_matches_per_version_upsert_on_edge_cases(
    spark, make_source, tmp_path
):
    undated_meetings = [meeting(n, created_date=None) for n in (3, 4)]
    source = make_source(
        meetings=[*map(meeting, (1, 1, 2, 2, None)), *undated_meetings]
    )
    history = MeetingHistory(spark, str(tmp_path / "history"))
    history.table.compact_after = 2
    history.initialise(read_table(spark, source, "meetings"))
    per_version_table = KeyedTable(
        spark, history.table.folder, history.table.keys, bucketed=True
    )
    initial_edits = [
        edit(n, "2018-10-20", meeting(key)) for n, key in enumerate((1, 3, 9, None))
    ]
    late_edits = [edit(5, "2018-10-16", {"id": 1}), edit(6, "2018-10-16", meeting(4))]
    # The empty batch triggers compaction, so the new snapshot has multiple versions of one meeting.
    for batch in (initial_edits, [], late_edits):
        history.merge(
            read_table(spark, make_source(meeting_edits=batch), "meeting_edits")
        )
        assert_tables_equal(history.table.read(), per_version_table.read())
