"""Test table and export readers, CSV round trips, publishing, scratch storage and keyed tables."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from coachtally.errors import NotPublishedError, SchemaError
from coachtally.plans.outcomes import outcome_flags
from coachtally.plans.service import SERVICE_INPUTS, coach_scorecard
from coachtally.sources import storage
from coachtally.sources.csv_files import read_csv, write_csv
from coachtally.sources.dated_table import DatePartitionedTable, days_in
from coachtally.sources.keyed_table import TOMBSTONE_COLUMN, KeyedTable
from coachtally.sources.publishing import (
    Output,
    is_published,
    publish,
    publish_bundle,
    read_bundle,
    read_published,
)
from coachtally.sources.schemas import EXPORT_HEADERS
from coachtally.sources.tables import read_validated_tables, read_csv_table, read_table
from tests.support import (
    assert_tables_equal,
    at,
    csv_records,
    inject_task_failure,
    get_physical_plan,
    collect_sorted_rows,
    session_settings,
)

CELL_TEXT = st.text(st.sampled_from("a é,\"\\\r\n\t#'\N{GRINNING FACE}"), max_size=6)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    rows=st.lists(st.tuples(*[st.none() | CELL_TEXT] * 3), min_size=60, max_size=120)
)
def test_csv_round_trip_preserves_arbitrary_strings(spark, rows):
    df = spark.createDataFrame(rows, "a string, b string, c string").coalesce(2)
    path = storage.scratch_folder(spark, "test")
    headers = {"a": "Mgr. of X", "b": 'It\'s: "b", ok'}
    write_csv(df, path, headers)
    assert_tables_equal(read_csv(spark, path, df.schema, headers), df)


def test_csv_output_is_readable_by_standard_parser(spark, tmp_path):
    text = ' a "b", \\\n'
    df = spark.createDataFrame(
        [(text, None, date(2018, 1, 2))], "a string, b int, c date"
    )
    write_csv(df, str(tmp_path / "out"), {"a": "No."})
    assert csv_records(tmp_path / "out") == (
        ["No.", "b", "c"],
        [[text, "", "2018-01-02"]],
    )


def test_spreadsheet_export_is_read_by_header_with_declared_types(spark, tmp_path):
    # This export contains synthetic data.
    (tmp_path / "touchpoints.csv").write_text(
        "Name,Site.Code,Date Taken_135,Participant Site Identifier\r\n"
        '"Lopel, ""Ana""\nSr",007,2018-03-11 02:30:00,12\r\n,,2018-03-12,\r\n',
        encoding="utf-8-sig",
        newline="",
    )
    df = read_table(spark, tmp_path, "touchpoints")
    assert df.columns == [
        "name",
        "Site.Code",
        "date_taken",
        "participant_site_identifier",
    ]
    assert collect_sorted_rows(df) == [
        ('Lopel, "Ana"\nSr', "007", at("2018-03-11 02:30"), 12),
        (None, None, at("2018-03-12"), None),
    ]


def test_read_csv_table_accepts_custom_separator_and_date_format(spark, tmp_path):
    (tmp_path / "export.txt").write_text("DateTaken;Subject Identifier\n4/2/2018;7\n")
    options = {"sep": ";", "dateFormat": "M/d/yyyy", "multiLine": False}
    df = read_csv_table(spark, f"{tmp_path}/export.txt", "cash_value", **options)
    assert collect_sorted_rows(df.select("subject_identifier", "date_taken")) == [
        (7, date(2018, 4, 2))
    ]


@pytest.mark.parametrize("second", ["coach_name,coach_id,is_active\nB,K1,true", None])
def test_read_fails_on_reordered_columns_or_malformed_values(spark, tmp_path, second):
    csv_dir = tmp_path / "coaches.csv"
    header = "coach_id,coach_name,is_active\n"
    csv_dir.mkdir()
    (csv_dir / "1.csv").write_text(header + "K0,A,true")
    (csv_dir / "2.csv").write_text(second or header + "K1,B,maybe")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_table(spark, tmp_path, "coaches").collect()


def test_csv_and_parquet_sources_produce_the_same_report(spark, sample, tmp_path):
    for name in ("outcomes", "cash_value"):
        write_csv(
            read_table(spark, sample, name),
            f"{tmp_path}/{name}.csv",
            EXPORT_HEADERS[name],
        )
    from_parquet = outcome_flags(spark, sample)
    assert_tables_equal(outcome_flags(spark, tmp_path), from_parquet.replace("", None))


def test_schema_validation_reports_all_errors_across_tables(spark, empty):
    tables = read_validated_tables(spark, empty, SERVICE_INPUTS)
    tables["meetings"] = tables["meetings"].drop("status_c", "type_c")
    tables["customers"] = tables["customers"].withColumn("id", F.lit("text"))
    with pytest.raises(
        SchemaError, match="status_c, type_c; customers.id is string, not bigint"
    ):
        read_validated_tables(spark, tables, SERVICE_INPUTS, check_types=True)


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="goals"):
        read_table(spark, tmp_path, "goals")


def test_failed_write_publishes_nothing_and_preserves_previous_report(spark, tmp_path):
    path = str(tmp_path / "report")
    failing_output = Output(inject_task_failure(spark.range(100)))
    with pytest.raises(Exception, match="planned failure"):
        publish(failing_output, path)
    assert not is_published(spark, path)
    with pytest.raises(NotPublishedError):
        read_published(spark, path)
    publish(Output(spark.range(5)), path)
    with pytest.raises(Exception, match="planned failure"):
        publish(failing_output, path)
    assert_tables_equal(read_published(spark, path), spark.range(5))


def test_publish_bundle_is_atomic(spark, tmp_path):
    path = str(tmp_path / "bundle")
    small = spark.range(1)
    large = spark.range(100)
    publish_bundle(spark, {"a": Output(small), "b": Output(small)}, path)
    with pytest.raises(Exception, match="planned failure"):
        publish_bundle(
            spark, {"a": Output(large), "b": Output(inject_task_failure(large))}, path
        )
    assert [df.count() for df in read_bundle(spark, path).values()] == [1, 1]


def test_large_export_is_split_into_multiple_partitions(spark, tmp_path):
    lines = (f'{i},"Lopel, ""Ana"""' for i in range(20_000))
    (tmp_path / "touchpoints.csv").write_text(
        "\n".join(["Participant Site Identifier,Name", *lines])
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "100k"}):
        df = read_table(spark, tmp_path, "touchpoints")
        assert df.inputFiles()[0].endswith(".csv") and df.rdd.getNumPartitions() >= 4
        assert collect_sorted_rows(df) == [(i, 'Lopel, "Ana"') for i in range(20_000)]


def test_materialize_writes_to_checkpoint_dir(spark):
    file, *_ = storage.materialize(spark.range(3), "test").inputFiles()
    assert Path(storage.checkpoint_root(spark).removeprefix("file:")).as_posix() in file


def test_checkpoint_dir_is_required_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))


def changes(spark, *rows):
    return spark.createDataFrame(
        list(rows), f"id long, value string, {TOMBSTONE_COLUMN} boolean"
    )


def test_keyed_table_versions_and_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], compact_after=3)
    table.upsert(changes(spark, (1, "a", False), (2, "b", False), (9, None, True)))
    table.upsert(changes(spark, (1, None, True), (3, "c", False)))
    table.upsert(changes(spark, (1, "back", False), (2, None, False)))
    assert collect_sorted_rows(table.read()) == [(1, "back"), (2, None), (3, "c")]
    table.upsert(changes(spark, (3, None, True)))
    assert all("snapshots/_version=3" in file for file in table.read().inputFiles())

    table.upsert(changes(spark, (4, "repeated batch", False)), version=3)
    reopened = KeyedTable(spark, str(tmp_path), ["id"])
    assert collect_sorted_rows(reopened.read()) == [(1, "back"), (2, None)]
    assert collect_sorted_rows(reopened.read(1)) == [(2, "b"), (3, "c")]


def test_small_upserts_do_not_shuffle_or_rewrite_bucketed_table(
    spark, tmp_path, no_broadcast
):
    table = KeyedTable(
        spark, str(tmp_path / "it's here"), ["id"], compact_after=2, bucketed=True
    )
    table.upsert(spark.range(1_000).withColumn("value", F.lit("old")))
    for row in [(1, "a", False), (2, None, True), (1, "b", False), (2_000, "c", False)]:
        table.upsert(changes(spark, row))
    assert len(list(tmp_path.glob("*/snapshots/_version=*"))) == 1
    assert collect_sorted_rows(table.read().filter("value != 'old' or id = 2")) == [
        (1, "b"),
        (2_000, "c"),
    ]
    assert table.read().count() == 1_000 and table.read(2).count() == 999
    assert get_physical_plan(table.read()).count(") Exchange") == 1
    assert not spark.catalog.listTables(pattern="coachtally_*")


def test_keyed_table_preserves_latest_version_when_upsert_fails(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    with pytest.raises(NotPublishedError):
        table.read()
    table.upsert(spark.range(3))
    with pytest.raises(Exception, match="planned failure"):
        table.upsert(inject_task_failure(spark.range(100)))
    assert (table.latest_version(), table.read().count()) == (0, 3)
    table.upsert(spark.range(100))
    assert (table.latest_version(), table.read().count()) == (1, 100)


def test_date_partitioned_table_prunes_partitions_and_deduplicates_appends(
    spark, tmp_path
):
    rows = [
        (1, at("2018-01-31 23:59")),
        (2, at("2018-01-02")),
        (3, at("2018-02-01")),
        (4, None),
    ]
    batch_df = spark.createDataFrame(rows * 2, "id long, taken timestamp_ntz")
    table = DatePartitionedTable(spark, str(tmp_path), batch_df.schema, "taken")
    table.append_new(batch_df.filter("id > 2"))
    table.append_new(batch_df)
    assert collect_sorted_rows(table.read()) == rows

    previous_day = table.read(
        days_in(batch_df.filter("id = 3"), "taken", before=1, after=-1)
    )
    assert collect_sorted_rows(previous_day) == rows[:1]
    assert all("month=201801" in file for file in previous_day.inputFiles())
