"""Helpers for building small tables and for comparing results with DuckDB."""

import csv
import io
import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coachtally.sources.schemas import RECORD_IDS, SCHEMAS
from coachtally.sources.tables import resolve_table_locations, read_table

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named table's schema. Missing columns default to null."""
    schema = pa.schema(
        {column: ARROW_TYPES[dtype] for column, dtype in SCHEMAS[name].items()}
    )
    assert all(
        set(row) <= set(schema.names) for row in rows
    ), f"unknown column for {name}"
    return pa.Table.from_pylist(rows, schema)


def write_source(folder: Path, **tables: list[dict]) -> str:
    """Write the source tables as Parquet and return the folder. Omitted tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def with_string_ids(spark: SparkSession, source: str) -> dict:
    """Return the source with record ids and foreign keys cast to letter-prefixed strings."""
    tables = resolve_table_locations(spark, source)
    for name, id_columns in RECORD_IDS.items():
        string_ids = {
            column: F.concat(F.lit("a"), F.col(column).cast("string"))
            for column in id_columns
        }
        tables[name] = read_table(spark, source, name).withColumns(string_ids)
    return tables


def run_sql(source: str, query: str) -> pa.Table:
    """Run a DuckDB query against the tables in a source folder."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(source, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
        return connection.sql(query).to_arrow_table()


def collect_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, sorted by value for deterministic comparison."""
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    rows = zip(*(column.to_pylist() for column in arrow_table.columns))
    return sorted(rows, key=lambda row: [_sort_key(value) for value in row])


def _sort_key(value) -> tuple:
    if value is None:
        return (2,)
    if isinstance(value, float):
        return (1,) if math.isnan(value) else (0, round(value, 7))
    return (0, value)


def _values_equal(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other


def assert_tables_equal(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that columns (name, type, order) and rows (unordered, including duplicates) match."""
    actual_arrow = actual.toArrow()
    expected_arrow = expected.toArrow() if isinstance(expected, DataFrame) else expected
    actual_schema, expected_schema = (
        [(f.name, f.type) for f in t.schema] for t in (actual_arrow, expected_arrow)
    )
    assert actual_schema == expected_schema, f"{actual_schema} != {expected_schema}"
    assert (
        actual_arrow.num_rows == expected_arrow.num_rows
    ), f"{actual_arrow.num_rows} rows != {expected_arrow.num_rows} rows"
    for row, expected_row in zip(
        collect_sorted_rows(actual_arrow), collect_sorted_rows(expected_arrow)
    ):
        assert row == expected_row or all(
            map(_values_equal, row, expected_row)
        ), f"{row} != {expected_row}"


def assert_matches_sql(actual: DataFrame, source: str, query: str) -> None:
    """Assert that a DataFrame matches the result of a DuckDB query on the same source."""
    assert_tables_equal(actual, run_sql(source, query))


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override the shared Spark session's configuration."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def at(timestamp: str) -> datetime:
    """Parse an ISO string into a wall-clock datetime."""
    return datetime.fromisoformat(timestamp)


def meeting(meeting_id: int, when: str | None = "2018-05-01 10:00", **changes) -> dict:
    """Build a meeting row. Defaults to attended and in person, with customer 1 and coach K0."""
    return {
        "id": meeting_id,
        "date_time_c": when and at(when),
        "customer_c": 1,
        "coach_met_with_c": "K0",
        "status_c": "Attended",
        "type_c": "In-person",
        "created_date": at("2018-01-01"),
        **changes,
    }


def edit(edit_id: int, modified_at: str, row: dict) -> dict:
    """Build an edit that upserts a full meeting row, or deletes it if the row has only an id."""
    return {
        "edit_id": edit_id,
        "modified_date": at(modified_at),
        "is_deleted": len(row) == 1,
        **row,
    }


def csv_records(folder: Path) -> tuple[list[str], list[list[str]]]:
    """Read the header and records from a folder of CSV part files using Python's csv module."""
    headers, records = set(), []
    for path in sorted(folder.rglob("part-*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            header, *rows = csv.reader(file, strict=True)
        headers.add(tuple(header))
        records += rows
    (header,) = headers
    return list(header), records


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of each file under a folder."""
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan printed by `explain`."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def inject_task_failure(df: DataFrame) -> DataFrame:
    """Coalesce to a single task that fails at id 50 to simulate a partial write."""
    assertion_passes = F.assert_true(F.col("id") != 50, "planned failure").isNull()
    return df.coalesce(1).filter(assertion_passes)
