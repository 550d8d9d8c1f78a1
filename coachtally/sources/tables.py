"""Locate, read and validate the input tables.

Every report takes a *source*: either a folder containing `NAME.parquet` or `NAME.csv` for each
table, or a mapping from table names to paths or DataFrames. Use a mapping to supply database
tables, catalog tables or exports stored elsewhere.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import partial
from os import PathLike, fspath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coachtally.errors import SchemaError
from coachtally.operators.columns import missing_columns
from coachtally.session import run_concurrently
from coachtally.sources import storage
from coachtally.sources.csv_files import read_csv_export
from coachtally.sources.schemas import (
    EXPORT_HEADERS,
    RECORD_IDS,
    SCHEMAS,
    with_text_ids,
)


@dataclass(frozen=True)
class CsvFormat:
    """Format options for CSV files from an upstream system.

    Attributes:
        separator: The field delimiter.
        date_format: A Spark datetime pattern, such as `M/d/yyyy[ H:mm]`. Defaults to ISO format.
        multi_line: Whether fields may contain line breaks. Detected in an initial pass by default.
        text_ids: Whether the customer database's record ids are strings instead of numbers.
    """

    separator: str = ","
    date_format: str | None = None
    multi_line: bool | None = None
    text_ids: bool = False

    def reader_options(self) -> dict:
        options = {
            "sep": self.separator,
            "dateFormat": self.date_format,
            "timestampNTZFormat": self.date_format,
            "multiLine": self.multi_line,
        }
        return {name: value for name, value in options.items() if value is not None}


@dataclass(frozen=True)
class CsvTable:
    """A CSV file, or a folder of them, with its format."""

    path: str
    format: CsvFormat


Source = str | PathLike | Mapping[str, str | PathLike | CsvTable | DataFrame]
Requirements = Mapping[str, Iterable[str]]


def table_path(spark: SparkSession, folder: str | PathLike, name: str) -> str | None:
    """Return the path of the named table in a folder, or None if it is not found."""
    candidates = (
        f"{fspath(folder).rstrip('/')}/{name}.{ext}" for ext in ("parquet", "csv")
    )
    return next((path for path in candidates if storage.exists(spark, path)), None)


def read_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read one table from a source, preserving its column order."""
    location = (
        source.get(name)
        if isinstance(source, Mapping)
        else table_path(spark, source, name)
    )
    if location is None:
        raise FileNotFoundError(f"the source has no table {name}: {source}")
    if isinstance(location, DataFrame):
        return _conform_to_schema(location, name)
    location = _apply_csv_format(location, CsvFormat())
    if isinstance(location, CsvTable):
        options = location.format.reader_options()
        return read_csv_table(
            spark, location.path, name, text_ids=location.format.text_ids, **options
        )
    return _conform_to_schema(spark.read.parquet(fspath(location)), name)


def resolve_table_locations(spark: SparkSession, source: Source) -> dict:
    """Resolve a source to a mapping from each available table's name to its location."""
    if isinstance(source, Mapping):
        return dict(source)
    paths = {name: table_path(spark, source, name) for name in SCHEMAS}
    return {name: path for name, path in paths.items() if path}


def with_csv_format(
    spark: SparkSession, source: Source, csv_format: CsvFormat
) -> Mapping:
    """Apply `csv_format` to CSV tables that have no format. The result is a source for any job."""
    return {
        name: _apply_csv_format(location, csv_format)
        for name, location in resolve_table_locations(spark, source).items()
    }


def _apply_csv_format(location, csv_format: CsvFormat):
    if isinstance(location, str | PathLike) and fspath(location).rstrip(
        "/"
    ).lower().endswith(".csv"):
        return CsvTable(fspath(location), csv_format)
    return location


def read_csv_table(
    spark: SparkSession, path: str, name: str, *, text_ids: bool = False, **options
) -> DataFrame:
    """Read a CSV table with its declared types, accepting column names or case system headers.

    `options` are passed to Spark's CSV reader, such as `dateFormat` for non-ISO dates.
    """
    schema = with_text_ids(name) if text_ids else SCHEMAS[name]
    headers = EXPORT_HEADERS.get(name, {})
    header_types = {header: schema[column] for header, column in headers.items()}
    return _conform_to_schema(
        read_csv_export(spark, path, schema | header_types, **options), name
    )


def _conform_to_schema(df: DataFrame, table_name: str) -> DataFrame:
    """Rename an export's columns and cast its spreadsheet-inferred types to the declared schema.

    Customer database tables keep their own types, so that ids may be strings.
    """
    if table_name not in EXPORT_HEADERS:
        return df
    headers = EXPORT_HEADERS[table_name]
    schema = SCHEMAS[table_name]
    if any(header in headers for header in df.columns):
        df = df.toDF(*(headers.get(header, header) for header in df.columns))
    casts = {
        name: F.col(name).cast(schema[name])
        for name, dtype in df.dtypes
        if schema.get(name, dtype) != dtype
    }
    return df.withColumns(casts) if casts else df


def read_tables(spark: SparkSession, source: Source, *names: str) -> list[DataFrame]:
    """Read several tables, listing their files concurrently, and return them in argument order."""
    return run_concurrently(
        spark, [partial(read_table, spark, source, name) for name in names]
    )


def merge_requirements(*requirements: Requirements) -> Requirements:
    """Return the union of the tables and columns required by several reports."""
    combined: dict[str, dict[str, None]] = {}
    for required in requirements:
        for name, columns in required.items():
            combined.setdefault(name, {}).update(dict.fromkeys(columns))
    return {name: tuple(columns) for name, columns in combined.items()}


def read_validated_tables(
    spark: SparkSession,
    source: Source,
    required: Requirements,
    *,
    check_types: bool = False,
) -> dict[str, DataFrame]:
    """Read the required tables, or raise a single `SchemaError` listing all validation errors.

    The result is itself a source, so a job can pass the validated tables to its reports.
    """
    tables = dict(zip(required, read_tables(spark, source, *required)))
    errors = []
    for name, columns in required.items():
        if missing := missing_columns(tables[name], columns):
            errors.append(f"{name} lacks required columns: {', '.join(missing)}")
        if check_types:
            expected_types = with_text_ids(name, dict(tables[name].dtypes))
            errors += [
                f"{name}.{column} is {dtype}, not {expected_types[column]}"
                for column, dtype in tables[name].dtypes
                if column in columns and dtype != expected_types[column]
            ]
    if check_types:
        errors += _find_id_type_mismatches(tables, required)
    if errors:
        raise SchemaError("; ".join(errors))
    return tables


def _find_id_type_mismatches(
    tables: Mapping[str, DataFrame], required: Requirements
) -> list[str]:
    """Return an error for each string id column, unless all required id columns are strings.

    Record ids are compared with each other, so their types must match.
    """
    id_types = {
        f"{name}.{column}": dtype
        for name, df in tables.items()
        for column, dtype in df.dtypes
        if column in RECORD_IDS.get(name, ()) and column in required[name]
    }
    string_ids = [name for name, dtype in id_types.items() if dtype == "string"]
    return [
        f"{name} is string, not bigint as other ids"
        for name in string_ids
        if len(string_ids) < len(id_types)
    ]
