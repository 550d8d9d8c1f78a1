"""Read and write spreadsheet-compatible CSV that round-trips losslessly."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from coachtally.operators.columns import quoted
from coachtally.sources.schemas import to_ddl
from coachtally.sources.storage import materialize, claim_and_archive_path

# Spark's defaults trim spaces and escape quotes with a backslash. Spreadsheets expect neither.
_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_WRITE_OPTIONS = {**_DIALECT, "lineSep": "\n"}

# Disable enforceSchema so that reordered columns raise an error instead of being silently swapped.
_READ_OPTIONS = {
    **_DIALECT,
    "multiLine": True,
    "enforceSchema": False,
    "mode": "FAILFAST",
}

# An unquoted empty field is always read as null. Setting nullValue to a sentinel stops quoted
# empty strings from being read as null too. U+FFFF is a Unicode noncharacter.
_SENTINEL_CHAR = chr(0xFFFF)

Headers = Mapping[str, str]


def write_csv(
    df: DataFrame,
    path: str,
    headers: Headers | None = None,
    partition_by: Sequence[str] = (),
) -> None:
    """Write a directory of CSV files with a header row, replacing any previous output.

    Args:
        headers: Display headers for some or all columns. Any string is allowed, including dots.
        partition_by: Columns to partition the output by.
    """
    # Cast timestamps to strings so that fractional seconds are written only when nonzero.
    timestamp_cols = [
        name for name, data_type in df.dtypes if data_type == "timestamp_ntz"
    ]
    formatted = df.withColumns(
        {name: F.col(quoted(name)).cast("string") for name in timestamp_cols}
    )
    renamed = formatted.toDF(*((headers or {}).get(name, name) for name in df.columns))
    writer = renamed.write.options(**_WRITE_OPTIONS)
    writer.partitionBy(*partition_by).csv(claim_and_archive_path(df.sparkSession, path))


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    headers: Headers | None = None,
    *,
    empty_as_null: bool = False,
) -> DataFrame:
    """Read the output of `write_csv`, using the column names and types in `schema`."""
    display_schema = StructType(
        [StructField((headers or {}).get(f.name, f.name), f.dataType) for f in schema]
    )
    reader = spark.read.schema(display_schema).options(
        **_READ_OPTIONS,
        lineSep="\n",
        nullValue="" if empty_as_null else _SENTINEL_CHAR,
        recursiveFileLookup=True,
    )
    return reader.csv(path).toDF(*schema.names)


def read_csv_export(
    spark: SparkSession, path: str, column_types: Mapping[str, str], **options
) -> DataFrame:
    """Read a CSV file or directory exported by another system.

    Column names and order come from the header. Columns missing from `column_types` are read as
    strings. Malformed values and mismatched headers between files raise an error.

    `options` override the reader defaults. If `multiLine` is not given, the input is first scanned
    for multiline fields. If there are none, Spark can split large files across tasks. Otherwise
    each file needs a single task, so the data is read once and materialized as Parquet.
    """
    header = csv_header(spark, path, **options)
    schema = to_ddl({name: column_types.get(name, "string") for name in header})
    if "multiLine" not in options:
        has_unbalanced_quotes = F.regexp_count("value", F.lit('"')) % 2 == 1
        options["multiLine"] = (
            not spark.read.text(path).filter(has_unbalanced_quotes).isEmpty()
        )
    export = spark.read.schema(schema).options(**_READ_OPTIONS | options).csv(path)
    return materialize(export, "export") if options["multiLine"] else export


def csv_header(spark: SparkSession, path: str, **options) -> list[str]:
    """Return the column names of the first CSV file under `path`, or [] if there is no data."""
    if spark.read.text(path, recursiveFileLookup=True).isEmpty():
        return []
    return (
        spark.read.options(**_DIALECT | options, recursiveFileLookup=True)
        .csv(path)
        .columns
    )


def stream_csv_export(
    spark: SparkSession, input_dir: str, schema: str, max_files: int
) -> DataFrame:
    """Stream CSV files from `input_dir` and its subdirectories, regardless of file age."""
    stream_options = {
        "recursiveFileLookup": True,
        "maxFilesPerTrigger": max_files,
        "maxFileAge": "36500d",
    }
    return (
        spark.readStream.schema(schema)
        .options(**_READ_OPTIONS, **stream_options)
        .csv(input_dir)
    )
