"""Ingestion of delivered touchpoint exports, handling schema drift and malformed lines.

Values are mapped to columns by each file's own header, never by position. Files and lines that
cannot be loaded are quarantined with a reason, so that every delivered line is accounted for.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coachtally.functions import csv_text
from coachtally.functions.csv_text import Dialect
from coachtally.functions.flags import any_not_null
from coachtally.operators.columns import with_pushdown_barrier
from coachtally.operators.joins import lookup_join
from coachtally.operators.skew import num_shuffle_partitions
from coachtally.session import run_concurrently
from coachtally.sources.schemas import EXPORT_HEADERS, SCHEMAS
from coachtally.sources.storage import materialize, output_folder, write_table
from coachtally.sources.tables import Source, read_validated_tables, read_table

REQUIRED_HEADERS = tuple(EXPORT_HEADERS["touchpoints"])
LOADED_COLUMNS = tuple(EXPORT_HEADERS["touchpoints"].values())
DELIVERY_INPUTS = {"export_files": ("file_id", "file_name", "csv_text")}

# Lines from files above this size are repartitioned so that they are parsed in parallel.
LARGE_FILE_BYTES = 1 << 20


def inspect_headers(files: DataFrame, dialect: Dialect = Dialect()) -> DataFrame:
    """Parse each file's header and add columns with the validation results.

    `missing` and `repeated` list absent and duplicated required names, `extra` lists unexpected
    fields, and `positions` holds the 1-based index of each required name.
    """
    first_line = csv_text.extract_header(F.col("csv_text"))
    empty_array = F.array().cast("array<string>")
    parsed = F.when(first_line != "", dialect.fields_of(first_line)).otherwise(
        empty_array
    )
    header = F.col("header")
    required = F.lit(list(REQUIRED_HEADERS))

    def is_duplicated(name: Column) -> Column:
        return F.size(header) - F.size(F.array_remove(header, name)) > 1

    return (
        files.withColumn("header", with_pushdown_barrier(parsed))
        .withColumns(
            {
                "missing": F.array_except(required, header),
                "repeated": F.filter(required, is_duplicated),
                "extra": F.filter(header, lambda field: ~field.isin(*REQUIRED_HEADERS)),
                "positions": F.transform(
                    required, lambda name: F.array_position(header, name)
                ),
            }
        )
        .withColumn("accepted", F.size("missing") + F.size("repeated") == 0)
    )


def refused_files(files: DataFrame, dialect: Dialect = Dialect()) -> DataFrame:
    """Return the files with missing or duplicated required headers, with the rejection reason."""
    reason = (
        F.when(F.size("header") == 0, "no_header")
        .when(F.size("missing") > 0, "missing_headers")
        .otherwise("repeated_headers")
    )
    rejected = inspect_headers(files, dialect).filter(~F.col("accepted"))
    return rejected.select(
        *files.columns, reason.alias("reason"), "missing", "repeated"
    )


def parse_lines(
    files: DataFrame,
    dialect: Dialect = Dialect(),
    large_file_bytes: int = LARGE_FILE_BYTES,
) -> DataFrame:
    """Parse accepted files' non-empty data lines into typed rows, with a `reason` if invalid."""
    is_large = F.octet_length("csv_text") > large_file_bytes
    large, small = (
        _extract_data_lines(files.filter(predicate), dialect)
        for predicate in (is_large, ~is_large)
    )
    lines = small.unionByName(
        large.repartition(num_shuffle_partitions(files), "file_id", "line_no")
    )

    def get_field(index: int) -> Column:
        return F.nullif(
            F.get("fields", F.col("positions")[index].cast("int") - 1), F.lit("")
        )

    def parse_field(name: str) -> Column:
        return dialect.parse(F.col(f"{name}_text"), SCHEMAS["touchpoints"][name])

    typed = (
        lines.withColumn(
            "fields", with_pushdown_barrier(dialect.fields_of(F.col("line")))
        )
        .withColumns(
            {
                f"{name}_text": get_field(index)
                for index, name in enumerate(LOADED_COLUMNS)
            }
        )
        .withColumns({name: parse_field(name) for name in LOADED_COLUMNS})
    )
    reason = F.when(~dialect.quotes_closed(F.col("line")), "unclosed_quote")
    reason = reason.when(F.size("fields") != F.col("header_size"), "wrong_field_count")
    for name in LOADED_COLUMNS:
        reason = reason.when(
            F.isnull(name) & F.isnotnull(f"{name}_text"), f"invalid_{name}"
        )
    return typed.select(
        "file_id", "line_no", *LOADED_COLUMNS, "line", reason.alias("reason")
    )


def _extract_data_lines(files: DataFrame, dialect: Dialect) -> DataFrame:
    accepted = inspect_headers(files, dialect).filter("accepted")
    lines = accepted.withColumn("header_size", F.size("header")).select(
        "file_id",
        "positions",
        "header_size",
        F.posexplode(csv_text.split_lines(F.col("csv_text"))).alias("index", "line"),
    )
    data_lines = lines.filter((F.col("index") > 0) & (F.col("line") != ""))
    return data_lines.withColumn("line_no", F.col("index") + 1).drop("index")


def export_header_check(spark: SparkSession, source: Source) -> DataFrame:
    """Report whether each delivered file's header is valid and how it differs from the schema."""
    (files,) = read_validated_tables(spark, source, DELIVERY_INPUTS).values()
    return inspect_headers(files).select(
        "file_id",
        F.size("missing").alias("missing_headers"),
        F.size("repeated").alias("repeated_headers"),
        F.size("extra").alias("extra_headers"),
        "accepted",
        (F.col("accepted") & (F.col("positions") != F.sort_array("positions"))).alias(
            "reordered"
        ),
    )


def touchpoint_export_load(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Load the delivered files into the typed table `delivered_touchpoints` and return it.

    Rejected files go to `quarantine/refused_files`, invalid lines to `quarantine/rejected_lines`.
    All-null rows are skipped. Files are not deduplicated: one delivered twice is loaded twice.
    """
    (files,) = read_validated_tables(spark, source, DELIVERY_INPUTS).values()
    return load_files(files, output_folder(spark, output))


def load_files(
    files: DataFrame, folder: str, dialect: Dialect = Dialect()
) -> DataFrame:
    """Write the valid rows and both quarantine tables under `folder`, and return the valid rows."""
    is_invalid = F.col("reason").isNotNull()
    parsed = parse_lines(files, dialect).withColumn(
        "line", F.when(is_invalid, F.col("line"))
    )
    parsed = materialize(parsed, "parsed-lines")
    tables = {
        "delivered_touchpoints": parsed.filter(
            ~is_invalid & any_not_null(*LOADED_COLUMNS)
        ).select("file_id", "line_no", *LOADED_COLUMNS),
        "quarantine/rejected_lines": parsed.filter(is_invalid).drop(*LOADED_COLUMNS),
        "quarantine/refused_files": refused_files(files, dialect),
    }
    writes = [
        partial(write_table, table, f"{folder}/{name}")
        for name, table in tables.items()
    ]
    loaded, *_ = run_concurrently(files.sparkSession, writes)
    return loaded


def repeated_deliveries(spark: SparkSession, source: Source) -> DataFrame:
    """Return the exact duplicates of earlier deliveries, which the load would double-count.

    File contents are hashed so that they are not shuffled. Empty files never count as duplicates.
    """
    files = read_table(spark, source, "export_files").filter(F.col("csv_text") != "")
    digest = F.sha2("csv_text", 256).alias("digest")
    digests = materialize(
        files.select("file_id", "file_name", "delivered_at", digest), "digests"
    )
    first_deliveries = (
        digests.groupBy("digest")
        .agg(
            F.min(F.struct("delivered_at", "file_id")).alias("first"),
            F.count("*").alias("times"),
        )
        .filter(F.col("times") > 1)
    )
    return (
        lookup_join(digests, first_deliveries, "digest", row_id="file_id")
        .filter(F.col("file_id") != F.col("first.file_id"))
        .select(
            "file_id",
            "file_name",
            "delivered_at",
            F.col("first.file_id").alias("first_file_id"),
            F.col("first.delivered_at").alias("first_delivered_at"),
        )
    )
