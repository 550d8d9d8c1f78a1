"""Publish tables as CSV reports, with commit markers that guard against reading partial writes.

An output is a folder of CSV files. Its marker file is written last and stores the schema, which
lets `read_published` return typed rows. A bundle is a folder of outputs with its own marker.
"""

import json
import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coachtally.errors import NotPublishedError
from coachtally.session import run_concurrently
from coachtally.sources import storage
from coachtally.sources.csv_files import Headers, read_csv, write_csv
from coachtally.sources.schemas import empty_table

log = logging.getLogger(__name__)

OUTPUT_MARKER = "_PUBLISHED"
BUNDLE_MARKER = "_BUNDLE"


@dataclass(frozen=True)
class Output:
    """A table to publish, with its CSV headers and partition columns."""

    rows: DataFrame
    headers: Headers = field(default_factory=dict)
    partition_by: Sequence[str] = ()


def dated_output_name(name: str, run_date: date) -> str:
    """Append the run date to an output name, so outputs for other dates are not overwritten."""
    return f"{name}_{run_date.isoformat()}"


def publish(output: Output, path: str) -> None:
    """Write an output, replacing the previous one, which stays readable if the write fails."""

    def write(folder: str) -> str:
        write_csv(output.rows, folder, output.headers, output.partition_by)
        data_schema = output.rows.drop(*output.partition_by).schema
        return json.dumps(
            {"schema": data_schema.jsonValue(), "headers": dict(output.headers)}
        )

    storage.write_and_swap(output.rows.sparkSession, path, OUTPUT_MARKER, write)
    log.info("published %s", path)


def publish_all(
    spark: SparkSession, outputs: Mapping[str, Output], folder: str
) -> None:
    """Publish the outputs concurrently, each to a subfolder with its name."""
    run_concurrently(
        spark,
        [
            partial(publish, output, f"{folder}/{name}")
            for name, output in outputs.items()
        ],
    )


def is_published(spark: SparkSession, path: str) -> bool:
    """Return whether the output at `path` is committed."""
    return bool(storage.read_text_file(spark, f"{path}/{OUTPUT_MARKER}"))


def read_published(
    spark: SparkSession, path: str, *, empty_as_null: bool = False
) -> DataFrame:
    """Read a committed output, restoring its original column names and types."""
    marker = storage.read_text_file(spark, f"{path}/{OUTPUT_MARKER}")
    if not marker:
        raise NotPublishedError(f"no complete output at {path}")
    metadata = json.loads(marker)
    schema = StructType.fromJson(metadata["schema"])
    return read_csv(
        spark, path, schema, metadata["headers"], empty_as_null=empty_as_null
    )


def publish_bundle(
    spark: SparkSession, outputs: Mapping[str, Output], path: str
) -> None:
    """Publish several outputs as one bundle. Nothing is published if any write fails."""

    def write(folder: str) -> str:
        publish_all(spark, outputs, folder)
        return json.dumps(list(outputs))

    storage.write_and_swap(spark, path, BUNDLE_MARKER, write)


def is_bundle_published(spark: SparkSession, path: str) -> bool:
    """Return whether the bundle at `path` is committed."""
    return bool(storage.read_text_file(spark, f"{path}/{BUNDLE_MARKER}"))


def read_bundle(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """Read a committed bundle's tables, keyed by name. They all come from the same run."""
    marker = storage.read_text_file(spark, f"{path}/{BUNDLE_MARKER}")
    if not marker:
        raise NotPublishedError(f"no complete bundle at {path}")
    return {
        name: read_published(spark, f"{path}/{name}") for name in json.loads(marker)
    }


def row_counts(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return a job summary with the `output_name` and `row_count` of each table."""
    counts = [
        df.select(F.lit(name).alias("output_name"), F.count("*").alias("row_count"))
        for name, df in tables.items()
    ]
    if not counts:
        return empty_table(spark, "output_name string, row_count bigint")
    return reduce(DataFrame.union, counts)
