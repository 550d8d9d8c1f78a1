"""A data quality gate for incoming meeting CSV files, whose record ids may be arbitrary strings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coachtally.audits.quality import build_meeting_rules
from coachtally.errors import SchemaError
from coachtally.sources import storage
from coachtally.sources.csv_files import csv_header, stream_csv_export
from coachtally.sources.schemas import SCHEMAS, to_ddl, empty_table, with_text_ids
from coachtally.sources.tables import (
    CsvFormat,
    Source,
    read_validated_tables,
    with_csv_format,
)
from coachtally.streaming.runtime import SinkConfig

REFERENCE_KEY_COLUMNS = {"customers": ("id",), "coaches": ("coach_id",)}


def meeting_quality_gate(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    landing: str | None = None,
    max_files_per_batch: int = 10_000,
) -> DataFrame:
    """Validate new CSV files under `landing/meetings` and return all validation results to date.

    Valid meetings are appended to `meeting_gate/table`, and invalid ones to
    `meeting_gate/quarantine/table` with their failed rules, each exactly once. By default, files
    are read from the source's `meetings.csv` folder.
    """
    source = with_csv_format(spark, source, CsvFormat(text_ids=True))
    folder = (
        f"{landing}/meetings"
        if landing
        else getattr(source.get("meetings"), "path", None)
    )
    if folder is None:
        raise FileNotFoundError(
            "no landing folder is given, and the source has no meetings.csv"
        )
    storage.make_folder(spark, folder)
    header = csv_header(spark, folder) or list(SCHEMAS["meetings"])
    if missing := [name for name in SCHEMAS["meetings"] if name not in header]:
        raise SchemaError(f"meetings lacks required columns: {', '.join(missing)}")
    customers, coaches = read_validated_tables(
        spark, source, REFERENCE_KEY_COLUMNS
    ).values()
    customers = storage.materialize(
        customers.select(F.col("id").cast("string")), "customer-ids"
    )
    schema = to_ddl(
        {name: with_text_ids("meetings").get(name, "string") for name in header}
    )
    valid_sink = SinkConfig(f"{storage.output_folder(spark, output)}/meeting_gate")
    quarantine_sink = SinkConfig(f"{valid_sink.folder}/quarantine")
    failed_rules = F.col("failed_rules")

    def validate_batch(batch_df: DataFrame, batch_id: int) -> None:
        meetings = storage.materialize(batch_df, "arrived-meetings")
        enriched, rules = build_meeting_rules(meetings, customers, coaches)
        violations = F.concat_ws(
            "+", *(F.when(failed, name) for name, failed in rules.items())
        )
        results = enriched.select(*meetings.columns, violations.alias("failed_rules"))
        valid_sink.append_batch(
            results.filter(failed_rules == "").drop("failed_rules"), batch_id
        )
        quarantine_sink.append_batch(results.filter(failed_rules != ""), batch_id)

    stream = stream_csv_export(spark, folder, schema, max_files_per_batch)
    valid_sink.for_each_batch(stream, validate_batch).awaitTermination()

    rejected = quarantine_sink.appended(
        spark, empty_table(spark, f"{schema}, failed_rules string").schema
    )
    accepted = valid_sink.appended(spark, stream.schema)
    return rejected.unionByName(accepted, allowMissingColumns=True).select(
        F.col("id").alias("meeting_id"),
        F.col("customer_c").alias("customer_id"),
        F.col("date_time_c").alias("meeting_ts"),
        failed_rules.isNull().alias("accepted"),
        failed_rules,
    )
