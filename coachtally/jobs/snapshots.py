"""Snapshots of report inputs and intermediate stages, for auditing published metrics."""

from pyspark.sql import DataFrame, SparkSession

from coachtally.operators.columns import without_nan
from coachtally.operators.ordering import with_row_index
from coachtally.plans import outcomes, service
from coachtally.settings import DEFAULT_SETTINGS, Settings
from coachtally.sources.publishing import (
    Output,
    dated_output_name,
    publish,
    publish_bundle,
    read_bundle,
    read_published,
    row_counts,
)
from coachtally.sources.schemas import EXPORT_HEADERS
from coachtally.sources.storage import materialize, output_folder, write_table
from coachtally.sources.tables import Source, read_table


def customer_snapshot(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Publish all customer records as the CSV output `customers`."""
    path = f"{output_folder(spark, output)}/customers"
    publish(Output(without_nan(read_table(spark, source, "customers"))), path)
    return read_published(spark, path)


def labelled_extract_snapshot(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish the meeting extract as `labelled_extract`, with row labels for staff to reference."""
    extract = materialize(service.meeting_extract(spark, source, settings), "extract")
    path = f"{output_folder(spark, output)}/labelled_extract"
    publish(Output(with_row_index(extract, "meeting_id")), path)
    return read_published(spark, path)


def banking_snapshot(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Snapshot the banking export, which drops old records over time, as `cash_value_RUNDATE`."""
    path = f"{output_folder(spark, output)}/{dated_output_name('cash_value', settings.run_date)}"
    publish(
        Output(read_table(spark, source, "cash_value"), EXPORT_HEADERS["cash_value"]),
        path,
    )
    return read_published(spark, path)


def merge_input_snapshot(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish both inputs of the outcome merge as the bundle `merge_inputs_RUNDATE`.

    Returns the row count of each table, computed from the published files.
    """
    merge_inputs = {
        "outcome_dates": Output(outcomes.outcome_dates(spark, source, settings)),
        "banking_dates": Output(outcomes.banking_dates(spark, source, settings)),
    }
    path = f"{output_folder(spark, output)}/{dated_output_name('merge_inputs', settings.run_date)}"
    publish_bundle(spark, merge_inputs, path)
    return row_counts(spark, read_bundle(spark, path))


def service_stage_snapshots(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write the four meeting-level stages of the service report as Parquet under `stages`.

    Each stage is computed from the previous stage's stored output. Returns each stage's row count.
    """
    meetings, customers, coaches = service.read_service_inputs(spark, source)
    folder = f"{output_folder(spark, output)}/stages"
    stages = {}

    def write_stage(name: str, stage: DataFrame) -> DataFrame:
        stages[name] = write_table(stage, f"{folder}/{name}")
        return stages[name]

    extract = write_stage(
        "meeting_extract", service.extract_meetings(meetings, customers, settings)
    )
    cleaned = service.with_null_mission_flags(service.clean_meetings(extract, coaches))
    cleaned = write_stage("cleaned_meetings", cleaned).drop(*service.MISSION_FLAGS)
    meeting_counts = materialize(service.tally_meetings(cleaned), "tallies")
    master = write_stage(
        "meeting_master", service.build_master_table(cleaned, meeting_counts, settings)
    )
    write_stage("recent_meetings", master.filter(service.is_recent(settings)))
    return row_counts(spark, stages)
