"""An end-to-end job that ingests delivered export files and publishes the credit-pull report."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coachtally.functions.csv_text import SPREADSHEET_DATES, Dialect
from coachtally.jobs import deliveries
from coachtally.jobs.reports import credit_pull_report
from coachtally.plans.pulls import PULL_INPUTS, active_pulls, days_since_last_pull
from coachtally.settings import Settings
from coachtally.sources.storage import materialize, output_folder, write_table
from coachtally.sources.tables import Source, read_validated_tables

REFRESH_INPUTS = {
    **PULL_INPUTS,
    "export_files": ("file_id", "file_name", "delivered_at", "csv_text"),
}
# Deliveries arrive after a run and are reported by the next one, two weeks later.
NEXT_RUN = Settings.on(date(2018, 10, 29))


def delivered_pull_refresh(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings = NEXT_RUN,
    *,
    date_formats: Sequence[str] = SPREADSHEET_DATES,
    separator: str = ",",
) -> DataFrame:
    """Union delivered files with the touchpoints, publish the pull report, and return the changes.

    Writes the combined `touchpoints.parquet` and `credit_pulls_RUNDATE`; a rerun overwrites both.
    Duplicate files, rejected files and invalid lines go to `quarantine` with their reasons. Returns
    each participant's count of dated pulls and their latest pull before and after the deliveries.

    Args:
        date_formats: Date formats accepted in addition to `yyyy-MM-dd HH:mm:ss`; see `Dialect`.
    """
    tables = read_validated_tables(spark, source, REFRESH_INPUTS)
    folder = output_folder(spark, output)
    duplicates = deliveries.repeated_deliveries(spark, tables).withColumn(
        "reason", F.lit("repeated")
    )
    skipped = write_table(duplicates, f"{folder}/quarantine/skipped_files")
    new_files = tables["export_files"].join(
        skipped.select("file_id"), "file_id", "left_anti"
    )
    dialect = Dialect(separator, tuple(date_formats))
    loaded = deliveries.load_files(materialize(new_files, "new-files"), folder, dialect)
    combined = (
        tables["touchpoints"]
        .withColumn("delivered", F.lit(False))
        .unionByName(
            loaded.withColumn("delivered", F.lit(True)), allowMissingColumns=True
        )
    )
    combined = write_table(combined, f"{folder}/touchpoints.parquet")
    credit_pull_report(spark, {**tables, "touchpoints": combined}, folder, settings)

    is_delivered = F.col("delivered")
    return (
        active_pulls(combined, tables["coaches"], settings)
        .dropna(subset=["participant_id", "pull_ts"])
        .groupBy("participant_id")
        .agg(
            F.count("*").alias("pulls"),
            F.count_if(is_delivered).alias("delivered_pulls"),
            F.max(F.when(~is_delivered, F.col("pull_ts"))).alias("last_pull_before"),
            F.max("pull_ts").alias("last_pull_ts"),
        )
        .select("*", days_since_last_pull(settings.run_date))
    )
