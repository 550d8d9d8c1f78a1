"""Historical snapshots of the credit-pull report, partitioned by run date."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coachtally.errors import NotPublishedError
from coachtally.functions.dates import to_day, in_date_range
from coachtally.operators.skew import HOT_KEY_MIN_ROWS
from coachtally.plans.pulls import PULL_INPUTS, active_pulls, pull_recency
from coachtally.settings import DEFAULT_SETTINGS, Settings
from coachtally.sources import storage
from coachtally.sources.tables import Source, read_validated_tables

ARCHIVE_INPUTS = {
    **PULL_INPUTS,
    "touchpoints": (*PULL_INPUTS["touchpoints"], "date_entered"),
}
ARCHIVED_MARKER = "_ARCHIVED"


def archive_run(report: DataFrame, archive_path: str, run_date: date) -> None:
    """Overwrite the `run_date` partition with a report, keeping the old rows if the write fails.

    Dynamic partition overwrite would leave stale rows behind when the new report is empty.
    """

    def write(folder: str) -> str:
        report.write.parquet(folder)
        return run_date.isoformat()

    path = f"{archive_path}/run_date={run_date.isoformat()}"
    storage.write_and_swap(report.sparkSession, path, ARCHIVED_MARKER, write)


def archived_participants(spark: SparkSession, archive_path: str) -> DataFrame:
    """Aggregate completed runs by run date and participant. A `run_date` filter prunes files."""
    run_paths = [
        f"{archive_path}/{name}"
        for name in storage.list_child_names(spark, archive_path, "run_date=")
    ]
    completed_paths = [
        path
        for path in run_paths
        if storage.read_text_file(spark, f"{path}/{ARCHIVED_MARKER}")
    ]
    if not completed_paths:
        raise NotPublishedError(f"no complete run in {archive_path}")
    return (
        spark.read.option("basePath", archive_path)
        .parquet(*completed_paths)
        .filter(F.col("participant_id").isNotNull())
        .groupBy(to_day("run_date").alias("run_date"), "participant_id")
        .agg(
            F.count("*").alias("pulls"),
            F.max("last_pull_ts").alias("last_pull_ts"),
            F.max("days_since_last_pull").alias("days_since_last_pull"),
        )
    )


def credit_pull_archive(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    run_dates: Sequence[date] = (),
) -> DataFrame:
    """Backfill `credit_pull_archive` for the given run dates, in order, and summarise the archive.

    Each report is computed as of the start of its run date, from the pulls entered before then.
    Defaults to the last three runs. Touchpoints are read once, regardless of the number of dates.
    """
    pulls = active_pulls(
        *read_validated_tables(spark, source, ARCHIVE_INPUTS).values(), settings
    )
    pulls = storage.materialize(pulls, "pulls")
    hot_keys = (
        pulls.groupBy("participant_id")
        .count()
        .filter(F.col("count") >= HOT_KEY_MIN_ROWS)
    )
    hot_keys = storage.materialize(hot_keys, "busiest-participants")
    archive_path = f"{storage.output_folder(spark, output)}/credit_pull_archive"
    for run_date in run_dates or _previous_run_dates(settings, 2, 1, 0):
        pulls_as_of = pulls.filter(in_date_range("date_entered", end=run_date))
        report = pull_recency(pulls_as_of, run_date, probe=hot_keys, probe_rows="count")
        archive_run(report, archive_path, run_date)
    return archived_participants(spark, archive_path)


def credit_pull_archive_rerun(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Exercise an idempotent rerun: archive the last three runs, then repeat the middle one."""
    run_dates = _previous_run_dates(settings, 2, 1, 0, 1)
    return credit_pull_archive(spark, source, output, settings, run_dates=run_dates)


def _previous_run_dates(settings: Settings, *runs_back: int) -> list[date]:
    return [
        settings.run_date - timedelta(days=n * settings.trailing_days)
        for n in runs_back
    ]
