"""A resumable reporting cycle that runs all five standing reports for one run date."""

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from coachtally.errors import SettingsError
from coachtally.jobs.reports import STANDING_REPORTS, Report
from coachtally.session import run_concurrently
from coachtally.settings import DEFAULT_SETTINGS, Settings
from coachtally.sources import storage
from coachtally.sources.publishing import (
    dated_output_name,
    is_bundle_published,
    is_published,
    publish_all,
    publish_bundle,
    read_published,
    row_counts,
)
from coachtally.sources.tables import Source, merge_requirements, read_validated_tables

log = logging.getLogger(__name__)

CYCLE_INPUTS = merge_requirements(*(report.requires for report in STANDING_REPORTS))
CYCLE_OUTPUTS = tuple(
    name for report in STANDING_REPORTS for name in report.output_names
)
_SETTINGS_FILE = "_SETTINGS"


def report_cycle(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    stop_after: int | None = None,
) -> DataFrame:
    """Publish any of the twelve outputs that are missing from `cycle_RUNDATE`.

    Completed outputs are skipped and partial ones rewritten, so a failed job can simply be
    rerun. Returns the name and row count of every output published so far.

    Args:
        stop_after: Maximum number of outputs to publish; the rest are left for the next run.
            The two outcome tables form one bundle, which is published in full or not at all.
    """
    tables = read_validated_tables(spark, source, CYCLE_INPUTS)
    folder = f"{storage.output_folder(spark, output)}/{dated_output_name('cycle', settings.run_date)}"
    _require_same_settings(spark, folder, settings)
    completed_paths = output_paths(spark, folder, settings.run_date)
    missing_names = [name for name in CYCLE_OUTPUTS if name not in completed_paths]
    names_to_publish = set(missing_names[:stop_after])
    log.info(
        "%s lacks %d of %d outputs", folder, len(missing_names), len(CYCLE_OUTPUTS)
    )

    def should_run(report: Report) -> bool:
        return (all if report.bundle else any)(
            name in names_to_publish for name in report.output_names
        )

    def publish_pending(report: Report) -> None:
        outputs = report.remaining_outputs(spark, tables, settings, completed_paths)
        pending_outputs = {
            name: outputs[name] for name in outputs if name in names_to_publish
        }
        publish = publish_bundle if report.bundle else publish_all
        publish(
            spark, pending_outputs, _report_folder(report, folder, settings.run_date)
        )

    run_concurrently(
        spark,
        [
            partial(publish_pending, report)
            for report in filter(should_run, STANDING_REPORTS)
        ],
    )
    paths = output_paths(spark, folder, settings.run_date)
    return row_counts(
        spark, {name: read_published(spark, path) for name, path in paths.items()}
    )


def report_cycle_restart(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    stop_after: int = 5,
) -> DataFrame:
    """Exercise failure recovery: stop the cycle partway through a report, then resume it."""
    folder = storage.output_folder(spark, output)
    tables = read_validated_tables(spark, source, CYCLE_INPUTS)
    report_cycle(spark, tables, folder, settings, stop_after=stop_after)
    return report_cycle(spark, tables, folder, settings)


def output_paths(spark: SparkSession, folder: str, run_date: date) -> dict[str, str]:
    """Return the paths of the completed outputs in a cycle folder, keyed by output name."""
    paths = {}
    for report in STANDING_REPORTS:
        report_folder = _report_folder(report, folder, run_date)
        if not report.bundle or is_bundle_published(spark, report_folder):
            paths |= {name: f"{report_folder}/{name}" for name in report.output_names}
    return {name: path for name, path in paths.items() if is_published(spark, path)}


def _report_folder(report: Report, folder: str, run_date: date) -> str:
    return (
        f"{folder}/{dated_output_name(report.bundle, run_date)}"
        if report.bundle
        else folder
    )


def _require_same_settings(
    spark: SparkSession, folder: str, settings: Settings
) -> None:
    """Record the settings on the first run, and raise if the cycle resumes with different ones."""
    settings_path = f"{folder}/{_SETTINGS_FILE}"
    saved_settings = storage.read_text_file(spark, settings_path)
    if not saved_settings:
        storage.write_text_file(spark, settings_path, repr(settings))
    elif saved_settings != repr(settings):
        raise SettingsError(
            f"{folder} was begun with {saved_settings}; use another output folder"
        )
