"""The five standing reports: their required inputs, their outputs, and the jobs that run them."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coachtally.jobs.headers import OUTCOME_HEADERS, PULL_HEADERS, SERVICE_HEADERS
from coachtally.operators.ordering import with_row_index
from coachtally.plans import credit, outcomes, pacing, pulls, service
from coachtally.settings import DEFAULT_SETTINGS, Settings
from coachtally.sources.publishing import (
    Output,
    dated_output_name,
    publish,
    publish_all,
    publish_bundle,
    read_bundle,
    read_published,
)
from coachtally.sources.storage import materialize, output_folder
from coachtally.sources.tables import Requirements, Source, read_validated_tables


@dataclass(frozen=True)
class ResumePoint:
    """A checkpoint from which a report's later outputs can be built without reading the source.

    Attributes:
        output_name: Name of the output that serves as the checkpoint.
        build: Builds the downstream outputs from its published rows, in `output_names` order.
    """

    output_name: str
    build: Callable[[DataFrame, Settings], list[Output]]


@dataclass(frozen=True)
class Report:
    """The definition of a standing report.

    Attributes:
        requires: Required columns of each input table.
        output_names: Names of the outputs it publishes.
        build: Builds the outputs, in `output_names` order.
        bundle: Bundle name without the run date, if the outputs are published as one unit.
        resume_point: Checkpoint from which an interrupted run can resume instead of restarting.
    """

    requires: Requirements
    output_names: tuple[str, ...]
    build: Callable[[SparkSession, Source, Settings], list[Output]]
    bundle: str | None = None
    resume_point: ResumePoint | None = None

    def outputs(
        self, spark: SparkSession, source: Source, settings: Settings
    ) -> Mapping[str, Output]:
        """Build the outputs, keyed by name. A missing column raises before anything is written."""
        return dict(
            zip(self.output_names, self.build(spark, source, settings), strict=True)
        )

    def remaining_outputs(
        self,
        spark: SparkSession,
        source: Source,
        settings: Settings,
        published: Mapping[str, str],
    ) -> Mapping[str, Output]:
        """Build the outputs after the resume point, or all outputs if the report cannot resume.

        Resuming requires a `published` path for the resume point and every output before it.
        """
        if resume_point := self.resume_point:
            resume_index = self.output_names.index(resume_point.output_name) + 1
            if all(name in published for name in self.output_names[:resume_index]):
                downstream = resume_point.build(
                    read_published(spark, published[resume_point.output_name]), settings
                )
                return dict(
                    zip(self.output_names[resume_index:], downstream, strict=True)
                )
        return self.outputs(spark, source, settings)


def _apply_row_labels(rows: DataFrame, settings: Settings, *order_by: str) -> DataFrame:
    return with_row_index(rows, *order_by) if settings.row_labels else rows


def _build_baseline_outputs(
    spark: SparkSession, source: Source, settings: Settings
) -> list[Output]:
    roster = credit.credit_baseline_roster(spark, source, settings)
    return [Output(_apply_row_labels(roster, settings, *roster.columns))]


def _build_credit_outcome_outputs(
    spark: SparkSession, source: Source, settings: Settings
) -> list[Output]:
    roster = credit.credit_outcome_roster(spark, source, settings)
    return [Output(_apply_row_labels(roster, settings, *roster.columns))]


def _build_service_outputs(
    spark: SparkSession, source: Source, settings: Settings
) -> list[Output]:
    """Read the source once and build all seven tables from one extract, keeping them consistent."""
    meetings, customers, coaches = service.read_service_inputs(spark, source)
    extract = materialize(
        service.extract_meetings(meetings, customers, settings), "extract"
    )
    cleaned = service.clean_meetings(extract, coaches)
    meeting_counts = _materialize_tallies(cleaned, settings)
    master = materialize(
        service.build_master_table(cleaned, meeting_counts, settings), "master"
    )
    recent = master.filter(service.is_recent(settings))
    stages = [extract, service.with_null_mission_flags(master), master, recent]
    return _build_stage_and_summary_outputs(stages, meeting_counts, settings)


def _build_outputs_from_master(
    published: DataFrame, settings: Settings
) -> list[Output]:
    """Build the downstream outputs from the published master table.

    The master table contains every cleaned meeting, so the counts match those of a full run.
    """
    master = published.select(*service.MASTER_COLUMNS)
    recent = master.filter(service.is_recent(settings))
    return _build_stage_and_summary_outputs(
        [recent], _materialize_tallies(master, settings), settings
    )


def _materialize_tallies(cleaned: DataFrame, settings: Settings) -> DataFrame:
    is_recent = service.is_recent(settings)
    counts_toward_targets = pacing.counts_toward_targets(settings)
    meeting_counts = service.tally_meetings(
        cleaned, is_recent.alias("recent"), counts_toward_targets.alias("paced")
    )
    return materialize(meeting_counts, "tallies")


def _build_stage_and_summary_outputs(
    stages: list[DataFrame], meeting_counts: DataFrame, settings: Settings
) -> list[Output]:
    summaries = [
        service.build_scorecard(meeting_counts, settings),
        service.build_scorecard(meeting_counts, settings, only="recent"),
        pacing.compute_pacing(meeting_counts.filter("paced"), settings),
    ]
    tables = [
        *(_apply_row_labels(stage, settings, "meeting_id") for stage in stages),
        # Summaries have only one row per rostered coach, so write each as a single sorted file.
        *(
            summary.repartition(1).sortWithinPartitions("coach")
            for summary in summaries
        ),
    ]
    headers = SERVICE_HEADERS if settings.display_headers else {}
    return [Output(table, headers) for table in tables]


def _build_pull_outputs(
    spark: SparkSession, source: Source, settings: Settings
) -> list[Output]:
    tables = read_validated_tables(spark, source, pulls.PULL_INPUTS)
    pulls.warn_if_no_pulls(tables["touchpoints"], settings)
    return [Output(pulls.credit_pull_recency(spark, tables, settings), PULL_HEADERS)]


def _build_standards_outputs(
    spark: SparkSession, source: Source, settings: Settings
) -> list[Output]:
    merged = materialize(
        outcomes.merged_outcomes(spark, source, settings), "merged-outcomes"
    )
    headers = OUTCOME_HEADERS if settings.display_headers else {}
    return [
        Output(merged, headers),
        Output(outcomes.flag_outcomes(merged, settings), headers),
    ]


CREDIT_BASELINES = Report(
    credit.BASELINE_INPUTS, ("credit_baselines",), _build_baseline_outputs
)
CREDIT_OUTCOMES = Report(
    credit.OUTCOME_INPUTS, ("credit_outcomes",), _build_credit_outcome_outputs
)
SERVICE_DELIVERY = Report(
    service.SERVICE_INPUTS,
    (
        "meeting_extract",
        "cleaned_meetings",
        "meeting_master",
        "recent_meetings",
        "coach_scorecard",
        "recent_scorecard",
        "target_pacing",
    ),
    _build_service_outputs,
    resume_point=ResumePoint("meeting_master", _build_outputs_from_master),
)
CREDIT_PULLS = Report(pulls.PULL_INPUTS, ("credit_pulls",), _build_pull_outputs)
OUTCOME_STANDARDS = Report(
    outcomes.EXPORT_INPUTS,
    ("all_outcomes", "01_outcomes"),
    _build_standards_outputs,
    "outcome_standards",
)
STANDING_REPORTS = (
    CREDIT_BASELINES,
    CREDIT_OUTCOMES,
    SERVICE_DELIVERY,
    CREDIT_PULLS,
    OUTCOME_STANDARDS,
)


def _run_report(
    report: Report,
    spark: SparkSession,
    source: Source,
    output: str | None,
    settings: Settings,
) -> dict[str, DataFrame]:
    folder = output_folder(spark, output)
    publish_all(spark, report.outputs(spark, source, settings), folder)
    return {
        name: read_published(spark, f"{folder}/{name}") for name in report.output_names
    }


def credit_baseline_report(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish the credit baselines of one coach's real customers as `credit_baselines`."""
    return _run_report(CREDIT_BASELINES, spark, source, output, settings)[
        "credit_baselines"
    ]


def credit_outcome_report(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish one coach's real customers who reached a credit outcome as `credit_outcomes`."""
    return _run_report(CREDIT_OUTCOMES, spark, source, output, settings)[
        "credit_outcomes"
    ]


def service_delivery_report(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish the seven tables of the biweekly service report.

    Returns each coach's key metrics, joined from the three published summaries.
    """
    published = _run_report(SERVICE_DELIVERY, spark, source, output, settings)
    recent = published["recent_scorecard"].select(
        "coach",
        F.col("total_meetings").alias("recent_meetings"),
        F.col("total_outcomes").alias("recent_outcomes"),
    )
    progress = published["target_pacing"].select(
        "coach", "meetings_progress", "outcomes_progress"
    )
    return (
        published["coach_scorecard"]
        .select(
            "coach",
            "total_meetings",
            "total_outcomes",
            "total_customers",
            "achieving_mission",
        )
        .join(recent, "coach", "left")
        .fillna(0, ["recent_meetings", "recent_outcomes"])
        .join(progress, "coach", "left")
    )


def credit_pull_report(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish the active coaches' credit pulls and their recency as `credit_pulls_RUNDATE`."""
    ((name, table),) = CREDIT_PULLS.outputs(spark, source, settings).items()
    path = (
        f"{output_folder(spark, output)}/{dated_output_name(name, settings.run_date)}"
    )
    publish(table, path)
    return read_published(spark, path)


def outcome_standards_report(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish outcome dates and outcome flags as the bundle `outcome_standards_RUNDATE`.

    The bundle contains the tables `all_outcomes` and `01_outcomes`. Returns `01_outcomes`.
    """
    path = f"{output_folder(spark, output)}/{dated_output_name(OUTCOME_STANDARDS.bundle, settings.run_date)}"
    publish_bundle(spark, OUTCOME_STANDARDS.outputs(spark, source, settings), path)
    return read_bundle(spark, path)["01_outcomes"]
