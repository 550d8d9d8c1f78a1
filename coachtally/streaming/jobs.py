"""Entry points for the streaming jobs.

Each job processes the files added under `landing/TABLE` since its last checkpoint in `output`,
then returns its output table. Static tables are read from the source. If no `landing` folder is
given, the job backfills from the corresponding source table instead: see `replay`.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from coachtally.operators.columns import without_nan
from coachtally.settings import DEFAULT_SETTINGS, Settings
from coachtally.sources.dated_table import DatePartitionedTable
from coachtally.sources.keyed_table import KeyedTable
from coachtally.sources.schemas import SCHEMAS, to_ddl, empty_table
from coachtally.sources.storage import output_folder
from coachtally.sources.tables import Source, read_table, read_tables
from coachtally.streaming import flows
from coachtally.streaming.corrections import EditedTotals
from coachtally.streaming.goals import union_goals_and_meetings, start_crediting
from coachtally.streaming.replay import replay
from coachtally.streaming.runtime import BatchHandler, SinkConfig, read_landing_stream

StreamTransform = Callable[[DataFrame], DataFrame]


class _JobRun:
    """A single run of a streaming job, with its source and sink."""

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        output: str | None,
        landing: str | None,
        name: str,
    ):
        self.spark = spark
        self.source = source
        self.landing = landing
        self.destination = SinkConfig(f"{output_folder(spark, output)}/{name}")
        self._schemas = {table: to_ddl(columns) for table, columns in SCHEMAS.items()}

    def consume(
        self, tables: Sequence[str], start_query: Callable[..., StreamingQuery]
    ) -> None:
        """Run a streaming query over the tables until all available data is processed."""

        def process_available(landing: str) -> None:
            streams = [
                read_landing_stream(self.spark, f"{landing}/{table}", table)
                for table in tables
            ]
            self._schemas |= {
                table: stream.schema for table, stream in zip(tables, streams)
            }
            start_query(*streams).awaitTermination()

        if self.landing is None:
            replay(
                self.spark,
                self.source,
                tables,
                f"{self.destination.folder}/replay",
                process_available,
            )
        else:
            process_available(self.landing)

    def in_batches(self, table: str, handle: BatchHandler) -> None:
        """Call `handle` on each micro-batch of the table's stream."""
        self.consume([table], partial(self.destination.for_each_batch, handle=handle))

    def upsert(
        self, table: str, transform: StreamTransform, keys: Sequence[str]
    ) -> DataFrame:
        """Upsert the aggregate produced by `transform` and return the output table."""
        self.consume(
            [table], lambda stream: self.destination.upsert(transform(stream), keys)
        )
        output_table = KeyedTable(self.spark, self.destination.table_path, keys)
        return (
            output_table.read()
            if output_table.has_version(0)
            else transform(self.blank(table))
        )

    def blank(self, table: str) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        return empty_table(self.spark, self._schemas[table])


def stream_meeting_intake(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    landing: str | None = None,
) -> DataFrame:
    """Clean incoming meetings and append each to `meeting_intake` exactly once."""
    customers, coaches = read_tables(spark, source, "customers", "coaches")
    transform = partial(
        flows.meeting_intake, customers=customers, coaches=coaches, settings=settings
    )
    run = _JobRun(spark, source, output, landing, "meeting_intake")
    # Clean per micro-batch so the join can detect each batch's skewed customer keys.
    run.in_batches(
        "meetings",
        lambda df, batch_id: run.destination.append_batch(transform(df), batch_id),
    )
    return run.destination.appended(spark, transform(run.blank("meetings")).schema)


def stream_trailing_totals(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    landing: str | None = None,
) -> DataFrame:
    """Upsert each coach's 14-day totals, sliding weekly, into `trailing_totals`."""
    transform = partial(
        flows.trailing_totals, coaches=read_table(spark, source, "coaches")
    )
    run = _JobRun(spark, source, output, landing, "trailing_totals")
    return run.upsert("meetings", transform, ["coach", "window_start"])


def stream_mission_status(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    landing: str | None = None,
) -> DataFrame:
    """Upsert the customers whose progress changed in each micro-batch into `mission_status`."""
    run = _JobRun(spark, source, output, landing, "mission_status")
    return run.upsert("meetings", flows.mission_status, ["customer_id"])


def stream_touchpoint_dedup(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    landing: str | None = None,
) -> DataFrame:
    """Deduplicate touchpoints across overlapping deliveries into `distinct_touchpoints`.

    Duplicates share `date_entered`, so each batch is compared only with its own date partitions.
    """
    run = _JobRun(spark, source, output, landing, "distinct_touchpoints")
    schema = run.blank("touchpoints").schema
    output_table = DatePartitionedTable(
        spark, run.destination.table_path, schema, "date_entered"
    )
    run.in_batches(
        "touchpoints", lambda df, _: output_table.append_new(without_nan(df))
    )
    return output_table.read()


def stream_last_pull_upsert(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    landing: str | None = None,
) -> DataFrame:
    """Upsert each participant's latest credit pull into `last_pulls`."""
    coaches = read_table(spark, source, "coaches")
    transform = partial(flows.latest_pulls, coaches=coaches, settings=settings)
    run = _JobRun(spark, source, output, landing, "last_pulls")
    return run.upsert("touchpoints", transform, ["participant_id"])


def stream_goal_meeting_join(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    landing: str | None = None,
) -> DataFrame:
    """Append reached goals with their meeting and coach to `credited_goals`."""
    run = _JobRun(spark, source, output, landing, "credited_goals")
    tables = ["goals", "meetings"]
    run.consume(tables, partial(start_crediting, run.destination))
    return run.destination.appended(
        spark, union_goals_and_meetings(*map(run.blank, tables)).schema
    )


def stream_edited_totals(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    landing: str | None = None,
) -> DataFrame:
    """Apply incoming edits to the monthly totals of the source's meetings in `edited_totals`."""
    run = _JobRun(spark, source, output, landing, "edited_totals")
    ledger = EditedTotals(spark, run.destination.folder)
    ledger.initialise(read_table(spark, source, "meetings"))
    run.in_batches("meeting_edits", ledger.apply)
    return ledger.totals.read()
