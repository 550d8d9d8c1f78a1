"""Meeting version history (SCD Type 2) for point-in-time queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coachtally.maintenance.edits import (
    EDIT_INPUTS,
    to_baseline_edits,
    split_into_batches,
)
from coachtally.operators.ordering import last_per_key
from coachtally.sources.keyed_table import KeyedTable
from coachtally.sources.storage import materialize, output_folder
from coachtally.sources.tables import Source, read_validated_tables

# Orders a meeting's states: the original row first, then its edits by timestamp.
_STATE_KEY = ["id", "is_edit", "since"]
_VALIDITY_COLUMNS = ["version_number", "valid_from", "valid_to"]


class MeetingHistory:
    """A stored table with one row per meeting state, including deletions.

    Each batch renumbers only the affected meetings, so edits may be late, duplicated or out of
    order. If edits to a meeting share a timestamp, the highest `edit_id` wins.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(
            spark, path, _STATE_KEY, bucketed=True, whole_groups=True
        )

    def initialise(self, meetings: DataFrame) -> None:
        """Write each meeting's first version, unless the history is already initialised."""
        null_valid_to = F.lit(None).cast("timestamp_ntz")
        initial_validity = dict(
            zip(_VALIDITY_COLUMNS, (F.lit(1), F.col("since"), null_valid_to))
        )
        self.table.upsert(
            _edits_to_states(to_baseline_edits(meetings)).withColumns(initial_validity),
            version=0,
        )

    def merge(self, edits: DataFrame) -> None:
        """Merge a batch of edits and rewrite the full history of the affected meetings."""
        stored_states = self.table.read(among=edits).drop(*_VALIDITY_COLUMNS)
        states = last_per_key(
            stored_states.unionByName(_edits_to_states(edits)), _STATE_KEY, ["edit_id"]
        )
        self.table.upsert(
            _with_validity_intervals(materialize(states, "meeting-states"))
        )

    def versions(self) -> DataFrame:
        """Return all versions, numbered from 1 and valid over `[valid_from, valid_to)`."""
        versions = self.table.read().filter(~F.col("is_deleted"))
        value_columns = versions.drop(
            *_STATE_KEY, *_VALIDITY_COLUMNS, "edit_id", "is_deleted"
        ).columns
        return versions.select("id", *_VALIDITY_COLUMNS, *value_columns)

    def as_of(self, timestamp: datetime) -> DataFrame:
        """Return a snapshot of the meetings as of a wall-clock timestamp."""
        as_of_time = F.lit(timestamp.isoformat()).cast("timestamp_ntz")
        not_expired = F.isnull("valid_to") | (F.col("valid_to") > as_of_time)
        return (
            self.versions()
            .filter((F.col("valid_from") <= as_of_time) & not_expired)
            .drop(*_VALIDITY_COLUMNS)
        )


def _edits_to_states(edits: DataFrame) -> DataFrame:
    effective_from = F.coalesce("modified_date", "created_date")
    return edits.withColumns(
        {"is_edit": F.isnotnull("edit_id"), "since": effective_from}
    ).drop("modified_date")


def _with_validity_intervals(states: DataFrame) -> DataFrame:
    """Add version numbers and validity intervals.

    States are bucketed by minute to avoid sorting a meeting's entire history in a single task.
    """
    states = states.withColumn(
        "minute", F.substring(F.col("since").cast("string"), 1, 16)
    )
    bucket_key = ["id", "is_edit", "minute"]
    is_version = ~F.col("is_deleted")
    meeting_window = Window.partitionBy("id").orderBy(bucket_key[1:])
    bucket_offsets = (
        states.groupBy(bucket_key)
        .agg(F.count_if(is_version).alias("versions"), F.min("since").alias("start"))
        .select(
            *bucket_key,
            (F.sum("versions").over(meeting_window) - F.col("versions")).alias(
                "earlier"
            ),
            F.lead("start").over(meeting_window).alias("next_start"),
        )
    )
    bucket_window = Window.partitionBy(bucket_key).orderBy("since")
    version_number = (
        F.col("earlier") + F.count_if(is_version).over(bucket_window)
    ).cast("int")
    valid_to = F.coalesce(F.lead("since").over(bucket_window), "next_start")
    validity = dict(
        zip(_VALIDITY_COLUMNS, (version_number, F.least("since", valid_to), valid_to))
    )
    return (
        states.join(bucket_offsets, bucket_key)
        .withColumns(validity)
        .drop("minute", "earlier", "next_start")
    )


def meeting_version_history(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    num_batches: int = 3,
) -> DataFrame:
    """Merge the edits into the stored `meeting_history`, and return every version of each meeting.

    A deletion closes the current version; a later edit opens a new one, leaving a gap in validity.
    """
    meetings, edits = read_validated_tables(spark, source, EDIT_INPUTS).values()
    history = MeetingHistory(spark, f"{output_folder(spark, output)}/meeting_history")
    history.initialise(meetings)
    for batch in split_into_batches(edits, num_batches):
        history.merge(batch)
    return history.versions()
