"""Incrementally maintained meeting aggregates, updated at a cost proportional to the edits."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coachtally.maintenance.edits import (
    EDIT_ORDER,
    to_baseline_edits,
    get_superseding_edits,
)
from coachtally.sources.keyed_table import TOMBSTONE_COLUMN, KeyedTable


class LedgerTotals:
    """Stored totals by group, with a ledger of each meeting's contribution.

    A batch retracts the previous ledger entry of each changed meeting and adds the new one, so
    only those meetings and their groups are read and written. Batch n reads version n of both
    tables and writes version n + 1. If a run fails between the writes, a retry completes the second.

    Args:
        with_entry: Adds an `entry` struct to meetings: the `group` columns followed by the measures
            to sum, or null if the meeting does not contribute. `total_meetings` counts entries.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        group: Sequence[str],
        with_entry: Callable[[DataFrame], DataFrame],
    ):
        self.ledger = KeyedTable(spark, f"{path}/ledger", ["id"], bucketed=True)
        self.totals = KeyedTable(spark, f"{path}/table", group, bucketed=True)
        self._group = list(group)
        self._with_entry = with_entry

    def initialise(self, meetings: DataFrame) -> None:
        """Write the initial ledger and totals, unless they already exist."""
        if self.totals.has_version(0):
            return
        entries = self._entries(to_baseline_edits(meetings)).filter(
            F.col("entry").isNotNull()
        )
        null_entry = F.lit(None).cast(entries.schema["entry"].dataType)
        self.ledger.upsert(entries.withColumn("taken_back", null_entry), version=0)
        self.totals.upsert(
            self._summed(self._signed(self.ledger.read(0), "entry", 1)), version=0
        )

    def apply(self, edits: DataFrame, batch_id: int) -> None:
        """Apply one batch of edits. Batch ids must be consecutive, starting at 0."""
        stored_entries = self.ledger.read(batch_id, among=edits).drop("taken_back")
        newer_entries = get_superseding_edits(self._entries(edits), stored_entries)
        changes = newer_entries.withColumn("taken_back", F.col("replaced.entry")).drop(
            "replaced"
        )
        self.ledger.upsert(changes, batch_id + 1)

        committed = self.ledger.changes(batch_id + 1)
        deltas = self._signed(committed, "entry", 1).union(
            self._signed(committed, "taken_back", -1)
        )
        previous_totals = self.totals.read(batch_id, among=deltas.select(self._group))
        updated_totals = self._summed(deltas.unionByName(previous_totals))
        self.totals.upsert(
            updated_totals.withColumn(TOMBSTONE_COLUMN, F.col("total_meetings") == 0),
            batch_id + 1,
        )

    def _entries(self, edits: DataFrame) -> DataFrame:
        entry = F.when(~F.col("is_deleted"), F.col("entry"))
        return self._with_entry(edits).select("id", *EDIT_ORDER, entry.alias("entry"))

    def _signed(self, ledger: DataFrame, entry_column: str, sign: int) -> DataFrame:
        entries = ledger.filter(F.col(entry_column).isNotNull()).select(
            f"{entry_column}.*"
        )
        measures = (
            (F.col(name) * sign).alias(name)
            for name in entries.drop(*self._group).columns
        )
        return entries.select(
            *self._group, F.lit(sign).alias("total_meetings"), *measures
        )

    def _summed(self, measures: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in measures.drop(*self._group).columns)
        return measures.groupBy(self._group).agg(*sums)
