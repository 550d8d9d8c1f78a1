"""The change feed of meeting edits, and a stored meetings table maintained from it.

Each edit contains the full updated row or marks the meeting as deleted. Edits may be duplicated
or arrive out of order. The latest `modified_date` wins, with ties broken by the highest `edit_id`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coachtally.operators.ordering import last_per_key
from coachtally.sources.keyed_table import KeyedTable
from coachtally.sources.schemas import SCHEMAS
from coachtally.sources.storage import output_folder
from coachtally.sources.tables import Source, read_validated_tables

EDIT_ORDER = ("modified_date", "edit_id")
EDIT_COLUMNS = (*EDIT_ORDER, "is_deleted")
EDIT_INPUTS = {name: tuple(SCHEMAS[name]) for name in ("meetings", "meeting_edits")}


def get_latest_edits(edits: DataFrame) -> DataFrame:
    """Return the latest edit for each meeting."""
    return last_per_key(edits, ["id"], EDIT_ORDER)


def to_baseline_edits(meetings: DataFrame) -> DataFrame:
    """Convert meetings to the edit schema, with a null version that any real edit supersedes."""
    edit_schema = SCHEMAS["meeting_edits"]
    null_version = {name: F.lit(None).cast(edit_schema[name]) for name in EDIT_ORDER}
    return meetings.withColumns({**null_version, "is_deleted": F.lit(False)})


def get_superseding_edits(edits: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the latest edits that are newer than their stored row, with that row as `replaced`."""
    stored_structs = stored.select("id", F.struct(*stored.columns).alias("replaced"))
    stored_version = F.struct(*(f"replaced.{name}" for name in EDIT_ORDER))
    is_newer = F.struct(*EDIT_ORDER) > stored_version
    return get_latest_edits(edits).join(stored_structs, "id", "left").filter(is_newer)


class MeetingStore:
    """A stored copy of the meetings into which batches of edits are merged.

    Each row records the edit that produced it, and deleted meetings are kept as tombstones. A
    late-arriving older edit therefore cannot overwrite a newer one or restore a deleted meeting.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, ["id"], bucketed=True)

    def initialise(self, meetings: DataFrame) -> None:
        """Write the initial snapshot, unless it already exists."""
        self.table.upsert(to_baseline_edits(meetings), version=0)

    def merge(self, edits: DataFrame) -> None:
        """Upsert a batch of edits. Edits that were already applied have no effect."""
        stored_versions = (
            self.table.read(among=edits)
            .filter(F.isnotnull("edit_id"))
            .select("id", *EDIT_ORDER)
        )
        self.table.upsert(
            get_superseding_edits(edits, stored_versions).drop("replaced")
        )

    def read(self) -> DataFrame:
        """Return the meetings as of the last completed batch."""
        return self.table.read().filter(~F.col("is_deleted")).drop(*EDIT_COLUMNS)


def split_into_batches(edits: DataFrame, batches: int) -> list[DataFrame]:
    """Split a backlog of edits into consecutive `edit_id` ranges, in order of first delivery."""
    min_id, max_id = edits.agg(F.min("edit_id"), F.max("edit_id")).first()
    if min_id is None:
        return []
    ids_per_batch = (max_id - min_id) // batches + 1
    return [
        edits.filter(
            F.col("edit_id").between(start, min(start + ids_per_batch - 1, max_id))
        )
        for start in range(min_id, max_id + 1, ids_per_batch)
    ]


def meeting_upsert(
    spark: SparkSession, source: Source, output: str | None = None, *, batches: int = 3
) -> DataFrame:
    """Upsert the edits into the stored `meetings` table and return its rows.

    The first run initialises the table from the source meetings; later runs only merge edits.
    """
    meetings, edits = read_validated_tables(spark, source, EDIT_INPUTS).values()
    store = MeetingStore(spark, f"{output_folder(spark, output)}/meetings")
    store.initialise(meetings)
    for batch in split_into_batches(edits, batches):
        store.merge(batch)
    return store.read()
