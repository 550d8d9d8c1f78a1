"""A Parquet table with one row per key that supports upserts through merge-on-read.

    FOLDER/snapshots/_version=0    full snapshot
    FOLDER/changes/_version=1      change set: the rows inserted, updated or deleted by one batch
    FOLDER/changes/_version=2
    FOLDER/folded/_version=2       periodic compaction of all change sets since the snapshot

A version becomes visible once Spark has committed its folder, so a failure mid-batch leaves the
previous version readable. Committed folders are immutable. Those older than the second most
recent snapshot are obsolete, and their cleanup is left to the storage retention policy.
"""

import json
import logging
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coachtally.errors import NotPublishedError
from coachtally.operators.ordering import last_per_key
from coachtally.operators.skew import num_shuffle_partitions
from coachtally.sources import storage
from coachtally.sources.buckets import read_bucketed, write_bucketed
from coachtally.sources.schemas import to_ddl

log = logging.getLogger(__name__)

TOMBSTONE_COLUMN = "_removed"
# Lookups of up to this many keys use an IN filter, so Spark can skip files with no matching keys.
_MAX_FILTER_KEYS = 1_000
# Compaction writes a new snapshot once this fraction of the rows has changed.
_MAX_STALE_FRACTION = 0.25


class KeyedTable:
    """A versioned table stored in a folder. Concurrent writers are not supported.

    Args:
        keys: The primary key columns. They must not be null.
        compact_after: The number of change sets that triggers compaction. It bounds the
            merge-on-read overhead relative to a plain scan.
        bucketed: Whether to bucket a new table by its first key column. Snapshots can then be
            read and joined without a shuffle, and small key lookups avoid a full scan.
        whole_groups: Whether every upsert contains all rows for each first-key value it includes.
            If so, that column alone identifies a bucketed snapshot's replaced rows, in one scan.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        compact_after: int = 16,
        bucketed: bool = False,
        whole_groups: bool = False,
    ):
        self.spark = spark
        self.folder = folder
        self.keys = list(keys)
        self.compact_after = compact_after
        self.bucketed = bucketed
        self.whole_groups = whole_groups

    def latest_version(self) -> int | None:
        """Return the latest committed version, or None if there is none."""
        versions = [self._newest(kind) for kind in ("snapshots", "changes")]
        return max(
            (version for version in versions if version is not None), default=None
        )

    def has_version(self, version: int) -> bool:
        """Return whether the given version, or a later one, is committed."""
        latest = self.latest_version()
        return latest is not None and latest >= version

    def upsert(self, rows: DataFrame, version: int | None = None) -> None:
        """Insert or update rows, which must be unique by key. The first call creates the table.

        A row whose optional `TOMBSTONE_COLUMN` is true deletes its key instead. Pass the batch id
        as `version` for idempotent writes: a batch that is already committed is skipped.
        """
        latest = self.latest_version()
        if version is None:
            version = 0 if latest is None else latest + 1
        elif latest is not None and latest >= version:
            return
        if TOMBSTONE_COLUMN not in rows.columns:
            rows = rows.withColumn(TOMBSTONE_COLUMN, F.lit(False))
        if latest is None:
            rows = _drop_tombstones(rows)
            num_buckets = num_shuffle_partitions(rows) if self.bucketed else None
            layout = json.dumps([to_ddl(dict(rows.dtypes)), num_buckets])
            storage.write_text_file(self.spark, f"{self.folder}/_LAYOUT", layout)
            self._write(rows, "snapshots", version)
            return
        self._write(rows, "changes", version)
        base_version = self._newest("snapshots")
        if len(self._sets_between(base_version, version)) >= self.compact_after:
            compacted = self.changes_since(base_version)
            if (
                compacted.count()
                < _MAX_STALE_FRACTION * self._snapshot(base_version).count()
            ):
                self._write(compacted, "folded", version)
            else:
                self._write(self.read(), "snapshots", version)

    def read(
        self, version: int | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Read the table as of a version, defaulting to the latest.

        Args:
            among: Return only rows that match this DataFrame on the key columns it contains. It
                must include the first key column.
        """
        base_version = self._newest("snapshots", version)
        if base_version is None:
            raise NotPublishedError(f"no complete version of {self.folder}")
        filter_by_keys = (lambda df: df) if among is None else self._matching(among)
        snapshot = filter_by_keys(self._snapshot(base_version))
        change_sets = self._sets_between(base_version, version)
        if not change_sets:
            return snapshot
        changes = filter_by_keys(self._read_sets(change_sets))
        upserts = _drop_tombstones(self._last_of(changes, len(change_sets)))
        return (
            self._untouched(snapshot, changes)
            .unionByName(upserts)
            .select(snapshot.columns)
        )

    def changes(self, version: int) -> DataFrame:
        """Return one upsert's change set, with `TOMBSTONE_COLUMN`. The initial load has none."""
        if not self._is_complete("changes", version):
            raise NotPublishedError(
                f"no complete changes of version {version} in {self.folder}"
            )
        return self._read_sets([("changes", version)]).drop("_version")

    def changes_since(self, version: int) -> DataFrame:
        """Return the last change per key after `version`, which must not be the latest version."""
        change_sets = self._sets_between(version, None)
        return self._last_of(self._read_sets(change_sets), len(change_sets))

    def _untouched(self, snapshot: DataFrame, changes: DataFrame) -> DataFrame:
        changed_keys = changes.select(self.keys)
        bucket_col = self.keys[0]
        if len(self.keys) == 1 or not self.bucketed:
            return snapshot.join(changed_keys, self.keys, "left_anti")
        # Bucketing only helps joins on the first key, so use it to find most unchanged rows.
        changed_groups = changed_keys.select(bucket_col).distinct()
        if self.whole_groups:
            # Null keys never match in a join, so rows with a null key are never replaced.
            not_null = [snapshot[key].isNotNull() for key in self.keys[1:]]
            return snapshot.join(
                changed_groups,
                [snapshot[bucket_col] == changed_groups[bucket_col], *not_null],
                "left_anti",
            )
        candidates = snapshot.join(changed_groups, bucket_col, "left_semi")
        return snapshot.join(changed_groups, bucket_col, "left_anti").unionByName(
            candidates.join(changed_keys, self.keys, "left_anti")
        )

    def _matching(self, among: DataFrame) -> Callable[[DataFrame], DataFrame]:
        keys = [key for key in self.keys if key in among.columns]
        values = [
            row[0]
            for row in among.select(keys[0]).distinct().take(_MAX_FILTER_KEYS + 1)
        ]
        prefilter = (
            F.col(keys[0]).isin(values)
            if len(values) <= _MAX_FILTER_KEYS
            else F.lit(True)
        )
        lookup_keys = among.select(keys).distinct()

        def filter_by_keys(rows: DataFrame) -> DataFrame:
            return (
                rows.filter(prefilter)
                .join(lookup_keys, keys, "left_semi")
                .select(rows.columns)
            )

        return filter_by_keys

    def _last_of(self, changes: DataFrame, num_change_sets: int) -> DataFrame:
        latest = (
            last_per_key(changes, self.keys, ["_version"])
            if num_change_sets > 1
            else changes
        )
        return latest.drop("_version")

    def _snapshot(self, version: int) -> DataFrame:
        (schema, num_buckets), path = self._layout(), self._path("snapshots", version)
        if num_buckets:
            return read_bucketed(self.spark, path, schema, self.keys[0], num_buckets)
        return self.spark.read.schema(schema).parquet(path)

    def _read_sets(self, change_sets: list[tuple[str, int]]) -> DataFrame:
        reader = self.spark.read.schema(
            f"{self._layout()[0]}, {TOMBSTONE_COLUMN} boolean"
        )
        dfs = (
            reader.parquet(self._path(*s)).withColumn("_version", F.lit(s[1]))
            for s in change_sets
        )
        return reduce(DataFrame.union, dfs)

    def _layout(self) -> tuple[str, int | None]:
        """Return the schema and bucket count, both fixed by the first write."""
        return json.loads(storage.read_text_file(self.spark, f"{self.folder}/_LAYOUT"))

    def _path(self, kind: str, version: int) -> str:
        return f"{self.folder}/{kind}/_version={version}"

    def _write(self, rows: DataFrame, kind: str, version: int) -> None:
        """Write a version, replacing any partial output from a failed attempt."""
        path = self._path(kind, version)
        num_buckets = self._layout()[1]
        if num_buckets and kind == "snapshots":
            write_bucketed(rows, path, self.keys[0], num_buckets)
        else:
            storage.write_table(rows, path)
        log.info("committed %s", path)

    def _started(self, kind: str, max_version: int | None) -> list[int]:
        """List the stored versions of one kind, committed or not, in descending order."""
        names = storage.list_child_names(
            self.spark, f"{self.folder}/{kind}", prefix="_version="
        )
        versions = (int(name.removeprefix("_version=")) for name in names)
        return sorted(
            (v for v in versions if max_version is None or v <= max_version),
            reverse=True,
        )

    def _is_complete(self, kind: str, version: int) -> bool:
        return storage.is_committed(self.spark, self._path(kind, version))

    def _newest(self, kind: str, max_version: int | None = None) -> int | None:
        return next(
            (v for v in self._started(kind, max_version) if self._is_complete(kind, v)),
            None,
        )

    def _sets_between(
        self, base_version: int, max_version: int | None
    ) -> list[tuple[str, int]]:
        """Return the fewest change sets needed to advance from `base_version` to `max_version`."""
        change_sets = []
        compacted_version = self._newest("folded", max_version)
        if (
            compacted_version is not None
            and self._newest("snapshots", compacted_version) == base_version
        ):
            change_sets, base_version = [
                ("folded", compacted_version)
            ], compacted_version
        later_versions = (
            v for v in self._started("changes", max_version) if v > base_version
        )
        return change_sets + [
            ("changes", v) for v in later_versions if self._is_complete("changes", v)
        ]


def _drop_tombstones(rows: DataFrame) -> DataFrame:
    return rows.filter(~F.col(TOMBSTONE_COLUMN)).drop(TOMBSTONE_COLUMN)
