"""Read landing folders as streams and write streams with exactly-once semantics."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from coachtally.sources.keyed_table import KeyedTable
from coachtally.sources.schemas import to_ddl, empty_table, with_text_ids
from coachtally.sources.storage import (
    list_child_names,
    is_committed,
    make_folder,
    write_table,
)

BatchHandler = Callable[[DataFrame, int], None]

_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# The cluster may still be scaling up when a job starts.
_MIN_CLUSTER_PARTITIONS = 200


def read_landing_stream(
    spark: SparkSession, landing: str, table: str, *, max_files_per_batch: int = 10_000
) -> DataFrame:
    """Stream Parquet files recursively from a landing folder using the table's declared schema.

    Record ids are read as strings if the files present at startup store them as strings.
    """
    make_folder(spark, landing)
    files = spark.read.text(landing, recursiveFileLookup=True).inputFiles()
    file_dtypes = dict(spark.read.parquet(unquote(files[0])).dtypes) if files else {}
    return (
        spark.readStream.schema(to_ddl(with_text_ids(table, file_dtypes)))
        .options(recursiveFileLookup=True, maxFilesPerTrigger=max_files_per_batch)
        # By default, Spark skips files modified more than a week before the newest file.
        .option("maxFileAge", "36500d")
        .parquet(landing)
    )


@dataclass(frozen=True)
class SinkConfig:
    """The output location, checkpoint location and trigger of a streaming job.

    Attributes:
        trigger: Arguments for `DataStreamWriter.trigger`. By default a job processes all available
            data and stops; `{"processingTime": "5 minutes"}` keeps it running.
    """

    folder: str
    trigger: Mapping = field(default_factory=lambda: {"availableNow": True})

    @property
    def table_path(self) -> str:
        """The path of the job's output table."""
        return f"{self.folder}/table"

    def append_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Append a micro-batch idempotently: a retried batch overwrites its own partition."""
        write_table(rows, f"{self.table_path}/batch={batch_id}")

    def appended(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read all committed batches. Only the latest batch can be uncommitted."""
        batch_folders = list_child_names(spark, self.table_path, prefix="batch=")
        if not batch_folders:
            return empty_table(spark, schema)
        max_batch_id = max(int(name.removeprefix("batch=")) for name in batch_folders)
        if not is_committed(spark, f"{self.table_path}/batch={max_batch_id}"):
            max_batch_id -= 1
        reader = spark.read.schema(StructType([*schema]).add("batch", "long"))
        return (
            reader.parquet(self.table_path)
            .filter(F.col("batch") <= max_batch_id)
            .drop("batch")
        )

    def upsert(self, aggregate: DataFrame, keys: Sequence[str]) -> StreamingQuery:
        """Upsert an aggregate's updated rows into a `KeyedTable` on each micro-batch."""

        def upsert_batch(updates: DataFrame, batch_id: int) -> None:
            table = KeyedTable(updates.sparkSession, self.table_path, keys)
            if table.has_version(batch_id):
                # The batch is already written, but must still be evaluated to update the state store.
                updates.write.format("noop").mode("append").save()
            else:
                table.upsert(updates, batch_id)

        return self.for_each_batch(aggregate, upsert_batch)

    def for_each_batch(self, stream: DataFrame, handle: BatchHandler) -> StreamingQuery:
        """Call `handle` per micro-batch. It must be idempotent, as the last batch may be retried."""
        writer = (
            stream.writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**self.trigger)
            .foreachBatch(handle)
        )
        # The state partition count is fixed at a job's first start, so default to using all cores.
        sc = stream.sparkSession.sparkContext
        min_partitions = 1 if sc.master.startswith("local") else _MIN_CLUSTER_PARTITIONS
        shuffle_conf = {
            "spark.sql.shuffle.partitions": str(
                max(sc.defaultParallelism, min_partitions)
            )
        }
        with _use_default_conf(stream.sparkSession, _ROCKSDB_STATE_CONF | shuffle_conf):
            return writer.start()


@contextmanager
def _use_default_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys. A query keeps the config it started with."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
