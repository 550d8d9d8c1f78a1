"""Backfill a streaming job from stored tables.

The tables are randomly split into a few deliveries, which are landed sequentially. The job is
restarted for each one, so a replay also exercises late-arriving data and checkpoint recovery.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from coachtally.sources import storage
from coachtally.sources.schemas import SCHEMAS
from coachtally.sources.tables import Source, read_validated_tables

NUM_DELIVERIES = 3
_SPLIT_MARKER = "_DEALT"


def replay(
    spark: SparkSession,
    source: Source,
    tables: Sequence[str],
    folder: str,
    process_available: Callable[[str], None],
    num_deliveries: int = NUM_DELIVERIES,
) -> None:
    """Land every source row once under `folder`, calling `process_available` after each delivery.

    `process_available` receives the landing folder. Delivered files are retained, so an interrupted
    or repeated replay resumes where it left off without delivering duplicates.
    """
    staging = f"{folder}/held"
    landing = f"{folder}/landing"
    marker = f"{folder}/{_SPLIT_MARKER}"
    if not storage.read_text_file(spark, marker):
        required_columns = {name: tuple(SCHEMAS[name]) for name in tables}
        source_tables = read_validated_tables(
            spark, source, required_columns, check_types=True
        )
        for seed, (name, df) in enumerate(source_tables.items()):
            random_bucket = F.floor(F.rand(seed) * num_deliveries)
            writer = df.withColumn("delivery", random_bucket).write.partitionBy(
                "delivery"
            )
            writer.parquet(storage.claim_and_archive_path(spark, f"{staging}/{name}"))
        storage.write_text_file(spark, marker, str(num_deliveries))

    for delivery in range(int(storage.read_text_file(spark, marker))):
        for name in tables:
            partition = f"{name}/delivery={delivery}"
            if storage.exists(spark, f"{staging}/{partition}"):
                storage.move(spark, f"{staging}/{partition}", f"{landing}/{partition}")
        process_available(landing)
