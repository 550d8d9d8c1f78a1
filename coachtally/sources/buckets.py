"""Read and write bucketed Parquet tables by path.

Joins on the bucket key avoid shuffling the table, and filters on it allow bucket pruning.
Spark keeps bucketing metadata only in its catalog, so each directory is temporarily registered
as an external table. Dropping that table does not delete the files.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from coachtally.operators.columns import quoted
from coachtally.sources.storage import qualify_path, claim_and_archive_path


def write_bucketed(rows: DataFrame, path: str, key: str, num_buckets: int) -> None:
    """Write one file per bucket, sorted by `key`, replacing any previous output."""
    spark = rows.sparkSession
    writer = (
        rows.repartition(num_buckets, key).write.bucketBy(num_buckets, key).sortBy(key)
    )
    writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
    with _temporary_table_name(spark) as name:
        writer.saveAsTable(
            name,
            "parquet",
            path=qualify_path(spark, claim_and_archive_path(spark, path)),
        )


def read_bucketed(
    spark: SparkSession, path: str, schema: str, key: str, num_buckets: int
) -> DataFrame:
    """Read a table written by `write_bucketed`. The key and bucket count must match the write."""
    location = qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    with _temporary_table_name(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} ({schema}) USING parquet "
            f"CLUSTERED BY ({quoted(key)}) INTO {num_buckets} BUCKETS LOCATION '{location}'"
        )
        return spark.table(name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    name = f"coachtally_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
