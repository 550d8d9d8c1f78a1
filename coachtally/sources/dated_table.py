"""An append-only Parquet table that supports reading selected days without a full scan.

It holds state for jobs that must retain every row indefinitely. A state store would keep all those
rows on the executors' disks; with this table, a batch reads only the days it has rows for.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coachtally.functions.dates import to_day
from coachtally.operators.columns import quoted
from coachtally.sources import storage
from coachtally.sources.schemas import empty_table

# Date keys are yyyymmdd integers and month keys are yyyymm. Rows with a null date are hashed
# across keys 0-99 (month 0), so deduplication doesn't compare each against all the others.
NULL_DATE_KEY = 0


def to_date_key(moment: Column | str) -> Column:
    """Convert a timestamp to a date key such as 20181015, or `NULL_DATE_KEY` if it is null."""
    day = to_day(moment)
    return F.coalesce(
        F.year(day) * 10_000 + F.month(day) * 100 + F.day(day), F.lit(NULL_DATE_KEY)
    )


def days_in(rows: DataFrame, moment: str, before: int = 0, after: int = 0) -> list[int]:
    """Collect the distinct date keys in `rows`, padded by `before` and `after` days.

    The result has at most one entry per calendar day, so it is safe to collect to the driver.
    """
    offsets = F.explode(F.sequence(F.lit(-before), F.lit(after)))
    days = (
        rows.select(to_day(moment).alias("day")).distinct().withColumn("shift", offsets)
    )
    date_keys = days.select(to_date_key(F.date_add("day", "shift"))).distinct()
    return [row[0] for row in date_keys.collect()]


class DatePartitionedTable:
    """A table partitioned by the month of a timestamp column, with each file sorted by day."""

    def __init__(
        self, spark: SparkSession, folder: str, schema: StructType, timestamp_col: str
    ):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.dated_by = timestamp_col

    def read(self, date_keys: Collection[int] | None = None) -> DataFrame:
        """Read the rows for the given date keys, or all rows if `date_keys` is None."""
        partitions = storage.list_child_names(self.spark, self.folder, prefix="month=")
        if date_keys is not None:
            partitions = sorted(
                {f"month={key // 100}" for key in date_keys}.intersection(partitions)
            )
        if not partitions:
            return empty_table(self.spark, self.schema)
        reader = self.spark.read.schema(
            StructType([*self.schema]).add("_day", "integer")
        )
        df = reader.parquet(*(f"{self.folder}/{partition}" for partition in partitions))
        if date_keys:
            df = df.filter(f"_day IN ({', '.join(map(str, date_keys))})")
        return df.select(*map(quoted, self.schema.names))

    def append(self, rows: DataFrame) -> None:
        """Append rows, range-partitioning to limit the file count and split skewed days."""
        (
            rows.withColumn("_day", self._stored_day())
            .withColumn("month", F.floor(F.col("_day") / 100))
            .repartitionByRange("_day", F.hash(*map(quoted, rows.columns)))
            .sortWithinPartitions("month", "_day")
            .write.mode("append")
            .partitionBy("month")
            .parquet(self.folder)
        )

    def append_new(self, rows: DataFrame) -> None:
        """Deduplicate rows and append those not already stored, making batch replays idempotent."""
        incoming = rows.distinct().alias("arrived")
        date_keys = [
            row[0] for row in rows.select(self._stored_day()).distinct().collect()
        ]
        existing = self.read(date_keys).alias("stored")
        join_conditions = [
            F.col(f"arrived.{name}").eqNullSafe(F.col(f"stored.{name}"))
            for name in map(quoted, self.schema.names)
        ]
        self.append(incoming.join(existing, join_conditions, "left_anti"))

    def _stored_day(self) -> Column:
        salt = F.pmod(F.hash(*map(quoted, self.schema.names)), F.lit(100))
        return to_date_key(self.dated_by) + F.when(
            F.isnull(self.dated_by), salt
        ).otherwise(0)
