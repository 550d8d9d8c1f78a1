"""Hot key detection and salting for skewed data.

A walk-in customer, a group session or a null id can account for a third of a table. These helpers
affect only how work is distributed across tasks, never the results.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Any key outside the top 1,000 accounts for at most 0.1% of the rows.
MAX_HOT_KEYS = 1_000
HOT_KEY_MIN_ROWS = 500
SAMPLE_FRACTION = 0.01


def num_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the table's estimated size is within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(size_bytes)) <= threshold


def hot_key_hashes(
    df: DataFrame,
    keys: Sequence[str],
    rows: str | None = None,
    min_rows: int = HOT_KEY_MIN_ROWS,
) -> list[int]:
    """Sample `df` and return the `xxhash64` values of its most frequent keys, up to `MAX_HOT_KEYS`.

    Hashing avoids special handling for composite and null keys. If `df` is pre-aggregated, `rows`
    names the column that holds the number of underlying rows. Keys with an estimated row count
    below `min_rows` are excluded.
    """
    expected_samples = (F.col(rows) if rows else F.lit(1)) * SAMPLE_FRACTION
    hot_keys = (
        df.filter(F.rand(0) < expected_samples)
        .groupBy(F.xxhash64(*keys).alias("key_hash"))
        .agg(F.sum(F.greatest(expected_samples, F.lit(1))).alias("probed"))
        .filter(F.col("probed") >= min_rows * SAMPLE_FRACTION)
        .orderBy(F.desc("probed"))
        .take(MAX_HOT_KEYS)
    )
    return [row.key_hash for row in hot_keys]


def row_salt(
    num_salts: int, row_id: str | None = None, spread_by: Sequence[str] = ()
) -> Column:
    """Return a per-row salt in `[0, num_salts)` that is stable across task retries.

    The salt is a hash of `row_id` if given. Rows without an id may be identical, so their input
    partition id is added to a hash of `spread_by` instead. Neither method depends on row order.
    """
    if row_id is not None:
        return F.pmod(F.hash(row_id), F.lit(num_salts))
    row_hash = F.hash(F.lit(0), *spread_by).cast("bigint")
    return F.pmod(row_hash + F.spark_partition_id(), F.lit(num_salts)).cast("int")


def all_salts(num_salts: int) -> Column:
    """Return an array of every salt that `row_salt` can produce."""
    return F.sequence(F.lit(0), F.lit(num_salts - 1))
