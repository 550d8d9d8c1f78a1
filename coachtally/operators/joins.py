"""Skew-aware joins that match the result of a plain join without sending a hot key to one task.

Adaptive query execution (AQE) splits skewed partitions for some joins, but not for full outer
joins or when one side comes directly from an aggregation on the join key. The reports need both,
so hot keys are salted here: their rows are distributed across salt buckets, and the matching rows
on the other side are replicated to every bucket.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from coachtally.operators.columns import (
    insert_column,
    quoted,
    suffix_overlapping_columns,
)
from coachtally.operators.skew import (
    HOT_KEY_MIN_ROWS,
    MAX_HOT_KEYS,
    all_salts,
    fits_broadcast,
    hot_key_hashes,
    row_salt,
    num_shuffle_partitions,
)

_MAX_PAIRS_PER_TASK = 100_000


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    row_id: str | None = None,
    spread_by: Sequence[str] = (),
    sized_like: DataFrame | None = None,
    probe: DataFrame | None = None,
    probe_rows: str | None = None,
) -> DataFrame:
    """Join a fact table to a lookup table that has one or a few rows per key.

    The lookup is broadcast if it is small enough. Otherwise both sides are shuffled, with the hot
    keys of `facts` salted.

    Args:
        how: "inner", "left", "left_semi" or "left_anti".
        row_id: A unique column of `facts`, used to derive the salt.
        spread_by: Columns to salt by when there is no `row_id`. They should vary within a key.
        sized_like: A materialized table known to be at least as large as the lookup. Its size is
            checked instead, since Spark cannot estimate the size of a join result.
        probe: A materialized table with the keys of `facts`, used to detect hot keys. Without
            it, detection evaluates `facts` an extra time.
        probe_rows: If `probe` is aggregated, its column holding the row counts of `facts`.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup join cannot be of type {how!r}")
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(lookup if sized_like is None else sized_like):
        return facts.join(F.broadcast(lookup), keys, how)

    # A stream can't be scanned for hot keys up front. Its batches are bounded, and AQE splits them.
    probe = facts if probe is None else probe
    hot_hashes = [] if probe.isStreaming else hot_key_hashes(probe, keys, probe_rows)
    if not hot_hashes:
        return facts.join(lookup, keys, how)

    num_salts = num_shuffle_partitions(facts)
    fields = facts.schema.toNullable()
    key_hash = F.xxhash64(*(F.col(key).try_cast(fields[key].dataType) for key in keys))
    is_hot = key_hash.isin(hot_hashes)
    salt = row_salt(num_salts, row_id, spread_by)
    salted_facts = facts.withColumn("_lane", F.when(is_hot, salt).otherwise(0))
    replicated_lookup = lookup.withColumn(
        "_lane", F.explode(F.when(is_hot, all_salts(num_salts)).otherwise(all_salts(1)))
    )
    return salted_facts.join(replicated_lookup, [*keys, "_lane"], how).drop("_lane")


def join_group_summary(
    rows: DataFrame,
    summary: DataFrame,
    key: str,
    suffixes: tuple[str, str] = ("_x", "_y"),
    *,
    row_id: str | None = None,
) -> DataFrame:
    """Left join a per-key summary. The key comes first and overlapping columns get suffixes."""
    rows, summary = suffix_overlapping_columns(rows, summary, key, suffixes)
    return lookup_join(rows, summary, key, "left", row_id=row_id)


def with_group_max(
    rows: DataFrame, key: str, value: str, name: str, **options
) -> DataFrame:
    """Add a column with the maximum `value` per key. Rows with a null key get null.

    A window would sort all rows of a key in one task, whereas `groupBy` aggregates map-side first.
    `options` are passed to `lookup_join`.
    """
    maxima = rows.groupBy(key).agg(F.max(value).alias(name))
    joined = lookup_join(rows, maxima, key, "left", spread_by=[value], **options)
    return joined.select(*map(quoted, rows.columns), name)


def recode(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace exact matches using an `(old, new)` mapping table, leaving other values unchanged."""
    joined = lookup_join(df, mapping.toDF(column, "_recoded"), column, "left")
    recoded = joined.withColumn(column, F.coalesce("_recoded", column))
    return recoded.select(*map(quoted, df.columns))


def outer_join_on_key(key: str, *dfs: DataFrame) -> DataFrame:
    """Full outer join DataFrames that each have one row per key."""
    return reduce(lambda acc, df: acc.join(df, key, "full"), dfs)


def attach_column(
    df: DataFrame, series: DataFrame, key: str, position: int
) -> DataFrame:
    """Left join `series` and insert its value column at `position`. Unmatched keys get null."""
    (name,) = [column for column in series.columns if column != key]
    joined = df.join(series.withColumnRenamed(name, "_attached"), key, "left")
    reordered = joined.select(*map(quoted, df.columns), "_attached")
    return insert_column(reordered, position, name, F.col("_attached")).drop(
        "_attached"
    )


def merge(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str = "full",
    *,
    null_keys_match: bool = True,
    suffixes: tuple[str, str] = ("_x", "_y"),
) -> DataFrame:
    """Run a many-to-many join; duplicate keys produce the Cartesian product of their rows.

    For the keys that produce the most rows, the larger side is salted and the other is replicated
    to every salt bucket. The result has the key, then the left columns, then the right columns.

    Args:
        how: "full", which preserves all rows from both sides, or "inner".
        null_keys_match: Whether null keys match each other.
    """
    if how not in ("full", "inner"):
        raise ValueError(f"a merge cannot be of type {how!r}")
    left, right = suffix_overlapping_columns(left, right, key, suffixes)
    skewed_keys = _find_skewed_keys(left, right, key)
    skewed_left = [row.key for row in skewed_keys if row.on_left >= row.on_right]
    skewed_right = [row.key for row in skewed_keys if row.on_left < row.on_right]
    if not null_keys_match:
        # Null keys match nothing, so salt them on both sides and replicate them on neither.
        skewed_left = [*skewed_left, None]
        skewed_right = [*skewed_right, None]
    salted_left = _salt_keys(left, key, dealt=skewed_left, copied=skewed_right)
    salted_right = _salt_keys(right, key, dealt=skewed_right, copied=skewed_left)
    if sum(row.on_left * row.on_right for row in skewed_keys) > _MAX_PAIRS_PER_TASK:
        # AQE sizes tasks by their input and would otherwise coalesce the salted partitions.
        num_partitions = num_shuffle_partitions(left)
        salted_left, salted_right = (
            df.repartition(num_partitions, "_key", "_lane")
            for df in (salted_left, salted_right)
        )

    left_key = F.col(f"l.{quoted(key)}")
    right_key = F.col(f"r.{quoted(key)}")
    join_conditions = [
        F.col(f"l.{name}") == F.col(f"r.{name}") for name in ("_key", "_lane")
    ]
    if not null_keys_match:
        join_conditions.append(left_key.isNotNull())
    joined = salted_left.alias("l").join(salted_right.alias("r"), join_conditions, how)

    # A replicated row always matches in some salt bucket, so drop its unmatched replicas.
    is_matched = F.col("l._lane").isNotNull() & F.col("r._lane").isNotNull()
    return joined.filter(is_matched | ~F.coalesce("l._copied", "r._copied")).select(
        F.coalesce(left_key, right_key).alias(key),
        *(f"l.{quoted(name)}" for name in left.columns if name != key),
        *(f"r.{quoted(name)}" for name in right.columns if name != key),
    )


def _find_skewed_keys(left: DataFrame, right: DataFrame, key: str) -> list[Row]:
    """Return the keys that produce the most joined rows, with row counts `on_left` and `on_right`.

    The larger side must have at least as many rows as there are salt buckets, so replicas never
    outnumber the output rows.
    """
    all_keys = left.select(
        F.col(quoted(key)).alias("key"), F.lit(True).alias("is_left")
    ).union(right.select(quoted(key), F.lit(False)))
    is_left = F.col("is_left")
    output_count = F.greatest("on_left", F.lit(1.0)) * F.greatest(
        "on_right", F.lit(1.0)
    )
    return (
        all_keys.groupBy("key")
        .agg(
            F.count_if(is_left).alias("on_left"), F.count_if(~is_left).alias("on_right")
        )
        .filter(F.greatest("on_left", "on_right") >= num_shuffle_partitions(left))
        .filter(output_count >= HOT_KEY_MIN_ROWS)
        .orderBy(output_count.desc())
        .take(MAX_HOT_KEYS)
    )


def _salt_keys(df: DataFrame, key: str, dealt: list, copied: list) -> DataFrame:
    """Add a salt (`_lane`), a replica flag (`_copied`) and a null-safe struct join key (`_key`).

    Keys in `dealt` are salted, and keys in `copied` are replicated to every salt bucket. Keys in
    neither list get salt 0, and keys in both are only salted.
    """
    num_salts = num_shuffle_partitions(df)
    is_salted = _null_safe_isin(key, dealt)
    salt = F.when(
        is_salted, row_salt(num_salts, spread_by=list(map(quoted, df.columns)))
    )
    salted_df = df.withColumns(
        {
            "_lane": salt.otherwise(0),
            "_copied": _null_safe_isin(key, copied) & ~is_salted,
        }
    )
    salts = F.when(F.col("_copied"), all_salts(num_salts)).otherwise(F.array("_lane"))
    return salted_df.withColumn("_lane", F.explode(salts)).withColumn(
        "_key", F.struct(quoted(key))
    )


def _null_safe_isin(key: str, values: list) -> Column:
    """Check whether the key is in `values`, where None matches a null key. Never returns null."""
    column = F.col(quoted(key))
    in_values = column.isin([value for value in values if value is not None])
    return F.when(column.isNull(), None in values).otherwise(in_values)
