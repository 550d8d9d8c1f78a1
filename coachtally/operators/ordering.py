"""Order-dependent operators that avoid sorting a hot key or a whole table in a single task."""

from collections import Counter
from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from coachtally.operators.columns import quoted
from coachtally.operators.skew import HOT_KEY_MIN_ROWS, num_shuffle_partitions
from coachtally.sources.storage import materialize

_SAMPLES_PER_RANGE = 50
# Large enough that even the smallest hot key has a few dozen rows to pick range boundaries from.
_SAMPLE_FRACTION = 0.05
# Range boundaries are serialized as JSON, which drops timestamp microseconds by default.
_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row when sorted ascending by `order_by`.

    Uses an aggregation, so each task shuffles only one row per key and streams are supported.
    `order_by` must break all ties that affect the result.
    """
    return _deduplicate_by_key(rows, keys, order_by, F.min_by)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Like `first_per_key`, but keep the last row."""
    return _deduplicate_by_key(rows, keys, order_by, F.max_by)


def _deduplicate_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    agg_func: Callable,
) -> DataFrame:
    value_columns = [quoted(name) for name in rows.columns if name not in keys]
    selected_row = agg_func(F.struct(*value_columns), F.struct(*order_by))
    deduplicated = (
        rows.groupBy(*keys)
        .agg(selected_row.alias("_chosen"))
        .select(*keys, "_chosen.*")
    )
    return deduplicated.select(*map(quoted, rows.columns))


def with_previous(
    rows: DataFrame,
    key: str,
    order_by: Sequence[str],
    value: Column,
    name: str,
    *,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Add the last non-null `value` from the preceding rows with the same key.

    Equivalent to `lag` if the value is never null; otherwise it is an as-of lookup. Most keys use
    a plain window. Hot keys are split into evenly sized ranges that are sorted independently, and
    the last non-null value is carried forward across ranges. The rows are scanned twice and
    shuffled once. Rows with a null key are dropped.

    Args:
        order_by: Columns that uniquely order the rows within a key.
        probe: A table with similar key and sort values that is cheaper to scan than `rows`.
    """
    boundaries = _Cuts.through_hot_keys(
        rows if probe is None else probe, [key, *order_by]
    )
    rows = rows.filter(F.col(key).isNotNull())
    if not boundaries:
        preceding_rows = _preceding_rows_frame(
            Window.partitionBy(key).orderBy(*order_by)
        )
        return rows.withColumn(name, F.last(value, True).over(preceding_rows))

    # Both branches below read every column of this shuffle, which lets Spark reuse the exchange.
    partitioned = rows.select(
        key,
        F.zeroifnull(
            F.when(boundaries.runs_through_key(), boundaries.range_number())
        ).alias("_range"),
        F.struct(*map(quoted, rows.columns), value.alias("_value")).alias("_row"),
    ).repartition(key, "_range")
    sort_columns = [F.col("_row")[column] for column in order_by]
    row_value = F.col("_row._value")
    last_value = F.max_by(
        "_row", F.when(row_value.isNotNull(), F.struct(*sort_columns))
    )["_value"]
    preceding_ranges = _preceding_rows_frame(Window.partitionBy(key).orderBy("_range"))
    carried_values = (
        partitioned.groupBy(key, "_range")
        .agg(
            last_value.alias("_ending"),
            F.bool_or(boundaries.runs_through_key()).alias("_is_cut"),
        )
        .filter("_is_cut")
        .select(
            key,
            "_range",
            F.last("_ending", True).over(preceding_ranges).alias("_carried"),
        )
    )
    preceding_rows = _preceding_rows_frame(
        Window.partitionBy(key, "_range").orderBy(*sort_columns)
    )
    return (
        partitioned.withColumn("_inside", F.last(row_value, True).over(preceding_rows))
        .join(carried_values, [key, "_range"], "left")
        .select("_row.*", F.coalesce("_inside", "_carried").alias(name))
        .drop("_value")
    )


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def with_row_index(rows: DataFrame, *keys: str, name: str = "row_label") -> DataFrame:
    """Prepend a consecutive zero-based row index, ordered by `keys`.

    Rows are range-partitioned and numbered in parallel, with each range offset by the total row
    count of the preceding ranges.
    """
    boundaries = _Cuts.of_table(rows, keys)
    bucketed = rows.withColumn("_range", boundaries.range_number())
    range_sizes = dict(bucketed.groupBy("_range").count().collect())
    offsets = list(
        accumulate(
            (range_sizes.get(index, 0) for index in range(len(boundaries))), initial=0
        )
    )
    local_index = F.row_number().over(Window.partitionBy("_range").orderBy(*keys)) - 1
    global_index = F.lit(offsets).cast("array<bigint>")[F.col("_range")] + local_index
    return bucketed.repartitionById(len(offsets), "_range").select(
        global_index.alias(name), *map(quoted, rows.columns)
    )


class _Cuts:
    """Boundaries that split a table into evenly sized ranges, about one per shuffle partition.

    `repartitionByRange` resamples its boundaries for every action. These are sampled once, so a
    row's range is stable across scans and task retries.
    """

    def __init__(self, table: DataFrame, columns: Sequence[str], boundaries: list[Row]):
        self._position = F.struct(*columns)
        self._key_hash = F.xxhash64(columns[0])
        self._type = ArrayType(table.select(*columns).schema)
        self._cuts = boundaries

    @classmethod
    def of_table(cls, table: DataFrame, columns: Sequence[str]) -> "_Cuts":
        return cls(
            table,
            columns,
            _collect_sorted_sample(table, columns)[
                _SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE
            ],
        )

    @classmethod
    def through_hot_keys(cls, table: DataFrame, columns: Sequence[str]) -> "_Cuts":
        """Compute boundaries only within hot keys of the first column, using a single scan."""
        sample = materialize(
            table.select(*columns).sample(_SAMPLE_FRACTION, seed=0), "probes"
        )
        sample_rows = _collect_sorted_sample(sample, columns)
        # Several ranges may hash to the same partition, so size each at half a partition.
        step = max(1, len(sample_rows) // (2 * num_shuffle_partitions(table)))
        hot_threshold = max(step, HOT_KEY_MIN_ROWS * _SAMPLE_FRACTION)
        key_counts = Counter(row.key_hash for row in sample_rows)
        return cls(
            table,
            columns,
            [
                row
                for row in sample_rows[::step]
                if key_counts[row.key_hash] >= hot_threshold
            ],
        )

    def __len__(self) -> int:
        return len(self._cuts)

    def runs_through_key(self) -> Column:
        """Check whether any boundary has the same key (first column) as the row."""
        return self._key_hash.isin({boundary.key_hash for boundary in self._cuts})

    def range_number(self) -> Column:
        """Return the number of boundaries at or before the row, using binary search."""
        as_json = "[" + ",".join(boundary.json for boundary in self._cuts) + "]"
        boundaries = F.sort_array(
            F.from_json(F.lit(as_json), self._type, _LOSSLESS_JSON_OPTIONS)
        )

        def advance(index: Column, step: Column) -> Column:
            candidate = index + step
            return F.when(
                F.get(boundaries, candidate - 1) <= self._position, candidate
            ).otherwise(index)

        steps = [1 << bit for bit in reversed(range(max(1, len(self).bit_length())))]
        return F.aggregate(F.lit(steps), F.lit(0), advance)


def _collect_sorted_sample(table: DataFrame, columns: Sequence[str]) -> list[Row]:
    """Collect a sorted sample of `columns`, with a few dozen rows per shuffle partition."""
    sample_size = num_shuffle_partitions(table) * _SAMPLES_PER_RANGE
    as_json = F.to_json(F.struct(*columns), _LOSSLESS_JSON_OPTIONS)
    return (
        table.select(*columns)
        .sample(min(1.0, sample_size / max(table.count(), 1)), seed=0)
        .orderBy(*columns)
        .select(as_json.alias("json"), F.xxhash64(columns[0]).alias("key_hash"))
        .take(2 * sample_size)
    )
