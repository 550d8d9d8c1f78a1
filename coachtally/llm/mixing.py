"""Mix sources to target weights by systematic sampling, using only DataFrame operations.

Each source gets a target size. A cumulative sum of expected copies, shifted by one random offset,
assigns each document an interval, and the document is emitted once per integer in that interval.
Its copy count is therefore the expected value rounded up or down. Documents are ordered by size,
which keeps each source's output within one document's size of its target.

Prefix sums are built from counts per size and hash bucket (`lane`), so no source needs a
single-task sort.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coachtally.llm.expressions import uniform, word_count
from coachtally.operators.columns import quoted
from coachtally.operators.skew import num_shuffle_partitions
from coachtally.sources.storage import materialize

Weights = Sequence[float] | Mapping[str | None, float]
# Expected copies are fixed-point numbers, so that their sums are exact and reproducible.
_COPIES_TYPE = "decimal(21, 15)"
_ROW_COUNT_TYPE = "decimal(15, 0)"


def source_targets(
    source_sizes: DataFrame, weights: Weights, share: float, max_epochs: float
) -> DataFrame:
    """Add a `target` column to `(source, source_size)` rows, one per source.

    A budget of `share` times the total size is allocated by weight. Each target is capped at
    `max_epochs` times its source's size, and the excess is redistributed until no cap is exceeded.
    The rows are ranked in an unpartitioned window, which scales up to millions of sources.

    Args:
        weights: A mapping from source to weight, where missing sources get 0; or a list that is
            cycled over the sources in code-point order, null last.
    """
    if isinstance(weights, Mapping):
        cases = (
            F.when(F.col("source").eqNullSafe(key), float(w))
            for key, w in weights.items()
        )
        weight = F.coalesce(*cases, F.lit(0.0))
    else:
        position = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
        weight = F.lit([float(w) for w in weights])[position % len(weights)]
    weighted = source_sizes.withColumns(
        {"weight": weight, "cap": F.col("source_size") * float(max_epochs)}
    )

    # Water-filling: assume only the sources that saturate before this one are capped, and compute
    # the others' allocation per unit of weight. The true level is the maximum of these candidates.
    saturation_window = Window.orderBy(
        F.try_divide("cap", "weight").asc_nulls_last(), "source"
    )
    full_window = saturation_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    remaining_budget = share * F.sum("source_size").over(
        full_window
    ) - _exclusive_prefix_sum(F.col("cap"), saturation_window)
    remaining_weight = F.sum("weight").over(full_window) - _exclusive_prefix_sum(
        F.col("weight"), saturation_window
    )
    candidate_level = F.when(
        F.col("weight") > 0, F.try_divide(remaining_budget, remaining_weight)
    )
    level = F.zeroifnull(F.max("guess").over(full_window))
    return weighted.withColumn("guess", candidate_level).select(
        "source", "source_size", F.least("cap", level * F.col("weight")).alias("target")
    )


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: float = 4.0,
    *,
    seed: int = 0,
    size: Column | None = None,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Return each input row as a `row` struct, with `size`, `source_size`, `target` and `copies`.

    See `source_targets` for the targets. Null is treated as its own source, and duplicate rows as
    separate documents. A null size counts as 0; a source of size 0 gets no copies. The plan depends
    on the rows and the seed, not on partitioning, except for which row gets an extra copy when
    several have the same source, size and id.

    Args:
        size: The document size measure to allocate; defaults to the word count of `text`.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(*weight_values, share) < 0 or not 0 <= max_epochs < 1e6:
        raise ValueError(
            "need weights and a share of 0 or more, and max_epochs below a million"
        )
    # Bucket by the high bits of the hash, so the order is the same for any number of buckets.
    id_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), quoted(id_column)), 1)
    bucket = F.shiftright(
        F.shiftright(id_hash, 31) * num_shuffle_partitions(documents), 32
    )
    rows = documents.select(
        F.struct(*map(quoted, documents.columns)).alias("row"),
        F.struct(F.col(quoted(source_column)).cast("string").alias("source")).alias(
            "key"
        ),
        F.zeroifnull(word_count("text") if size is None else size).alias("size"),
        id_hash.alias("draw"),
        bucket.alias("lane"),
    )
    cell_keys = ["key", "size", "lane"]
    cell_counts = materialize(rows.groupBy(cell_keys).count(), "mix-cells")
    cell_offsets = materialize(
        _compute_cell_offsets(cell_counts, weights, share, max_epochs, seed),
        "mix-starts",
    )

    row_number = (
        F.row_number()
        .over(Window.partitionBy(cell_keys).orderBy("draw"))
        .cast(_ROW_COUNT_TYPE)
    )
    interval_end = (F.col("rows_before") + row_number) * F.col("expected") + F.col(
        "offset"
    )
    copies = F.floor(interval_end) - F.floor(interval_end - F.col("expected"))
    return rows.join(cell_offsets, cell_keys).select(
        "row", "size", "source_size", "target", copies.cast("int").alias("copies")
    )


def mix(documents: DataFrame, weights: Weights, *settings, **options) -> DataFrame:
    """Return the mixed corpus, repeating each row unchanged by its `copies` from `plan_mix`."""
    plan = plan_mix(documents, weights, *settings, **options)
    return plan.select("row", F.explode(F.array_repeat(F.lit(0), "copies"))).select(
        "row.*"
    )


def _compute_cell_offsets(
    cell_counts: DataFrame, weights: Weights, share: float, max_epochs: float, seed: int
) -> DataFrame:
    """Add the per-source row offset and sampling parameters to each (source, size, lane) cell."""
    size_counts = cell_counts.groupBy("key", "size").agg(F.sum("count").alias("count"))
    source_sizes = size_counts.groupBy(F.col("key.source").alias("source")).agg(
        F.sum(F.col("size") * F.col("count")).alias("source_size")
    )
    source_params = source_targets(source_sizes, weights, share, max_epochs).select(
        F.struct("source").alias("key"),
        "source_size",
        "target",
        F.zeroifnull(F.try_divide("target", "source_size"))
        .cast(_COPIES_TYPE)
        .alias("expected"),
        uniform(seed, "source").cast(_COPIES_TYPE).alias("offset"),
    )
    # This window stays small: a source of n words has fewer than sqrt(2 n) + 1 distinct sizes.
    size_offset = _exclusive_prefix_sum(
        F.col("count"), Window.partitionBy("key").orderBy("size")
    )
    size_offsets = size_counts.select("key", "size", size_offset.alias("smaller")).join(
        source_params, "key"
    )
    bucket_offset = _exclusive_prefix_sum(
        F.col("count"), Window.partitionBy("key", "size").orderBy("lane")
    )
    return cell_counts.join(size_offsets, ["key", "size"]).withColumn(
        "rows_before", (F.col("smaller") + bucket_offset).cast(_ROW_COUNT_TYPE)
    )


def _exclusive_prefix_sum(value: Column, window) -> Column:
    return F.zeroifnull(
        F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1))
    )
