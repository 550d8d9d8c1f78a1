"""Tiled pairwise comparison within groups that are too large for a single task."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coachtally.operators.joins import lookup_join
from coachtally.operators.skew import num_shuffle_partitions
from coachtally.sources.storage import materialize


def assign_self_join_tiles(
    rows: DataFrame,
    group_column: str,
    id_column: str,
    group_size: Column,
    block_size: int,
) -> DataFrame:
    """Assign rows to tiles for a per-group self-join, then partition and sort by `tile`.

    Each group is hashed into blocks of about `block_size` rows. A tile holds one or two blocks, so
    every pair of rows in a group shares a tile; `block` distinguishes the tile's two sides. A small
    group forms a single tile, and its rows are not replicated.
    """
    num_blocks = F.ceil(group_size / block_size)
    return (
        rows.withColumn("block", F.pmod(F.xxhash64(id_column), num_blocks))
        .withColumn("facing", F.explode(F.sequence(F.lit(0), num_blocks - 1)))
        .withColumn(
            "tile",
            F.xxhash64(
                group_column, F.least("block", "facing"), F.greatest("block", "facing")
            ),
        )
        .drop("facing")
        .repartition(num_shuffle_partitions(rows), "tile")
        .sortWithinPartitions("tile")
    )


def assign_cross_join_tiles(
    left: DataFrame,
    right: DataFrame,
    group_column: str,
    id_column: str,
    block_size: int,
) -> DataFrame:
    """Assign rows to tiles so that each `left`/`right` pair in a group shares exactly one tile.

    A tile holds one block from each input; `side` is 0 for `left` and 1 for `right`. Both inputs
    are scanned more than once, and columns missing from either are filled with nulls.
    """
    combined = left.withColumn("side", F.lit(0)).unionByName(
        right.withColumn("side", F.lit(1)), allowMissingColumns=True
    )
    side, num_blocks = F.col("side"), F.col("blocks")
    blocks_per_side = F.array(
        *(F.ceil(F.count_if(side == side_id) / block_size) for side_id in (0, 1))
    )
    block_counts = (
        combined.groupBy(group_column)
        .agg(blocks_per_side.alias("blocks"))
        .filter(F.array_min(num_blocks) > 0)
    )
    block_pair = F.when(side == 0, F.array("block", "facing")).otherwise(
        F.array("facing", "block")
    )
    return (
        lookup_join(
            combined,
            materialize(block_counts, "tile-counts"),
            group_column,
            row_id=id_column,
        )
        .withColumn("block", F.pmod(F.xxhash64(id_column), num_blocks[side]))
        .withColumn("facing", F.explode(F.sequence(F.lit(0), num_blocks[1 - side] - 1)))
        .withColumn("tile", F.xxhash64(group_column, block_pair))
        .drop("blocks", "block", "facing")
        .repartition(num_shuffle_partitions(combined), "tile")
        .sortWithinPartitions("tile")
    )
