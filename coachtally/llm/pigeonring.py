"""Hamming-distance similarity join on 64-bit fingerprints, using the pigeonring principle.

The bits are split into a ring of `distance + 1` segments. If two fingerprints are within the
distance, there is a starting segment from which every chain of consecutive segments differs by at
most its proportional share of the distance (Qin and Xiao, "Pigeonring: A Principle for Faster
Thresholded Similarity Search", 2018). Chain prefixes provide the shuffle keys, longer chains prune
candidate pairs, and only the remaining pairs get a full distance check. There are no false negatives.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coachtally.llm.arrays import run_bounds, run_starts, union_sets
from coachtally.llm.batches import whole_groups
from coachtally.llm.tiles import assign_self_join_tiles
from coachtally.operators.joins import lookup_join
from coachtally.sources.storage import materialize

BITS = 64
_TARGET_RANDOM_COLLISIONS = 512
_BATCH_ROWS = 1 << 15


@dataclass(frozen=True)
class PigeonringConfig:
    """Segments, chains and error budgets for a maximum Hamming distance."""

    distance: int

    @property
    def segments(self) -> int:
        return self.distance + 1

    def budget(self, length: int) -> int:
        """Return the maximum number of differing bits allowed in a chain of `length` segments."""
        return length * self.distance // self.segments

    def chain(self, start: int, length: int) -> list[int]:
        """Return the bit positions of `length` consecutive segments, beginning at `start`."""
        start_bit, end_bit = (
            segment * BITS // self.segments for segment in (start, start + length)
        )
        return [bit % BITS for bit in range(start_bit, end_bit)]

    def keys(self, length: int) -> list[tuple[int, list[int]]]:
        """Return `(start, bits)` blocking keys. Any pair within budget matches on at least one.

        As each segment is added, the chain bits not yet in the key are split round-robin into
        `budget + 1` parts, so at least one part must match exactly.
        """
        keys = [(start, []) for start in range(self.segments)]
        for prefix_length in range(1, length + 1):
            num_parts = self.budget(prefix_length) + 1
            keys = [
                (
                    start,
                    key_bits
                    + [
                        b for b in self.chain(start, prefix_length) if b not in key_bits
                    ][i::num_parts],
                )
                for start, key_bits in keys
                for i in range(num_parts)
            ]
        return keys

    def key_length(self, num_fingerprints: int) -> int:
        """Return the shortest chain length that keeps buckets small (at least 2, where possible)."""
        length = min(2, self.segments)
        while length < min(self.segments, 5):
            if (
                num_fingerprints >> min(len(bits) for _, bits in self.keys(length))
                <= _TARGET_RANDOM_COLLISIONS
            ):
                break
            length += 1
        return length


def find_spanning_edges(
    fingerprints: DataFrame,
    config: PigeonringConfig,
    key_length: int,
    block_rows: int = 2048,
) -> DataFrame:
    """Return `(one, other)` edges between distinct `fingerprint`s, spanning all close pairs.

    The edges give the same connected components as the full set of close pairs. Each task emits a
    spanning forest of its matches, so output grows linearly with the size of a near-duplicate
    cluster. Buckets larger than `block_rows` are compared in tiles.
    """
    keys = [
        F.struct(
            F.xxhash64(
                F.lit(key_index), F.col("fingerprint").bitwiseAND(_bitmask(bits))
            ).alias("bucket"),
            F.lit(start).alias("start"),
        )
        for key_index, (start, bits) in enumerate(config.keys(key_length))
    ]
    bucketed = fingerprints.select("fingerprint", F.inline(F.array(*keys)))
    skewed_buckets = (
        bucketed.groupBy("bucket").count().filter(F.col("count") > block_rows)
    )
    with_counts = lookup_join(
        bucketed,
        materialize(skewed_buckets, "crowded-buckets"),
        "bucket",
        "left",
        row_id="fingerprint",
    )
    tiles = assign_self_join_tiles(
        with_counts, "bucket", "fingerprint", F.coalesce("count", F.lit(1)), block_rows
    )

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_groups(batches, "tile", _BATCH_ROWS):
            tile_ids, values, starts = (column.to_numpy() for column in batch.columns)
            unique_values, node_indices = np.unique(values, return_inverse=True)
            roots = np.arange(len(unique_values))
            for src, dst in _find_close_pairs(tile_ids, values, starts, config):
                union_sets(roots, node_indices[src], node_indices[dst])
            is_non_root = unique_values[roots] != unique_values
            yield pa.record_batch(
                {
                    "one": unique_values[is_non_root],
                    "other": unique_values[roots[is_non_root]],
                }
            )

    return tiles.select("tile", "fingerprint", "start").mapInArrow(
        process_batches, "one long, other long"
    )


def _find_close_pairs(
    tile_ids: np.ndarray,
    values: np.ndarray,
    starts: np.ndarray,
    config: PigeonringConfig,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield same-tile index pairs that pass the chain filter and distance check, by diagonal."""
    chain_masks = {
        length: np.array(
            [_bitmask(config.chain(start, length)) for start in range(config.segments)]
        )
        for length in range(2, config.segments)
    }
    bounds = run_bounds(run_starts(tile_ids))
    tile_end = np.repeat(bounds[1:], np.diff(bounds))
    row_indices = np.arange(len(tile_ids))
    for offset in range(1, np.diff(bounds).max()):
        src = row_indices = row_indices[row_indices + offset < tile_end[row_indices]]
        diff_bits = values[src] ^ values[src + offset]
        for length, masks in chain_masks.items():
            within_budget = _bit_count(diff_bits & masks[starts[src]]) <= config.budget(
                length
            )
            src = src[within_budget]
            diff_bits = diff_bits[within_budget]
        src = src[_bit_count(diff_bits) <= config.distance]
        yield src, src + offset


def _bit_count(values: np.ndarray) -> np.ndarray:
    return np.bitwise_count(values.view(np.uint64))


def _bitmask(bits: list[int]) -> int:
    """Return a signed 64-bit integer with the given bits set."""
    return int(np.uint64(sum(1 << bit for bit in bits)).view(np.int64))
