"""Exact search for links out of dense components, whose links overflow the neighbour lists.

Members of a dense component (`crowd` in column names) saturate each other's neighbour lists, so
NN-descent rarely finds a vector that links to only a few of them. By the triangle inequality, the
angle between such a vector and the centroid is at most the component's angular radius plus the
threshold angle. Every vector within that search radius is compared with every member.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coachtally.llm.arrays import run_bounds, run_starts, sorted_distinct
from coachtally.llm.batches import whole_groups
from coachtally.llm.expressions import evaluate_once
from coachtally.llm.tiles import assign_cross_join_tiles
from coachtally.llm.vectors import is_valid_vector, to_matrix, normalize_rows
from coachtally.operators.graphs import connected_components
from coachtally.operators.joins import lookup_join
from coachtally.sources.storage import materialize

# Widens the search radius enough to absorb floating-point rounding error.
_TOLERANCE = 1e-6


def merge_dense_components(
    members: DataFrame, threshold: float, block_rows: int
) -> DataFrame:
    """Merge each dense component with every component it links to.

    `members` holds materialized `(node, space, vector, dense, root)` rows. Newly linked components
    are searched in turn, until no dense component has an outgoing link.
    """
    dense_roots = materialize(
        members.filter("dense").select("root").distinct(), "crowds"
    )
    frontier, links = dense_roots, None
    while not frontier.isEmpty():
        new_links = materialize(
            _find_outgoing_links(frontier, members, threshold, block_rows),
            "crowd-links",
        )
        if new_links.isEmpty():
            break
        visited = (
            dense_roots if links is None else dense_roots.union(links.select("other"))
        )
        frontier = materialize(
            new_links.select("other").subtract(visited).toDF("root"), "crowds"
        )
        links = (
            new_links
            if links is None
            else materialize(links.union(new_links), "crowd-links")
        )
    if links is None:
        return members
    root_mapping = connected_components(links).toDF("root", "merged")
    merged = lookup_join(members, root_mapping, "root", "left", row_id="node")
    merged = merged.withColumn("root", F.coalesce("merged", "root")).select(
        members.columns
    )
    return materialize(merged, "vector-components")


def _find_outgoing_links(
    roots: DataFrame, members: DataFrame, threshold: float, block_rows: int
) -> DataFrame:
    """Return distinct `(crowd, other)` links from the components in `roots` to other components."""
    nodes = members.select("node", "root", "space", "vector")
    probes = lookup_join(nodes, roots, "root", "left_semi", row_id="node")
    candidate_ids = _find_probe_matches(
        _compute_search_bounds(probes, threshold), nodes, "space", block_rows
    )
    candidate_ids = materialize(candidate_ids, "crowd-surroundings").select(
        "crowd", "node"
    )
    candidates = lookup_join(candidate_ids, nodes, "node", row_id="crowd")
    probes = probes.withColumns(
        {"crowd": F.col("root"), "floor": F.lit(float(threshold))}
    )
    return (
        _find_probe_matches(probes, candidates, "crowd", block_rows)
        .select("crowd", "other")
        .distinct()
    )


def _compute_search_bounds(members: DataFrame, threshold: float) -> DataFrame:
    """Return each component's centroid and its cosine similarity lower bound, `floor`.

    Any vector that links to a member has a similarity of at least `floor` to the centroid.
    """
    unit_vector = _l2_normalize(F.col("vector"))
    vector_sum = F.sort_array(F.collect_list(F.struct("axis", "total"))).total
    # The bound holds for any centre, so use an arbitrary one if the unit vectors sum to zero.
    fallback = F.array_repeat(F.lit(1.0), F.size("total"))
    centroid = F.when(is_valid_vector(F.col("total")), F.col("total")).otherwise(
        fallback
    )
    centroids = (
        members.select("root", F.posexplode(unit_vector).alias("axis", "value"))
        .groupBy("root", "axis")
        .agg(F.sum("value").alias("total"))
        .groupBy("root")
        .agg(vector_sum.alias("total"))
        .select("root", _l2_normalize(centroid).alias("centre"))
    )
    centroids = materialize(centroids, "crowd-centres")
    min_cosine = F.min(_dot(unit_vector, F.col("centre")))
    radius = F.acos(F.greatest(F.least(min_cosine, F.lit(1.0)), F.lit(-1.0)))
    search_radius = F.least(
        radius + math.acos(np.clip(threshold, -1, 1)), F.lit(math.pi)
    )
    bounds = (
        lookup_join(members, centroids, "root", row_id="node")
        .groupBy("root", "space")
        .agg(
            F.first("centre").alias("middle"),
            (F.cos(search_radius) - _TOLERANCE).alias("floor"),
        )
        .withColumnRenamed("middle", "vector")
        .withColumn("node", F.col("root"))
    )
    return materialize(bounds, "crowd-reaches")


def _find_probe_matches(
    probes: DataFrame, nodes: DataFrame, join_key: str, block_rows: int
) -> DataFrame:
    """Return `(crowd, node, other)` where a probe with root `crowd` matches another root's node.

    A probe matches nodes that share its `join_key` and whose cosine similarity to it is at least
    the probe's `floor`.
    """

    def match_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_groups(batches, "tile", block_rows):
            for start, end in pairwise(
                run_bounds(run_starts(batch["tile"].to_numpy()))
            ):
                tile = batch[start:end]
                sides, node_ids, roots, thresholds = (
                    tile[name].to_numpy(False)
                    for name in ("side", "node", "root", "floor")
                )
                unit_vectors = normalize_rows(to_matrix(tile["vector"]))
                probe_rows = np.flatnonzero(sides == 0)
                node_rows = np.flatnonzero(sides == 1)
                is_match = (
                    unit_vectors[probe_rows] @ unit_vectors[node_rows].T
                    >= thresholds[probe_rows, None]
                )
                probe_index, node_index = np.nonzero(
                    is_match & (roots[probe_rows, None] != roots[node_rows])
                )
                probe_roots, root_codes = np.unique(
                    roots[probe_rows], return_inverse=True
                )
                pairs = sorted_distinct(
                    root_codes[probe_index] * len(tile) + node_rows[node_index]
                )
                root_index, rows = np.divmod(pairs, len(tile))
                yield pa.record_batch(
                    {
                        "crowd": probe_roots[root_index],
                        "node": node_ids[rows],
                        "other": roots[rows],
                    }
                )

    tiles = assign_cross_join_tiles(probes, nodes, join_key, "node", block_rows)
    return tiles.select("tile", "side", "node", "root", "vector", "floor").mapInArrow(
        match_tiles, "crowd long, node long, other long"
    )


def _dot(left: Column, right: Column) -> Column:
    products = F.zip_with(left, right, lambda x, y: x * y)
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def _l2_normalize(vector: Column) -> Column:
    """Normalize to unit length, rescaling first to avoid overflow or underflow when squaring."""

    def divide(values: Column, divisor: Column) -> Column:
        return evaluate_once(
            divisor, lambda scale: F.transform(values, lambda x: x / scale)
        )

    doubles = vector.cast("array<double>")
    scaled = divide(doubles, F.greatest(F.array_max(doubles), -F.array_min(doubles)))
    return evaluate_once(
        scaled, lambda values: divide(values, F.sqrt(_dot(values, values)))
    )
