"""Approximate nearest-neighbour graph construction with NN-descent (Dong, Charikar and Li, 2011).

The graph has one row per node, holding its `vector`, its `space` (nodes are only compared within
a space) and its current best `neighbours`. Each iteration runs a local join that compares a node's
neighbours with each other, since a neighbour of a neighbour is likely to be a neighbour too.

A *link* is a neighbour whose cosine similarity meets the threshold. When a neighbour list fills up
with links, its capacity doubles, up to a maximum. A node is *dense* if its links reach that maximum.

Each local join also emits *bridge* edges from each node to the smallest node in its local connected
component. Bridges keep large clusters connected even when their links overflow the neighbour lists.
"""

import math
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coachtally.llm.arrays import run_bounds, run_starts, union_sets
from coachtally.llm.batches import (
    add_columns,
    get_value_lengths,
    list_array,
    whole_groups,
)
from coachtally.llm.expressions import evaluate_once
from coachtally.llm.vectors import hyperplane_hashes, to_matrix, normalize_rows
from coachtally.operators.skew import num_shuffle_partitions

_WINDOW_ROWS = 64
_ROWS_PER_BATCH = 4_096
# Sentinel floors outside the cosine range: _OPEN accepts every candidate, _CLOSED accepts none.
_OPEN, _CLOSED = -2.0, 2.0
_NEIGHBOURS_TYPE = "array<struct<cosine: double, other: bigint, fresh: boolean>>"
# A null cosine marks a bridge edge.
_CANDIDATE_SCHEMA = "node long, other long, cosine double"


@dataclass(frozen=True)
class NNDescent:
    """NN-descent for a cosine threshold, with list capacity from `neighbours` to `max_neighbours`."""

    threshold: float
    neighbours: int = 8
    max_neighbours: int = 64
    seed: int = 0

    def empty_graph(self, nodes: DataFrame) -> DataFrame:
        return nodes.withColumns(
            {"neighbours": F.array().cast(_NEIGHBOURS_TYPE), "bridges": F.array("node")}
        )

    def links(self) -> Column:
        """Return the neighbours whose cosine similarity meets the threshold."""
        return F.filter("neighbours", lambda entry: entry.cosine >= self.threshold)

    def is_dense(self) -> Column:
        return F.size(self.links()) >= self.max_neighbours

    def tables_for(self, num_nodes: int, recall: float) -> int:
        """Estimate the number of LSH tables needed to reach `recall` for pairs at the threshold.

        A pair is compared if its signatures share a prefix held by at most half a window of nodes,
        so the collision probability per table falls as the space grows.
        """
        if num_nodes <= _WINDOW_ROWS or abs(self.threshold) >= 1:
            return 1
        collision_prob = (1 - math.acos(self.threshold) / math.pi) ** math.log2(
            2 * num_nodes / _WINDOW_ROWS
        )
        return math.ceil(
            math.log(max(1 - recall, 1 / num_nodes)) / math.log1p(-collision_prob)
        )

    def seeded(self, graph: DataFrame, tables: range) -> DataFrame:
        """Seed the neighbour lists with nodes that are nearby in each LSH table's signature order.

        Range partitioning is balanced, so it splits large clusters that share a signature. Each node
        falls in two windows per table, so the top candidate per window is enough to fill its list.
        """
        seed = self.seed

        def compute_signatures(vectors: pa.Array) -> list[pa.Array]:
            signatures = np.empty((len(vectors), len(tables)), np.uint64)
            dims = get_value_lengths(vectors)
            for dim in np.unique(dims):
                unit_vectors = normalize_rows(to_matrix(vectors.filter(dims == dim)))
                signatures[dims == dim] = np.transpose(
                    [hyperplane_hashes(unit_vectors, seed, table) for table in tables]
                )
            flat_signatures = pa.array(signatures.view(np.int64).ravel())
            return [list_array(np.full(len(vectors), len(tables)), flat_signatures)]

        sort_columns = ["group", "string", "node"]
        candidates = (
            add_columns(
                self._members(graph),
                F.col("vector"),
                compute_signatures,
                "strings array<long>",
            )
            .select("*", F.posexplode("strings").alias("table", "string"))
            .withColumns({"group": F.xxhash64("space", "table"), "fresh": F.lit(True)})
            .select(*sort_columns, "vector", "floor", "fresh")
            .repartitionByRange(num_shuffle_partitions(graph), *sort_columns)
            .sortWithinPartitions(sort_columns)
            .transform(_LocalJoin(self.threshold, 1, _WINDOW_ROWS).in_windows)
        )
        return self._merged(graph, candidates)

    def refined(self, graph: DataFrame) -> DataFrame:
        """Run one iteration, comparing each node's forward and reverse neighbours pairwise.

        As in standard NN-descent, reverse neighbours are capped and pairs compared in an earlier
        iteration are skipped. Newly added (`fresh`) entries take priority.
        """
        edges = graph.select("node", F.inline("neighbours"))
        forward_edges = edges.select(
            F.col("node").alias("group"), F.col("other").alias("node"), "fresh"
        )
        rank_window = Window.partitionBy("other").orderBy(
            F.desc("fresh"), F.desc("cosine"), "node"
        )
        reverse_edges = (
            edges.withColumn("turn", F.row_number().over(rank_window))
            .filter(F.col("turn") <= self.neighbours)
            .select("other", "node", "fresh")
        )
        max_group_size = self.max_neighbours + self.neighbours
        candidates = (
            forward_edges.union(reverse_edges)
            .join(self._members(graph).drop("space"), "node")
            .repartition(num_shuffle_partitions(graph), "group")
            .sortWithinPartitions("group")
            .transform(
                _LocalJoin(self.threshold, self.neighbours, max_group_size).in_groups
            )
        )
        return self._merged(graph, candidates)

    def _members(self, graph: DataFrame) -> DataFrame:
        """Return each node with its `floor`, the cosine a candidate must exceed to enter its list."""
        min_cosine = F.get(
            "neighbours", self._capacity(F.size(self.links())) - 1
        ).cosine
        floor = F.when(self.is_dense(), _CLOSED).otherwise(
            F.coalesce(min_cosine, F.lit(_OPEN))
        )
        return graph.select("node", "space", "vector", floor.alias("floor"))

    def _capacity(self, num_links: Column) -> Column:
        """Return the list capacity, doubled until it exceeds `num_links` or reaches the maximum."""
        doublings = F.ceil(F.log2(F.floor(num_links / self.neighbours) + 1))
        capacity = self.neighbours * F.pow(2, doublings)
        return F.least(capacity, F.lit(self.max_neighbours)).cast("int")

    def _merged(self, graph: DataFrame, candidates: DataFrame) -> DataFrame:
        """Merge the top candidates into the neighbour lists and flag new entries as `fresh`."""
        is_bridge = F.col("cosine").isNull()
        rank_window = Window.partitionBy("node", "is_bridge").orderBy(
            F.desc("cosine"), "other"
        )
        top_candidates = (
            candidates.withColumn("is_bridge", is_bridge)
            .withColumn("place", F.dense_rank().over(rank_window))
            .filter(F.col("place") <= self.max_neighbours)
            .groupBy("node")
            .agg(
                F.collect_set(F.when(~is_bridge, F.struct("cosine", "other"))).alias(
                    "offered"
                ),
                F.collect_set(F.when(is_bridge, F.col("other"))).alias("new_bridges"),
            )
        )

        def with_fresh_flag(entries: Column, is_fresh: bool) -> Column:
            structs = F.transform(
                entries, lambda e: F.struct(e.cosine, e.other, F.lit(is_fresh))
            )
            return structs.cast(_NEIGHBOURS_TYPE)

        def deduplicate(entries: Column) -> Column:
            def keep_first(neighbour_ids: Column) -> Column:
                return F.filter(
                    entries,
                    lambda e, i: F.array_position(neighbour_ids, e.other) == i + 1,
                )

            return evaluate_once(entries.other, keep_first)

        new_entries = F.coalesce(with_fresh_flag(F.col("offered"), True), F.array())
        merged = evaluate_once(
            F.concat(with_fresh_flag(F.col("neighbours"), False), new_entries),
            deduplicate,
        )
        return (
            graph.join(top_candidates, "node", "left")
            .withColumn("neighbours", F.sort_array(merged, asc=False))
            .withColumn(
                "neighbours",
                F.slice("neighbours", 1, self._capacity(F.size(self.links()))),
            )
            .withColumn(
                "bridges",
                F.array_union("bridges", F.coalesce("new_bridges", F.array())),
            )
            .select(graph.columns)
        )


@dataclass(frozen=True)
class _LocalJoin:
    """Generates candidate edges from `(group, node, vector, floor, fresh)` rows sorted by group.

    A row's candidates are its links plus its top `nearest` matches within each `window` of rows.
    """

    threshold: float
    nearest: int
    window: int

    def in_windows(self, rows: DataFrame) -> DataFrame:
        """Compare only nearby rows, using sliding windows. Groups may be any size."""
        return rows.mapInArrow(
            lambda batches: map(self._offers, batches), _CANDIDATE_SCHEMA
        )

    def in_groups(self, rows: DataFrame) -> DataFrame:
        """Compare all rows within each group. Every group must fit in one window."""
        rebatch = partial(whole_groups, key="group", rows=_ROWS_PER_BATCH)
        return rows.mapInArrow(
            lambda batches: map(self._offers, rebatch(batches)), _CANDIDATE_SCHEMA
        )

    def _offers(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Generate candidate edges by comparing each group's rows in windows with 50% overlap."""
        window_size = self.window
        nodes, floors, is_fresh = (
            batch[c].to_numpy(False) for c in ("node", "floor", "fresh")
        )
        candidates = [(nodes[:0], nodes[:0], floors[:0])]
        roots = np.arange(len(nodes))
        unique_nodes, node_indices = np.unique(nodes, return_inverse=True)
        for start, end in pairwise(
            run_bounds(run_starts(batch["group"].to_numpy())).tolist()
        ):
            if not is_fresh[start:end].any():
                continue
            unit_vectors = normalize_rows(to_matrix(batch["vector"][start:end]))
            for offset in range(
                0, max(1, end - start - window_size // 2), window_size // 2
            ):
                rows = slice(start + offset, min(start + offset + window_size, end))
                src, dst, cosines = self._best_pairs(
                    unit_vectors[offset : offset + window_size],
                    nodes[rows],
                    floors[rows],
                    is_fresh[rows],
                )
                candidates.append((src + rows.start, dst + rows.start, cosines))

        src, dst, cosines = map(np.concatenate, zip(*candidates))
        is_link = cosines >= self.threshold
        above_floor = cosines > floors[src]
        union_sets(roots, node_indices[src[is_link]], node_indices[dst[is_link]])
        non_roots = np.flatnonzero(roots != np.arange(len(roots)))
        return pa.record_batch(
            {
                "node": np.append(nodes[src[above_floor]], unique_nodes[non_roots]),
                "other": np.append(
                    nodes[dst[above_floor]], unique_nodes[roots[non_roots]]
                ),
                "cosine": pa.concat_arrays(
                    [
                        pa.array(cosines[above_floor]),
                        pa.nulls(len(non_roots), pa.float64()),
                    ]
                ),
            }
        )

    def _best_pairs(
        self,
        unit_vectors: np.ndarray,
        nodes: np.ndarray,
        floors: np.ndarray,
        is_fresh: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each row's links and top matches above its floor, among pairs with a fresh row."""
        cosines = unit_vectors @ unit_vectors.T
        cosines[(nodes[:, None] == nodes) | ~(is_fresh[:, None] | is_fresh)] = _OPEN
        kth_cosine = np.sort(cosines, axis=1)[
            :, max(0, len(nodes) - self.nearest), None
        ]
        mask = (cosines >= kth_cosine) & (cosines > floors[:, None]) | (
            cosines >= self.threshold
        )
        src, dst = np.nonzero(mask)
        # Recompute with einsum: unlike the matrix product, it rounds a pair the same in every window.
        return src, dst, np.einsum("ij,ij->i", unit_vectors[src], unit_vectors[dst])
