"""Find near-duplicate embeddings as NN-descent graph edges that meet a cosine threshold.

NN-descent (see `neighbour_graph`) iterates until a pass finds no new link. Recall is then measured
against a brute-force search on a sample. If it is below the target, the graph is reseeded and
NN-descent continues. Neighbour lists are bounded, so a component with a dense node is completed by
the exact search in `crowds`, and its links are counted in tiles that emit counts instead of pairs.
Exact duplicates are collapsed into one node up front.

Every pass is written to the shared checkpoint directory.
"""

import logging
import math
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coachtally.llm.arrays import run_bounds, run_starts
from coachtally.llm.batches import slice_batches, whole_groups
from coachtally.llm.crowds import merge_dense_components
from coachtally.llm.expressions import uniform
from coachtally.llm.neighbour_graph import NNDescent
from coachtally.llm.tiles import assign_self_join_tiles
from coachtally.llm.vectors import is_valid_vector, to_matrix, normalize_rows
from coachtally.operators.columns import quoted
from coachtally.operators.graphs import connected_components
from coachtally.operators.joins import lookup_join
from coachtally.sources.storage import materialize, materialize_with_metrics

log = logging.getLogger(__name__)

_MIN_TABLES_PER_SEEDING = 12
_PROBES_PER_PASS, _PROBES_AT_ONCE = 16_384, 1_024


def near_duplicate_vectors(
    vectors: DataFrame,
    descent: NNDescent,
    *,
    target_recall: float = 0.995,
    audit_sample_size: int = 1_024,
    max_seedings: int = 8,
    block_rows: int = 512,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = "label",
) -> DataFrame:
    """Return `(vec_id, n_links, component_id, kept, audited_recall)` for every input row.

    Two rows are linked if they have the same label and dimension and their double-precision cosine
    similarity is at least `descent.threshold`. `n_links` counts the other rows linked directly,
    `component_id` is the smallest id in the connected component, and `kept` flags that id.

    A row has no links if its id or label is null, or its vector is null, zero or contains a null
    or non-finite element. Duplicate rows and ids are treated as separate rows. Other columns are
    ignored, and without a `label_column` all rows are compared.

    Links in dense components are exact. `audited_recall` covers the distinct vectors outside those
    components, and is null if an exhaustive comparison shows that none of them has a link.

    Args:
        audit_sample_size: To measure recall, distinct vectors are compared with all others until
            this many with a link have been sampled or none remain.
        max_seedings: Maximum number of seeding rounds. If recall is still below the target, a
            warning is logged and the result is returned with the measured recall.
    """
    vec_id = F.col(quoted(id_column)).cast("bigint")
    vector = F.col(quoted(vector_column))
    label = F.col(quoted(label_column)) if label_column else F.lit(0)
    is_valid = vec_id.isNotNull() & label.isNotNull() & is_valid_vector(vector)
    rows = vectors.select(
        vec_id.alias("vec_id"),
        vector.alias("vector"),
        F.xxhash64(label, F.size(vector)).alias("space"),
        F.when(is_valid, F.xxhash64(label, vector)).alias("content"),
        F.xxhash64(vector, label).alias("check"),
    )
    nodes = (
        rows.filter(F.col("content").isNotNull())
        .groupBy("content", "check", "space", "vector")
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    nodes = materialize(nodes, "vector-nodes")

    graph = descent.empty_graph(nodes.select("node", "space", "vector"))
    (max_space_size,) = nodes.groupBy("space").count().agg(F.max("count")).first()
    tables_per_seeding = max(
        _MIN_TABLES_PER_SEEDING, descent.tables_for(max_space_size or 0, target_recall)
    )
    for seeding in range(max_seedings):
        tables = range(seeding * tables_per_seeding, (seeding + 1) * tables_per_seeding)
        graph = _run_nn_descent(descent.seeded(graph, tables), descent)
        members = _assign_components(graph, nodes, descent, block_rows)
        # Dense components are exact and have no outgoing links, so they would only inflate recall.
        sparse_graph = graph.join(
            members.filter(F.col("crowd").isNull()), "node", "left_semi"
        )
        recall = audited_recall(
            materialize(sparse_graph, "audited-graph"), descent, audit_sample_size
        )
        if recall is None or recall >= target_recall:
            break
    else:
        log.warning(
            "audited recall is %.3f, below the target of %.3f", recall, target_recall
        )

    summary = materialize(
        _summarise_nodes(graph, members, descent, block_rows), "vector-summary"
    )
    join_keys = ["content", "check"]
    joined = lookup_join(
        rows.select("vec_id", *join_keys), summary, join_keys, "left", row_id="vec_id"
    )
    component_id = F.coalesce("component_id", "vec_id")
    return joined.select(
        "vec_id",
        F.zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
        F.lit(recall).cast("double").alias("audited_recall"),
    )


def _run_nn_descent(seeded_graph: DataFrame, descent: NNDescent) -> DataFrame:
    """Refine the graph until a pass adds no links.

    This always converges because neighbour lists are bounded and the link count never decreases.
    """
    link_count = F.sum(F.size(descent.links()))
    (graph, metrics), prev_metrics = (
        materialize_with_metrics(seeded_graph, "neighbour-graph", links=link_count),
        None,
    )
    while metrics != prev_metrics:
        prev_metrics = metrics
        graph, metrics = materialize_with_metrics(
            descent.refined(graph), "neighbour-graph", links=link_count
        )
    return graph


def audited_recall(
    graph: DataFrame, descent: NNDescent, sample_size: int
) -> float | None:
    """Estimate mean per-node recall, capping true link counts at the neighbour list capacity.

    The sample grows until it has `sample_size` nodes with a true link or covers all nodes. Dense
    nodes are excluded, since a full neighbour list cannot reveal a missed link. Returns None if no
    other node has a link.
    """
    sample_key = uniform(descent.seed, "space", "vector")
    eligible = graph.filter(~descent.is_dense()).select(
        "node", "space", "vector", F.size(descent.links()).alias("found")
    )
    total, start, recalls = eligible.count(), 0, []
    while start < total and len(recalls) < sample_size:
        end = start + min(max(2 * sample_size, 3 * start), _PROBES_PER_PASS)
        sample = eligible.filter(
            (sample_key >= start / total) & (sample_key < end / total)
        ).toArrow()
        recalls += _compute_sample_recalls(sample, graph, descent)
        start = end
    return math.fsum(recalls) / len(recalls) if recalls else None


def _compute_sample_recalls(
    sample: pa.Table, graph: DataFrame, descent: NNDescent
) -> list[float]:
    """Return the recall against brute force for each sampled node that has true links."""
    node_ids = sample["node"].to_numpy()
    spaces = sample["space"].to_numpy()
    threshold = descent.threshold

    def count_links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        probes = {
            s: normalize_rows(to_matrix(sample["vector"].filter(spaces == s)))
            for s in set(spaces)
        }
        counts = np.zeros(len(node_ids), np.int64)
        for batch in slice_batches(batches, "vector", 1 << 17):
            for space in np.intersect1d(spaces, batch["space"]):
                candidates = batch.filter(batch["space"].to_numpy() == space)
                unit_vectors = normalize_rows(to_matrix(candidates["vector"]))
                probe_rows = np.flatnonzero(spaces == space)
                for start in range(0, len(probe_rows), _PROBES_AT_ONCE):
                    chunk = slice(start, start + _PROBES_AT_ONCE)
                    is_match = probes[space][chunk] @ unit_vectors.T >= threshold
                    is_match &= (
                        node_ids[probe_rows[chunk], None]
                        != candidates["node"].to_numpy()
                    )
                    counts[probe_rows[chunk]] += is_match.sum(axis=1)
        yield pa.record_batch(
            {"probe": np.flatnonzero(counts), "links": counts[counts > 0]}
        )

    partial_counts = graph.select("node", "space", "vector").mapInArrow(
        count_links, "probe long, links long"
    )
    true_counts = partial_counts.groupBy("probe").sum("links").collect()
    found_counts = sample["found"].to_pylist()
    return [
        min(1, found_counts[probe] / min(count, descent.max_neighbours))
        for probe, count in true_counts
    ]


def _assign_components(
    graph: DataFrame, nodes: DataFrame, descent: NNDescent, block_rows: int
) -> DataFrame:
    """Add each node's `root`, `component_id` and `crowd` (component size if dense, else null)."""
    neighbours = F.array_union(descent.links()["other"], "bridges")
    roots = connected_components(graph.select("node", F.explode(neighbours))).toDF(
        "node", "root"
    )
    members = materialize(
        nodes.join(graph.select("node", descent.is_dense().alias("dense")), "node")
        .join(roots, "node", "left")
        .withColumn("root", F.coalesce("root", "node")),
        "vector-components",
    )
    members = merge_dense_components(members, descent.threshold, block_rows)
    components = members.groupBy("root").agg(
        F.min("first_id").alias("component_id"),
        F.when(F.bool_or("dense"), F.count("*")).alias("crowd"),
    )
    return lookup_join(members, components, "root", row_id="node", sized_like=members)


def _summarise_nodes(
    graph: DataFrame, members: DataFrame, descent: NNDescent, block_rows: int
) -> DataFrame:
    """Return `(content, check, n_links, component_id)` for each distinct vector."""
    # Outside dense components, node degree is below the list capacity, so this join is not skewed.
    sparse_counts = (
        graph.filter(~descent.is_dense())
        .select("node", F.explode(descent.links()["other"]).alias("other"))
        .join(members.select(F.col("node").alias("other"), "copies"), "other")
        .groupBy("node")
        .agg(F.sum("copies").alias("listed"))
    )
    dense_counts = _count_dense_component_links(
        members.filter(F.col("crowd").isNotNull()), descent.threshold, block_rows
    )
    n_links = F.col("copies") - 1 + F.coalesce("counted", "listed", F.lit(0))
    joined = members.join(sparse_counts, "node", "left").join(
        dense_counts.hint("merge"), "node", "left"
    )
    return joined.select("content", "check", n_links.alias("n_links"), "component_id")


def _count_dense_component_links(
    members: DataFrame, threshold: float, block_rows: int
) -> DataFrame:
    """Return `(node, counted)`: each member's links to other members, weighted by `copies`."""

    def count_links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_groups(batches, "tile", block_rows):
            for start, end in pairwise(
                run_bounds(run_starts(batch["tile"].to_numpy()))
            ):
                tile = batch[start:end]
                unit_vectors = normalize_rows(to_matrix(tile["vector"]))
                blocks = tile["block"].to_numpy()
                sides = blocks if np.ptp(blocks) else np.arange(len(tile))
                is_match = (unit_vectors @ unit_vectors.T >= threshold) & (
                    sides[:, None] != sides
                )
                counts = is_match @ tile["copies"].to_numpy()
                yield pa.record_batch({"node": tile["node"], "links": counts})

    tiles = assign_self_join_tiles(members, "root", "node", F.col("crowd"), block_rows)
    partial_counts = tiles.select(
        "tile", "block", "node", "vector", "copies"
    ).mapInArrow(count_links, "node long, links long")
    return partial_counts.groupBy("node").agg(F.sum("links").alias("counted"))
