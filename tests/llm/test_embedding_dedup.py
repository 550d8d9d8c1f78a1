"""Test NN-descent near-duplicate detection against brute-force pairwise comparison."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from coachtally.llm.embedding_dedup import audited_recall, near_duplicate_vectors
from coachtally.llm.neighbour_graph import NNDescent
from coachtally.sources.storage import materialize
from tests.llm.support import collect_by_id, find_connected_components

SCHEMA = "vec_id long, embedding array<double>, label int"
NODE_SCHEMA = "node long, space long, vector array<double>"


def generate_vectors_with_duplicates(rng):
    """Generate labelled random vectors mixed with groups of duplicates.

    The groups are near-duplicate pairs, exact duplicates, clusters that exceed the initial and
    maximum neighbour list sizes, and a transitive chain of near-duplicates.
    """

    def make_cluster(size, noise):
        return rng.normal(size=24) + noise * rng.normal(size=(size, 24))

    angles = np.arange(0, 3, 0.15)
    plane = np.linalg.qr(rng.normal(size=(24, 2)))[0].T
    chain = np.column_stack([np.cos(angles), np.sin(angles)]) @ plane
    groups = [make_cluster(2, 0.08) for _ in range(40)]
    groups += [
        make_cluster(20, 0.05),
        make_cluster(150, 0.12),
        np.repeat(make_cluster(3, 0.05), 30, axis=0),
        chain,
    ]
    labels = [np.full(len(group), index % 2) for index, group in enumerate(groups)]
    matrix = np.concatenate([*groups, rng.normal(size=(900, 24))])
    return matrix, np.concatenate([*labels, rng.integers(2, size=900)])


def test_degrees_and_components_match_brute_force(spark):
    rng = np.random.default_rng(1)
    matrix, labels = generate_vectors_with_duplicates(rng)
    labels[0] = 1 - labels[1]
    ids = rng.permutation(len(matrix)).tolist()
    base = matrix[2].tolist()
    invalid = [
        None,
        [],
        [0.0] * 24,
        [None, *base[1:]],
        [np.nan] * 24,
        [np.inf, *base[1:]],
    ]
    singletons = [(vector, 1) for vector in invalid * 2] + [
        (base, None),
        (base, None),
        (base[:5], 1),
    ]
    rows = [*zip(ids, matrix.tolist(), labels.tolist())]
    rows += [(-1 - i, *row) for i, row in enumerate(singletons)]
    df = spark.createDataFrame(rows, SCHEMA).withColumn("node", F.lit("mine"))
    actual = collect_by_id(
        near_duplicate_vectors(df, NNDescent(0.98, 4, 32), block_rows=40), "vec_id"
    )

    unit_vecs = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    adjacency = (
        (unit_vecs @ unit_vecs.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(ids), dtype=bool)
    )
    components = find_connected_components(
        ids, [(ids[a], ids[b]) for a, b in np.argwhere(adjacency)]
    )
    expected = {
        i: (n, components[i], components[i] == i)
        for i, n in zip(ids, adjacency.sum(axis=1))
    }
    expected |= {-1 - i: (0, -1 - i, True) for i in range(len(singletons))}
    assert {i: row[1:4] for i, row in actual.items()} == expected


def test_boundary_vectors_are_assigned_to_large_near_duplicate_cluster(spark):
    rng = np.random.default_rng(2)
    centre = np.eye(64)[0]
    tangents = rng.normal(size=(3_000, 64)) * (1 - centre)
    tangents /= np.linalg.norm(tangents, axis=1, keepdims=True)
    # Each vector in the second and third rings has an edge to one vector in the previous ring.
    rings = [
        (0.08, tangents),
        (0.278, tangents[:60]),
        (0.476, tangents[:20]),
        (0.3, tangents[-9:]),
    ]
    unit_vecs = np.concatenate(
        [np.cos(angle) * centre + np.sin(angle) * t for angle, t in rings]
    )
    df = spark.createDataFrame(
        [(i, row, 0) for i, row in enumerate(unit_vecs.tolist())], SCHEMA
    )
    actual = collect_by_id(
        near_duplicate_vectors(df, NNDescent(0.98), max_seedings=1), "vec_id"
    )

    degrees = (unit_vecs @ unit_vecs.T >= 0.98).sum(axis=1) - 1
    assert degrees[3_000:].tolist() == [2] * 20 + [1] * 60 + [0] * 9
    expected = [(n, 0 if n else i, i == 0 or not n) for i, n in enumerate(degrees)]
    assert sum(actual[i][1:4] != row for i, row in enumerate(expected)) == 0


def test_refinement_compares_members_of_full_neighbour_list(spark):
    descent = NNDescent(0.98, neighbours=2, max_neighbours=2)
    nodes = spark.createDataFrame(
        [(i, 0, [1.0, i / 100]) for i in range(3)], NODE_SCHEMA
    )
    graph = descent.empty_graph(nodes)
    edges = F.array(
        *(F.struct(F.lit(0.999), F.lit(other), F.lit(True)) for other in (0, 2))
    )
    neighbours = F.when(
        F.col("node") == 1, edges.cast(graph.schema["neighbours"].dataType)
    )
    graph = graph.withColumn("neighbours", neighbours.otherwise(F.col("neighbours")))
    assert [
        entry.other
        for entry in collect_by_id(descent.refined(graph), "node")[0].neighbours
    ] == [2]


def test_refinement_finds_two_hop_neighbours_and_improves_recall(spark):
    descent = NNDescent(0.98, neighbours=2)
    nodes = spark.createDataFrame(
        [(i, 0, [1.0, i / 100]) for i in range(3)],
        "node long, space long, vector array<double>",
    )
    edge_to_hub = F.array(F.struct(F.lit(0.999), F.lit(1), F.lit(True)))
    graph = descent.empty_graph(nodes)
    neighbours = F.when(
        F.col("node") != 1, edge_to_hub.cast(graph.schema["neighbours"].dataType)
    )
    graph = graph.withColumn("neighbours", neighbours.otherwise(F.col("neighbours")))
    assert audited_recall(graph, descent, 10) == pytest.approx(1 / 3)
    refined = materialize(descent.refined(graph), "test")
    assert {entry.other for entry in collect_by_id(refined, "node")[0].neighbours} == {
        1,
        2,
    }
    assert audited_recall(refined, descent, 10) >= 2 / 3


def test_handles_null_ids_and_empty_graph(spark):
    df = spark.createDataFrame([(None, [1.0], 1), (3, None, 1), (3, None, 1)], SCHEMA)
    rows = [row[:4] for row in near_duplicate_vectors(df, NNDescent(0.98)).collect()]
    assert sorted(rows, key=str) == [
        (3, 0, 3, True),
        (3, 0, 3, True),
        (None, 0, None, True),
    ]


def test_recall_audit_expands_sample_and_returns_none_without_duplicates(spark):
    descent = NNDescent(0.98)
    matrix = np.random.default_rng(3).normal(size=(3_000, 24))
    matrix[1] = matrix[0] + 0.01
    nodes = spark.createDataFrame(
        [(i, 0, row) for i, row in enumerate(matrix.tolist())], NODE_SCHEMA
    )
    graph = materialize(descent.empty_graph(nodes), "test")
    assert audited_recall(graph, descent, 50) == 0
    assert audited_recall(graph.filter("node > 0"), descent, 50) is None


def test_hash_table_count_grows_with_node_count():
    table_counts = [
        NNDescent(0.98).tables_for(n, 0.995) for n in (0, 10**4, 4 * 10**7, 10**9)
    ]
    assert table_counts == [1, 7, 18, 25]
