"""Test LSH forest nearest-neighbour search against brute-force search."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from coachtally.llm import queries
from coachtally.llm.forest import LSHForest, nearest_neighbours
from tests.llm.support import stored

SCHEMA = "vec_id long, embedding array<double>"


def validate_and_compute_recall(result, matrix, query_ids, k):
    """Validate the ranking and scores, and return recall@k."""
    rows_by_query = defaultdict(list)
    for row in sorted(result.collect()):
        rows_by_query[row.query_id].append(row)
    assert sorted(rows_by_query) == list(query_ids)
    hits = 0
    for query_id, rows in rows_by_query.items():
        scores = (matrix * matrix[query_id]).sum(axis=1)
        exact_top_k = [i for i in np.argsort(-scores, kind="stable") if i != query_id][
            :k
        ]
        assert [row.rank for row in rows] == list(range(1, k + 1))
        assert rows == sorted(rows, key=lambda row: (-row.score, row.vec_id))
        assert [row.score for row in rows] == pytest.approx(
            [scores[r.vec_id] for r in rows], 1e-12
        )
        hits += len({row.vec_id for row in rows} & set(exact_top_k))
    return hits / (k * len(rows_by_query))


def test_recall_on_sample(spark, large_sample):
    matrix = np.array([row["embedding"] for row in stored(large_sample, "embeddings")])
    result = queries.nearest_embeddings(spark, large_sample)
    assert (
        validate_and_compute_recall(result, matrix, range(0, len(matrix), 20), 20)
        >= 0.93
    )


def test_recall_across_shards_with_varying_norms_and_duplicates(spark):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(3_000, 16)) * rng.lognormal(0, 0.7, (3_000, 1))
    matrix[::3] = 20 * matrix[0]
    df = spark.createDataFrame(list(enumerate(matrix.tolist())), SCHEMA)
    query_df = df.filter("vec_id % 25 = 0")
    result = nearest_neighbours(query_df, df, 10, shard_rows=1_000, block_queries=70)
    assert validate_and_compute_recall(result, matrix, range(0, 3_000, 25), 10) >= 0.95


def test_candidate_search_stops_early_for_well_separated_clusters():
    rng = np.random.default_rng(0)
    matrix = np.repeat(rng.normal(size=(500, 32)), 10, axis=0) + rng.normal(
        0, 0.1, (5_000, 32)
    )
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    forest = LSHForest(matrix, trees=16, seed=0)
    small_set, large_set, full_set = (
        set(next(forest.candidates(matrix[:1], n))) for n in (80, 900, 10**6)
    )
    assert set(range(10)) <= small_set < large_set < full_set
    assert len(small_set) < 50 and len(full_set) == 5_000


def test_handles_ties_and_edge_case_rows(spark):
    vectors = [
        [1.0, 0.0],
        [2.0, 5.0],
        [2.0, -5.0],
        [-1.0, 0.0],
        None,
        [0.0, 0.0],
        [],
        [None, 9.0],
    ]
    vectors += [[float("nan"), 1.0], [float("inf"), 1.0], [9.0, 9.0, 9.0]]
    rows = [*enumerate(vectors), (None, [9.0, 0.0]), (3, [0.5, 0.0]), (0, [1.0, 0.0])]
    df = spark.createDataFrame(rows, SCHEMA).withColumn("score", F.lit("mine"))
    actual = nearest_neighbours(df.filter("vec_id = 0 or vec_id > 3"), df, 20).collect()
    assert sorted(row[:4] for row in actual) == [
        (0, 1, 1, 2.0),
        (0, 2, 2, 2.0),
        (0, 3, 3, 0.5),
    ]
    assert nearest_neighbours(df.limit(0), df.limit(0), 20).count() == 0
