"""Approximate nearest neighbour search by inner product, using LSH forests.

Each tree is a sorted array of the rows' 64-bit hashes, so a hash prefix maps to a contiguous range.
A query descends each tree to its longest matching prefix, then ascends all trees synchronously
until it has enough candidates (Bawa et al., "LSH Forest", 2005). Candidates are scored exactly.

Rows are hash-partitioned by id into shards of bounded size, each with its own forest, and every
block of queries is searched against every shard. Clusters of similar vectors therefore cause no
skew. Each task measures its recall against brute force on a sample of its queries and increases the
candidate count until it meets the target; few are needed when near neighbours are well separated.
"""

from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coachtally.llm.arrays import concat_ranges, run_bounds, run_starts, sorted_distinct
from coachtally.llm.vectors import (
    HASH_BITS,
    is_valid_vector,
    hyperplane_hashes,
    to_matrix,
    normalize_rows,
)
from coachtally.operators.columns import quoted
from coachtally.operators.skew import all_salts, num_shuffle_partitions

AUDITED_QUERIES = 48
_VALUES_PER_SHARD = 1 << 22
_SMALL_BLOCK = 1_024
_RESULT_SCHEMA = "query_id long, vec_id long, score double, audited_recall double"


def nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    *,
    trees: int = 128,
    target_recall: float = 0.96,
    shard_rows: int = 32_768,
    block_queries: int = 16_384,
    seed: int = 0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return each query's approximate top `k` as `(query_id, rank, vec_id, score, audited_recall)`.

    `score` is the double-precision inner product, with ties broken by the smaller id. Rows with the
    query's own id or a different dimension are excluded; if fewer than `k` remain, all are
    returned. `audited_recall` is the recall measured by the task that found the row.

    Rows with a null id, and vectors that are null, zero or contain null or non-finite components,
    are dropped. Results are deduplicated by id, keeping the best score. Other columns are ignored.
    """
    if min(k, trees, shard_rows, block_queries) < 1:
        raise ValueError("k, trees, shard_rows and block_queries must be positive")
    queries, vectors = (
        _filter_valid_vectors(df, id_column, vector_column) for df in (queries, vectors)
    )
    num_rows, max_dim = vectors.agg(F.count("*"), F.max("length")).first()
    num_shards = max(
        1,
        ceil(num_rows / shard_rows),
        ceil(num_rows * (max_dim or 0) / _VALUES_PER_SHARD),
    )
    # The shards are replicated once per block, so use smaller blocks only to fill idle tasks.
    num_queries = queries.count()
    min_blocks = min(
        ceil(num_queries / _SMALL_BLOCK), num_shuffle_partitions(vectors) // num_shards
    )
    num_blocks = max(1, ceil(num_queries / block_queries), min_blocks)

    def replicate_and_group(
        df: DataFrame,
        bucket_column: str,
        num_buckets: int,
        salt_column: str,
        num_salts: int,
    ):
        return (
            df.withColumn(bucket_column, F.pmod(F.hash("id"), F.lit(num_buckets)))
            .withColumn(salt_column, F.explode(all_salts(num_salts)))
            .repartition(num_shuffle_partitions(df), "length", "shard", "block")
            .groupBy("length", "shard", "block")
        )

    def search(query_block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(query_block, shard, k, trees, target_recall, seed)

    neighbours = (
        replicate_and_group(queries, "block", num_blocks, "shard", num_shards)
        .cogroup(replicate_and_group(vectors, "shard", num_shards, "block", num_blocks))
        .applyInArrow(search, _RESULT_SCHEMA)
        .repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(
            F.max("score").alias("score"),
            F.min("audited_recall").alias("audited_recall"),
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked = neighbours.select(
        "query_id", rank.alias("rank"), "vec_id", "score", "audited_recall"
    )
    return ranked.filter(F.col("rank") <= k)


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    key = F.col(quoted(id_column)).cast("bigint")
    vector = F.col(quoted(vector_column))
    valid_df = df.filter(key.isNotNull() & is_valid_vector(vector))
    return valid_df.select(
        key.alias("id"), vector.alias("vector"), F.size(vector).alias("length")
    )


class LSHForest:
    """An index of sorted row hashes, in which longer shared prefixes imply larger inner products.

    Rows are augmented with one coordinate that equalises their norms, and queries with a 0. This
    reduces maximum inner product search to angular search (Neyshabur and Srebro, 2015).
    """

    def __init__(self, matrix: np.ndarray, trees: int, seed: int):
        self._hash = partial(_compute_tree_hashes, trees=trees, seed=seed)
        matrix = matrix / np.abs(matrix).max()
        sq_norms = np.einsum("ij,ij->i", matrix, matrix)
        self.strings = self._hash(
            np.column_stack([matrix, np.sqrt(sq_norms.max() - sq_norms)])
        )
        self.rows = np.empty(self.strings.shape, np.int32)
        for hashes, rows in zip(self.strings, self.rows):
            rows[:] = np.argsort(hashes)
            hashes[:] = hashes[rows]

    def candidates(self, queries: np.ndarray, min_entries: int) -> Iterator[np.ndarray]:
        """Yield each query's rows at the deepest level that has `min_entries` across all trees."""
        hashes = self._hash(
            np.column_stack([normalize_rows(queries), np.zeros(len(queries))])
        )
        starts = np.array(
            [np.searchsorted(*pair) for pair in zip(self.strings, hashes)]
        )
        ends = starts.copy()
        active = np.arange(len(queries))
        while len(active):
            levels = self._longest_match(
                hashes[:, active], starts[:, active] - 1, ends[:, active]
            )
            starts[:, active], ends[:, active] = self._under(hashes[:, active], levels)
            num_entries = (ends[:, active] - starts[:, active]).sum(axis=0)
            active = active[(num_entries < min_entries) & (levels > 0)]
        tree_offsets = np.arange(0, self.rows.size, self.rows.shape[1])
        for start, end in zip(starts.T, ends.T):
            yield sorted_distinct(
                self.rows.take(concat_ranges(tree_offsets + start, end - start))
            )

    def _longest_match(
        self, hashes: np.ndarray, *adjacent_positions: np.ndarray
    ) -> np.ndarray:
        """Return each query's longest prefix match, in any tree, with a row adjacent to its range.

        For an empty range this is the descent step; otherwise it is the next level that adds a row.
        """
        min_xor = np.full(hashes.shape, ~np.uint64(0))
        for positions in adjacent_positions:
            clipped = positions.clip(0, self.rows.shape[1] - 1)
            xor = np.take_along_axis(self.strings, clipped, axis=1) ^ hashes
            np.minimum(min_xor, xor, out=min_xor, where=clipped == positions)
        return np.array(
            [HASH_BITS - bits.bit_length() for bits in min_xor.min(axis=0).tolist()]
        )

    def _under(self, hashes: np.ndarray, levels: np.ndarray) -> tuple[list, list]:
        """Return, per tree, the range of rows that share each query's prefix of `levels` bits."""
        mask = np.array(
            [(1 << HASH_BITS - level) - 1 for level in levels.tolist()], np.uint64
        )
        return (
            [
                np.searchsorted(tree, h & ~mask, "left")
                for tree, h in zip(self.strings, hashes)
            ],
            [
                np.searchsorted(tree, h | mask, "right")
                for tree, h in zip(self.strings, hashes)
            ],
        )


def _compute_tree_hashes(matrix: np.ndarray, trees: int, seed: int) -> np.ndarray:
    matrix = matrix.astype(np.float32)
    return np.stack([hyperplane_hashes(matrix, seed, tree) for tree in range(trees)])


def _search_shard(
    query_block: pa.Table,
    shard: pa.Table,
    k: int,
    trees: int,
    target_recall: float,
    seed: int,
) -> pa.Table:
    if not len(query_block) or not len(shard):
        return _build_result_table([], [], [], 1.0)
    query_block = query_block.sort_by("id")
    query_ids = query_block["id"].to_numpy()
    queries = to_matrix(query_block["vector"])
    ids, matrix = _drop_excess_duplicates(
        shard["id"].to_numpy(), to_matrix(shard["vector"]), k
    )
    forest = LSHForest(matrix, trees, seed)
    all_rows = np.arange(len(ids))
    matrix_f32 = (matrix / np.abs(matrix).max()).astype(np.float32)
    queries_f32 = normalize_rows(queries).astype(np.float32)
    error_bound = (matrix.shape[1] + 2) ** 1.5 * np.finfo(np.float32).eps
    cutoff_rank = k + np.count_nonzero(~run_starts(ids))

    def rerank(query: int, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        rows = rows[ids[rows] != query_ids[query]]
        if len(rows) > cutoff_rank:
            # Prefilter in float32: prune rows that miss the cutoff by more than the rounding error.
            scores_f32 = matrix_f32.take(rows, axis=0) @ queries_f32[query]
            rows = rows[
                scores_f32
                >= np.partition(scores_f32, -cutoff_rank)[-cutoff_rank] - error_bound
            ]
        return _top_k(ids[rows], np.einsum("ij,j->i", matrix[rows], queries[query]), k)

    def search(
        query_indices: np.ndarray, min_entries: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for query, rows in zip(
            query_indices, forest.candidates(queries[query_indices], min_entries)
        ):
            result = rerank(query, rows)
            if len(result[0]) < k and len(rows) < len(ids):
                yield from search(np.array([query]), 4 * min_entries)
            else:
                yield result

    audit_sample = np.random.default_rng(seed).permutation(len(queries))[
        :AUDITED_QUERIES
    ]
    ground_truth = [rerank(query, all_rows)[0] for query in audit_sample]
    min_entries = trees * (k + 1)
    while True:
        hits = [
            np.isin(exact, approx)
            for exact, (approx, _) in zip(
                ground_truth, search(audit_sample, min_entries)
            )
        ]
        recall = np.mean([hit.mean() if len(hit) else 1.0 for hit in hits])
        if recall >= min(target_recall, 1.0):
            break
        min_entries += min_entries // 2 + 1
    neighbour_ids, scores = zip(*search(np.arange(len(queries)), min_entries))
    repeated_query_ids = np.repeat(query_ids, list(map(len, neighbour_ids)))
    return _build_result_table(
        repeated_query_ids,
        np.concatenate(neighbour_ids),
        np.concatenate(scores),
        recall,
    )


def _drop_excess_duplicates(
    ids: np.ndarray, matrix: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Keep the `k + 1` smallest ids per distinct vector, sorted by id; no others can be top `k`."""
    group_ids = np.unique(
        matrix.view(f"V{matrix.strides[0]}").ravel(), return_inverse=True
    )[1]
    order = np.lexsort((ids, group_ids))
    order = order[run_starts(group_ids[order]) | run_starts(ids[order])]
    order = order[
        concat_ranges(0, np.diff(run_bounds(run_starts(group_ids[order])))) <= k
    ]
    order = order[np.argsort(ids[order], kind="stable")]
    return ids[order], matrix[order]


def _top_k(
    ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top `k` distinct ids, each with its highest score. `ids` must be sorted."""
    group_starts = np.flatnonzero(run_starts(ids))
    if len(group_starts) < len(ids):
        ids = ids[group_starts]
        scores = np.maximum.reduceat(scores, group_starts)
    order = np.argsort(-scores, kind="stable")[:k]
    return ids[order], scores[order]


def _build_result_table(query_ids, ids, scores, recall: float) -> pa.Table:
    return pa.table(
        {
            "query_id": pa.array(query_ids, pa.int64()),
            "vec_id": pa.array(ids, pa.int64()),
            "score": pa.array(scores, pa.float64()),
            "audited_recall": np.full(len(ids), recall),
        }
    )
