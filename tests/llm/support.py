"""Helpers for building small test corpora, and reference implementations of the operators."""

import random
from collections.abc import Iterable

import pyarrow.parquet as pq

SYLLABLES = "ka lo mi ru te sa no vi pe du fa zo é ün 語".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate deterministic synthetic text from random syllables."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def corpus(spark, texts: Iterable[str | None], n_partitions: int = 3):
    """Create a documents DataFrame with sequential doc_id values starting at 0."""
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return df.repartition(n_partitions)


def stored(source_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{source_dir}/{table_name}.parquet").to_pylist()


def collect_by_id(df, key: str = "doc_id") -> dict:
    rows = df.collect()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def find_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def uses_python_udf(df) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("EvalPython", "InPandas", "InArrow"))
