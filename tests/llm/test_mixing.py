"""Test source targets against an iterative reference, and systematic sampling guarantees."""

import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from coachtally.llm import queries
from coachtally.llm.mixing import mix, plan_mix, source_targets
from tests.llm.support import collect_by_id, uses_python_udf, stored
from tests.support import session_settings

SCHEMA = "doc_id long, source string, text string"


def compute_reference_allocation(sizes, weight_cycle, budget_ratio, max_epochs):
    sources = sorted(sizes, key=lambda name: (name is None, name))
    weights = {
        name: weight_cycle[i % len(weight_cycle)] for i, name in enumerate(sources)
    }
    capped = {}
    while weights:
        scale = (budget_ratio * sum(sizes.values()) - sum(capped.values())) / sum(
            weights.values()
        )
        over_cap = [
            name for name, w in weights.items() if w * scale > max_epochs * sizes[name]
        ]
        if not over_cap:
            return capped | {name: w * scale for name, w in weights.items()}
        for name in over_cap:
            capped[name] = max_epochs * sizes[name]
            del weights[name]
    return capped


@pytest.mark.parametrize("share", [0.2, 1.5, 1.99, 3.0])
def test_source_targets_match_reference_allocation(spark, share):
    sizes = {
        "b": 900,
        "B": 10,
        "": 0,
        None: 300,
        "é": 40,
        "￿": 5_000,
        "😀": 77,
        "a": 10,
    }
    df = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    actual = {
        row.source: row.target
        for row in source_targets(df, (5, 2, 1), share, 2).collect()
    }
    assert actual == pytest.approx(
        compute_reference_allocation(sizes, (5, 2, 1), share, 2)
    )


def test_mix_plan_meets_source_targets_on_sample(spark, sample):
    plan = queries.source_mix_plan(spark, sample)
    assert not uses_python_udf(plan)
    actual = collect_by_id(plan)
    rows_by_source = defaultdict(list)
    for document in stored(sample, "documents"):
        row = actual[document["doc_id"]]
        assert row.size == len(re.findall(r"[^\x20\x09-\x0D]+", document["text"]))
        rows_by_source[document["source"]].append(row)
    sizes = {
        name: sum(row.size for row in rows) for name, rows in rows_by_source.items()
    }
    for name, target in compute_reference_allocation(sizes, (5, 2, 1), 1.5, 2).items():
        rows, rate = rows_by_source[name], target / sizes[name]
        assert abs(sum(row.taken for row in rows) - target) <= max(
            row.size for row in rows
        )
        for row in rows:
            assert (row.source_size, row.target) == (sizes[name], pytest.approx(target))
            assert row.taken in (
                math.floor(rate) * row.size,
                math.ceil(rate) * row.size,
            )


def test_mix_plan_depends_on_seed_but_not_partitioning(spark):
    documents = spark.createDataFrame(
        [(i, "ab"[i % 3 > 0], "w " * (i % 4)) for i in range(600)], SCHEMA
    )

    def get_copy_counts(df, seed):
        return dict(
            plan_mix(df, (1,), 0.7, seed=seed).select("row.doc_id", "copies").collect()
        )

    baseline = get_copy_counts(documents, 1)
    assert abs(sum(baseline.values()) - 0.7 * 600) <= 2
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert get_copy_counts(documents.repartition(5), 1) == baseline
    assert get_copy_counts(documents, 2) != baseline


def test_handles_edge_case_rows_and_per_source_weights(spark):
    rows = [
        (1, "a", "x y"),
        (1, "a", "x y"),
        (None, None, "p q r s"),
        (2, None, None),
        (3, "b", "z z z z"),
        (4, "c", ""),
    ]
    documents = spark.createDataFrame(rows, SCHEMA).withColumns(
        {name: F.lit(0) for name in ("size", "row", "copies", "key")}
    )
    mixed = mix(documents, {"a": 2, None: 1, "c": 1}, 1.0, 2)
    assert mixed.columns == documents.columns
    assert Counter(row[:3] for row in mixed.collect()) == {
        rows[0]: 4,
        rows[2]: 1,
        rows[3]: 1,
    }


def test_empty_table(spark):
    assert mix(spark.createDataFrame([], SCHEMA), (5, 2, 1)).count() == 0
