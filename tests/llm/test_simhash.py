"""Tests for SimHash, the pigeonring filter and near-duplicate grouping against brute force."""

import random
import re
from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from coachtally.llm import queries
from coachtally.llm.pigeonring import PigeonringConfig, find_spanning_edges
from coachtally.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    near_duplicate_groups,
)
from tests.llm.support import (
    collect_by_id,
    corpus,
    generate_text,
    find_connected_components,
    stored,
)
from tests.support import get_physical_plan


def compute_reference_simhash(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def close(fingerprints, max_distance):
    pairs = combinations(fingerprints, 2)
    return [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]


@pytest.mark.parametrize(
    "text",
    [
        "",
        " \t\n",
        "One",
        "a B\x0bc",
        "É \xa0 x\x1fy z w",
        "a b c d e",
        generate_text(1, 90_000),
        "x" * 600_000 + " y",
    ],
    ids=lambda text: repr(text[:12]),
)
def test_fingerprint_matches_reference(text):
    assert fingerprint(text.encode(), 4) % 2**64 == compute_reference_simhash(text)


@given(st.sets(st.integers(0, 63), max_size=4), st.integers(1, 4))
def test_near_duplicate_pair_shares_key_with_prefix_viable_chain(
    differing_bits, key_length
):
    config = PigeonringConfig(4)

    def is_prefix_viable(start):
        return all(
            len(differing_bits & {*config.chain(start, n)}) <= config.budget(n)
            for n in range(1, 6)
        )

    assert any(
        differing_bits.isdisjoint(bits) and is_prefix_viable(start)
        for start, bits in config.keys(key_length)
    )


def test_key_length_grows_with_corpus_size():
    assert [PigeonringConfig(4).key_length(10**power) for power in (3, 7, 9, 11)] == [
        2,
        2,
        3,
        4,
    ]


@pytest.mark.parametrize(
    "distance, key_length", [(0, 1), (1, 2), (4, 2), (4, 3), (7, 2)]
)
def test_spanning_edges_preserve_connected_components(spark, distance, key_length):
    rng = random.Random(distance)
    fingerprints = {0, -1}
    for cluster_size, num_variable_bits in [(400, 16), *[(6, 64)] * 60]:
        centre, bits = rng.getrandbits(64), rng.sample(range(64), num_variable_bits)
        masks = (
            sum(1 << b for b in rng.sample(bits, rng.randint(0, 5)))
            for _ in range(cluster_size)
        )
        fingerprints |= {(centre ^ mask) - 2**63 for mask in masks}
    df = spark.createDataFrame([(value,) for value in fingerprints], "fingerprint long")
    edges = find_spanning_edges(
        df, PigeonringConfig(distance), key_length, block_rows=20
    ).collect()
    expected = find_connected_components(
        fingerprints, close({value: value for value in fingerprints}, distance)
    )
    assert find_connected_components(fingerprints, edges) == expected


def test_sample_components_match_brute_force(spark, sample, no_broadcast):
    fingerprints = {
        row["doc_id"]: compute_reference_simhash(row["text"])
        for row in stored(sample, "documents")
    }
    components = find_connected_components(fingerprints, close(fingerprints, 4))
    actual = collect_by_id(queries.simhash_components(spark, sample))
    assert {doc_id: row[1:] for doc_id, row in actual.items()} == {
        doc_id: (f"{value:016x}", components[doc_id])
        for doc_id, value in fingerprints.items()
    }


def test_handles_nulls_duplicate_ids_and_column_name_collisions(spark):
    text = generate_text(1, 3_000)
    unique_text = generate_text(2, 50)
    rows = [
        (5, text),
        (5, text),
        (9, text + " end"),
        (3, None),
        (4, " "),
        (None, text),
        (None, unique_text),
    ]
    documents = spark.createDataFrame(rows, "doc_id long, text string").withColumns(
        {name: F.lit(1) for name in ("fingerprint", "component_id", "row", "key")}
    )
    groups = [
        (row.doc_id, row.component_id)
        for row in near_duplicate_groups(documents).collect()
    ]
    expected_groups = [(5, 5), (5, 5), (9, 5), (3, 3), (4, 3), (None, 5), (None, None)]
    assert sorted(groups, key=str) == sorted(expected_groups, key=str)
    deduplicated = drop_near_duplicates(documents)
    assert deduplicated.columns == documents.columns
    expected_rows = [(3, None), (5, text), (None, unique_text)]
    assert sorted((row[:2] for row in deduplicated.collect()), key=str) == sorted(
        expected_rows, key=str
    )


@pytest.mark.parametrize("shared_id", [None, 7])
def test_keeps_one_document_per_group_with_skewed_id(spark, no_broadcast, shared_id):
    text = generate_text(1, 3_000)
    duplicate_text = generate_text(2, 30)
    unique_text = generate_text(3, 30)
    texts = [text, text + " end", text + " ", unique_text, *[duplicate_text] * 3_000]
    rows = [(shared_id, value, number) for number, value in enumerate(texts, 1_000)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, number int")
    row_numbers = sorted(
        row.number for row in drop_near_duplicates(documents).collect()
    )
    assert row_numbers[0] < 1_003 and row_numbers[1:] == [1_003, 1_004]


def test_dropping_few_duplicates_does_not_shuffle_texts(spark, sample):
    deduplicated = drop_near_duplicates(
        spark.read.parquet(f"{sample}/documents.parquet")
    )
    assert "hashpartitioning" not in get_physical_plan(deduplicated)


def test_empty_table(spark):
    assert drop_near_duplicates(corpus(spark, [])).count() == 0
