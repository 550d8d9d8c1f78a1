"""Tests for suffix sorting and repeated substring removal against a brute-force reference."""

import random
from collections import Counter
from hashlib import sha256
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from coachtally.llm import queries
from coachtally.llm.repeats import strip_repeats_from_documents, remove_repeats
from coachtally.llm.suffix_sort import DIFFERENCE_COVER, PERIOD, iter_sorted_buckets
from tests.llm.support import collect_by_id, corpus, generate_text, stored


def deduplicate_brute_force(texts, window):
    """Yield the removed spans and remaining bytes of each text by counting every window."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        doc[i : i + window] for doc in encoded for i in range(len(doc) - window + 1)
    )
    for doc in encoded:
        mask = np.zeros(len(doc), bool)
        for i in range(len(doc) - window + 1):
            if counts[doc[i : i + window]] > 1:
                mask[i : i + window] = True
        runs = [
            list(run)
            for removed, run in groupby(range(len(doc)), mask.__getitem__)
            if removed
        ]
        yield [(run[0], run[-1] + 1) for run in runs], np.frombuffer(doc, "u1")[
            ~mask
        ].tobytes()


def assert_matches_brute_force(spark, texts, window, **options):
    actual = collect_by_id(remove_repeats(corpus(spark, texts), window, **options))
    for doc_id, (spans, kept_bytes) in enumerate(
        deduplicate_brute_force(texts, window)
    ):
        assert [tuple(span) for span in actual[doc_id].removed_spans] == spans
        assert (actual[doc_id].kept, actual[doc_id].text) == (kept_bytes, texts[doc_id])


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.sampled_from([b"\0", b"\xff", b" ", b"ab" * 40, b"\0" * 70, b"abc" * 50]),
        max_size=25,
    ),
    st.sampled_from([2, 9, 63, 64, 65, 96, 127, 200]),
)
def test_sorted_buckets_form_suffix_array(chunks, depth):
    text = b"".join(chunks) + b"a" * depth
    positions = np.arange(len(text) - depth + 1)
    buckets = list(
        iter_sorted_buckets(np.frombuffer(text, "u1"), positions, depth, bucket_size=50)
    )
    suffix_array, is_new_prefix = (
        np.concatenate(column).tolist() for column in zip(*buckets)
    )
    prefixes = [text[i : i + depth] for i in suffix_array]
    assert sorted(suffix_array) == positions.tolist()
    assert prefixes == sorted(prefixes)
    assert is_new_prefix == [a != b for a, b in zip(prefixes, [None, *prefixes])]


@pytest.mark.parametrize("window", [5, 200])
def test_edge_case_texts_match_brute_force(spark, window):
    passage = generate_text(1, 80)
    long_text = generate_text(2, 30_000)
    window_text = "".join(random.Random(0).choices("abcdefgh", k=200))
    texts = [
        *(None, "", "short", "short", passage, passage),
        *(
            f"{generate_text(i, 50)} {passage} {generate_text(i + 50, 50)}"
            for i in range(3, 9)
        ),
        *(f"x{window_text}y", f"z{window_text}w", f"v{window_text[:199]}u"),
        *(window_text[:100], window_text[100:]),
        *("a" * 200, "b" * 201, "é" * 100 + "è", "né" * 5_000, "\0" * 70_000),
        f"{generate_text(9, 60)}|{generate_text(10, 60)}|{generate_text(9, 60)}",
        *(long_text, long_text[70_000:71_000]),
    ]
    assert_matches_brute_force(spark, texts, window)


def test_oversized_anchor_groups_are_split(spark):
    line = generate_text(1, 12)
    passage = generate_text(2, 45)
    texts = [
        f"{generate_text(i, 40)} {line} {generate_text(-i, 9)} {passage} {generate_text(i + 999, 30)}"
        for i in range(3, 90)
    ]
    assert_matches_brute_force(
        spark, [*texts, "ab" * 900, "ab" * 700], 200, max_anchor_bytes=1_000
    )


def test_whole_characters_option_preserves_valid_utf8(spark):
    shared = generate_text(1, 60)
    actual = collect_by_id(
        remove_repeats(
            corpus(spark, [f"1é{shared}語2", f"3ĩ{shared}誤4"]), whole_characters=True
        )
    )
    assert [bytes(actual[i].kept).decode() for i in (0, 1)] == ["12", "34"]


def test_handles_null_ids_duplicate_ids_and_column_name_collisions(spark):
    text_a, text_b, duplicate_text = (generate_text(i, 70) for i in range(3))
    rows = [
        (None, text_a),
        (None, text_b),
        (7, duplicate_text),
        (7, duplicate_text),
        (7, "small"),
    ]
    documents = spark.createDataFrame(rows, "doc_id long, text string").withColumns(
        {name: F.lit("mine") for name in ("id", "tag", "spans", "kept", "a.b")}
    )
    result = remove_repeats(documents)
    assert result.columns == [*documents.drop("kept").columns, "removed_spans", "kept"]
    actual = (
        result.filter("spans = 'mine'")
        .select("doc_id", F.col("kept").cast("string"))
        .collect()
    )
    assert Counter(map(tuple, actual)) == Counter(
        [*rows[:2], (7, ""), (7, ""), rows[-1]]
    )


def test_empty_table(spark):
    assert remove_repeats(corpus(spark, [])).count() == 0


def test_sample_digests_match_brute_force(spark, sample):
    documents = stored(sample, "documents")
    actual = collect_by_id(queries.repeat_removal_digests(spark, sample))
    for document, (spans, kept_bytes) in zip(
        documents, deduplicate_brute_force([d["text"] for d in documents], 200)
    ):
        size = len(document["text"].encode())
        expected = (
            size,
            size - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        assert actual[document["doc_id"]][1:] == expected


def test_null_id_documents_stay_distinct_on_32_bit_hash_collision(spark):
    texts = spark.range(300_000).select(F.md5(F.col("id").cast("string")).alias("text"))
    texts_by_hash = texts.groupBy(F.hash("text")).agg(
        F.collect_list("text").alias("texts")
    )
    duplicate_text, unique_text = (
        texts_by_hash.filter(F.size("texts") == 2).first().texts
    )
    rows = [(None, duplicate_text), (1, duplicate_text), (None, unique_text)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    assert strip_repeats_from_documents(documents, 20).collect() == [
        (None, unique_text)
    ]
