"""Test tree-reduced BPE against tiktoken's encoding of the full text."""

import struct
from hashlib import sha256

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from coachtally.llm import bpe, queries
from tests.llm.support import collect_by_id, corpus, generate_text, stored

EDGE_CASE_TEXT = st.lists(
    st.sampled_from(
        [
            *"'sltrev d1²\n\t.é語😀\x1c\x85\xa0́\U0001e5d0",
            "  ",
            "'ll",
            " the",
            "<|endoftext|>",
        ]
    )
).map("".join)


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks()


@pytest.fixture(scope="module")
def in_one_piece(ranks):
    encoding = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.fixture(scope="module", params=[1, 3, 16])
def tokenizer(ranks, request):
    return bpe.Tokenizer(ranks, leaf_size=request.param)


@settings(deadline=None, max_examples=500)
@given(EDGE_CASE_TEXT | st.text())
def test_token_ids_match_reference_for_any_leaf_size(tokenizer, in_one_piece, text):
    ids = tokenizer.encode(text)
    assert ids == in_one_piece(text)
    assert tokenizer.decode(ids) == text.encode()


@settings(deadline=None, max_examples=300)
@given(EDGE_CASE_TEXT, EDGE_CASE_TEXT)
def test_join_matches_encoding_of_concatenated_text(
    tokenizer, in_one_piece, left, right
):
    joined = tokenizer.join(left, in_one_piece(left), right, in_one_piece(right))
    assert joined == in_one_piece(left + right)


def test_encodes_long_whitespace_runs(ranks, in_one_piece):
    tokenizer = bpe.Tokenizer(ranks)
    for text in (
        "a" + "\n" * 140_001 + "b",
        "a" + "\n" * 140_000 + " b",
        "a" + "\n" * 140_000,
    ):
        assert tokenizer.encode(text) == in_one_piece(text)
    assert tokenizer.encode(" " * 1_200_000 + "x") == [ranks[b" "]] * 1_199_999 + [
        ranks[b" x"]
    ]


def test_edge_case_rows_round_trip(spark, ranks, in_one_piece):
    texts = [
        None,
        "",
        "twice",
        "twice",
        generate_text(1, 200_000),
        "a" * 50_000,
        "\0 \r\n",
    ]
    documents = corpus(spark, texts).withColumns(
        {"token_ids": F.lit("old"), "a.b": F.lit(1)}
    )
    tokenizer = bpe.Tokenizer(ranks)
    result = bpe.decode(bpe.encode(documents, tokenizer), tokenizer)
    assert result.columns == ["doc_id", "text", "a.b", "token_ids", "decoded"]
    for doc_id, row in collect_by_id(result).items():
        assert row.token_ids == in_one_piece(texts[doc_id] or "")
        assert row.decoded == (texts[doc_id] or "").encode()


def test_handles_null_token_ids_and_empty_input(spark, ranks):
    df = spark.createDataFrame(
        [(None,), ([None, ranks[b"a"]],)], "token_ids array<int>"
    )
    assert [row.decoded for row in bpe.decode(df, bpe.Tokenizer(ranks)).collect()] == [
        b"",
        b"a",
    ]
    assert bpe.round_trip(corpus(spark, []), bpe.Tokenizer(ranks)).count() == 0


def test_token_digests_match_reference_on_sample(spark, sample, in_one_piece):
    actual = collect_by_id(queries.token_digests(spark, sample))
    for document in stored(sample, "documents"):
        ids = in_one_piece(document["text"])
        payloads = (struct.pack(f"<{len(ids)}I", *ids), document["text"].encode())
        assert actual[document["doc_id"]][1:] == (
            len(ids),
            *(sha256(payload).hexdigest() for payload in payloads),
        )
