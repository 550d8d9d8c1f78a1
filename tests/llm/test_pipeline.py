"""Test the pipeline end to end on a corpus with injected defects. The toxic term is synthetic."""

from collections import Counter
from hashlib import sha256

from pyspark.sql import functions as F

import corpus_pipeline
from coachtally.sources.storage import materialize
from tests.llm.support import generate_text

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABEL_SCHEMA = "doc_id long, toxic int"


def test_each_stage_produces_expected_output(spark):
    clean = {i: generate_text(i, 60) for i in range(60)} | {
        60: generate_text(60, 3_000),
        61: None,
    }
    passage = generate_text(-1, 70)
    texts = clean | {
        100 + i: f"{generate_text(100 + i, 60)} grumblewort grumblewort"
        for i in range(30)
    }
    texts |= {200: clean[0], 201: clean[60] + " more", 202: ""}
    texts |= {
        300: f"{generate_text(300, 90)}<{passage}>",
        301: f"({passage}){generate_text(301, 90)}",
        302: passage,
    }
    rows = [(i, text, None, [None, "a", "b"][i % 3], None) for i, text in texts.items()]
    docs = spark.createDataFrame(rows, DOCUMENT_SCHEMA).withColumns(
        {"score": F.lit(1), "kept": F.lit(2)}
    )
    labels = spark.createDataFrame(
        [(i, int(100 <= i < 200)) for i in texts], LABEL_SCHEMA
    )
    source = {"documents": docs, "labels": labels}
    results = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == source["documents"].dtypes
        docs = materialize(stage(spark, docs, source), name)
        results.append(docs.collect())
    filtered, doc_deduped, span_deduped, mixed, encoded = results

    assert sorted(row.doc_id for row in filtered) == [
        *clean,
        200,
        201,
        202,
        300,
        301,
        302,
    ]
    assert sorted(row.doc_id for row in doc_deduped) == [*clean, 300, 301, 302]
    expected_texts = clean | {
        300: f"{generate_text(300, 90)}<>",
        301: f"(){generate_text(301, 90)}",
    }
    assert {row.doc_id: (row.text, row.n_chars) for row in span_deduped} == {
        i: (text, text and len(text)) for i, text in expected_texts.items()
    }
    assert (
        set(mixed) <= set(span_deduped)
        and len(mixed) > len(span_deduped)
        and max(Counter(mixed).values()) == 2
    )
    assert Counter((row.doc_id, row.decoded_sha256) for row in encoded) == Counter(
        (row.doc_id, sha256((row.text or "").encode()).hexdigest()) for row in mixed
    )


def test_empty_corpus(spark):
    source = {
        "documents": spark.createDataFrame([], DOCUMENT_SCHEMA),
        "labels": spark.createDataFrame([], LABEL_SCHEMA),
    }
    assert corpus_pipeline.run(spark, source).count() == 0
