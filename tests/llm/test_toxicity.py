"""Tests for the toxicity classifier's held-out accuracy. The insult is synthetic."""

from zlib import crc32

import pytest
from pyspark.sql import functions as F

from coachtally.llm import queries
from coachtally.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from coachtally.llm.training import is_held_out
from tests.llm.support import collect_by_id, corpus, generate_text, stored

INSULT = "you Grumblewort, you grumblewort"
LABEL_SCHEMA = "doc_id long, toxic int"


def test_precision_and_recall_with_flipped_held_out_labels(spark, large_sample):
    labels = spark.read.parquet(f"{large_sample}/labels.parquet")
    flipped_labels = F.when(is_held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    source = {
        "documents": f"{large_sample}/documents.parquet",
        "labels": labels.withColumn("toxic", flipped_labels),
    }
    scores = collect_by_id(queries.toxicity_scores(spark, source))
    assert all(
        row.held_out == (crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, row in scores.items()
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
        for row in scores.values()
    )
    held_out = [
        row for row in stored(large_sample, "labels") if scores[row["doc_id"]].held_out
    ]
    toxic_ids = {row["doc_id"] for row in held_out if row["toxic"]}
    flagged_ids = {row["doc_id"] for row in held_out if scores[row["doc_id"]].predicted}
    assert len(toxic_ids & flagged_ids) >= 0.85 * len(toxic_ids)
    assert len(toxic_ids & flagged_ids) >= 0.95 * len(flagged_ids)


def test_handles_edge_case_documents_and_labels(spark):
    texts = [f"{generate_text(i, 20 + i)} {INSULT * (i % 5 == 0)}" for i in range(200)]
    labels = [(i, int(i % 5 == 0)) for i in range(200)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (200, 0),
        (999, 1),
    ]
    model = fit_toxicity(
        corpus(spark, [*texts, None]), spark.createDataFrame(labels, LABEL_SCHEMA)
    )
    long_text = generate_text(-1, 100_000)
    documents = corpus(
        spark, [None, "", long_text, f"{long_text} {INSULT}", INSULT, INSULT]
    )
    documents = documents.withColumn("score", F.lit("mine"))
    scores = collect_by_id(score_toxicity(documents, model))
    assert scores[0].score == scores[1].score < 0.3
    non_toxic = drop_toxic(documents, model, 0.7)
    assert sorted(non_toxic.collect()) == [
        (0, None, "mine"),
        (1, "", "mine"),
        (2, long_text, "mine"),
    ]


def test_scores_stay_calibrated_when_toxic_examples_are_overrepresented(spark):
    # 20% of the texts contain the insult, and 40% of those are labelled toxic.
    documents = corpus(
        spark, [INSULT if i % 5 == 0 else "ka lo mi ru" for i in range(10_000)]
    )
    labels = spark.createDataFrame(
        [(i, int(i % 25 in (0, 5))) for i in range(10_000)], LABEL_SCHEMA
    )
    for max_examples in (16_000, 1_000):
        model = fit_toxicity(documents, labels, max_examples=max_examples)
        score = score_toxicity(corpus(spark, [INSULT]), model).first().score
        assert score == pytest.approx(0.4, abs=0.07)


def test_empty_training_set(spark):
    model = fit_toxicity(corpus(spark, []), spark.createDataFrame([], LABEL_SCHEMA))
    assert score_toxicity(corpus(spark, ["text"]), model).first().score == 0.5
    assert drop_toxic(corpus(spark, []), model, 0.7).count() == 0
