"""Test forward-backward against brute force, and language ID accuracy on held-out documents."""

from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from coachtally.llm import queries
from coachtally.llm.crf import forward_backward
from coachtally.llm.language import fit_languages, identify_languages
from coachtally.llm.words import Words
from tests.llm.support import collect_by_id, corpus, generate_text, stored

SCHEMA = "doc_id long, text string, lang string"


def generate_second_language_text(seed, n_words):
    """Generate text in a second synthetic language by substituting consonants."""
    return generate_text(seed, n_words).translate(str.maketrans("klmrtsn", "gwbhcjx"))


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    lengths = np.array([2, 0, 5, 1, 3])
    emissions = rng.normal(size=(11, 3)) * 2
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros((11, 3))
    transition_counts = np.zeros((3, 3))
    for positions in np.split(np.arange(11), np.cumsum(lengths)[:-1]):
        paths = np.array(list(product(range(3), repeat=len(positions))), int)
        path_weights = np.exp(
            [
                emissions[positions, p].sum() + transitions[p[:-1], p[1:]].sum()
                for p in paths
            ]
        )
        for path, probability in zip(paths, path_weights / path_weights.sum()):
            marginals[positions, path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    actual = forward_backward(emissions, transitions, lengths)
    assert actual[0] == pytest.approx(marginals) and actual[1] == pytest.approx(
        transition_counts
    )


def test_word_tokenization():
    words = Words.of(
        pa.array(["skipped", " L'Été, 42 x2y\n", "", "́ --", "हिन्दी"])[1:]
    )
    assert words.distinct.take(words.word).to_pylist() == [
        "l",
        "été",
        "x",
        "y",
        "हिन्दी",
    ]
    assert words.counts().tolist() == [4, 0, 0, 1]


def test_held_out_accuracy(spark, sample):
    actual = collect_by_id(queries.document_languages(spark, sample))
    held_out = [
        row for row in stored(sample, "documents") if actual[row["doc_id"]].held_out
    ]
    assert 250 < len(held_out) < 420
    assert (
        np.mean([actual[row["doc_id"]].lang_pred == row["lang"] for row in held_out])
        >= 0.97
    )
    assert all(0 <= row.score <= 1 for row in actual.values())


def test_handles_code_switching_class_imbalance_and_edge_case_rows(spark):
    rows = [(i, generate_text(i, 40), "one") for i in range(500)]
    rows += [(500 + i, generate_second_language_text(i, 60), "two") for i in range(20)]
    rows += [(None, "a", "one"), (900, None, "mute"), (901, "text", None), rows[0]]
    model = fit_languages(spark.createDataFrame(rows, SCHEMA), max_examples=100)
    assert model.languages == ["one", "two"]
    assert (model.transitions.argmax(axis=1) == [0, 1]).all()

    code_switched = f"{generate_text(-1, 30)} {generate_second_language_text(-2, 15)} {generate_text(-3, 30)}"
    late_switch = (
        f"{generate_text(-4, 5_000)} {generate_second_language_text(-5, 20_000)}"
    )
    documents = corpus(
        spark, [code_switched, late_switch, None, "", "12 ... 😀"]
    ).withColumn("score", F.lit("mine"))
    actual = collect_by_id(identify_languages(documents, model))
    assert [span.lang for span in actual[0].lang_spans] == ["one", "two", "one"]
    assert [span.first_word for span in actual[0].lang_spans] == pytest.approx(
        [0, 30, 45], abs=2
    )
    assert (actual[1].lang_pred, actual[1].score) == (
        "two",
        pytest.approx(0.8, abs=0.05),
    )
    assert [actual[i][-3:] for i in (2, 3, 4)] == [("und", 0.0, [])] * 3


def test_empty_training_set_predicts_undetermined_language(spark):
    model = fit_languages(spark.createDataFrame([], SCHEMA))
    assert (
        identify_languages(corpus(spark, ["some text"]), model).first().lang_pred
        == "und"
    )
    assert identify_languages(corpus(spark, []), model).count() == 0
