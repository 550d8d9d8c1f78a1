"""Word-level language identification with a linear-chain conditional random field (CRF).

A word's features are its prefixes and suffixes, its inner character n-grams, and its membership in
each language's lexicon of frequent words. Labels are document-level only, so training concatenates
runs of words from different documents into code-switched sequences to learn the transitions.
Forward-backward then computes each word's marginal probability for each language.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coachtally.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    run_bounds,
    run_starts,
)
from coachtally.llm.batches import add_columns, list_array
from coachtally.llm.crf import forward_backward
from coachtally.llm.expressions import valid_text
from coachtally.llm.training import sample_training_examples
from coachtally.llm.words import Words, ngrams

UNDETERMINED = "und"
HASH_BITS = 17
# An affix n-gram includes the word boundary, so it has up to four letters.
LONGEST_NGRAM, LONGEST_AFFIX = 3, 5
LEXICON_WORDS = 300

_EXAMPLES_PER_LANGUAGE = 50
_RUN_WORDS = 12
_RUNS_PER_CHAIN = 4
_CHAINS_PER_STEP = 32
_EPOCHS, _MIN_STEPS, _LEARNING_RATE = 2, 150, 0.15
# Limit on how much a task labels at once, in bytes of text times the number of languages.
_MAX_BATCH_COST = 1 << 23
_SPAN_TYPE = "struct<first_word: bigint, words: bigint, lang: string>"


@dataclass(frozen=True)
class LanguageModel:
    """A fitted CRF. Its features are the hashed n-grams, followed by one per language lexicon."""

    languages: list[str]
    lexicons: list[pa.Array]
    weights: np.ndarray
    transitions: np.ndarray

    def features(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Extract sparse features as parallel arrays of word indices and feature ids."""
        pairs = []
        for grams in ngrams(words, LONGEST_AFFIX, HASH_BITS):
            selected = slice(None) if grams.size <= LONGEST_NGRAM else grams.is_affix
            pairs.append((grams.word[selected], grams.feature[selected]))
        for feature_id, lexicon in enumerate(self.lexicons, 1 << HASH_BITS):
            word_indices = np.flatnonzero(pc.is_in(words, lexicon).to_numpy(False))
            pairs.append((word_indices, np.full(len(word_indices), feature_id)))
        return tuple(map(np.concatenate, zip(*pairs)))

    def infer(
        self, words: Words, features: tuple[np.ndarray, np.ndarray], lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run `forward_backward` over the words, split into sequences of the given lengths."""
        word_indices, feature_ids = features
        scores = [
            np.bincount(word_indices, row[feature_ids], len(words.distinct))
            for row in self.weights
        ]
        return forward_backward(
            np.stack(scores, axis=1)[words.word], self.transitions, lengths
        )


def fit_languages(
    documents: DataFrame,
    *,
    max_examples: int = 5_000,
    runs_per_example: int = 4,
    seed: int = 0,
) -> LanguageModel:
    """Fit on `documents(doc_id, text, lang)`, ignoring rows with no id, language or letters.

    Args:
        max_examples: Maximum number of training documents, sampled using `seed`. A rare language
            gets about 50 so that it can be learned; the others are sampled proportionally.
        runs_per_example: Maximum number of 12-word runs sampled from across each document.
    """
    labelled = documents.select(
        "doc_id", F.col("lang").cast("string").alias("label")
    ).dropna()
    examples = sample_training_examples(
        documents, labelled, max_examples, _EXAMPLES_PER_LANGUAGE, seed
    )

    def sample_runs(texts: pa.Array) -> list[pa.Array]:
        runs = [_sample_word_runs(text, runs_per_example) for text in texts.to_pylist()]
        return [pa.array(runs, pa.list_(pa.string()))]

    runs = add_columns(
        examples, F.col("text"), sample_runs, "runs array<string>", ["label"]
    )
    runs = runs.select("label", F.explode("runs").alias("run")).filter(
        F.col("run").rlike(r"\p{L}")
    )
    labels, texts = (
        runs.toArrow().sort_by([("label", "ascending"), ("run", "ascending")]).columns
    )
    return _train(
        texts.combine_chunks(), labels.combine_chunks().dictionary_encode(), seed
    )


def identify_languages(
    documents: DataFrame,
    model: LanguageModel,
    *,
    text_column: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Predict each word's language, adding three columns to those in `keep` (all by default).

    `lang_pred` is the language with the highest expected word count, with ties broken by name, and
    `score` is its expected fraction of the words. `lang_spans` lists the single-language spans.
    A text that is null or has no letters gets `und`, score 0 and no spans, as does every text if
    the model has no languages. The new columns overwrite existing columns with the same names.
    """
    language_names = pa.array([*model.languages, UNDETERMINED])

    def predict_batch(texts: pa.Array) -> list[pa.Array]:
        words = Words.of(texts if model.languages else pa.repeat("", len(texts)))
        lengths = words.counts()
        marginals = np.empty((0, 1))
        if len(words.word):
            marginals, _ = model.infer(words, model.features(words.distinct), lengths)
        expected_counts = np.stack(
            [np.bincount(words.text, m, len(texts)) for m in marginals.T]
        )
        labels = marginals.argmax(axis=1)
        bounds = run_bounds(run_starts(labels) | run_starts(words.text))
        starts = bounds[:-1]
        text_indices = words.text[bounds[:-1]]
        spans = pa.StructArray.from_arrays(
            [
                starts - lengths_to_offsets(lengths)[text_indices],
                np.diff(bounds),
                language_names.take(labels[starts]),
            ],
            ["first_word", "words", "lang"],
        )
        return [
            language_names.take(
                np.where(lengths, expected_counts.argmax(axis=0), len(model.languages))
            ),
            pa.array(
                np.minimum(expected_counts.max(axis=0) / np.maximum(lengths, 1), 1.0)
            ),
            list_array(np.bincount(text_indices, minlength=len(texts)), spans),
        ]

    schema = f"lang_pred string, score double, lang_spans array<{_SPAN_TYPE}>"
    slice_size = _MAX_BATCH_COST // max(len(model.languages), 4)
    return add_columns(
        documents, valid_text(text_column), predict_batch, schema, keep, slice_size
    )


def _sample_word_runs(text: str, max_runs: int) -> list[str]:
    words = text.split()
    starts = np.arange(0, len(words), _RUN_WORDS)
    sampled_starts = np.random.default_rng(crc32(text.encode())).permutation(starts)[
        :max_runs
    ]
    return [" ".join(words[start : start + _RUN_WORDS]) for start in sampled_starts]


def _train(runs: pa.Array, labels: pa.DictionaryArray, seed: int) -> LanguageModel:
    """Maximise the conditional likelihood of synthetic code-switched sequences with AdaGrad."""
    languages = labels.dictionary.to_pylist()
    label_ids = labels.indices.to_numpy()
    num_languages = len(languages)
    model = LanguageModel(
        languages,
        [
            _build_lexicon(runs.filter(label_ids == label_id))
            for label_id in range(num_languages)
        ],
        np.zeros((num_languages, (1 << HASH_BITS) + num_languages), np.float32),
        np.zeros((num_languages, num_languages)),
    )
    accumulators = np.full_like(model.weights, 1e-2), np.full_like(
        model.transitions, 1e-2
    )
    rng = np.random.default_rng(seed)
    batch_size = _RUNS_PER_CHAIN * _CHAINS_PER_STEP
    for _ in range(
        max(_EPOCHS * len(runs) // batch_size, _MIN_STEPS) if num_languages else 0
    ):
        batch = rng.integers(len(runs), size=batch_size)
        gradients = _compute_gradients(
            model, Words.of(runs.take(batch)), label_ids[batch]
        )
        for params, gradient, accumulator in zip(
            (model.weights, model.transitions), gradients, accumulators
        ):
            accumulator += gradient**2
            params -= _LEARNING_RATE * gradient / np.sqrt(accumulator)
    return model


def _compute_gradients(
    model: LanguageModel, runs: Words, labels: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return expected minus observed feature and transition counts over the concatenated runs."""
    lengths = runs.counts().reshape(-1, _RUNS_PER_CHAIN).sum(axis=1)
    word_indices, feature_ids = model.features(runs.distinct)
    errors, transition_grad = model.infer(runs, (word_indices, feature_ids), lengths)
    targets = labels[runs.text]
    next_positions = np.flatnonzero(concat_ranges(0, lengths))
    errors[np.arange(len(targets)), targets] -= 1
    np.subtract.at(
        transition_grad, (targets[next_positions - 1], targets[next_positions]), 1
    )
    weight_grad = np.zeros_like(model.weights)
    for row, error in zip(weight_grad, errors.T):
        word_errors = np.bincount(runs.word, error, len(runs.distinct)).astype(
            row.dtype
        )
        np.add.at(row, feature_ids, word_errors[word_indices])
    return weight_grad, transition_grad


def _build_lexicon(runs: pa.Array) -> pa.Array:
    words = Words.of(runs)
    top_words = Counter(words.word.tolist()).most_common(LEXICON_WORDS)
    return words.distinct.take(pa.array([word for word, _ in top_words], pa.int64()))
