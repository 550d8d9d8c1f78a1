"""A toxicity classifier: logistic regression on character n-grams scaled by naive Bayes ratios.

Each feature is an n-gram's count in the text's words, capped at two, times its log-count ratio
between toxic and clean texts (Wang and Manning, "Baselines and Bigrams", 2012). Counts are not
normalised by length, so an insult is still detected in a long text. Weights are non-negative, so
adding harmless words cannot cancel one out. An additional log-length feature compensates for
chance matches in long texts.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coachtally.llm.arrays import lengths_to_offsets, segment_ids, concat_ranges
from coachtally.llm.batches import (
    add_columns,
    get_value_lengths,
    list_array,
    slice_batches,
)
from coachtally.llm.expressions import valid_text
from coachtally.llm.training import sample_training_examples
from coachtally.llm.words import Words, ngrams
from coachtally.sources.storage import materialize

MAX_NGRAM_SIZE = 8
HASH_BITS = 24
MAX_COUNT = 2
# Minimum log-count ratio and G statistic (p = 0.001) for a candidate n-gram.
_MIN_RATIO, _MIN_EVIDENCE = 1.0, 10.83
_SHORT_TEXT_WORDS = 50
_TRAINING_STEPS = 400


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted n-gram hashes and their ratio-scaled weights, followed by the length weight."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        words = Words.of(texts)
        text_ids, feature_indices = _ngram_occurrences(words, MAX_COUNT, self.features)
        return _sigmoid(
            _margins(text_ids, feature_indices, words.counts(), self.weights)
            + self.intercept
        )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 16_000,
    max_features: int = 4_000,
    l1_penalty: float = 0.5,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a model on the `documents(doc_id, text)` labelled 0 or 1 in `labels(doc_id, toxic)`.

    Other labels and null ids are ignored, and an id with conflicting labels is treated as toxic.
    With fewer than two classes, the model predicts the smoothed base rate, which is 0.5 when there
    are no examples.

    Args:
        max_examples: Maximum number of training documents, sampled using `seed` with a higher rate
            for the minority class. The intercept is corrected for this bias, so scores reflect the
            toxic rate among all labelled texts. Full texts are used and stay on the executors.
        max_features: Maximum number of n-grams in the regression, selected by G statistic.
            Together with `max_examples`, this bounds driver memory during fitting.
        l1_penalty: L1 regularisation strength, relative to the log loss summed over the examples.
    """
    int_labels = labels.select("doc_id", F.col("toxic").cast("int").alias("label"))
    valid_labels = int_labels.filter(F.col("label").isin(0, 1)).join(
        documents, "doc_id", "left_semi"
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    valid_labels = materialize(valid_labels, "toxicity-labels")
    examples = sample_training_examples(
        documents, valid_labels, max_examples, max_examples // 2, seed
    )
    examples = materialize(examples, "toxicity-examples")
    sample_counts = dict(examples.groupBy("label").count().collect())
    features, ratios = _log_count_ratios(
        examples, sample_counts.get(0, 0), sample_counts.get(1, 0), max_features
    )

    def extract_features(texts: pa.Array) -> list[pa.Array]:
        words = Words.of(texts)
        text_ids, feature_indices = _ngram_occurrences(words, MAX_COUNT, features)
        feature_lists = list_array(
            np.bincount(text_ids, minlength=len(texts)),
            pa.array(feature_indices, pa.int32()),
        )
        return [feature_lists, pa.array(words.counts())]

    schema = "columns array<int>, words long"
    training_data = add_columns(
        examples, F.col("text"), extract_features, schema, ["doc_id", "label"]
    ).toArrow()
    weights, intercept = _fit_logistic_regression(
        training_data.sort_by("doc_id"), ratios, l1_penalty
    )
    population_counts = dict(valid_labels.groupBy("label").count().collect())
    return ToxicityModel(
        features, weights, intercept - _sampling_bias(sample_counts, population_counts)
    )


def score_toxicity(
    documents: DataFrame,
    model: ToxicityModel,
    *,
    text_column: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Return the `keep` columns (default: all) plus `score`, the full text's toxicity probability.

    An existing `score` column is replaced. Every row is scored; a text that is null or has no
    letters is scored as having no matching n-grams.
    """

    def score_batch(texts: pa.Array) -> list[pa.Array]:
        return [pa.array(model.probabilities(texts))]

    return add_columns(
        documents, valid_text(text_column), score_batch, "score double", keep
    )


def drop_toxic(
    documents: DataFrame,
    model: ToxicityModel,
    threshold: float,
    *,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that score below `threshold`, with their columns unchanged."""
    aliases = [f"column{position}" for position in range(len(documents.columns))]
    text_alias = aliases[documents.columns.index(text_column)]
    scored = score_toxicity(documents.toDF(*aliases), model, text_column=text_alias)
    return (
        scored.filter(F.col("score") < threshold).drop("score").toDF(*documents.columns)
    )


def _sampling_bias(
    sample_counts: dict[int, int], population_counts: dict[int, int]
) -> float:
    """Return the log-odds bias from unequal class sampling rates (King and Zeng, 2001)."""
    if len(sample_counts) < 2:
        return 0.0
    return float(
        np.log(sample_counts[1] / population_counts[1])
        - np.log(sample_counts[0] / population_counts[0])
    )


def _ngram_occurrences(
    words: Words, max_count: int, features: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted (text index, n-gram hash) pairs, repeated per occurrence up to `max_count`.

    If sorted `features` are given, only those n-grams are returned, as indices into `features`.
    """

    def sort_and_cap(pairs: np.ndarray) -> np.ndarray:
        pairs = np.sort(pairs)
        return np.append(
            pairs[:max_count],
            pairs[max_count:][pairs[max_count:] != pairs[:-max_count]],
        )

    is_selected = np.zeros(1 << HASH_BITS, bool)
    is_selected[slice(None) if features is None else features] = True
    matches = [np.empty(0, np.int64)]
    for grams in ngrams(words.distinct, MAX_NGRAM_SIZE, HASH_BITS):
        is_match = is_selected[grams.feature]
        matches.append(grams.word[is_match] << HASH_BITS | grams.feature[is_match])
    word_ids, hashes = _unpack_pairs(sort_and_cap(np.concatenate(matches)), HASH_BITS)
    ngram_counts = np.bincount(word_ids, minlength=len(words.distinct))

    text_ids, word_ids = _unpack_pairs(
        sort_and_cap((words.text << 32 | words.word)[ngram_counts[words.word] > 0]), 32
    )
    hashes = hashes[
        concat_ranges(
            lengths_to_offsets(ngram_counts)[word_ids], ngram_counts[word_ids]
        )
    ]
    pairs = sort_and_cap(
        np.repeat(text_ids, ngram_counts[word_ids]) << HASH_BITS | hashes
    )
    text_ids, hashes = _unpack_pairs(pairs, HASH_BITS)
    return text_ids, hashes if features is None else np.searchsorted(features, hashes)


def _unpack_pairs(pairs: np.ndarray, low_bits: int) -> tuple[np.ndarray, np.ndarray]:
    return pairs >> low_bits, pairs & (1 << low_bits) - 1


def _log_count_ratios(
    examples: DataFrame, num_clean: int, num_toxic: int, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the most significant n-grams, sorted by hash, and their log-count ratios."""
    if not (num_clean and num_toxic):
        return np.empty(0, np.int64), np.empty(0)

    def count_document_frequencies(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(
            (2, 1 << HASH_BITS), np.min_scalar_type(max(num_clean, num_toxic))
        )
        for batch in slice_batches(batches, "text", 1 << 17):
            text_ids, hashes = _ngram_occurrences(Words.of(batch["text"]), 1)
            np.add.at(
                counts,
                (batch["label"].to_numpy()[text_ids], hashes),
                counts.dtype.type(1),
            )
        seen_hashes = np.flatnonzero(counts.any(axis=0))
        clean_freq, toxic_freq = counts[:, seen_hashes].astype(np.int32)
        yield pa.record_batch(
            {"feature": seen_hashes, "clean": clean_freq, "toxic": toxic_freq}
        )

    def compute_g_term(observed: Column, class_prior: float) -> Column:
        return (
            2
            * observed
            * F.zeroifnull(F.log(observed / ((toxic_freq + clean_freq) * class_prior)))
        )

    toxic_freq = F.sum("toxic")
    clean_freq = F.sum("clean")
    toxic_prior = num_toxic / (num_toxic + num_clean)
    # Smooth each n-gram with two pseudocounts, split in proportion to the class priors.
    ratio = F.log((toxic_freq + 2 * toxic_prior) / num_toxic) - F.log(
        (clean_freq + 2 - 2 * toxic_prior) / num_clean
    )
    g_statistic = compute_g_term(toxic_freq, toxic_prior) + compute_g_term(
        clean_freq, 1 - toxic_prior
    )
    top_features = (
        examples.select("label", "text")
        .mapInArrow(count_document_frequencies, "feature long, clean int, toxic int")
        .groupBy("feature")
        .agg(ratio.alias("ratio"), g_statistic.alias("evidence"))
        .filter((F.col("ratio") >= _MIN_RATIO) & (F.col("evidence") >= _MIN_EVIDENCE))
        .orderBy(F.desc("evidence"), "feature")
        .limit(max_features)
        .toArrow()
        .sort_by("feature")
    )
    return top_features["feature"].to_numpy(), top_features["ratio"].to_numpy()


def _fit_logistic_regression(
    training_data: pa.Table, ratios: np.ndarray, l1_penalty: float
) -> tuple[np.ndarray, float]:
    """Fit a non-negative, L1-penalised logistic regression using proximal Adam updates."""
    feature_lists = training_data["columns"].combine_chunks()
    text_ids = segment_ids(get_value_lengths(feature_lists))
    feature_indices = feature_lists.flatten().to_numpy()
    labels = training_data["label"].to_numpy()
    word_counts = training_data["words"].to_numpy()
    # Parameter order: n-gram weights, length weight, intercept.
    scales = np.append(ratios, [1, 1])
    params, first_moment, second_moment = np.zeros((3, len(scales)))
    params[-1] = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    for step in range(_TRAINING_STEPS if len(ratios) else 0):
        margins = (
            _margins(text_ids, feature_indices, word_counts, (params * scales)[:-1])
            + params[-1]
        )
        errors = _sigmoid(margins) - labels
        ngram_gradient = np.bincount(feature_indices, errors[text_ids], len(ratios))
        gradient = scales * np.append(
            ngram_gradient, [errors @ _length_feature(word_counts), errors.sum()]
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += max(0.05, 1 / (step + 1)) * (gradient**2 - second_moment)
        step_size = 0.1 * (1 - step / _TRAINING_STEPS) / (np.sqrt(second_moment) + 1e-3)
        params -= step_size * first_moment
        params[:-1] = np.maximum(params - step_size * l1_penalty, 0)[:-1]
    return (params * scales)[:-1], float(params[-1])


def _margins(
    text_ids: np.ndarray,
    feature_indices: np.ndarray,
    word_counts: np.ndarray,
    weights: np.ndarray,
):
    return np.bincount(text_ids, weights[feature_indices], len(word_counts)) + weights[
        -1
    ] * _length_feature(word_counts)


def _length_feature(word_counts: np.ndarray) -> np.ndarray:
    return -np.log1p(word_counts / _SHORT_TEXT_WORDS)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))
