"""Word tokenisation and hashed character n-grams for the two classifiers.

Features are computed once per distinct word, as a batch has far fewer distinct words than tokens.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from coachtally.llm.arrays import segment_ids

# Pads both ends of every word, so n-grams that contain it are prefixes or suffixes.
WORD_BOUNDARY = " "
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts in order, dictionary-encoded as indices into `distinct`."""

    distinct: pa.Array
    word: np.ndarray
    text: np.ndarray
    texts: int

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenise texts into lowercase runs of letters and marks with at least one letter."""
        chunks = pc.utf8_split_whitespace(texts)
        encoded_chunks = chunks.flatten().dictionary_encode()
        tokens = pc.split_pattern_regex(
            pc.utf8_lower(encoded_chunks.dictionary), r"[^\pL\pM]+"
        )
        encoded_tokens = tokens.flatten().dictionary_encode()
        ids_by_chunk = pa.ListArray.from_arrays(
            tokens.offsets, encoded_tokens.indices
        ).take(encoded_chunks.indices)
        word_ids = ids_by_chunk.flatten().to_numpy()
        text_ids = segment_ids(np.diff(chunks.offsets))[
            segment_ids(np.diff(ids_by_chunk.offsets))
        ]
        has_letter = pc.match_substring_regex(
            encoded_tokens.dictionary, r"\pL"
        ).to_numpy(False)[word_ids]
        return cls(
            encoded_tokens.dictionary,
            word_ids[has_letter],
            text_ids[has_letter],
            len(texts),
        )

    def counts(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.bincount(self.text, minlength=self.texts)


@dataclass(frozen=True)
class Ngrams:
    """Character n-grams of a single size, from words padded with `WORD_BOUNDARY`."""

    size: int
    word: np.ndarray
    feature: np.ndarray
    is_affix: np.ndarray


def ngrams(words: pa.Array, max_size: int, hash_bits: int) -> Iterator[Ngrams]:
    """Yield the words' n-grams of each size from 1 to `max_size`, hashed to `hash_bits` bits."""
    if not len(words):
        return
    joined = pc.binary_join(
        pa.ListArray.from_arrays([0, len(words)], words), 2 * WORD_BOUNDARY
    )[0].as_py()
    code_points = np.frombuffer(
        f"{WORD_BOUNDARY}{joined}{WORD_BOUNDARY}".encode("utf-32-le"), "<u4"
    )
    word_ids = segment_ids(pc.utf8_length(words).to_numpy() + 2)
    is_boundary = code_points == ord(WORD_BOUNDARY)
    hashes = np.ones(len(code_points) + 1, np.uint64)
    for size in range(1, min(max_size, len(code_points)) + 1):
        hashes = (
            (hashes ^ hashes >> np.uint64(32))[:-1] + code_points[size - 1 :]
        ) * _HASH_MULTIPLIER
        starts = np.flatnonzero(word_ids[: len(hashes)] == word_ids[size - 1 :])
        features = (hashes[starts] >> np.uint64(64 - hash_bits)).view(np.int64)
        yield Ngrams(
            size,
            word_ids[starts],
            features,
            is_boundary[starts] | is_boundary[starts + size - 1],
        )
