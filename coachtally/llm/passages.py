"""Split texts into overlapping passages so identical substrings can be shuffled to the same task.

The *anchor* of a byte window is its minimizer: the smallest hash among the shorter substrings it
contains (Roberts et al., "Reducing storage requirements for biological sequence comparison",
2004). Identical windows share an anchor, and adjacent windows usually do too. A *passage* is the
byte range covered by such a run of windows. Every window of a text belongs to exactly one passage.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from coachtally.llm.arrays import concat_ranges, run_starts
from coachtally.llm.batches import flat_bytes

MAX_WINDOW = 1 << 16
_WINDOWS_PER_BATCH = 1 << 15
_WINDOWS_PER_PASSAGE = 1 << 10
_POSITION_BITS = np.uint64((1 << 17) - 1)
# Odd multipliers with good bit mixing.
_HASH_MULTIPLIERS = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)

_PASSAGE_SCHEMA = "id long, tag long, start long, length long, anchor long, digest long, periodic boolean"


def extract_passages(
    texts: DataFrame, window_bytes: int, anchor_bytes: int
) -> DataFrame:
    """Extract passage metadata from `(id, tag, text)` rows, omitting the passage bytes.

    Each row has the text's `id` and `tag`, and the passage's `start`, `length`, `anchor` and content
    `digest`. Only `periodic` passages, where the anchor recurs, can contain the same window twice.
    """

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = flat_bytes(batch["text"])
            chunks = [
                _extract_chunk_passages(
                    data, offsets, chunk_start, window_bytes, anchor_bytes
                )
                for chunk_start in range(
                    0, len(data) - window_bytes + 1, _WINDOWS_PER_BATCH
                )
            ]
            if chunks:
                row_indices, *columns = map(np.concatenate, zip(*chunks))
                yield pa.record_batch(
                    [
                        batch["id"].take(row_indices),
                        batch["tag"].take(row_indices),
                        *columns,
                    ],
                    ["id", "tag", "start", "length", "anchor", "digest", "periodic"],
                )

    return texts.select("id", "tag", "text").mapInArrow(
        process_batches, _PASSAGE_SCHEMA
    )


def _extract_chunk_passages(
    data: np.ndarray,
    offsets: np.ndarray,
    chunk_start: int,
    window_bytes: int,
    anchor_bytes: int,
) -> tuple[np.ndarray, ...]:
    """Extract the passages for one chunk of windows from a buffer of concatenated texts."""
    data = data[chunk_start : chunk_start + _WINDOWS_PER_BATCH + window_bytes - 1]
    offsets = offsets - chunk_start
    hashes = _rolling_hashes(data, anchor_bytes)
    anchor_positions = _sliding_argmin(hashes, window_bytes - anchor_bytes + 1)
    anchors = hashes[anchor_positions]

    is_start = run_starts(anchors)
    for boundaries in (offsets, offsets - window_bytes + 1):
        is_start[boundaries[slice(*np.searchsorted(boundaries, [0, len(anchors)]))]] = (
            True
        )
    starts = np.flatnonzero(is_start)
    passages_per_run = -(-np.diff(starts, append=len(anchors)) // _WINDOWS_PER_PASSAGE)
    starts = (
        np.repeat(starts, passages_per_run)
        + concat_ranges(0, passages_per_run) * _WINDOWS_PER_PASSAGE
    )
    last_windows = np.append(starts[1:], len(anchors)) - 1

    row_indices = np.searchsorted(offsets, starts, "right") - 1
    within_text = last_windows + window_bytes <= offsets[row_indices + 1]
    row_indices, starts, last_windows = (
        row_indices[within_text],
        starts[within_text],
        last_windows[within_text],
    )
    ends = last_windows + window_bytes
    view = memoryview(data)
    digests = [
        xxh3_64_intdigest(view[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    return (
        row_indices,
        starts - offsets[row_indices],
        ends - starts,
        anchors[starts].view(np.int64),
        np.array(digests, np.uint64).view(np.int64),
        anchor_positions[starts] != anchor_positions[last_windows],
    )


def _rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hash every `width`-byte substring, doubling the hashed width at each step."""
    current_width = min(width, 8)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    words = np.ndarray(len(data) - current_width + 1, "<u8", padded, strides=1)
    hashes = (words & np.uint64((1 << 8 * current_width) - 1)) * _HASH_MULTIPLIERS[0]
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes ^= hashes >> np.uint64(29)
        hashes = (
            hashes[:-step] * _HASH_MULTIPLIERS[1] + hashes[step:]
        ) * _HASH_MULTIPLIERS[0]
        current_width += step
    return hashes


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the first minimum in each window of `width` hashes, by high bits only."""
    minima = (hashes & ~_POSITION_BITS) | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width += step
    return (minima & _POSITION_BITS).view(np.int64)
