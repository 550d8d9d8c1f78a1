"""Blockwise suffix sorting with a difference cover.

For any two positions there is a shift below `PERIOD` that moves both onto sampled positions. Two
suffixes that share their first `PERIOD` bytes can therefore be ordered by the precomputed ranks of
two sample suffixes, regardless of their common prefix length. Only the text, the sample ranks and
one bucket of suffixes are in memory at a time. See Kärkkäinen, "Fast BWT in small space by blockwise
suffix sorting" (2007).
"""

from collections.abc import Callable, Iterator

import numpy as np

from coachtally.llm.arrays import segment_ids, run_bounds, run_starts

# Every residue modulo the period is a difference of two members of the cover.
PERIOD = 32
DIFFERENCE_COVER = (0, 1, 2, 3, 7, 11, 19)

_RESIDUES = np.arange(PERIOD)
_IS_SAMPLED_AT_SHIFT = np.isin(
    (_RESIDUES[:, None] + _RESIDUES) % PERIOD, DIFFERENCE_COVER
)
_COMMON_SHIFT = (_IS_SAMPLED_AT_SHIFT[:, None] & _IS_SAMPLED_AT_SHIFT).argmax(axis=2)
_COVER_INDEX = np.searchsorted(DIFFERENCE_COVER, _RESIDUES)

Comparator = Callable[[np.ndarray, np.ndarray], np.ndarray]


def iter_sorted_buckets(
    text: np.ndarray, suffixes: np.ndarray, depth: int, bucket_size: int = 1 << 15
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the given suffix positions in buckets, sorted by their first `depth` bytes.

    Every suffix must be at least `depth` bytes long. Each bucket is paired with a mask of the
    suffixes that differ from their predecessor within that depth.
    """
    text = np.concatenate([text, np.zeros(3 * PERIOD, np.uint8)])
    use_cover = depth >= 2 * PERIOD
    prefixes = _sliding_string_view(text, PERIOD if use_cover else depth)
    compare = _build_cover_comparator(text, depth) if use_cover else None

    bucket_keys = (
        _sliding_string_view(text, min(depth, 8))[suffixes]
        .astype("S8")
        .view(">u8")
        .astype(np.uint64)
    )
    bucket_ids = np.searchsorted(
        np.sort(bucket_keys)[bucket_size::bucket_size], bucket_keys
    )
    for bucket_id in np.flatnonzero(np.bincount(bucket_ids)):
        bucket = suffixes[bucket_ids == bucket_id]
        bucket = bucket[np.argsort(prefixes[bucket], kind="stable")]
        is_run_start = run_starts(prefixes[bucket])
        if compare:
            _resolve_ties(bucket, is_run_start, compare)
        yield bucket, is_run_start


def _sliding_string_view(text: np.ndarray, width: int) -> np.ndarray:
    """Return a sliding window view of `width`-byte strings that NumPy can compare."""
    return np.ndarray(len(text) - width + 1, f"S{width}", text, strides=1)


def _rank_sample_suffixes(text: np.ndarray, depth: int) -> np.ndarray:
    """Rank the sample suffixes by their first `depth` bytes, using prefix doubling."""
    prefix_length = PERIOD + depth % PERIOD
    sample = (
        np.arange(0, len(text) - 3 * PERIOD, PERIOD)[:, None] + DIFFERENCE_COVER
    ).ravel()
    ranks = np.unique(
        _sliding_string_view(text, prefix_length)[sample], return_inverse=True
    )[1]
    while prefix_length < depth:
        periods = min(prefix_length, depth - prefix_length) // PERIOD
        shifted_ranks = ranks[periods * len(DIFFERENCE_COVER) :]
        rank_pairs = ranks << 32
        rank_pairs[: len(shifted_ranks)] |= shifted_ranks
        ranks = np.unique(rank_pairs, return_inverse=True)[1]
        prefix_length += periods * PERIOD
    return ranks


def _build_cover_comparator(text: np.ndarray, depth: int) -> Comparator:
    """Build a comparator for suffixes that share their first `PERIOD` bytes.

    It compares the first `depth` bytes and returns -1, 0 or 1 for each pair.
    """
    rank_depth = depth - PERIOD
    ranks = _rank_sample_suffixes(text, rank_depth)
    tails = _sliding_string_view(text, PERIOD)[rank_depth:]

    def get_ranks(positions: np.ndarray) -> np.ndarray:
        return ranks[
            positions // PERIOD * len(DIFFERENCE_COVER)
            + _COVER_INDEX[positions % PERIOD]
        ]

    def compare(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        shift = _COMMON_SHIFT[left % PERIOD, right % PERIOD]
        order = np.sign(get_ranks(left + shift) - get_ranks(right + shift))
        # Depending on the shift, the ranks cover up to one period less than `depth`.
        tied = np.flatnonzero((order == 0) & (left != right))
        left_tails = tails[left[tied]]
        right_tails = tails[right[tied]]
        order[tied] = (left_tails > right_tails).astype(np.int8) - (
            left_tails < right_tails
        )
        return order

    return compare


def _resolve_ties(
    bucket: np.ndarray, is_run_start: np.ndarray, compare: Comparator
) -> None:
    """Sort all runs of tied suffixes in place with a vectorised three-way quicksort."""
    rng = np.random.default_rng(0)
    tied = np.flatnonzero(tie_mask(is_run_start))
    while len(tied):
        suffixes = bucket[tied]
        bounds = run_bounds(is_run_start[tied])
        run_ids = segment_ids(np.diff(bounds))
        pivots = suffixes[rng.integers(bounds[:-1], bounds[1:])]
        comparisons = compare(suffixes, pivots[run_ids])
        partition_ids = 3 * run_ids + comparisons
        order = np.argsort(partition_ids, kind="stable")
        bucket[tied], is_run_start[tied] = suffixes[order], run_starts(
            partition_ids[order]
        )
        tied = tied[tie_mask(is_run_start[tied]) & (comparisons[order] != 0)]


def tie_mask(is_run_start: np.ndarray) -> np.ndarray:
    """Return a mask of the sorted suffixes that equal a neighbour, given the run-start mask."""
    return ~(is_run_start & np.append(is_run_start[1:], True))
