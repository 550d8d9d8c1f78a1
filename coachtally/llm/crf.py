"""Batched inference for a linear-chain conditional random field (CRF)."""

import numpy as np

from coachtally.llm.arrays import lengths_to_offsets, segment_ids, concat_ranges


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the label marginals at each position and the expected count of each transition.

    Args:
        emissions: The log-potential of each label (column) at each position (row) of the
            concatenated sequences.
        transitions: The log-potential of a transition from one label (row) to the next (column).
        lengths: The length of each sequence; 0 is allowed.
    """
    # Pack positions in time-major order with the longest sequences first, so the sequences still
    # active at each timestep are always a prefix of those at the previous one.
    timesteps = concat_ranges(0, lengths)
    offsets = lengths_to_offsets(np.bincount(timesteps))
    length_rank = np.argsort(np.argsort(-lengths, kind="stable"))
    packed_index = offsets[timesteps] + length_rank[segment_ids(lengths)]
    step_slices = [
        (slice(prev_start, prev_start + end - start), slice(start, end))
        for prev_start, start, end in zip(
            offsets.tolist(), offsets[1:].tolist(), offsets[2:].tolist()
        )
    ]
    transition_weights = np.exp(transitions - transitions.max())
    evidence = np.empty(emissions.shape)
    evidence[packed_index] = np.exp(emissions - emissions.max(axis=1, keepdims=True))
    ones = np.ones((len(transition_weights), 1))

    forward = evidence.copy()
    for previous, current in step_slices:
        unnormalized = forward[current] * (forward[previous] @ transition_weights)
        forward[current] = unnormalized / (unnormalized @ ones)
    # The backward pass multiplies each position's backward message into `evidence` in place.
    marginals = forward.copy()
    for previous, current in reversed(step_slices):
        backward = evidence[current] @ transition_weights.T
        backward /= backward @ ones
        evidence[previous] *= backward
        marginals[previous] *= backward

    non_initial = np.flatnonzero(timesteps)
    source = forward[packed_index[non_initial - 1]]
    target = evidence[packed_index[non_initial]]
    counts = transition_weights * (
        (source / ((source @ transition_weights * target) @ ones)).T @ target
    )
    return (marginals / (marginals @ ones))[packed_index], counts
