"""Batched forward-backward algorithm for linear-chain conditional random fields."""

import numpy as np

from claimloom.llm.batches import lengths_to_offsets, expand_ranges


def forward_backward(
    scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-position label posteriors and expected transition counts.

    `scores` has one row of log-potentials per position, with all sequences concatenated.
    `transitions[a, b]` is the log-potential of label `b` following `a`. Messages are rescaled at
    each step to stay numerically stable for sequences of any length.
    """
    # Pack rows in time-major order, longest sequence first, so each timestep is a contiguous slice.
    length_order = np.argsort(-lengths, kind="stable")
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths, minlength=1))[:-1]
    timesteps = np.repeat(np.arange(len(batch_sizes)), batch_sizes)
    sequence_indices = expand_ranges(0, batch_sizes)
    packed_order = (
        lengths_to_offsets(lengths)[length_order][sequence_indices] + timesteps
    )
    step_offsets = lengths_to_offsets(batch_sizes).tolist()
    step_ranges = list(zip(step_offsets, step_offsets[1:], batch_sizes[1:].tolist()))

    emission = scores[packed_order].astype(np.float64)
    emission = np.exp(emission - emission.max(axis=1, keepdims=True))
    transition_weights = np.exp(transitions.astype(np.float64) - transitions.max())
    ones = np.ones((len(transition_weights), 1))

    forward = emission.copy()
    for prev_start, start, count in step_ranges:
        message = forward[start : start + count]
        message *= forward[prev_start : prev_start + count] @ transition_weights
        message /= message @ ones
    backward = np.ones_like(emission)
    for prev_start, start, count in reversed(step_ranges):
        message = (
            backward[start : start + count] * emission[start : start + count]
        ) @ transition_weights.T
        backward[prev_start : prev_start + count] = message / (message @ ones)

    joint = forward * backward
    posteriors = np.empty_like(joint)
    posteriors[packed_order] = joint / (joint @ ones)

    target_rows = np.flatnonzero(timesteps)
    source_messages = forward[target_rows - batch_sizes[timesteps[target_rows] - 1]]
    target_messages = (backward * emission)[target_rows]
    source_messages /= ((source_messages @ transition_weights) * target_messages) @ ones
    return posteriors, transition_weights * (source_messages.T @ target_messages)
