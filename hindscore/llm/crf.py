"""Batched training and decoding for a linear-chain conditional random field.

Based on Lafferty, McCallum and Pereira (2001). Label 0 is the implicit start state of every sequence.
"""

import numpy as np

from hindscore.llm.words import sizes_to_offsets, concat_ranges, mark_run_starts

SEQUENCES_PER_BATCH = 4096
# Decoding runs a Python iteration per token of a batch's longest sequence, so longer ones are split where it is lossless.
PIECE_TOKENS = 256


def _by_step(starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, list[slice]]:
    """Return token indices in time-major order and the slice for each time step.

    Longer sequences come first within a step, so those that continue form a prefix and no padding is needed.
    """
    longest_first = np.argsort(-lengths, kind="stable")
    starts = starts[longest_first]
    lengths = lengths[longest_first]
    step_sizes = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
    tokens = starts[concat_ranges(np.zeros_like(step_sizes), step_sizes)] + np.repeat(
        np.arange(len(step_sizes)), step_sizes
    )
    offsets = sizes_to_offsets(step_sizes).tolist()
    return tokens, list(map(slice, offsets, offsets[1:]))


def _split_at_unambiguous_tokens(
    emissions: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Split long sequences without changing their decoded labels, and return the segment lengths.

    If label 0 outscores every other label by more than any incoming and outgoing transitions could offset, it is
    on the best path. Since label 0 is also the start state, the next token can begin a new segment.
    """
    offsets = sizes_to_offsets(lengths)
    is_long = lengths > PIECE_TOKENS
    max_gains = (transitions - transitions[:, :1]).max(axis=0) + (
        transitions - transitions[0]
    ).max(axis=1).clip(0)
    tokens = concat_ranges(offsets[:-1][is_long], lengths[is_long])
    unambiguous = tokens[
        (emissions[tokens, 1:] + max_gains[1:] < emissions[tokens, :1]).all(axis=1)
    ]
    return np.diff(
        np.union1d(
            offsets, unambiguous[mark_run_starts(unambiguous // PIECE_TOKENS)] + 1
        )
    )


def viterbi(
    emissions: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return each token's label on the best path. ``emissions`` has one row per token, with sequences concatenated."""
    lengths = _split_at_unambiguous_tokens(emissions, transitions, lengths)
    labels = np.zeros(len(emissions), np.int64)
    starts = sizes_to_offsets(lengths)
    by_length = np.argsort(lengths)
    for batch_start in range(0, len(lengths), SEQUENCES_PER_BATCH):
        batch = by_length[batch_start : batch_start + SEQUENCES_PER_BATCH]
        tokens, steps = _by_step(starts[batch], lengths[batch])
        scores = np.ascontiguousarray(emissions.take(tokens, axis=0).T)
        path = np.zeros(len(tokens), np.int64)
        incoming_scores = transitions[0, :, None]
        for step in steps:
            scores[:, step] += incoming_scores[:, : step.stop - step.start]
            incoming_scores = (scores[:, None, step] + transitions[:, :, None]).max(
                axis=0
            )
        next_labels = path[:0]
        for step in reversed(steps):
            scores[:, step.start : step.start + len(next_labels)] += transitions[
                :, next_labels
            ]
            path[step] = next_labels = scores[:, step].argmax(axis=0)
        labels[tokens] = path
    return labels


def compute_gradients(
    emissions: np.ndarray,
    transitions: np.ndarray,
    lengths: np.ndarray,
    labels: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients of the negative log-likelihood with respect to ``emissions`` and ``transitions``.

    Each gradient is expected minus observed counts, with expectations from the forward-backward algorithm.
    """
    starts = sizes_to_offsets(lengths)[:-1]
    tokens, steps = _by_step(starts, lengths)
    exp_emissions = np.exp(emissions - emissions.max(axis=1, keepdims=True))[tokens]
    exp_transitions = np.exp(transitions)

    prev_forward = np.zeros_like(exp_emissions)
    forward = np.zeros((len(lengths), len(exp_transitions)))
    forward[:, 0] = 1
    for step in steps:
        prev_forward[step] = forward[: step.stop - step.start]
        forward = prev_forward[step] @ exp_transitions * exp_emissions[step]
        forward /= forward.sum(axis=1, keepdims=True)

    weighted_backward = exp_emissions.copy()
    backward = exp_emissions[:0]
    for step in reversed(steps):
        weighted_backward[step.start : step.start + len(backward)] *= backward
        backward = weighted_backward[step] @ exp_transitions.T
        backward /= backward.sum(axis=1, keepdims=True)

    joint = prev_forward @ exp_transitions * weighted_backward
    normalizer = joint.sum(axis=1, keepdims=True)
    emission_grad = np.empty_like(joint)
    transition_grad = (
        prev_forward.T @ (weighted_backward / normalizer) * exp_transitions
    )
    emission_grad[tokens] = joint / normalizer
    emission_grad[np.arange(len(labels)), labels] -= 1
    prev_labels = np.roll(labels, 1)
    prev_labels[starts[lengths > 0]] = 0
    np.subtract.at(transition_grad, (prev_labels, labels), 1)
    return emission_grad, transition_grad
