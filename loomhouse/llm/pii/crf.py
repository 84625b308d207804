"""Linear-chain conditional random field (CRF). `transitions[a, b]` scores tag b after tag a; tag 0 is non-PII."""

from __future__ import annotations

import numpy as np

from loomhouse.llm.arrays import group_offsets


def loss_and_gradients(
    emissions: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the negative log-likelihood of `tags` (position, window) and its emission and transition gradients.

    Uses the forward-backward algorithm, rescaling the probabilities at each position.
    """
    max_emissions = emissions.max(axis=1, keepdims=True)
    exp_emissions = np.exp(emissions - max_emissions)
    exp_transitions = np.exp(transitions)
    forward = exp_emissions.copy()
    backward = np.ones_like(exp_emissions)
    scales = np.empty_like(max_emissions)
    for position in range(len(exp_emissions)):
        if position:
            forward[position] *= exp_transitions.T @ forward[position - 1]
        scales[position] = forward[position].sum(axis=0)
        forward[position] /= scales[position]
    exp_emissions /= scales
    for position in range(len(exp_emissions) - 1, 0, -1):
        backward[position - 1] = exp_transitions @ (
            exp_emissions[position] * backward[position]
        )

    one_hot = (tags[:, None] == np.arange(len(transitions))[:, None]).astype(
        emissions.dtype
    )
    observed_counts = np.einsum("paw,pbw->ab", one_hot[:-1], one_hot[1:])
    expected_counts = exp_transitions * np.einsum(
        "paw,pbw->ab", forward[:-1], (exp_emissions * backward)[1:]
    )
    loss = (
        (np.log(scales) + max_emissions).sum()
        - (one_hot * emissions).sum()
        - (observed_counts * transitions).sum()
    )
    return float(loss), forward * backward - one_hot, expected_counts - observed_counts


def viterbi_decode(
    emissions: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return each text's best tag sequence, given `emissions` (tag, position) and assuming tag 0 beyond its ends.

    Where tag 0 leads by more than any transition scores could offset, the best path is guaranteed to use it.
    The remaining positions form short, independent segments, which are decoded in one batched Viterbi pass.
    """
    two_step_scores = transitions[:, :, None] + transitions[None, :, :]
    max_gain = (two_step_scores[:, 1:] - two_step_scores[:, :1]).max(axis=(0, 2))
    ambiguous = np.flatnonzero(
        (emissions[1:] + max_gain[:, None]).max(axis=0) >= emissions[0]
    )
    segment_offsets = group_offsets(
        ambiguous - np.arange(len(ambiguous)),
        np.searchsorted(offsets, ambiguous, "right"),
    )
    longest_first = np.argsort(-np.diff(segment_offsets))
    starts = segment_offsets[longest_first]
    lengths = np.diff(segment_offsets)[longest_first]
    batch_sizes = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))

    segment_emissions = emissions[:, ambiguous].T
    best_scores = np.tile(transitions[0], (len(starts), 1))
    backpointers = np.zeros(segment_emissions.shape, np.int8)
    for step, batch_size in enumerate(batch_sizes):
        indices = starts[:batch_size] + step
        if step:
            path_scores = best_scores[:batch_size, :, None] + transitions
            backpointers[indices], best_scores[:batch_size] = path_scores.argmax(
                axis=1
            ), path_scores.max(axis=1)
        best_scores[:batch_size] += (
            segment_emissions[indices] - best_scores[:batch_size, :1]
        )

    tags = np.zeros(emissions.shape[1], np.int8)
    current_tags = (best_scores + transitions[:, 0]).argmax(axis=1)
    for step in range(len(batch_sizes))[::-1]:
        indices = starts[: batch_sizes[step]] + step
        tags[ambiguous[indices]] = current_tags[: len(indices)]
        current_tags[: len(indices)] = backpointers[
            indices, current_tags[: len(indices)]
        ]
    return tags
