"""Viterbi decoding of sequences with a fixed penalty for each label transition.

The Viterbi recurrence is sequential, so NumPy cannot vectorize it directly. Instead, sequences are
split into blocks that are processed in parallel from speculative boundary states, and a block is
recomputed until its boundary state matches its neighbour's result. The recurrence becomes
independent of its initial state within a few steps, so it converges to the exact result in about
two passes (Maleki et al., "Parallelizing Dynamic Programming Through Rank Convergence", 2014).
"""

from __future__ import annotations

import numpy as np

from streamwatch.llm import arrays

_BLOCK_SIZE = 64


def viterbi_decode(scores: np.ndarray, offsets: np.ndarray, penalty: int) -> np.ndarray:
    """Return the label (column index) on the highest-scoring path for each row of integer scores.

    Ties are broken in favour of the path that ends in the lowest label and stays in it longest.
    """
    lengths = np.diff(offsets)
    block_offsets = arrays.lengths_to_offsets(-(-lengths // _BLOCK_SIZE))
    n_blocks = block_offsets[-1]
    n_labels = scores.shape[1]
    positions = arrays.concat_ranges(block_offsets[:-1] * _BLOCK_SIZE, lengths)
    padded_scores = np.zeros((n_blocks * _BLOCK_SIZE, n_labels), np.int32)
    padded_scores[positions] = scores
    is_continuation = np.ones(n_blocks + 1, bool)
    is_continuation[block_offsets] = False
    scores_by_step = np.ascontiguousarray(
        padded_scores.reshape(n_blocks, _BLOCK_SIZE, n_labels).transpose(1, 2, 0)
    )
    return _backtrack(
        _run_forward_pass(scores_by_step, is_continuation, penalty),
        is_continuation,
        penalty,
    ).T.ravel()[positions]


def _run_forward_pass(
    scores: np.ndarray, is_continuation: np.ndarray, penalty: int
) -> np.ndarray:
    """Return best path scores relative to each step's maximum, indexed by step, label and block."""
    path_scores = np.empty_like(scores)
    entry_states = np.zeros_like(scores[0])
    stale = np.arange(scores.shape[2])
    while len(stale):
        block_scores = scores.take(stale, axis=2)
        state = entry_states[:, stale]
        for step_scores in block_scores:
            step_scores += np.maximum(state, -penalty)
            step_scores -= step_scores.max(axis=0)
            state = step_scores
        path_scores[:, :, stale] = block_scores
        stale = stale[is_continuation[stale + 1]] + 1
        stale = stale[
            (entry_states[:, stale] != path_scores[-1][:, stale - 1]).any(axis=0)
        ]
        entry_states[:, stale] = path_scores[-1][:, stale - 1]
    return path_scores


def _backtrack(
    path_scores: np.ndarray, is_continuation: np.ndarray, penalty: int
) -> np.ndarray:
    best_labels = path_scores.argmax(axis=1)
    labels = np.empty_like(best_labels)
    exit_labels = best_labels[-1].copy()
    stale = np.arange(path_scores.shape[2])
    while len(stale):
        label = exit_labels[stale]
        for step in reversed(range(_BLOCK_SIZE)):
            label = np.where(
                path_scores[step, label, stale] >= -penalty,
                label,
                best_labels[step, stale],
            )
            labels[step, stale] = label
        stale = stale[is_continuation[stale]] - 1
        stale = stale[exit_labels[stale] != labels[0, stale + 1]]
        exit_labels[stale] = labels[0, stale + 1]
    return labels
