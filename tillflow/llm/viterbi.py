"""Batched Viterbi decoding with a constant penalty for each label transition."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

# Avoid a power of two, which would map all scan positions to the same CPU cache sets.
_SCAN_SPACING = 251


def viterbi_decode(
    scores: np.ndarray, is_start: np.ndarray, penalty: int
) -> np.ndarray:
    """Return the labels maximizing total ``scores[label, position]`` minus ``penalty`` per change.

    Sequences are concatenated, and ``is_start`` marks the first position of each. Scores are
    integers. Ties are broken by keeping the current label, then by choosing the lowest.
    """
    is_end = np.roll(is_start, -1)

    def forward(positions: np.ndarray, prev_scores: np.ndarray) -> np.ndarray:
        total = np.where(
            is_start[positions], 0, np.maximum(prev_scores, -penalty)
        ) + scores.take(positions, axis=1)
        return total - total.max(axis=0)

    relative_scores = _solve_recurrence(np.zeros_like(scores), forward)

    def backtrack(reverse_positions: np.ndarray, next_labels: np.ndarray) -> np.ndarray:
        positions = len(is_start) - 1 - reverse_positions
        labels = next_labels[0]
        changes = np.flatnonzero(
            is_end[positions] | (relative_scores[labels, positions] < -penalty)
        )
        labels[changes] = relative_scores[:, positions[changes]].argmax(axis=0)
        return labels[None]

    return _solve_recurrence(np.zeros((1, len(is_start)), np.int64), backtrack)[0, ::-1]


def _solve_recurrence(
    states: np.ndarray, step: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Fill ``states`` in place so that each column equals ``step(position, previous column)``.

    Speculative scans start at evenly spaced positions and advance in lockstep. Each continues into
    the next scan's range and overwrites it until the computed state matches the stored one. The
    result is exact, and because Viterbi paths converge quickly, long sequences add few iterations.
    """
    num_positions = states.shape[1]
    visited = np.zeros(num_positions, bool)
    positions = np.arange(0, num_positions, _SCAN_SPACING)
    while positions.size:
        state = step(positions, states.take(positions - 1, axis=1))
        is_updated = ~visited[positions] | (
            state != states.take(positions, axis=1)
        ).any(axis=0)
        states[:, positions], visited[positions] = state, True
        positions = positions[is_updated & (positions + 1 < num_positions)] + 1
    return states
