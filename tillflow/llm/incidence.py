"""Row blocks of the document-by-shingle incidence matrix, and products between blocks."""

from __future__ import annotations

import numpy as np

from tillflow.llm.arrays import RaggedArray, find_run_offsets, slice_by_weight

# A dense product computes about this many cells in the time the sparse path counts one pair.
_DENSE_SPEEDUP = 256
_PANEL_COLUMNS = 1024
_PAIR_BATCH_SIZE = 1 << 20


class IncidenceMatrix:
    """Non-empty sets stored as an inverted index from each shingle to the rows containing it."""

    def __init__(self, sets: RaggedArray) -> None:
        order = np.argsort(sets.values)
        offsets = find_run_offsets(sets.values[order])
        self._rows = len(sets.sizes)
        self._shingles = sets.values[order[offsets[:-1]]]
        self._postings = RaggedArray(sets.owners()[order], np.diff(offsets))

    def overlaps(self, other: IncidenceMatrix) -> np.ndarray:
        """Count shared shingles for each pair of rows by multiplying with ``other`` transposed.

        Rare shingles produce few pairs, which are counted individually. Shingles shared by many
        rows, as with near-duplicates, are multiplied as dense panels.
        """
        positions = np.searchsorted(self._shingles, other._shingles)
        in_both = self._shingles.take(positions, mode="clip") == other._shingles
        left_cols = positions[in_both]
        right_cols = np.flatnonzero(in_both)
        counts = np.zeros((self._rows, other._rows), np.int64)
        pair_counts = (
            self._postings.sizes[left_cols] * other._postings.sizes[right_cols]
        )
        is_dense = pair_counts * _DENSE_SPEEDUP >= counts.size

        dense = np.flatnonzero(is_dense)
        for start in range(0, len(dense), _PANEL_COLUMNS):
            panel = dense[start : start + _PANEL_COLUMNS]
            counts += (
                self._panel(left_cols[panel]).T @ other._panel(right_cols[panel])
            ).astype(np.int64)

        sparse = np.flatnonzero(~is_dense)
        for batch_slice in slice_by_weight(pair_counts[sparse], _PAIR_BATCH_SIZE):
            left = self._postings.take(left_cols[sparse[batch_slice]])
            right = other._postings.take(
                np.repeat(right_cols[sparse[batch_slice]], left.sizes)
            )
            flat_indices = (
                np.repeat(left.values, right.sizes) * other._rows + right.values
            )
            counts += np.bincount(flat_indices, minlength=counts.size).reshape(
                counts.shape
            )
        return counts

    def _panel(self, columns: np.ndarray) -> np.ndarray:
        postings = self._postings.take(columns)
        panel = np.zeros((len(columns), self._rows), np.float32)
        panel[postings.owners(), postings.values] = 1
        return panel
