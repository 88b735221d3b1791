"""Word n-gram (shingle) sets, with size bounds and signatures for Jaccard similarity joins."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from tillflow.llm.arrays import (
    GOLDEN_GAMMA,
    RaggedArray,
    mix64,
    sizes_to_offsets,
    is_run_start,
    concat_ranges,
)
from tillflow.llm.words import hash_words

# The low bits of a band signature store its level: log2 of the set's number of bands.
LEVEL_MASK = 31

_MIN_LEVEL = 4
_FULL_BAND = 15


def compute_shingle_sets(texts: pa.Array, words_per_shingle: int) -> RaggedArray:
    """Return each text's distinct shingles as sorted 64-bit hashes.

    A text with at least one word but fewer than ``words_per_shingle`` yields a single shingle.
    """
    words = hash_words(texts)
    padding = words_per_shingle - 1
    starts = sizes_to_offsets(words.sizes + padding)
    padded = np.zeros(starts[-1] + padding, np.uint64)
    padded[concat_ranges(starts[:-1], words.sizes)] = words.values
    hashes = np.zeros(starts[-1], np.uint64)
    for offset in range(words_per_shingle):
        hashes *= GOLDEN_GAMMA
        hashes += padded[offset : offset + len(hashes)]
    counts = np.maximum(words.sizes - padding, words.sizes > 0)
    shingles = RaggedArray(mix64(hashes[concat_ranges(starts[:-1], counts)]), counts)
    for row in shingles.rows():
        row.sort()
    distinct = np.flatnonzero(is_run_start(shingles.owners(), shingles.values))
    return RaggedArray(
        shingles.values[distinct],
        np.diff(np.searchsorted(distinct, sizes_to_offsets(counts))),
    )


@dataclass(frozen=True)
class JaccardBounds:
    """Bounds implied by a minimum Jaccard similarity, computed in exact integer arithmetic."""

    threshold: Fraction

    def sizes_allow(self, smaller, larger):
        """Check whether a set of size <= ``smaller`` can match one of size >= ``larger``."""
        return smaller * self.threshold.denominator >= larger * self.threshold.numerator

    def least_overlap(
        self, left_sizes: np.ndarray, right_sizes: np.ndarray
    ) -> np.ndarray:
        numerator, denominator = self.threshold.as_integer_ratio()
        return -(-(left_sizes + right_sizes) * numerator // (numerator + denominator))

    def smallest_partner(self, sizes: np.ndarray) -> np.ndarray:
        return -(-sizes * self.threshold.numerator // self.threshold.denominator)

    def most_differences(self, sizes: np.ndarray) -> np.ndarray:
        """Return the maximum size of the symmetric difference between a set and any match."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return sizes * (denominator - numerator) // numerator

    def spare_signatures(self, sizes: np.ndarray) -> np.ndarray:
        """Return how many of a set's signatures can be dropped per level without missing a match.

        All sets must drop signatures in the same global order, such as most frequent first.
        """
        return self._surplus(self.smallest_partner(sizes))

    def signatures(self, sets: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return row indices and band signatures; similar, non-identical sets share several.

        Shingles are hash-partitioned into bands. Each differing shingle changes at most one band,
        so with more bands than differences, some bands are identical in both sets. Each set emits
        its largest bands, which unrelated sets rarely share. The smaller set of a pair determines
        the number of bands, so a set may need signatures at more than one level.
        """
        min_levels = self._level(self.smallest_partner(sets.sizes))
        max_levels = self._level(sets.sizes)
        can_differ = self.most_differences(sets.sizes) > 0
        row_indices = [np.empty(0, np.int64)]
        signatures = [np.empty(0, np.uint64)]
        for level in range(_MIN_LEVEL, max_levels.max(initial=0) + 1):
            rows = np.flatnonzero(
                can_differ & (min_levels <= level) & (level <= max_levels)
            )
            n_signatures = np.minimum(self._offered(sets.sizes[rows]), 1 << level)
            ranked_bands = _compute_ranked_bands(sets.take(rows), level)
            bands = ranked_bands[
                concat_ranges(np.arange(len(rows)) << level, n_signatures)
            ]
            row_indices.append(np.repeat(rows, n_signatures))
            signatures.append(mix64(bands) & ~np.uint64(LEVEL_MASK) | np.uint64(level))
        return np.concatenate(row_indices), np.concatenate(signatures)

    def _surplus(self, sizes: np.ndarray) -> np.ndarray:
        return self.most_differences(sizes) // 3 + 1

    def _offered(self, sizes: np.ndarray) -> np.ndarray:
        return self.most_differences(sizes) + 1 + self._surplus(sizes)

    def _level(self, sizes: np.ndarray) -> np.ndarray:
        """Return a level with enough bands that the smallest 20% need not be emitted."""
        return np.maximum(_MIN_LEVEL, np.frexp(self._offered(sizes) * 5 // 4)[1])


def _compute_ranked_bands(sets: RaggedArray, level: int) -> np.ndarray:
    """Return ``2 ** level`` band hashes per set, whose high bits sort the largest bands first."""
    band_idx = sets.owners() << level | (sets.values >> np.uint64(64 - level)).view(
        np.int64
    )
    band_sums = np.tile(np.arange(1 << level, dtype=np.uint64), len(sets.sizes))
    np.add.at(band_sums, band_idx, sets.values)
    size_rank = _FULL_BAND - np.minimum(
        np.bincount(band_idx, minlength=len(band_sums)), _FULL_BAND
    )
    ranked = size_rank.astype(np.uint64) << np.uint64(60) | mix64(
        band_sums
    ) >> np.uint64(4)
    return np.sort(ranked.reshape(-1, 1 << level)).ravel()
