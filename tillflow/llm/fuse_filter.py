"""Binary fuse filter (Graf and Lemire, 2022) for approximate membership tests on a static set.

It uses about nine bits per key, with no false negatives and a false positive rate of 1 in 256.
"""

from __future__ import annotations

import itertools
import math
from typing import NamedTuple

import numpy as np

from tillflow.llm.arrays import hash_to_bucket, mix64

_ARITY = 3


class FuseFilter(NamedTuple):
    """Maps each key to three cells in consecutive segments, which XOR to the key's fingerprint."""

    seed: int
    segment_bits: int
    cells: bytes

    @classmethod
    def build(cls, keys: np.ndarray) -> FuseFilter:
        """Build a filter from unsigned 64-bit ``keys``, which may contain duplicates."""
        keys = np.unique(keys)
        num_keys = max(2, len(keys))
        # Segment length and size factor from the paper, for arity 3.
        segment_bits = min(18, int(math.log(num_keys, 3.33) + 2.25))
        capacity = num_keys * max(1.125, 0.875 + 0.25 * math.log(1e6, num_keys))
        for seed in itertools.count():
            num_segments = (
                max(_ARITY, math.ceil(capacity / (1 << segment_bits))) + seed // 4
            )
            cells = np.zeros(num_segments << segment_bits, np.uint8)
            positions, fingerprints = cls(seed, segment_bits, cells.tobytes())._locate(
                keys
            )
            layers = _peel(positions, len(cells))
            if sum(len(peeled) for peeled, _ in layers) == len(keys):
                for peeled, assigned_cells in reversed(layers):
                    partial_xor = np.bitwise_xor.reduce(cells[positions[:, peeled]])
                    cells[assigned_cells] = fingerprints[peeled] ^ partial_xor
                return cls(seed, segment_bits, cells.tobytes())

    def may_contain(self, keys: np.ndarray) -> np.ndarray:
        positions, fingerprints = self._locate(keys)
        return (
            np.bitwise_xor.reduce(np.frombuffer(self.cells, np.uint8)[positions])
            == fingerprints
        )

    def _locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes = mix64(keys + np.uint64(self.seed))
        first_segment = hash_to_bucket(
            hashes, (len(self.cells) >> self.segment_bits) - _ARITY + 1
        )
        step = np.arange(_ARITY)[:, None]
        offsets = (
            mix64(hashes).view(np.int64) >> 20 * step & (1 << self.segment_bits) - 1
        )
        return (first_segment + step << self.segment_bits) + offsets, hashes.astype(
            np.uint8
        )


def _peel(positions: np.ndarray, num_cells: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Repeatedly remove keys in singleton cells, returning each layer's key and cell indices."""
    degrees = np.bincount(positions.ravel(), minlength=num_cells)
    key_index_sums = np.zeros(num_cells, np.int64)
    np.add.at(
        key_index_sums,
        positions.ravel(),
        np.tile(np.arange(positions.shape[1]), _ARITY),
    )
    layers = []
    singletons = np.flatnonzero(degrees == 1)
    while len(singletons):
        peeled, first_indices = np.unique(key_index_sums[singletons], return_index=True)
        layers.append((peeled, singletons[first_indices]))
        affected_cells = positions[:, peeled].ravel()
        np.subtract.at(degrees, affected_cells, 1)
        np.subtract.at(key_index_sums, affected_cells, np.tile(peeled, _ARITY))
        singletons = affected_cells[degrees[affected_cells] == 1]
    return layers
