"""NumPy helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class RaggedArray(NamedTuple):
    """Variable-length rows stored as a flat array of values plus the size of each row."""

    values: np.ndarray
    sizes: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    def rows(self) -> list[np.ndarray]:
        offsets = sizes_to_offsets(self.sizes).tolist()
        return [self.values[start:end] for start, end in zip(offsets, offsets[1:])]

    def take(self, indices: np.ndarray) -> RaggedArray:
        sizes = self.sizes[indices]
        return RaggedArray(
            self.values[concat_ranges(sizes_to_offsets(self.sizes)[indices], sizes)],
            sizes,
        )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total weight up to ``limit``. An oversized item gets its own."""
    offsets, start = sizes_to_offsets(weights), 0
    while start < len(weights):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def is_run_start(*keys: np.ndarray) -> np.ndarray:
    """Return a mask of the positions that differ from the previous one in any of ``keys``."""
    mask = np.ones(len(keys[0]), bool)
    mask[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return mask


def find_run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal ``keys``, followed by the final end offset."""
    return np.append(np.flatnonzero(is_run_start(*keys)), len(keys[0]))


def dictionary(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode ``values`` into sorted distinct values and each value's index in them."""
    encoded = pa.array(values).dictionary_encode()
    distinct = encoded.dictionary.to_numpy()
    order = np.argsort(distinct)
    ranks = np.empty_like(order)
    ranks[order] = np.arange(len(order))
    return distinct[order], ranks[encoded.indices.to_numpy()]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer, so each output bit depends on every input bit."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _SPLITMIX_MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= _SPLITMIX_MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_to_bucket(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Map 64-bit hashes to ``num_buckets`` equal-width ranges, preserving their order."""
    return ((hashes >> np.uint64(32)) * np.uint64(num_buckets) >> np.uint64(32)).astype(
        np.int64
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the bytes of ``values``, split into rows at ``offsets``."""
    byte_offsets = pa.py_buffer(offsets.astype(np.int64) * values.itemsize)
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, byte_offsets, data]
    )


def from_binary(packed: pa.Array | pa.ChunkedArray, dtype: str) -> RaggedArray:
    """Reinterpret each row of a string or binary array as ``dtype``. Rows must not be null."""
    array = packed.cast(pa.large_binary())
    array = array.combine_chunks() if isinstance(array, pa.ChunkedArray) else array
    _, offsets_buffer, data = array.buffers()
    byte_offsets = np.frombuffer(
        offsets_buffer, np.int64, len(array) + 1, 8 * array.offset
    )
    values = np.frombuffer(data, np.uint8)[byte_offsets[0] : byte_offsets[-1]].view(
        dtype
    )
    return RaggedArray(values, np.diff(byte_offsets) // values.itemsize)


def concat_binary(parts: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate the binary ``parts`` between each pair of consecutive offsets."""
    return pc.binary_join(
        pa.LargeListArray.from_arrays(offsets, parts), pa.scalar(b"", parts.type)
    )
