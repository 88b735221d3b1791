"""Compact binary encodings for numeric data that is shuffled in bulk."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard

from tillflow.llm.arrays import (
    RaggedArray,
    to_binary_array,
    from_binary,
    sizes_to_offsets,
)

_MORE, _DIGIT_BITS = 0x80, 7


def pack_low_bytes(hashes: np.ndarray, width: int, offsets: np.ndarray) -> pa.Array:
    """Pack the low ``width`` bytes of each 64-bit hash, split into rows at ``offsets``."""
    low_bytes = hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]
    return to_binary_array(low_bytes.ravel(), offsets * width)


def unpack_low_bytes(packed: pa.Array, width: int) -> RaggedArray:
    data, sizes = from_binary(packed, "u1")
    words = np.ndarray(len(data) // width, "<u8", np.pad(data, (0, 8)), strides=width)
    return RaggedArray(words & np.uint64((1 << 8 * width) - 1), sizes // width)


def pack_counts(counts: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode counts as base-128 varints, split into rows at ``offsets``."""
    widths = np.maximum(1, -(-np.frexp(counts)[1] // _DIGIT_BITS))
    byte_offsets = sizes_to_offsets(widths)
    encoded = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    remaining = counts
    while len(positions):
        has_more = remaining >= _MORE
        encoded[positions] = remaining & _MORE - 1 | has_more * _MORE
        positions = positions[has_more] + 1
        remaining = remaining[has_more] >> _DIGIT_BITS
    return to_binary_array(encoded, byte_offsets[offsets])


def unpack_counts(packed: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode the varint counts of all rows into one flat array."""
    encoded = from_binary(packed, "u1").values
    positions = np.flatnonzero(encoded < _MORE)
    counts = encoded[positions].astype(np.int64)
    indices = np.arange(len(positions))
    while len(positions):
        has_more = encoded[positions - 1] >= _MORE
        positions = positions[has_more] - 1
        indices = indices[has_more]
        counts[indices] = counts[indices] << _DIGIT_BITS | encoded[positions] - _MORE
    return counts


def pack_tokens(token_ids: np.ndarray) -> bytes:
    """Compress token ids assigned in first-seen order, encoding each first occurrence as 0.

    Bytes are grouped by significance (byte shuffling) to improve compression.
    """
    is_new = np.diff(np.maximum.accumulate(token_ids), prepend=-1) > 0
    codes = np.where(is_new, 0, token_ids + 1).astype("<u4")
    return zstandard.compress(codes.view(np.uint8).reshape(-1, 4).T.ravel(), level=1)


def unpack_tokens(packed: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(4, -1)
    codes = np.stack(byte_planes, axis=1).view("<u4").ravel()
    return np.where(codes == 0, np.cumsum(codes == 0), codes) - 1
