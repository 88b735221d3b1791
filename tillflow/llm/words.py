"""64-bit word hashing. Words are byte sequences split on ASCII whitespace, with A-Z lowercased."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

from tillflow.llm.arrays import GOLDEN_GAMMA, RaggedArray, mix64, sizes_to_offsets
from tillflow.llm.tasks import to_bytes_list

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
# Hashing is vectorized in 8-byte blocks up to this length; longer words are hashed individually.
_SHORT_WORD_BYTES = 32


def hash_words(texts: pa.Array) -> RaggedArray:
    """Return the word hashes of each text, in order."""
    contents = to_bytes_list(texts)
    joined = b" ".join([b"", *contents, b" " * 8]).lower()
    data = np.frombuffer(joined, np.uint8)
    in_word = (data != 0x20) & (data - np.uint8(0x09) > 0x0D - 0x09)
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    uint64_view = np.ndarray(len(data) - 7, "<u8", joined, strides=1)

    def mix_block(
        state: np.ndarray, offsets: np.ndarray, remaining: np.ndarray
    ) -> np.ndarray:
        return mix64(
            state ^ (uint64_view[offsets] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
        )

    hashes = mix_block(lengths.astype(np.uint64) * GOLDEN_GAMMA, starts, lengths)
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _SHORT_WORD_BYTES, 8):
        hashes[pending] = mix_block(
            hashes[pending], starts[pending] + offset, lengths[pending] - offset
        )
        pending = pending[lengths[pending] > offset + 8]
    for idx in pending:
        hashes[idx] = xxhash.xxh3_64_intdigest(
            data[starts[idx] : starts[idx] + lengths[idx]]
        )
    text_offsets = sizes_to_offsets(
        np.array([len(content) + 1 for content in contents], np.int64)
    )
    return RaggedArray(hashes, np.diff(np.searchsorted(starts, text_offsets)))
