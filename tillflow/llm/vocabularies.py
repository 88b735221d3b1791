"""Vocabulary loading and tokenization with the ``tokenizers`` library."""

from __future__ import annotations

import os
import string
from collections.abc import Callable
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tillflow import files
from tillflow.llm.arrays import (
    to_binary_array,
    from_binary,
    concat_binary,
    sizes_to_offsets,
)
from tillflow.llm.tasks import to_bytes_list

# Token ids are packed into binary columns, using the same layout as common training files.
ID_TYPE = "<u4"

_BLANK, _LETTER, _SIGN = 1, 2, 3
# Punctuation that can appear in a contraction or a special token is not split from its word.
_CHAR_CLASSES = {
    _BLANK: string.whitespace,
    _LETTER: string.ascii_letters,
    _SIGN: '!"#$%&()*,.:;?',
}
_BYTE_TO_CHAR_CLASS = bytes(
    next(
        (
            char_class
            for char_class in _CHAR_CLASSES
            if chr(byte) in _CHAR_CLASSES[char_class]
        ),
        0,
    )
    for byte in range(256)
)
_WORDS_PER_CALL = 256
_MEMO_BYTES = 32 << 20


def read_vocabulary(spark: SparkSession, name: str) -> bytes:
    """Read a vocabulary from a file in ``TOKENIZER_DIR``, an absolute path or a URI."""
    if "://" in name:
        return files.read_small_file(spark, name)
    return Path(os.environ.get("TOKENIZER_DIR", ""), name).read_bytes()


class TextTokenizer:
    """A tokenizer loaded from a ``tokenizers`` JSON definition. Special tokens are not added.

    Set ``by_word`` only if the tokenizer drops whitespace and never merges a letter with trailing
    punctuation, so that words and punctuation can be encoded independently. Each is then tokenized
    once and cached, which is many times faster.
    """

    def __init__(self, definition: str, *, by_word: bool = False) -> None:
        self._definition = definition
        self._by_word = by_word
        self._known = _WordCache()

    @classmethod
    def load(
        cls, spark: SparkSession, name: str, *, by_word: bool = False
    ) -> TextTokenizer:
        return cls(read_vocabulary(spark, name).decode(), by_word=by_word)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each text."""
        if not self._by_word:
            encodings = (
                self._library.encode(text, None, False, False)
                for text in texts.to_pylist()
            )
            packed_ids = [
                np.array(encoding.ids, ID_TYPE).tobytes() for encoding in encodings
            ]
            return pa.array(packed_ids, pa.large_binary())
        words, offsets = _pretokenize(texts)
        dict_encoded = words.dictionary_encode()
        packed_ids = self._known.ids_of(dict_encoded.dictionary, self._encode_words)
        return concat_binary(packed_ids.take(dict_encoded.indices), offsets)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        ids = [np.empty(0, ID_TYPE)]
        sizes = [np.empty(0, np.int64)]
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = [
                word.decode()
                for word in to_bytes_list(words[start : start + _WORDS_PER_CALL])
            ]
            encoding = self._library.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, ID_TYPE))
            sizes.append(
                np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(batch))
            )
        return to_binary_array(
            np.concatenate(ids), sizes_to_offsets(np.concatenate(sizes))
        )

    @cached_property
    def _library(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


class _WordCache:
    """An array-backed cache of packed token ids by word, using a quarter of the memory of a dict.

    Lookups search by hash, then compare words to guard against collisions. When the cache exceeds
    its size limit, the newer half is evicted because it holds the rarer words.
    """

    def __init__(self) -> None:
        self._words = self._ids = pa.array([b""], pa.binary())
        self._hashes = np.zeros(1, np.uint32)
        self._rows = np.zeros(1, np.int32)

    def ids_of(
        self, words: pa.Array, encode: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        if self._words.nbytes + self._ids.nbytes > _MEMO_BYTES:
            self._keep_first(len(self._words) // 2)
        hashes = np.fromiter(
            map(xxhash.xxh32_intdigest, to_bytes_list(words)), np.uint32
        )
        sort_order = np.argsort(hashes)
        words = words.take(sort_order).cast(pa.binary())
        hashes = hashes[sort_order]
        positions = np.searchsorted(self._hashes, hashes)
        rows = self._rows.take(positions, mode="clip")
        misses = pc.indices_nonzero(
            pc.not_equal(self._words.take(rows), words)
        ).to_numpy()
        rows[misses] = len(self._words) + np.arange(len(misses))
        self._words = pa.concat_arrays([self._words, words.take(misses)])
        self._ids = pa.concat_arrays(
            [self._ids, encode(words.take(misses)).cast(pa.binary())]
        )
        self._hashes = np.insert(self._hashes, positions[misses], hashes[misses])
        self._rows = np.insert(self._rows, positions[misses], rows[misses])
        # The arrays grow on each call, so the allocator can't reuse the old buffers.
        pa.default_memory_pool().release_unused()
        return self._ids.take(rows[np.argsort(sort_order)]).cast(pa.large_binary())

    def _keep_first(self, count: int) -> None:
        keep_mask = self._rows < count
        self._words, self._ids = self._words[:count], self._ids[:count]
        self._hashes, self._rows = self._hashes[keep_mask], self._rows[keep_mask]


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on whitespace and letter-to-punctuation boundaries; return words and per-text offsets."""
    data, sizes = from_binary(texts, "u1")
    char_class = np.frombuffer(data.tobytes().translate(_BYTE_TO_CHAR_CLASS), np.uint8)
    is_space = char_class == _BLANK
    text_offsets = sizes_to_offsets(sizes)
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = (is_space[1:] != is_space[:-1]) | (char_class[:-1] == _LETTER) & (
        char_class[1:] == _SIGN
    )
    is_split[text_offsets] = True
    splits = np.flatnonzero(is_split)
    keep_mask = ~is_space[splits[:-1]]
    return to_binary_array(data, splits).filter(keep_mask), np.searchsorted(
        splits[:-1][keep_mask], text_offsets
    )
