"""Text feature extraction for the quality classifier."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import zstandard

from tillflow.llm.arrays import GOLDEN_GAMMA, hash_to_bucket, find_run_offsets
from tillflow.llm.tasks import to_bytes_list
from tillflow.llm.words import hash_words

# ASCII character classes. All other bytes fall into one additional class.
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\r\n",
    ".,;:",
    "!?",
    "\"'()-",
    "#$%&*+=@^_`~",
    "/<>[\\]{|}",
)
_BYTE_TO_CHAR_CLASS = bytes(
    next(
        (idx for idx, chars in enumerate(_CHAR_CLASSES) if chr(byte) in chars),
        len(_CHAR_CLASSES),
    )
    for byte in range(256)
)
_SENTENCE_ENDS = (b".", b"!", b"?", b'"')
_WORD_BUCKETS = 64
_STATISTIC_COUNT = 10

FEATURE_COUNT = len(_CHAR_CLASSES) + 1 + _WORD_BUCKETS + _STATISTIC_COUNT


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one feature vector per text, computed without truncation.

    Features cover character class and hashed word frequencies, length, structure and repetition.
    """
    compressor = zstandard.ZstdCompressor(level=1)
    features = np.empty((len(texts), FEATURE_COUNT), np.float32)
    for row, text, words in zip(
        features, to_bytes_list(texts), hash_words(texts).rows()
    ):
        lines = [line for line in map(bytes.strip, text.splitlines()) if line]
        n_bytes, n_words, n_lines = (
            max(1, len(parts)) for parts in (text, words, lines)
        )
        char_classes = np.frombuffer(text.translate(_BYTE_TO_CHAR_CLASS), np.uint8)
        word_counts = np.diff(find_run_offsets(np.sort(words)))
        bigrams = np.sort(words[1:] + words[:-1] * GOLDEN_GAMMA)
        frequencies = [
            np.bincount(char_classes, minlength=len(_CHAR_CLASSES) + 1) / n_bytes,
            np.bincount(hash_to_bucket(words, _WORD_BUCKETS), minlength=_WORD_BUCKETS)
            / n_words,
        ]
        row[:-_STATISTIC_COUNT] = np.sqrt(np.concatenate(frequencies))
        row[-_STATISTIC_COUNT:] = (
            *np.log([n_words, n_bytes / n_words, n_words / n_lines]),
            len(word_counts) / n_words,
            word_counts.max(initial=0) / n_words,
            np.count_nonzero(words[1:] == words[:-1]) / n_words,
            np.count_nonzero(bigrams[1:] == bigrams[:-1]) / n_words,
            len(set(lines)) / n_lines,
            sum(line.endswith(_SENTENCE_ENDS) for line in lines) / n_lines,
            min(1, len(compressor.compress(text)) / n_bytes),
        )
    return features
