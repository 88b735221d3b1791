"""Split texts into words that each use a single Unicode script."""

from __future__ import annotations

from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex

from tillflow.llm.arrays import (
    RaggedArray,
    to_binary_array,
    from_binary,
    sizes_to_offsets,
)

# Inclusive code point ranges of each script's Unicode blocks.
SCRIPT_RANGES = {
    "Latin": ((0x0041, 0x02FF), (0x1E00, 0x1EFF), (0xA720, 0xA7FF), (0xFF21, 0xFF5A)),
    "Greek": ((0x0370, 0x03FF), (0x1F00, 0x1FFF)),
    "Cyrillic": ((0x0400, 0x052F), (0xA640, 0xA69F)),
    "Armenian": ((0x0530, 0x058F),),
    "Hebrew": ((0x0590, 0x05FF), (0xFB1D, 0xFB4F)),
    "Arabic": ((0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)),
    "Devanagari": ((0x0900, 0x097F),),
    "Bengali": ((0x0980, 0x09FF),),
    "Gurmukhi": ((0x0A00, 0x0A7F),),
    "Gujarati": ((0x0A80, 0x0AFF),),
    "Oriya": ((0x0B00, 0x0B7F),),
    "Tamil": ((0x0B80, 0x0BFF),),
    "Telugu": ((0x0C00, 0x0C7F),),
    "Kannada": ((0x0C80, 0x0CFF),),
    "Malayalam": ((0x0D00, 0x0D7F),),
    "Sinhala": ((0x0D80, 0x0DFF),),
    "Thai": ((0x0E00, 0x0E7F),),
    "Lao": ((0x0E80, 0x0EFF),),
    "Tibetan": ((0x0F00, 0x0FFF),),
    "Myanmar": ((0x1000, 0x109F),),
    "Georgian": ((0x10A0, 0x10FF), (0x1C90, 0x1CBF)),
    "Hangul": ((0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7FF)),
    "Ethiopic": ((0x1200, 0x139F),),
    "Khmer": ((0x1780, 0x17FF),),
    "Kana": ((0x3040, 0x30FF), (0xFF66, 0xFF9F)),
    "Han": ((0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)),
}

# Script ids start at 2. Letters outside the ranges above share the id _OTHER_SCRIPT.
_NO_LETTER, _OTHER_SCRIPT, _MARK = 0, 1, 255
SCRIPT_COUNT = len(SCRIPT_RANGES) + 2

_CODE_POINTS = 0x110000


class Words(NamedTuple):
    """Words in a batch of texts: runs of same-script letters and their combining marks."""

    text: np.ndarray
    start: np.ndarray
    length: np.ndarray
    script: np.ndarray
    spelling: np.ndarray
    spellings: RaggedArray


@cache
def _build_lookup_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build tables mapping each code point to its script id and its lowercase form."""
    lowercase = np.arange(_CODE_POINTS, dtype="<u4")
    all_chars = lowercase.tobytes().decode("utf-32-le", "surrogatepass")
    block_scripts = np.full(_CODE_POINTS, _OTHER_SCRIPT, np.uint8)
    for script_id, blocks in enumerate(SCRIPT_RANGES.values(), 2):
        for first, last in blocks:
            block_scripts[first : last + 1] = script_id
    script_lookup = np.full(_CODE_POINTS, _NO_LETTER, np.uint8)
    for letters in regex.finditer(r"\p{L}+", all_chars):
        script_lookup[slice(*letters.span())] = block_scripts[slice(*letters.span())]
    for marks in regex.finditer(r"\p{M}+", all_chars):
        script_lookup[slice(*marks.span())] = _MARK
    for capital in regex.findall(r"[\p{Lu}\p{Lt}]", all_chars):
        lowercase[ord(capital)] = ord(capital.lower()[0])
    return script_lookup, lowercase


def split_words(texts: pa.Array) -> Words:
    """Return each word's text index, code point span, script and index in unique ``spellings``."""
    script_lookup, lowercase = _build_lookup_tables()
    strings = texts.to_pylist()
    code_points = np.frombuffer(
        "\n".join(["", *strings, ""]).encode("utf-32-le"), "<u4"
    )
    script = script_lookup.take(code_points)
    if (is_mark := script == _MARK).any():
        script = script[
            np.maximum.accumulate(np.where(is_mark, 0, np.arange(len(script))))
        ]
    offsets = np.append(0, np.flatnonzero(script[1:] != script[:-1]) + 1)
    is_word = script[offsets[:-1]] != _NO_LETTER
    starts = offsets[:-1][is_word]
    lengths = np.diff(offsets)[is_word]

    encoded = (
        to_binary_array(lowercase.take(code_points), offsets)
        .filter(is_word)
        .dictionary_encode()
    )
    spellings = from_binary(encoded.dictionary, "<u4")

    text_starts = (
        sizes_to_offsets(np.array([len(string) + 1 for string in strings], np.int64))
        + 1
    )
    text_idx = np.repeat(
        np.arange(len(strings)), np.diff(np.searchsorted(starts, text_starts))
    )
    spelling_idx = encoded.indices.to_numpy()
    return Words(
        text_idx,
        starts - text_starts[text_idx],
        lengths,
        script[starts],
        spelling_idx,
        spellings,
    )
