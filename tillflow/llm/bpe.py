"""Byte-level BPE implemented as a tree reduction, producing the same ids as tiktoken.

Encodings form a monoid: joining two gives the encoding of their concatenated bytes. The input is
therefore encoded by divide and conquer, and each join re-encodes only a window around the boundary.

A window is wide enough once re-encoding leaves its outermost tokens unchanged. This holds because
a token sequence is the encoding of its bytes if and only if every adjacent pair is the encoding of
its own bytes. If there were a first merge across some boundary, the two tokens at that boundary
would reach the same state when encoded in isolation, and the same merge would apply there too.
"""

from __future__ import annotations

import base64
import heapq
import re
import unicodedata
from collections.abc import Mapping
from functools import cache, cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.arrays import (
    RaggedArray,
    to_binary_array,
    from_binary,
    concat_binary,
    sizes_to_offsets,
    concat_ranges,
)
from tillflow.llm.frames import sanitize_text
from tillflow.llm.tasks import Columns, with_computed_columns
from tillflow.llm.vocabularies import ID_TYPE, read_vocabulary

# Pre-tokenization pattern for GPT-2 and related models. Bytes merge only within a match.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# No match continues from non-whitespace into whitespace, so splitting there needs no re-encoding.
_SAFE_SPLIT_BOUNDARY = regex.compile(r"(?<=\S)\s")
_LEAF_CHARACTERS = 1 << 16
_LEAF_BYTES = 8
# Windows up to this many bytes are merged in one vectorized batch; wider ones individually.
_NARROW_WINDOW = 48
_DECODING_FAN_IN = 256
_INSIDE_TOKEN, _NO_MERGE = -1, (1 << 31) - 1


class BpeTokenizer:
    """Byte-level BPE tokenizer. A token's id is also its rank, and the lowest merges first."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary must have a token for each of the 256 bytes"
            )
        self._ranks = dict(ranks)
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        self._too_new = _get_tiktoken_unknown_ranges()

    @classmethod
    def load(cls, spark: SparkSession, name: str) -> BpeTokenizer:
        """Load a ``.tiktoken`` file, which has one Base64 token and its rank per line."""
        lines = map(
            bytes.split, filter(None, read_vocabulary(spark, name).splitlines())
        )
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed ids. Matches already in the vocabulary skip merging."""
        matches = [self._matches(text) for text in texts.to_pylist()]
        pieces = pa.concat_arrays(matches).dictionary_encode()
        vocab_ids = pc.index_in(pieces.dictionary, self._spellings)
        reduced = self.reduce(
            from_binary(pc.if_else(vocab_ids.is_null(), pieces.dictionary, b""), "u1")
        )
        packed = pc.if_else(
            vocab_ids.is_null(),
            to_binary_array(
                reduced.values.astype(ID_TYPE), sizes_to_offsets(reduced.sizes)
            ),
            to_binary_array(
                vocab_ids.fill_null(0).to_numpy().astype(ID_TYPE),
                np.arange(len(vocab_ids) + 1),
            ),
        )
        return concat_binary(
            packed.take(pieces.indices),
            sizes_to_offsets(np.array(list(map(len, matches)))),
        )

    def reduce(self, rows: RaggedArray, leaf_bytes: int = _LEAF_BYTES) -> RaggedArray:
        """Encode each row of bytes as ids, reducing all rows together one tree level at a time."""
        offsets = sizes_to_offsets(rows.sizes)
        ids = np.empty(len(rows.values), np.int64)

        def get_node_spans(width: int) -> tuple[np.ndarray, np.ndarray]:
            counts = -(-rows.sizes // width)
            starts = np.repeat(offsets[:-1], counts) + concat_ranges(0, counts) * width
            return starts, np.minimum(starts + width, np.repeat(offsets[1:], counts))

        self._merge(rows.values, ids, *get_node_spans(leaf_bytes))
        child_width = leaf_bytes
        while child_width < rows.sizes.max(initial=0):
            starts, ends = get_node_spans(2 * child_width)
            has_right = starts + child_width < ends
            self._join(
                rows.values,
                ids,
                starts[has_right],
                starts[has_right] + child_width,
                ends[has_right],
            )
            child_width *= 2
        token_offsets = np.flatnonzero(ids != _INSIDE_TOKEN)
        return RaggedArray(
            ids[token_offsets], np.diff(np.searchsorted(token_offsets, offsets))
        )

    def decode(self, packed: pa.Array) -> pa.Array:
        """Decode each row of packed ids to bytes, concatenating one tree level at a time."""
        is_aligned = (
            pc.binary_length(packed).to_numpy() % np.dtype(ID_TYPE).itemsize == 0
        )
        ids, counts = from_binary(pc.if_else(is_aligned, packed, b""), ID_TYPE)
        nodes = self._spellings.take(np.minimum(ids, len(self._spellings) - 1))
        while (counts != 1).any():
            offsets = sizes_to_offsets(counts)
            counts = np.maximum(1, -(-counts // _DECODING_FAN_IN))
            starts = (
                np.repeat(offsets[:-1], counts)
                + concat_ranges(0, counts) * _DECODING_FAN_IN
            )
            nodes = concat_binary(nodes, np.append(starts, offsets[-1]))
        return pc.if_else(is_aligned, nodes, None)

    def _matches(self, text: str) -> pa.Array:
        if len(text) > _LEAF_CHARACTERS and (
            boundary := _SAFE_SPLIT_BOUNDARY.search(text, len(text) // 2)
        ):
            halves = text[: boundary.start()], text[boundary.start() :]
            return pa.concat_arrays([self._matches(half) for half in halves])
        default_pattern, unknown_chars, fallback_pattern = self._patterns
        pattern = (
            fallback_pattern
            if not text.isascii() and unknown_chars.search(text)
            else default_pattern
        )
        return pa.array(pattern.findall(text, concurrent=False), pa.large_binary())

    def _join(
        self,
        data: np.ndarray,
        ids: np.ndarray,
        starts: np.ndarray,
        boundaries: np.ndarray,
        ends: np.ndarray,
    ) -> None:
        """Re-encode around each boundary, doubling a window's side until its edge id is stable."""
        token_offsets = np.append(np.flatnonzero(ids != _INSIDE_TOKEN), len(ids))
        original_ids = ids[token_offsets[:-1]]
        lower, boundary, upper = (
            np.searchsorted(token_offsets, pos) for pos in (starts, boundaries, ends)
        )
        start, end = boundary - 1, boundary + 1
        while len(boundary):
            self._merge(data, ids, token_offsets[start], token_offsets[end])
            expand_left = (start > lower) & (
                ids[token_offsets[start]] != original_ids[start]
            )
            expand_right = (end < upper) & (
                ids[token_offsets[end - 1]] != original_ids[end - 1]
            )
            start = np.maximum(lower, start - (boundary - start) * expand_left)
            end = np.minimum(upper, end + (end - boundary) * expand_right)
            pending = np.stack([lower, start, boundary, end, upper])[
                :, expand_left | expand_right
            ]
            lower, start, boundary, end, upper = pending

    def _merge(
        self, data: np.ndarray, ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> None:
        """Encode windows with standard BPE: repeatedly merge the leftmost lowest-ranked pair.

        Each token's id is written to ``ids`` at the position of its first byte.
        """
        is_wide = ends - starts > _NARROW_WINDOW
        for start, end in zip(starts[is_wide], ends[is_wide]):
            ids[start:end] = self._merge_wide(data[start:end].tobytes())
        pairs, merged_ids = self._merges
        sizes = (ends - starts)[~is_wide]
        positions = concat_ranges(starts[~is_wide], sizes)
        ids[positions] = self._byte_ids[data[positions]]
        pair_ranks = merged_ids[
            pairs.get_indexer(ids[positions] << 32 | np.roll(ids[positions], -1))
        ]
        while len(sizes):
            offsets = sizes_to_offsets(sizes)
            pair_ranks[offsets[1:] - 1] = _NO_MERGE
            best = np.minimum.reduceat(
                pair_ranks << 32 | np.arange(len(pair_ranks)), offsets[:-1]
            )
            can_merge = best >> 32 != _NO_MERGE
            merge_idx = best[can_merge] & 0xFFFFFFFF
            new_ids = pair_ranks[merge_idx]
            ids[positions[merge_idx]], ids[positions[merge_idx + 1]] = (
                new_ids,
                _INSIDE_TOKEN,
            )
            prev_ids = ids[positions[merge_idx - 1]]
            next_ids = ids[positions.take(merge_idx + 2, mode="clip")]
            pair_ranks[merge_idx - 1] = merged_ids[
                pairs.get_indexer(prev_ids << 32 | new_ids)
            ]
            pair_ranks[merge_idx] = merged_ids[
                pairs.get_indexer(new_ids << 32 | next_ids)
            ]
            is_active = np.repeat(can_merge, sizes)
            is_active[merge_idx + 1] = False
            positions = positions[is_active]
            pair_ranks = pair_ranks[is_active]
            sizes = sizes[can_merge] - 1

    def _merge_wide(self, data: bytes) -> list[int]:
        size, heap = len(data), []
        token_ends = list(range(1, size + 2))
        prev_starts = list(range(-1, size))

        def push_candidate(start: int, end: int) -> None:
            if start >= 0 and end <= size and data[start:end] in self._ranks:
                heapq.heappush(heap, (self._ranks[data[start:end]], start, end))

        for start in range(size - 1):
            push_candidate(start, start + 2)
        while heap:
            _, start, end = heapq.heappop(heap)
            if (middle := token_ends[start]) and token_ends[middle] == end:
                token_ends[start], token_ends[middle], prev_starts[end] = (
                    end,
                    None,
                    start,
                )
                push_candidate(prev_starts[start], end)
                push_candidate(start, token_ends[end])
        spans = enumerate(token_ends[:size])
        return [
            self._ranks[data[start:end]] if end else _INSIDE_TOKEN
            for start, end in spans
        ]

    @cached_property
    def _merges(self) -> tuple[pd.Index, np.ndarray]:
        """Mergeable id pairs and their merged ids, ending in ``_NO_MERGE`` for lookup misses."""
        merges = {
            self._ranks[token[:split]] << 32 | self._ranks[token[split:]]: rank
            for token, rank in self._ranks.items()
            for split in range(1, len(token))
            if token[:split] in self._ranks and token[split:] in self._ranks
        }
        return pd.Index(list(merges), dtype=np.int64), np.array(
            [*merges.values(), _NO_MERGE]
        )

    @cached_property
    def _spellings(self) -> pa.Array:
        """The bytes of each id: null for unused ones, and for one more after the last."""
        tokens_by_id = {rank: token for token, rank in self._ranks.items()}
        return pa.array(
            map(tokens_by_id.get, range(max(tokens_by_id) + 2)), pa.large_binary()
        )

    @cached_property
    def _patterns(self) -> tuple[regex.Pattern, re.Pattern, regex.Pattern]:
        """The split pattern, a matcher for characters unknown to tiktoken, and their fallback."""
        if not self._too_new:
            return (
                regex.compile(SPLIT_PATTERN),
                re.compile("(?!)"),
                regex.compile(SPLIT_PATTERN),
            )
        fallback_pattern = re.sub(
            r"\\p\{.\}", lambda match: f"[{match[0]}--[{self._too_new}]]", SPLIT_PATTERN
        )
        # Prefilter with one wide range, which rejects most characters faster than the exact ranges.
        unknown_chars = re.compile(
            f"[{self._too_new[0]}-{self._too_new[-1]}](?<=[{self._too_new}])"
        )
        return (
            regex.compile(SPLIT_PATTERN),
            unknown_chars,
            regex.compile(fallback_pattern, regex.V1),
        )


def encode_texts(
    documents: DataFrame, tokenizer: BpeTokenizer, *, text_column: str = "text"
) -> DataFrame:
    """Add ``token_ids``: the ids of each full text, packed as little-endian uint32 values.

    Null or empty text yields no ids, and special tokens are treated as ordinary text. All rows are
    kept, including duplicates, and an existing ``token_ids`` column is replaced. Does not shuffle.
    """
    broadcast_tokenizer = documents.sparkSession.sparkContext.broadcast(tokenizer)
    return with_computed_columns(
        documents,
        sanitize_text(text_column),
        lambda texts: {"token_ids": broadcast_tokenizer.value.encode(texts)},
        "token_ids binary",
    )


def decode_ids(
    df: DataFrame, tokenizer: BpeTokenizer, *, ids_column: str = "token_ids"
) -> DataFrame:
    """Add ``decoded``: the bytes decoded from the packed ids, which may not be valid UTF-8.

    Null input is treated as empty. A row with an unknown or truncated id decodes to null. All rows
    are kept, and an existing ``decoded`` column is replaced. Does not shuffle.
    """
    broadcast_tokenizer = df.sparkSession.sparkContext.broadcast(tokenizer)
    return with_computed_columns(
        df,
        F.coalesce(ids_column, F.lit(b"")),
        lambda packed: {"decoded": broadcast_tokenizer.value.decode(packed)},
        "decoded binary",
    )


def encode_and_decode(
    documents: DataFrame, tokenizer: BpeTokenizer, *, text_column: str = "text"
) -> DataFrame:
    """Combine :func:`encode_texts` and :func:`decode_ids` in a single Python worker per task.

    Chaining the two would pipe one worker into another, which has been observed to hang.
    """
    broadcast_tokenizer = documents.sparkSession.sparkContext.broadcast(tokenizer)

    def round_trip(texts: pa.Array) -> Columns:
        packed = broadcast_tokenizer.value.encode(texts)
        return {
            "token_ids": packed,
            "decoded": broadcast_tokenizer.value.decode(packed),
        }

    return with_computed_columns(
        documents,
        sanitize_text(text_column),
        round_trip,
        "token_ids binary, decoded binary",
    )


@cache
def _get_tiktoken_unknown_ranges() -> str:
    """Return letter and digit ranges known to ``regex`` but not to tiktoken's Unicode tables."""
    all_chars = np.arange(0x110000, dtype="<u4").tobytes().decode("utf-32-le", "ignore")
    alphanumerics = "".join(regex.findall(r"[\p{L}\p{N}]+", all_chars))
    unassigned = "".join(
        char for char in alphanumerics if unicodedata.category(char) == "Cn"
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    probe = tiktoken.Encoding(
        "probe", pat_str=r"[\p{L}\p{N}]", mergeable_ranks=byte_ranks, special_tokens={}
    )
    code_points = set(
        map(
            ord,
            set(unassigned) - set(bytes(probe.encode_ordinary(unassigned)).decode()),
        )
    )
    range_starts = sorted(
        point for point in code_points if point - 1 not in code_points
    )
    range_ends = sorted(point for point in code_points if point + 1 not in code_points)
    return "".join(
        f"{chr(start)}-{chr(end)}" for start, end in zip(range_starts, range_ends)
    )
