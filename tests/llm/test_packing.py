import itertools
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    read_document_texts,
    with_clashing_columns,
)
from tests.support import collect_sorted_rows
from tillflow.llm import vocabularies
from tillflow.llm.packing import (
    assemble_sequences,
    find_best_fill,
    cut_pieces,
    generate_packing_patterns,
    pack_pieces,
)
from tillflow.llm.queries import WORD_VOCABULARY, packed_documents, packing_manifest
from tillflow.llm.vocabularies import TextTokenizer, read_vocabulary

LENGTH_HISTOGRAMS = st.dictionaries(st.integers(1, 40), st.integers(1, 6), max_size=5)


def encode_with_reference_tokenizer(spark, texts, vocabulary=WORD_VOCABULARY):
    encode = Tokenizer.from_buffer(read_vocabulary(spark, vocabulary)).encode
    return {
        doc_id: [*encode(text or "", add_special_tokens=False).ids, 2]
        for doc_id, text in texts.items()
    }


def get_sequence_lengths(pieces, capacity):
    """Return each sequence's length, asserting that it is contiguous and within capacity."""
    end_offsets = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == end_offsets[piece.sequence_id]
        end_offsets[piece.sequence_id] += piece.length
    assert (
        sorted(end_offsets) == list(range(len(end_offsets)))
        and max(end_offsets.values()) <= capacity
    )
    return list(end_offsets.values())


def assert_all_tokens_packed_once(pieces, expected):
    packed_counts = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        token_ids = expected[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(token_ids),
        )
        packed_counts[piece.doc_id] += piece.length
        assert piece.ids_crc32 == zlib.crc32(
            np.array(token_ids[piece.start : packed_counts[piece.doc_id]], "<u4")
        )
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in expected.items()
    }


def total(length_counts):
    return sum(length * count for length, count in length_counts.items())


@settings(deadline=None)
@given(LENGTH_HISTOGRAMS, st.integers(0, 120))
def test_best_fill_matches_brute_force_optimum(length_counts, capacity):
    combinations = itertools.product(
        *(range(count + 1) for count in length_counts.values())
    )
    fill_sizes = (
        total(dict(zip(length_counts, combination))) for combination in combinations
    )
    best_fill = find_best_fill(length_counts, capacity)
    assert best_fill <= Counter(length_counts)
    assert total(best_fill) == max(size for size in fill_sizes if size <= capacity)


@settings(deadline=None)
@given(LENGTH_HISTOGRAMS, st.sampled_from([1, 10**12]))
def test_bounded_number_of_patterns_covers_all_pieces(length_counts, scale):
    histogram = {length: count * scale for length, count in length_counts.items()}
    packed_counts = Counter()
    patterns = list(generate_packing_patterns(histogram, 40))
    for pattern, repeats in patterns:
        assert total(pattern) <= 40
        packed_counts.update(
            {length: count * repeats for length, count in pattern.items()}
        )
    assert packed_counts == histogram and len(patterns) <= 7 * len(length_counts)


def test_word_cache_matches_reference_tokenizer_under_eviction(spark, monkeypatch):
    monkeypatch.setattr(vocabularies, "_MEMO_BYTES", 5_000)
    rng = random.Random(1)
    symbols = [*"aAsté   \n.,!'<|>1-\u0301\u00a0\x1c", "<|endoftext|>"]
    tokenizer = TextTokenizer.load(spark, WORD_VOCABULARY, by_word=True)
    texts = ["".join(rng.choices(symbols, k=i % 50)) for i in range(3_000)]
    actual = [
        [*np.frombuffer(encoded, "<u4").tolist(), 2]
        for start in range(0, len(texts), 99)
        for encoded in tokenizer.encode(pa.array(texts[start : start + 99])).to_pylist()
    ]
    assert dict(enumerate(actual)) == encode_with_reference_tokenizer(
        spark, dict(enumerate(texts))
    )
    assert tokenizer.encode(pa.array(["", " "])).to_pylist() == [b"", b""]


def test_packed_documents_packs_all_tokens_with_minimal_padding(spark, typical):
    pieces = packed_documents(spark, typical).collect()
    assert_all_tokens_packed_once(
        pieces, encode_with_reference_tokenizer(spark, read_document_texts(typical))
    )
    lengths = get_sequence_lengths(pieces, 4096)
    assert len(lengths) == -(-sum(lengths) // 4096)


def test_packing_handles_edge_case_rows(spark):
    special_texts = [
        "it's <|endoftext|>x",
        "ΟΔΟΣ ΟΔΟΣ\u0085a ́b\x1cc",
        "a " * 4095,
        "a " * 4096,
    ]
    texts = dict(
        enumerate(
            [*EDGE_CASE_TEXTS, *special_texts, generate_text(60_000, 1), "z" * 30_000]
        )
    )
    docs_df = create_documents_df(
        spark, [*texts.items(), (4, texts[4]), (4, ""), (None, "no id")]
    )
    pieces = packing_manifest(with_clashing_columns(docs_df)).collect()
    assert_all_tokens_packed_once(pieces, encode_with_reference_tokenizer(spark, texts))
    get_sequence_lengths(pieces, 4096)
    assert packing_manifest(create_documents_df(spark, [])).collect() == []


def test_packing_skewed_lengths_is_independent_of_partitioning(spark):
    length = F.expr("if(id % 2 = 0, 3, id % 16 + 1)")
    pieces_df = spark.range(900).select("id", F.lit(0), length, F.lit(1), F.lit(9))
    pieces_df = pieces_df.toDF("doc_id", "start", "length", "lot", "offset")
    packed_dfs = [
        pack_pieces(pieces_df.repartition(n), capacity=16, pieces_per_task=40)
        for n in (1, 5)
    ]
    assert packed_dfs[0].columns == [
        "doc_id",
        "start",
        "length",
        "lot",
        "sequence_id",
        "offset",
    ]
    assert collect_sorted_rows(packed_dfs[0]) == collect_sorted_rows(packed_dfs[1])
    assert (
        sum(get_sequence_lengths(packed_dfs[0].collect(), 16))
        == pieces_df.agg(F.sum("length")).first()[0]
    )
    with pytest.raises(ValueError, match="between 1 and 8"):
        pack_pieces(pieces_df, capacity=8)


def test_assembled_sequences_are_padded_unless_length_is_power_of_two(spark):
    vocabulary = "byte_bpe_50k.json"
    texts = {0: "a" + " a" * 29, 1: "a  b\nc d e"}
    tokenizer = TextTokenizer.load(spark, vocabulary)
    token_ids = encode_with_reference_tokenizer(spark, texts, vocabulary)
    pieces_df = cut_pieces(
        create_documents_df(spark, list(texts.items())),
        tokenizer,
        capacity=16,
        end_id=2,
    )
    sequences_df = assemble_sequences(
        pack_pieces(pieces_df, capacity=16), capacity=16, padding_id=258
    )
    actual = [
        np.frombuffer(row[2], "<u4").tolist() for row in sorted(sequences_df.collect())
    ]
    assert actual == [token_ids[0][:16], [*token_ids[0][16:], 258], token_ids[1]]


def test_pieces_just_over_half_capacity_are_split_instead_of_padded(spark):
    rng = random.Random(2)
    sizes = [2048] * 20 + [4096 + 2100] * 3 + [4095, 4080]
    texts = {
        doc_id: " ".join(rng.choices("abcdefg", k=size))
        for doc_id, size in enumerate(sizes)
    }
    docs_df = create_documents_df(
        spark, [*texts.items(), *texts.items(), (None, "no id")]
    )
    pieces = packing_manifest(with_clashing_columns(docs_df)).collect()
    assert_all_tokens_packed_once(pieces, encode_with_reference_tokenizer(spark, texts))
    lengths = sorted(get_sequence_lengths(pieces, 4096))
    assert lengths[1:] == [4081] + [4096] * 15


def test_splitting_piece_across_sequences_preserves_token_ids(spark):
    rows = [
        (i, 0, 5, np.arange(5 * i, 5 * i + 5, dtype="<u4").tobytes()) for i in range(8)
    ]
    pieces_df = spark.createDataFrame(
        rows, "doc_id long, start long, length long, token_ids binary"
    )
    assert (
        get_sequence_lengths(pack_pieces(pieces_df, capacity=8).collect(), 8) == [5] * 8
    )
    packed = pack_pieces(pieces_df, capacity=8, most_slack=2).collect()
    assert get_sequence_lengths(packed, 8) == [8] * 5
    assert all(len(piece.token_ids) == 4 * piece.length for piece in packed)
    assert b"".join(piece.token_ids for piece in sorted(packed)) == b"".join(
        row[3] for row in rows
    )
