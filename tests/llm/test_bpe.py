import base64
import hashlib
import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents_df,
    generate_text,
    read_document_texts,
    with_clashing_columns,
)
from tillflow.llm.bpe import SPLIT_PATTERN, BpeTokenizer, decode_ids, encode_texts
from tillflow.llm.queries import BYTE_VOCABULARY, byte_pair_round_trip
from tillflow.llm.vocabularies import read_vocabulary


def make_tiktoken_encoder(ranks):
    encoding = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: np.array(encoding.encode_ordinary(text or ""), "<u4").tobytes()


@pytest.fixture(scope="module")
def code(spark):
    return BpeTokenizer.load(spark, BYTE_VOCABULARY)


@pytest.fixture(scope="module")
def expected(spark):
    lines = map(bytes.split, read_vocabulary(spark, BYTE_VOCABULARY).splitlines())
    return make_tiktoken_encoder(
        {base64.b64decode(token): int(rank) for token, rank in lines}
    )


@settings(deadline=None)
@given(texts=st.lists(st.text() | st.text("ae's1=\n  \x1c", max_size=200), min_size=1))
def test_encoding_matches_tiktoken_and_round_trips(code, expected, texts):
    packed = code.encode(pa.array(texts))
    assert packed.to_pylist() == list(map(expected, texts))
    assert code.decode(packed).to_pylist() == [text.encode() for text in texts]


def test_unicode_splitting_matches_tiktoken(code, expected):
    code_points = (cp for cp in range(0, 0x40000, 3) if not 0xD800 <= cp < 0xE000)
    text = "".join(f" {chr(cp)}'s" for cp in code_points)
    assert code.encode(pa.array([text])).to_pylist() == [expected(text)]


@pytest.mark.parametrize("seed", range(25))
def test_long_range_merges_match_tiktoken(seed):
    rng = random.Random(seed)
    tokens = [
        bytes(t) for size in range(2, 7) for t in itertools.product(b"ab", repeat=size)
    ]
    tokens = [bytes([byte]) for byte in range(256)] + rng.sample(
        tokens, rng.randint(9, 124)
    )
    ranks = {token: rank for rank, token in enumerate(tokens)}
    texts = [
        "".join(rng.choices("ab", k=size)) * n for size in range(70) for n in (1, 9)
    ]
    packed = BpeTokenizer(ranks).encode(pa.array(texts))
    assert packed.to_pylist() == list(map(make_tiktoken_encoder(ranks), texts))


def test_round_trip_query_matches_tiktoken(spark, typical, expected):
    def build_expected_row(text):
        ids = expected(text)
        return len(ids) // 4, *(
            hashlib.sha256(part).hexdigest() for part in (ids, text.encode())
        )

    actual = collect_by_doc_id(
        byte_pair_round_trip(spark, typical), "n_tokens", "ids_sha256", "decoded_sha256"
    )
    assert actual == {
        doc_id: build_expected_row(text)
        for doc_id, text in read_document_texts(typical).items()
    }


def test_handles_edge_case_rows(spark, code, expected):
    stress_texts = [
        "=" * 20_003,
        " " * 70_001 + "x",
        "ab" * 9_001,
        "日本語" * 3_000,
        "<|endoftext|>",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *stress_texts,
        generate_text(400_000, 1).replace("7 ", "  \n"),
    ]
    df = create_documents_df(spark, [*enumerate(texts), (0, None), (None, "no id")])
    df = with_clashing_columns(df).withColumn("token_ids", F.lit(1))
    result_df = decode_ids(encode_texts(df, code), code)
    assert result_df.columns == [*df.columns, "decoded"]
    actual = result_df.select("text", "token_ids", "decoded").collect()
    assert len(actual) == len(texts) + 2
    assert all(
        (ids, decoded) == (expected(text), (text or "").encode())
        for text, ids, decoded in actual
    )
    assert (
        decode_ids(encode_texts(create_documents_df(spark, []), code), code).collect()
        == []
    )


def test_corrupt_token_ids_decode_to_null(spark, code, expected):
    packed = [
        None,
        expected("fine"),
        expected("cut off")[:-1],
        expected("x") + b"\xff" * 4,
    ]
    df = spark.createDataFrame(pa.table({"doc_id": range(4), "token_ids": packed}))
    assert collect_by_doc_id(decode_ids(df, code), "decoded") == {
        0: b"",
        1: b"fine",
        2: None,
        3: None,
    }
