import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    query_corpus_rows,
    create_documents_df,
    generate_text,
    read_table_as_dict,
    with_clashing_columns,
)
from tests.support import assert_same_rows
from tillflow.llm import compact, cross_entropy
from tillflow.llm.cross_entropy import cross_entropy_difference
from tillflow.llm.queries import likeness_to_good_documents


def brute_force_cross_entropy(texts, target_ids, weights):
    doc_tokens = {
        doc_id: [*(text or "").encode().lower().split(), None]
        for doc_id, text in texts.items()
    }
    vocab_size = len({token for tokens in doc_tokens.values() for token in tokens})

    def get_ngrams(tokens, i):
        sizes = range(1, len(weights) + 1)
        return [
            tuple(tokens[(i - lag) % len(tokens)] for lag in range(size))
            for size in sizes
        ]

    def compute_loss(doc_id, train_ids):
        train_docs = [
            doc_tokens[train_id] for train_id in train_ids if train_id != doc_id
        ]
        counts = Counter(
            g
            for tokens in train_docs
            for i in range(len(tokens))
            for g in get_ngrams(tokens, i)
        )
        context_counts = Counter(ngram[1:] for ngram in counts.elements())
        bits = 0
        for i in range(len(doc_tokens[doc_id])):
            prob = 1 / vocab_size
            for weight, ngram in zip(weights, get_ngrams(doc_tokens[doc_id], i)):
                if context_counts[ngram[1:]]:
                    prob = (
                        weight * counts[ngram] / context_counts[ngram[1:]]
                        + (1 - weight) * prob
                    )
            bits -= math.log2(prob)
        return bits / len(doc_tokens[doc_id])

    losses = {
        doc_id: (compute_loss(doc_id, target_ids), compute_loss(doc_id, texts))
        for doc_id in texts
    }
    return [
        (doc_id, len(doc_tokens[doc_id]), target, general, target - general)
        for doc_id, (target, general) in losses.items()
    ]


@pytest.mark.parametrize("weights", [(0.9,), (0.9, 0.5, 0.25)])
def test_scores_match_brute_force_on_edge_cases_across_chunks(spark, weights):
    texts = [
        *EDGE_CASE_TEXTS,
        "One",
        "one ONE",
        *(generate_text(n, n % 20, vocabulary=12) for n in range(40)),
    ]
    texts = dict(enumerate(texts))
    df = create_documents_df(spark, [*texts.items(), (7, "One"), (7, ""), (None, "x")])
    df = with_clashing_columns(df)
    is_target = F.when(F.col("doc_id") % 3 > 0, F.col("doc_id") % 3 == 1)
    result_df = cross_entropy_difference(
        df, is_target, weights=weights, chunk_bytes=300
    )
    assert_same_rows(
        result_df, brute_force_cross_entropy(texts, range(1, len(texts), 3), weights)
    )


def test_long_text_is_fully_scored_with_empty_target_set(spark):
    texts = {0: generate_text(150_000, 1, vocabulary=300), 1: generate_text(200, 2)}
    df = create_documents_df(spark, list(texts.items()))
    result_df = cross_entropy_difference(df, F.lit(False), chunk_bytes=10_000)
    assert_same_rows(result_df, brute_force_cross_entropy(texts, [], (0.9, 0.3)))


def test_query_matches_reference_sql_and_ranks_low_quality_last(spark, typical):
    result_df = likeness_to_good_documents(spark, typical)
    assert_same_rows(result_df, query_corpus_rows(typical, likeness_to_good_documents))
    scores = collect_by_doc_id(result_df, "score")
    labels = read_table_as_dict(typical, "labels", "doc_id", "quality")
    low_quality, high_quality = (
        np.array([scores[doc_id] for doc_id in labels if labels[doc_id] == label])
        for label in (0, 1)
    )
    assert (low_quality[:, None] > high_quality).mean() >= 0.75


def test_ngram_counts_are_summed_across_batches_in_bucket(monkeypatch):
    def make_request(ngrams, counts):
        bounds = np.array([0, len(ngrams)])
        ngrams = compact.pack_low_bytes(
            np.array(ngrams), cross_entropy._NGRAM_HASH_BYTES, bounds
        )
        counts = compact.pack_counts(np.array(counts), 2 * bounds)
        return pa.record_batch(
            {"chunk": [0], "bucket": [0], "grams": ngrams, "counts": counts}
        )

    monkeypatch.setattr(cross_entropy, "_PORTION_BYTES", 1)
    requests = [
        make_request([7, 8], [0, 1, 200, 300]),
        make_request([9, 7], [1, 1, 2, 5]),
    ]
    responses = cross_entropy._lookup_ngram_counts(iter(requests), iter(requests))
    totals = [
        compact.unpack_counts(response["counts"]).tolist() for response in responses
    ]
    assert totals == [[2, 6, 200, 300], [1, 1, 2, 6]]


def test_empty_input_returns_no_rows(spark):
    assert (
        cross_entropy_difference(create_documents_df(spark, []), F.lit(True)).collect()
        == []
    )
