"""Document scoring by cross-entropy difference, following Moore and Lewis (2010).

Two n-gram models share the same order, smoothing and vocabulary. The target model is trained on the
target documents, and the background model on the whole corpus. Neither is pruned, collected or
broadcast:

1. Texts are read once and encoded into chunks of token ids.
2. Each chunk hash-partitions its distinct n-grams and their counts into buckets. Pre-aggregating
   limits skew: a bucket receives an n-gram at most once per chunk, however frequent it is.
3. Each bucket sums the counts and returns the totals to each chunk in request order.
4. Each chunk then computes both losses for all of its tokens locally.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.llm.arrays import (
    GOLDEN_GAMMA,
    hash_to_bucket,
    dictionary,
    mix64,
    sizes_to_offsets,
    find_run_offsets,
)
from tillflow.llm.compact import (
    pack_counts,
    pack_low_bytes,
    pack_tokens,
    unpack_counts,
    unpack_low_bytes,
    unpack_tokens,
)
from tillflow.llm.frames import deduplicate_by_id, get_shuffle_partitions, sanitize_text
from tillflow.llm.tasks import (
    SLICE_BYTES,
    Batches,
    Columns,
    column_to_numpy,
    explode_late_flag,
    coalesce_batches,
    map_batches,
    map_groups,
    map_texts,
    stream_groups,
)
from tillflow.llm.words import hash_words
from tillflow.sinks.parquet import materialize

_BOUNDARY_TOKEN = np.uint64(0)
_TOKENS_PER_BUCKET = 2_000_000
# The high bits of a hash select its bucket, and these low bytes identify it within the bucket.
# Fewer than two n-grams per million collide, regardless of corpus size.
_NGRAM_HASH_BYTES = 5
_WORD_HASH_BYTES = 6
_PORTION_BYTES = 8 << 20

_CHUNKS_SCHEMA = """
    ids array<long>, in_target array<boolean>, sizes array<long>, words binary, tokens binary,
    n_tokens long, n_target long"""
_NGRAM_COUNTS_SCHEMA = "chunk long, bucket long, counts binary"
_SCORES_SCHEMA = (
    "id long, n_tokens long, target_loss double, background_loss double, score double"
)


def cross_entropy_difference(
    documents: DataFrame,
    is_target: Column,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    weights: Sequence[float] = (0.9, 0.3),
    chunk_bytes: int = 2 * SLICE_BYTES,
) -> DataFrame:
    """Return ``n_tokens``, ``target_loss``, ``background_loss`` and ``score`` for each document.

    Losses are in bits per token, and ``score`` is their difference. A lower score means the
    document is more similar to those matching ``is_target``. Text is split on ASCII whitespace with
    A-Z lowercased, and tokens are compared by hash. A boundary token is appended, and n-grams wrap
    around from the end of the text to its start. The vocabulary is every token in the corpus.

    ``weights`` holds one interpolation weight per n-gram order, starting with unigrams. Each
    order's relative frequency gets that weight and the lower orders get the remainder; an unseen
    context backs off to the lower orders entirely. The base distribution is uniform. Scoring is
    leave-one-out: a document's own counts are excluded, so being in the target is no advantage.

    A null or empty text consists of the boundary token only, and texts are never truncated. A null
    ``is_target`` is treated as false, and the target model is uniform if no document matches. Rows
    with a null id are dropped, duplicate ids keep the greatest text, and other columns are ignored.
    Empty input returns no rows.
    """
    if not weights or not all(0 <= weight < 1 for weight in weights):
        raise ValueError(
            "there must be a weight for each order, from 0 up to but excluding 1"
        )
    rows = documents.select(
        F.col(id_column).cast("long").alias("id"),
        sanitize_text(text_column).alias("text"),
        is_target.eqNullSafe(True).alias("in_target"),
    )
    chunks = map_texts(
        deduplicate_by_id(rows, "id", "text"),
        _encode_chunk,
        _CHUNKS_SCHEMA,
        chunk_bytes,
    )
    chunks = materialize(
        chunks.withColumn("chunk", F.monotonically_increasing_id()), "chunks"
    )

    token_totals = chunks.agg(
        *(F.zeroifnull(F.sum(name)) for name in ("n_target", "n_tokens"))
    ).first()
    vocab_size = (
        map_batches(chunks.select("words"), _words, "word long").distinct().count()
    )
    num_buckets = max(
        get_shuffle_partitions(chunks),
        token_totals[1] * len(weights) // _TOKENS_PER_BUCKET,
    )
    models = _NgramModels(tuple(weights), tuple(token_totals), vocab_size, num_buckets)

    requests = map_batches(chunks, models.ask, f"{_NGRAM_COUNTS_SCHEMA}, grams binary")
    responses = stream_groups(
        requests,
        ["bucket"],
        _lookup_ngram_counts,
        _NGRAM_COUNTS_SCHEMA,
        explode_late_flag(),
    )
    combined = chunks.unionByName(responses, allowMissingColumns=True)
    scores = map_groups(
        combined, ["chunk"], models.score, _SCORES_SCHEMA, F.isnull("tokens")
    )
    return scores.withColumnRenamed("id", id_column)


class _Chunk:
    """A decoded chunk: its distinct n-grams, indexed by order and by the token they end at."""

    def __init__(self, row: pa.RecordBatch, orders: int) -> None:
        self.ids, in_target, self.sizes = (
            row[name][0].values.to_numpy(zero_copy_only=False)
            for name in ("ids", "in_target", "sizes")
        )
        offsets = sizes_to_offsets(self.sizes)
        self.document = np.repeat(np.arange(len(self.sizes)), self.sizes)
        self.in_target = in_target[self.document]
        self.before = np.arange(offsets[-1]) - 1
        self.before[offsets[:-1]] = offsets[1:] - 1
        words = unpack_low_bytes(row["words"], _WORD_HASH_BYTES).values
        ngram_hashes = [mix64(words)[unpack_tokens(row["tokens"][0].as_py())]]
        while len(ngram_hashes) < orders:
            ngram_hashes.append(
                mix64(
                    mix64(ngram_hashes[-1][self.before] + GOLDEN_GAMMA)
                    + ngram_hashes[0]
                )
            )
        self.grams, ngram_ids = dictionary(np.concatenate(ngram_hashes))
        self.ending = ngram_ids.reshape(orders, -1)

    def own_counts(self, order: int) -> np.ndarray:
        """Return the within-document count of the n-gram ending at each token."""
        ngram_ids, positions = np.divmod(
            np.sort(self.ending[order] << 32 | self._tokens()), 1 << 32
        )
        run_lengths = np.diff(find_run_offsets(ngram_ids, self.document[positions]))
        counts = np.empty_like(positions)
        counts[positions] = np.repeat(run_lengths, run_lengths)
        return counts

    def _tokens(self) -> np.ndarray:
        return np.arange(len(self.document))


@dataclass(frozen=True)
class _NgramModels:
    """Parameters shared by both models. Pairs of values are ordered (target, background)."""

    weights: tuple[float, ...]
    totals: tuple[int, int]
    vocabulary: int
    buckets: int

    def ask(self, batches: Batches) -> Iterator[Columns]:
        for row in (batch[i : i + 1] for batch in batches for i in range(len(batch))):
            chunk = _Chunk(row, len(self.weights))
            ngram_ids_by_model = chunk.ending[:, chunk.in_target], chunk.ending
            counts = [
                np.bincount(ids.ravel(), minlength=len(chunk.grams))
                for ids in ngram_ids_by_model
            ]
            bucket = hash_to_bucket(chunk.grams, self.buckets)
            offsets = find_run_offsets(bucket)
            yield {
                "chunk": np.full(len(offsets) - 1, row["chunk"][0].as_py()),
                "bucket": bucket[offsets[:-1]],
                "counts": pack_counts(np.column_stack(counts).ravel(), 2 * offsets),
                "grams": pack_low_bytes(chunk.grams, _NGRAM_HASH_BYTES, offsets),
            }

    def score(self, row: pa.RecordBatch, responses: Batches) -> Iterator[Columns]:
        chunk = _Chunk(row, len(self.weights))
        sorted_responses = pa.Table.from_batches(list(responses)).sort_by("bucket")
        counts = unpack_counts(sorted_responses["counts"]).reshape(-1, 2).T.copy()
        in_doc_counts = [chunk.own_counts(order) for order in range(len(self.weights))]
        losses = []
        for model_counts, total, in_training_set in zip(
            counts, self.totals, (chunk.in_target, True)
        ):
            prob = np.full(len(chunk.document), 1 / self.vocabulary)
            context_count = total - chunk.sizes[chunk.document] * in_training_set
            for weight, ngram_ids, in_doc_count in zip(
                self.weights, chunk.ending, in_doc_counts
            ):
                count = model_counts[ngram_ids] - in_doc_count * in_training_set
                prob += (
                    weight
                    * (context_count > 0)
                    * (count / np.maximum(context_count, 1) - prob)
                )
                context_count = count[chunk.before]
            losses.append(-np.log2(prob))
        target_loss, background_loss, difference = (
            np.bincount(chunk.document, loss) / chunk.sizes
            for loss in (*losses, np.subtract(*losses))
        )
        yield {
            "id": chunk.ids,
            "n_tokens": chunk.sizes,
            "target_loss": target_loss,
            "background_loss": background_loss,
            "score": difference,
        }


def _encode_chunk(rows: pa.RecordBatch) -> Iterator[Columns]:
    hashes, sizes = hash_words(rows["text"])
    encoded = pa.array(
        np.insert(hashes, np.cumsum(sizes), _BOUNDARY_TOKEN)
    ).dictionary_encode()
    words = encoded.dictionary.to_numpy()
    in_target = column_to_numpy(rows, "in_target")
    yield {
        "ids": [rows["id"].to_numpy()],
        "in_target": [in_target],
        "sizes": [sizes + 1],
        "words": pack_low_bytes(words, _WORD_HASH_BYTES, np.array([0, len(words)])),
        "tokens": [pack_tokens(encoded.indices.to_numpy())],
        "n_tokens": [len(encoded)],
        "n_target": [(sizes + 1)[in_target].sum()],
    }


def _words(batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        yield {
            "word": unpack_low_bytes(batch["words"], _WORD_HASH_BYTES).values.view(
                np.int64
            )
        }


def _lookup_ngram_counts(to_count: Batches, to_answer: Batches) -> Iterator[Columns]:
    """Sum a bucket's n-gram counts in one pass, then look up each request's totals in a second.

    Only the distinct n-grams and their totals are kept in memory.
    """
    ngrams = np.empty(0, np.uint64)
    totals = np.empty((0, 2), np.int64)
    for batch in coalesce_batches(to_count, _PORTION_BYTES):
        batch_ngrams = unpack_low_bytes(batch["grams"], _NGRAM_HASH_BYTES).values
        ngram_ids, ngrams = pd.factorize(np.concatenate([ngrams, batch_ngrams]))
        counts = np.vstack([totals, unpack_counts(batch["counts"]).reshape(-1, 2)])
        totals = np.column_stack(
            [np.bincount(ngram_ids, column).astype(np.int64) for column in counts.T]
        )
    ngram_index = pd.Index(ngrams)
    for batch in to_answer:
        requested_ngrams, sizes = unpack_low_bytes(batch["grams"], _NGRAM_HASH_BYTES)
        requested_totals = totals.take(
            ngram_index.get_indexer(requested_ngrams), axis=0
        )
        counts = pack_counts(requested_totals.ravel(), 2 * sizes_to_offsets(sizes))
        yield {"chunk": batch["chunk"], "bucket": batch["bucket"], "counts": counts}
