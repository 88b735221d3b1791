"""Pack tokenized documents into training sequences using the minimum bin slack heuristic.

Documents are initially split only if they exceed the sequence length. Pieces of equal length are
interchangeable, so bin packing runs on the length histogram, which has at most ``capacity``
entries regardless of corpus size. It yields patterns with repeat counts. Spark then assigns row
numbers to the pieces of each length, and each row number maps to a slot in a sequence.

Some lengths pack poorly in any combination, such as those just over half the capacity. Their
patterns can be concatenated instead, at the cost of at most one extra split per sequence.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.llm.arrays import (
    to_binary_array,
    from_binary,
    sizes_to_offsets,
    concat_ranges,
)
from tillflow.llm.frames import (
    salted_hash_bucket,
    broadcast_ids_if_small,
    get_shuffle_partitions,
    select_texts_by_id,
)
from tillflow.llm.tasks import Columns, column_to_numpy, map_texts
from tillflow.llm.vocabularies import ID_TYPE, TextTokenizer
from tillflow.sinks.parquet import materialize

_SLOT_COLUMNS = (
    "length",
    "first_number",
    "end_number",
    "per_repeat",
    "stride",
    "first_position",
)


def find_best_fill(
    length_counts: Mapping[int, int], remaining_capacity: int
) -> Counter[int]:
    """Return the piece counts per length that best fill ``remaining_capacity`` (bounded subset sum).

    Bit ``n`` of ``reachable`` is set if the groups seen so far can sum to ``n``. Groups of 1, 2, 4,
    ... pieces cover every possible count. The search stops at the first exact fill and backtracks,
    so lengths that appear earlier in ``length_counts`` are preferred.
    """
    reachable = 1
    capacity_mask = (2 << remaining_capacity) - 1
    history = []
    for length, available in length_counts.items():
        if reachable >> remaining_capacity:
            break
        if length > remaining_capacity:
            continue
        remaining_pieces = min(available, remaining_capacity // length)
        group_size = 1
        while remaining_pieces:
            history.append((reachable, length, group_size))
            reachable = (reachable | reachable << group_size * length) & capacity_mask
            remaining_pieces -= group_size
            group_size = min(2 * group_size, remaining_pieces)
    total = reachable.bit_length() - 1
    selected = Counter()
    for prev_reachable, length, group_size in reversed(history):
        if not prev_reachable >> total & 1:
            selected[length] += group_size
            total -= group_size * length
    return selected


def generate_packing_patterns(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield each pattern (piece counts per length) with the number of sequences that use it.

    Each pattern starts with the longest remaining piece and prefers long pieces for the rest. This
    reserves short pieces, which are easiest to place, for filling small gaps.
    """
    remaining = dict(sorted(histogram.items(), reverse=True))
    while remaining:
        longest = next(iter(remaining))
        remaining[longest] -= 1
        pattern = Counter([longest]) + find_best_fill(remaining, capacity - longest)
        remaining[longest] += 1
        repeats = min(remaining[length] // count for length, count in pattern.items())
        for length, count in pattern.items():
            remaining[length] -= repeats * count
            if not remaining[length]:
                del remaining[length]
        yield pattern, repeats


def cut_pieces(
    documents: DataFrame,
    tokenizer: TextTokenizer,
    *,
    capacity: int,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each full text, append ``end_id``, and split it every ``capacity`` tokens.

    Each piece has its document id, ``start`` (token offset in the document), ``length``,
    ``token_ids`` as little-endian unsigned 32-bit integers, and ``doc_tokens``. A null or empty text
    yields one piece containing only ``end_id``. Rows with a null id are dropped, duplicate ids keep
    the greatest text, and other columns are ignored.
    """
    broadcast_tokenizer = documents.sparkSession.sparkContext.broadcast(tokenizer)

    def tokenize_and_split(batch: pa.RecordBatch) -> Iterator[Columns]:
        token_ids, doc_lengths = from_binary(
            broadcast_tokenizer.value.encode(batch["text"]), ID_TYPE
        )
        terminated_ids = np.insert(token_ids, np.cumsum(doc_lengths), end_id)
        doc_lengths = doc_lengths + 1
        piece_counts = -(-doc_lengths // capacity)
        starts = concat_ranges(0, piece_counts) * capacity
        doc_tokens = np.repeat(doc_lengths, piece_counts)
        lengths = np.minimum(doc_tokens - starts, capacity)
        yield {
            "id": np.repeat(column_to_numpy(batch, "id"), piece_counts),
            "start": starts,
            "length": lengths,
            "token_ids": to_binary_array(terminated_ids, sizes_to_offsets(lengths)),
            "doc_tokens": doc_tokens,
        }

    schema = "id long, start long, length long, token_ids binary, doc_tokens long"
    pieces_df = map_texts(
        select_texts_by_id(documents, id_column, text_column),
        tokenize_and_split,
        schema,
    )
    return pieces_df.withColumnRenamed("id", id_column)


def pack_pieces(
    pieces: DataFrame,
    *,
    capacity: int,
    most_slack: int | None = None,
    id_column: str = "doc_id",
    pieces_per_task: int = 100_000,
) -> DataFrame:
    """Assign each row from :func:`cut_pieces` a zero-based ``sequence_id`` and an ``offset`` in it.

    Only the id, ``start`` and ``length`` columns are required. Other columns pass through, except
    that existing ``sequence_id`` and ``offset`` columns are replaced. Equal-length pieces are
    assigned slots in an order determined by their ids, so the result doesn't depend on partitioning.
    Sequences with long pieces get the lowest ids, so shuffle them before training. Empty input
    returns no rows.

    Patterns with more than ``most_slack`` unused tokens are concatenated if that saves a sequence.
    A piece that then crosses a sequence boundary is split into two rows, each with its own
    ``start``, ``length`` and, if present, ``token_ids``. By default no pieces are split.
    """
    unassigned_df = materialize(pieces.drop("sequence_id", "offset"), "pieces")
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(unassigned_df.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}"
        )

    def create_broadcast_df(rows: list[tuple], *column_names: str) -> DataFrame:
        columns = np.array(rows, np.int64).reshape(-1, len(column_names)).T
        return F.broadcast(
            pieces.sparkSession.createDataFrame(pa.table(list(columns), column_names))
        )

    # Salt frequent lengths into buckets to limit skew. Row numbers continue across buckets.
    bucket_size = min(
        pieces_per_task, sum(histogram.values()) // get_shuffle_partitions(pieces) + 1
    )
    bucket_counts = [
        (length, -(-count // bucket_size)) for length, count in histogram.items()
    ]
    piece_key = F.struct(id_column, "start").alias("name")
    bucketed_df = (
        unassigned_df.select(F.struct("*").alias("piece"), piece_key, "length")
        .join(create_broadcast_df(bucket_counts, "length", "lots"), "length")
        .withColumn("lot", salted_hash_bucket("name", F.col("lots"), "lot"))
    )
    bucket_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("lot")
    ) - F.col("count")
    offsets_df = (
        bucketed_df.groupBy("length", "lot")
        .count()
        .withColumn("earlier", bucket_offset)
    )
    index_in_bucket = (
        F.row_number().over(Window.partitionBy("length", "lot").orderBy("name")) - 1
    )
    numbered_df = bucketed_df.join(offsets_df, ["length", "lot"]).withColumn(
        "number", index_in_bucket + F.col("earlier")
    )

    slots_df = create_broadcast_df(
        list(_generate_slots(histogram, capacity, most_slack)), *_SLOT_COLUMNS
    )
    assigned_df = numbered_df.join(slots_df, "length").filter(
        "first_number <= number AND number < end_number"
    )
    positioned_df = assigned_df.selectExpr(
        "piece",
        """first_position + (number - first_number) DIV per_repeat * stride
        + (number - first_number) % per_repeat * length AS position""",
    )
    return _split_at_sequence_boundaries(positioned_df, capacity)


def plan_sequences(
    documents: DataFrame,
    tokenizer: TextTokenizer,
    *,
    capacity: int,
    end_id: int,
    most_slack: int,
) -> DataFrame:
    """Split and pack ``doc_id`` and ``text`` rows, replacing token ids with an ``ids_crc32`` checksum.

    Token ids are neither stored nor shuffled, except for documents that packing splits further,
    which are retokenized. Nulls, empty texts and duplicates are handled as in :func:`cut_pieces`.
    """
    split_documents = partial(
        cut_pieces, tokenizer=tokenizer, capacity=capacity, end_id=end_id
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    pieces_df = split_documents(documents).select(
        "doc_id", "start", "length", checksum, "doc_tokens"
    )
    packed_df = materialize(
        pack_pieces(pieces_df, capacity=capacity, most_slack=most_slack), "packed"
    )

    offset_in_piece = F.col("start") % capacity
    original_length = F.least(
        F.col("doc_tokens") - F.col("start") + offset_in_piece, F.lit(capacity)
    )
    fragments_df = packed_df.filter(F.col("length") < original_length)
    if not fragments_df.count():
        return packed_df
    retokenized_df = split_documents(
        documents.join(
            broadcast_ids_if_small(fragments_df.select("doc_id").distinct()),
            "doc_id",
            "semi",
        )
    )
    originals_df = retokenized_df.select(
        "doc_id", F.col("start").alias("origin"), "token_ids"
    )
    fragments_df = fragments_df.withColumn(
        "origin", F.col("start") - offset_in_piece
    ).join(originals_df, ["doc_id", "origin"])
    fragment_token_ids = _slice_token_ids(
        F.col("token_ids"), offset_in_piece, F.col("length")
    )
    fragments_df = fragments_df.withColumn(
        "ids_crc32", F.crc32(fragment_token_ids)
    ).select(*packed_df.columns)
    return packed_df.filter(F.col("length") == original_length).union(fragments_df)


def assemble_sequences(
    packed_df: DataFrame, *, capacity: int, padding_id: int
) -> DataFrame:
    """Aggregate the output of :func:`pack_pieces` into one training row per sequence.

    ``token_ids`` is padded to ``capacity`` unless ``n_tokens`` is a power of two, and
    ``piece_offsets`` marks the attention mask boundaries. Empty input returns no rows.
    """
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "token_ids"))).alias(
        "pieces"
    )
    sequences_df = packed_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces
    )
    padding_length = F.when(F.bit_count("n_tokens") == 1, 0).otherwise(
        capacity - F.col("n_tokens")
    )
    padding_hex = np.array(padding_id, ID_TYPE).tobytes().hex()
    token_ids = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece)
    )
    return sequences_df.select(
        "sequence_id",
        "n_tokens",
        F.concat(
            token_ids, F.unhex(F.repeat(F.lit(padding_hex), padding_length.cast("int")))
        ).alias("token_ids"),
        F.col("pieces.offset").alias("piece_offsets"),
    )


def _slice_token_ids(token_ids: Column, offset: Column, length: Column) -> Column:
    bytes_per_id = np.dtype(ID_TYPE).itemsize
    return F.substring(
        token_ids,
        (bytes_per_id * offset + 1).cast("int"),
        (bytes_per_id * length).cast("int"),
    )


def _split_at_sequence_boundaries(positioned_df: DataFrame, capacity: int) -> DataFrame:
    """Map each ``piece`` to a sequence by global ``position``, splitting it if it crosses a boundary."""
    length = F.col("piece.length")
    head_length = F.least(length, capacity - F.col("position") % capacity)
    split_ranges = F.stack(
        F.lit(2), F.lit(0).cast("long"), head_length, head_length, length - head_length
    )
    fragments_df = positioned_df.select(
        "*", split_ranges.alias("skipped", "taken")
    ).filter("taken > 0")
    offset_in_piece = F.col("skipped")
    fragment_length = F.col("taken")
    fragment = F.col("piece").withField("start", F.col("piece.start") + offset_in_piece)
    if "token_ids" in positioned_df.schema["piece"].dataType.names:
        fragment = fragment.withField(
            "token_ids",
            _slice_token_ids(
                F.col("piece.token_ids"), offset_in_piece, fragment_length
            ),
        )
    return fragments_df.withColumn(
        "piece", fragment.withField("length", fragment_length)
    ).selectExpr(
        "piece.*",
        f"(position + skipped) DIV {capacity} AS sequence_id",
        f"(position + skipped) % {capacity} AS offset",
    )


def _get_strided_patterns(
    histogram: Mapping[int, int], capacity: int, most_slack: int | None
) -> list[tuple[Counter, int, int]]:
    """Return each pattern with its repeat count and its stride between repeats, in tokens."""
    aligned, underfilled = [], []
    for pattern, repeats in generate_packing_patterns(histogram, capacity):
        num_tokens = sum(length * count for length, count in pattern.items())
        is_underfilled = most_slack is not None and capacity - num_tokens > most_slack
        (underfilled if is_underfilled else aligned).append(
            (pattern, repeats, num_tokens)
        )
    if (
        sum(repeats * (capacity - num_tokens) for _, repeats, num_tokens in underfilled)
        < capacity
    ):
        aligned, underfilled = aligned + underfilled, []
    return [
        (pattern, repeats, capacity) for pattern, repeats, _ in aligned
    ] + underfilled


def _generate_slots(
    histogram: Mapping[int, int], capacity: int, most_slack: int | None
) -> Iterator[tuple]:
    """Yield one row of ``_SLOT_COLUMNS`` for each piece length in each pattern.

    Every pattern either exhausts a length or leaves fewer such pieces than fit in a sequence, after
    which their count at least halves each time. The row count is therefore bounded by ``capacity``,
    not by corpus size.
    """
    assigned_counts, pattern_start = Counter(), 0
    for pattern, repeats, stride in _get_strided_patterns(
        histogram, capacity, most_slack
    ):
        slot_start = pattern_start
        for length, count in pattern.items():
            yield length, assigned_counts[length], assigned_counts[
                length
            ] + count * repeats, count, stride, slot_start
            assigned_counts[length] += count * repeats
            slot_start += count * length
        pattern_start += repeats * stride
