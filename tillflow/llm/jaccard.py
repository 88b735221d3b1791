"""Exact Jaccard similarity self-join on word n-grams, as a blocked sparse matrix product.

The incidence matrix has one row per distinct set and one column per shingle, so multiplying it by
its transpose gives the overlap of every pair of sets. Almost all entries fall below the minimum
overlap implied by the set sizes, so the product is computed in two phases:

1. Candidate generation: band signatures identify rows that may have a match, group likely matches
   together, and determine which groups must be compared. Shared boilerplate doesn't group rows,
   because each row can safely skip its most frequent signatures.
2. Verification: groups are split into blocks of bounded size, and each block is multiplied with its
   candidate rows. Each pair of rows appears in at most one such tile. A tile emits link counts and
   a spanning forest instead of pairs, which keeps the shuffle small for large near-duplicate groups.

A large group would need many tiles. If one exists, exact shingle counts first prune the rows that
only share a template. Counting links for the remaining rows requires all their tiles. If only
clusters are needed, a pilot pass multiplies them with a single block, and the rows it connects are
not compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.llm import tiling
from tillflow.llm.arrays import (
    RaggedArray,
    to_binary_array,
    hash_to_bucket,
    from_binary,
    mix64,
    is_run_start,
    find_run_offsets,
)
from tillflow.llm.components import connected_components, label_components
from tillflow.llm.frames import (
    broadcast_ids_if_small,
    deduplicate_by_id,
    get_shuffle_partitions,
    select_texts_by_id,
    with_group_aggregates,
)
from tillflow.llm.incidence import IncidenceMatrix
from tillflow.llm.shingles import LEVEL_MASK, JaccardBounds, compute_shingle_sets
from tillflow.llm.tasks import (
    SLICE_BYTES,
    Batches,
    Columns,
    column_to_numpy,
    coalesce_batches,
    map_groups,
    map_texts,
    slice_by_bytes,
    stream_groups,
)
from tillflow.session import default_settings
from tillflow.sinks.parquet import materialize

# The two halves of a set's 128-bit digest. Signatures carry only the first half to save space: a
# collision on it can add a false candidate, but not a false link.
_DIGEST_COLUMNS = ["key", "key_check"]
_SIGNATURES_PER_BUCKET = 1_000_000
_PORTION_BYTES = 16 << 20
_PROBE_BATCH_SIZE = 1024
# Each row counts as at least this many bytes of text, which caps the number of rows per block.
_MIN_ROW_BYTES = 2048
# A signature's bucket depends on the other rows in its batch. If a retried task receives its rows
# in a different order, buckets must not mix shuffle output from the two attempts.
_SHUFFLE_CHECKSUM_RETRY_CONF = {
    "spark.sql.shuffle.orderIndependentChecksum.enabled": "true",
    "spark.sql.shuffle.orderIndependentChecksum.enableFullRetryOnMismatch": "true",
}


def find_jaccard_clusters(
    documents: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    words_per_shingle: int = 5,
    threshold: float = 0.8,
    count_links: bool = True,
    block_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Return each document's ``n_shingles``, ``component_id`` and, if requested, ``n_links``.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least
    ``threshold``. ``component_id`` is the smallest id in the connected component. Text is split on
    ASCII whitespace with A-Z lowercased, and shingles are compared by 64-bit hash. A text with
    fewer than ``words_per_shingle`` words has one shingle; a null text or one without words has no
    shingles and no links. Texts are never truncated. Rows with a null id are dropped, duplicate ids
    keep the greatest text, and other columns are ignored. Empty input returns no rows.
    """
    if not 0 < threshold <= 1 or words_per_shingle < 1:
        raise ValueError(
            "threshold must be above 0 and at most 1, and shingles need a word"
        )
    join = _SimilarityJoin(
        words_per_shingle,
        JaccardBounds(Fraction(threshold).limit_denominator(1_000_000)),
    )
    texts = select_texts_by_id(documents, id_column, text_column)
    schema = "id long, key long, key_check long, size long, spare long, weight long"
    members = materialize(map_texts(texts, join.describe, schema), "members")
    sets = members.groupBy(*_DIGEST_COLUMNS, "size", "spare").agg(
        F.min("id").alias("node"),
        F.count("*").alias("copies"),
        F.max("weight").alias("weight"),
    )
    sets = materialize(sets, "sets")

    candidates = materialize(
        _find_candidates(sets, _find_shared_signatures(texts, sets, join)), "candidates"
    )
    candidate_texts = texts.join(
        broadcast_ids_if_small(candidates.select(F.col("node").alias("id"))),
        "id",
        "semi",
    )

    def multiply_tiles(assignments: DataFrame) -> DataFrame:
        rows = assignments.join(candidate_texts.withColumnRenamed("id", "node"), "node")
        tile_keys = ["host", "block", "shard"]
        schema = "node long, root long, links long"
        return materialize(
            map_groups(rows, tile_keys, join.multiply, schema, rows.is_guest), "tiles"
        )

    pilot_roots = None
    if tiling.find_large_groups(candidates, block_bytes).count():
        shingles = map_texts(
            candidate_texts, join.list_shingles, "node long, shingle long"
        )
        candidates = tiling.prune_candidates(candidates, shingles, join.bounds)
        if not count_links:
            assignments = tiling.assign_pilot_tiles(
                candidates, tiling.find_large_groups(candidates, block_bytes)
            )
            pilot_roots = connected_components(multiply_tiles(assignments))
            candidates = tiling.group_connected_rows(candidates, pilot_roots)
    tiles = multiply_tiles(
        tiling.assign_all_tiles(candidates, join.bounds, block_bytes)
    )

    roots = connected_components(
        tiles if pilot_roots is None else tiles.drop("links").union(pilot_roots)
    )
    link_counts = tiles.groupBy("node").agg(F.sum("links").alias("links"))
    clusters = (
        sets.drop("size").join(roots, "node", "left").join(link_counts, "node", "left")
    )
    n_links = F.expr("if(size = 0, 0, copies - 1 + coalesce(links, 0))").alias(
        "n_links"
    )
    return members.join(clusters, _DIGEST_COLUMNS).select(
        F.col("id").alias(id_column),
        F.col("size").alias("n_shingles"),
        F.expr("if(size = 0, id, coalesce(root, node))").alias("component_id"),
        *([n_links] if count_links else []),
    )


def drop_near_duplicates(
    documents: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    words_per_shingle: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """Return the full row with the smallest id in each :func:`find_jaccard_clusters` cluster."""
    rows = deduplicate_by_id(documents, id_column, text_column)
    texts = rows.select(
        F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")
    )
    clusters = find_jaccard_clusters(
        texts,
        words_per_shingle=words_per_shingle,
        threshold=threshold,
        count_links=False,
    )
    ids_to_drop = broadcast_ids_if_small(
        clusters.filter("doc_id <> component_id").select("doc_id")
    )
    return rows.join(ids_to_drop, rows[id_column] == ids_to_drop["doc_id"], "anti")


def _find_shared_signatures(
    texts: DataFrame, sets: DataFrame, join: _SimilarityJoin
) -> DataFrame:
    """Return ``signature`` and ``key`` for signatures that occur in more than one set.

    Nearly all signatures are unique, so they are filtered while packed, before becoming Spark rows.
    """
    num_sets, num_shingles = sets.agg(
        F.count("*"), F.coalesce(F.sum("size"), F.lit(0))
    ).first()
    estimated_signatures = 4 * num_sets + 2 * join.bounds.most_differences(num_shingles)
    num_buckets = max(
        get_shuffle_partitions(texts),
        -(-estimated_signatures // _SIGNATURES_PER_BUCKET),
    )
    packets = map_texts(
        texts,
        lambda batch: join.sign(batch, num_buckets),
        "bucket long, is_shared boolean, signatures binary, keys binary",
    )
    shared = stream_groups(
        packets,
        ["bucket", "is_shared"],
        _filter_shared_entries,
        "signature long, key long",
    )
    with default_settings(texts.sparkSession, _SHUFFLE_CHECKSUM_RETRY_CONF):
        return materialize(shared, "signatures")


def _find_candidates(sets: DataFrame, shared_signatures: DataFrame) -> DataFrame:
    """Return the sets that share more signatures than they can skip, each with its ``group``.

    A set's group is the smallest key among the sets containing any of its required signatures.
    """
    with_counts = with_group_aggregates(
        shared_signatures, ["signature"], holders=F.count("*"), leader=F.min("key")
    )
    level = F.col("signature").bitwiseAND(LEVEL_MASK)
    frequency_window = Window.partitionBy("key", level).orderBy(
        F.desc("holders"), "signature"
    )
    ranked = with_counts.join(sets, "key").withColumn(
        "place", F.dense_rank().over(frequency_window)
    )
    required = ranked.filter("place > spare").groupBy(
        "key", "node", "size", "copies", "weight"
    )
    return required.agg(
        F.min("leader").alias("group"),
        F.collect_set("signature").alias("needed"),
        F.lit(True).alias("may_be_smaller"),
        F.lit(None).cast("long").alias("root"),
    )


class _ShingleBlock(NamedTuple):
    nodes: np.ndarray
    copies: np.ndarray
    sizes: np.ndarray
    incidence: IncidenceMatrix


@dataclass(frozen=True)
class _SimilarityJoin:
    """The executor-side steps of the similarity join."""

    words_per_shingle: int
    bounds: JaccardBounds

    def describe(self, batch: pa.RecordBatch) -> Iterator[Columns]:
        sets = compute_shingle_sets(batch["text"], self.words_per_shingle)
        yield {
            "id": batch["id"],
            **dict(zip(_DIGEST_COLUMNS, _compute_digests(sets).view(np.int64))),
            "size": sets.sizes,
            "spare": self.bounds.spare_signatures(sets.sizes),
            "weight": np.maximum(
                from_binary(batch["text"], "u1").sizes, _MIN_ROW_BYTES
            ),
        }

    def sign(self, batch: pa.RecordBatch, num_buckets: int) -> Iterator[Columns]:
        """Emit each distinct signature in the batch once to its hash bucket.

        Signatures repeated within the batch are known to be shared, so their occurrences are also
        spread evenly across all buckets.
        """
        sets = compute_shingle_sets(batch["text"], self.words_per_shingle)
        keys, distinct_indices = np.unique(_compute_digests(sets)[0], return_index=True)
        set_indices, signatures = self.bounds.signatures(sets.take(distinct_indices))
        keys = keys[set_indices]
        is_first, is_duplicate = _flag_firsts_and_duplicates(signatures)
        for is_shared, mask in (False, is_first), (True, is_duplicate):
            signature, key = signatures[mask], keys[mask]
            bucket = hash_to_bucket(
                mix64(signature ^ key) if is_shared else signature, num_buckets
            )
            order = np.argsort(
                bucket.astype(np.min_scalar_type(num_buckets)), kind="stable"
            )
            offsets = find_run_offsets(bucket[order])
            yield {
                "bucket": bucket[order[offsets[:-1]]],
                "is_shared": np.full(len(offsets) - 1, is_shared),
                "signatures": to_binary_array(signature[order], offsets),
                "keys": to_binary_array(key[order], offsets),
            }

    def list_shingles(self, batch: pa.RecordBatch) -> Iterator[Columns]:
        sets = compute_shingle_sets(batch["text"], self.words_per_shingle)
        yield {
            "node": column_to_numpy(batch, "id")[sets.owners()],
            "shingle": sets.values.view(np.int64),
        }

    def multiply(self, held: pa.RecordBatch, probes: Batches) -> Iterator[Columns]:
        block = self._rows(held)
        if held["shard"][0].as_py() == 0:
            yield self._links(block, block)
        for batch in probes:
            for batch_slice in slice_by_bytes(
                batch["text"], least=SLICE_BYTES // _PROBE_BATCH_SIZE
            ):
                yield self._links(block, self._rows(batch[batch_slice]))

    def _rows(self, batch: pa.RecordBatch) -> _ShingleBlock:
        sets = compute_shingle_sets(batch["text"], self.words_per_shingle)
        return _ShingleBlock(
            column_to_numpy(batch, "node"),
            column_to_numpy(batch, "copies"),
            sets.sizes,
            IncidenceMatrix(sets),
        )

    def _links(self, left: _ShingleBlock, right: _ShingleBlock) -> Columns:
        """Return each linked row's matching document count and component root for these blocks."""
        min_overlap = self.bounds.least_overlap(left.sizes[:, None], right.sizes)
        is_linked = left.incidence.overlaps(right.incidence) >= min_overlap
        left_rows, right_rows = np.nonzero(
            np.triu(is_linked, 1) if left is right else is_linked
        )
        nodes, node_indices = np.unique(
            np.concatenate([left.nodes, right.nodes]), return_inverse=True
        )
        edges = node_indices[left_rows], node_indices[len(left.nodes) + right_rows]
        link_counts = np.bincount(
            edges[0], right.copies[right_rows], len(nodes)
        ).astype(np.int64)
        link_counts += np.bincount(edges[1], left.copies[left_rows], len(nodes)).astype(
            np.int64
        )
        roots = nodes[label_components(len(nodes), *edges)]
        return {
            "node": nodes[link_counts > 0],
            "root": roots[link_counts > 0],
            "links": link_counts[link_counts > 0],
        }


def _compute_digests(sets: RaggedArray) -> np.ndarray:
    digests = b"".join(map(xxhash.xxh3_128_digest, sets.rows()))
    return np.frombuffer(digests, "<u8").reshape(-1, 2).T.copy()


def _flag_firsts_and_duplicates(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return masks for one occurrence of each value and for all occurrences of duplicates."""
    order = np.argsort(values)
    run_starts = is_run_start(values[order])
    is_first = np.empty_like(run_starts)
    is_duplicate = np.empty_like(run_starts)
    is_first[order], is_duplicate[order] = run_starts, ~(
        run_starts & np.roll(run_starts, -1)
    )
    return is_first, is_duplicate


def _filter_shared_entries(packets: Batches, _: Batches) -> Iterator[Columns]:
    """Yield a bucket's shared entries, keeping one entry per signature as state across batches."""
    seen = np.empty((2, 0), np.int64)
    for batch in coalesce_batches(packets, _PORTION_BYTES):
        incoming = [
            from_binary(batch[name], "<i8").values for name in ("signatures", "keys")
        ]
        if batch["is_shared"][0].as_py():
            shared = _distinct_columns(np.stack(incoming))
        else:
            entries = np.hstack([seen, incoming])
            is_first, is_duplicate = _flag_firsts_and_duplicates(entries[0])
            seen = entries[:, is_first]
            duplicates = _distinct_columns(entries[:, is_duplicate])
            shared = duplicates[:, _flag_firsts_and_duplicates(duplicates[0])[1]]
        yield {"signature": shared[0], "key": shared[1]}


def _distinct_columns(entries: np.ndarray) -> np.ndarray:
    sorted_entries = entries[:, np.lexsort(entries)]
    return sorted_entries[:, is_run_start(*sorted_entries)]
