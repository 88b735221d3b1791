"""Approximate nearest neighbours by Euclidean distance.

A projection forest built on a bounded sample assigns every row to one leaf per tree. Each query
selects leaves from the forest's priority queue and is shuffled to the blocks containing them, where
candidates are reranked by exact distance. The number of leaves to probe is tuned by measuring
recall against brute force, which keeps cost low on easy datasets and recall high on hard ones.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.llm.arrays import (
    mix64,
    sizes_to_offsets,
    is_run_start,
    concat_ranges,
    find_run_offsets,
    slice_by_weight,
)
from tillflow.llm.frames import collect_bounded_sample, deduplicate_by_id
from tillflow.llm.projection_forest import Forest
from tillflow.llm.tasks import (
    Columns,
    column_to_numpy,
    map_batches,
    map_groups,
    column_to_matrix,
)

_NEIGHBOURS_SCHEMA = "query_id long, id long, score double"
_MIN_SAMPLES_PER_LEAF = 8
_QUERY_BATCH_SIZE = 512
_BATCH_ROWS = 2048
_LEAF_VISITS_PER_BATCH = 1 << 15
_MAX_BUFFERED_RESULTS = 1 << 18


def nearest_neighbours(
    corpus: DataFrame,
    queries: DataFrame,
    *,
    k: int = 10,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    target_recall: float = 0.97,
    num_trees: int = 8,
    leaf_size: int = 32,
    block_rows: int = 2048,
    sample_values: int = 1 << 22,
    tuning_queries: int = 200,
    seed: int = 0,
) -> DataFrame:
    """Find each query's approximate ``k`` nearest neighbours.

    Returns ``query_id``, ``rank``, the neighbour's id and ``score``, the exact distance in double
    precision. Ties are broken by the smaller id. Rows with the query's own id are excluded, and if
    there are fewer than ``k`` candidates, all are returned.

    The forest is built on a sample totalling ``sample_values`` vector elements, which also bounds
    its size; every row is still indexed. The number of leaves per query is tuned on a sample of
    ``tuning_queries`` queries to reach ``target_recall``. Leaves with more than ``block_rows`` rows
    are split across tasks, never truncated.

    Rows with a null id are dropped, as are vectors that are null or zero, contain a null or
    non-finite value, or don't have the most common dimension. Duplicate ids keep the greatest
    vector. Other columns are ignored, and the result is empty if either input is empty.
    """
    input_dfs = (corpus, queries)
    is_float32 = all(
        dict(df.dtypes)[vector_column] == "array<float>" for df in input_dfs
    )
    vector_type = "array<float>" if is_float32 else "array<double>"
    corpus_df, queries_df = (
        _select_valid_vectors(df, id_column, vector_column, vector_type)
        for df in input_dfs
    )
    dim_counts_df = corpus_df.groupBy(F.size("vector").alias("length")).count()
    candidates_df = corpus.sparkSession.createDataFrame([], _NEIGHBOURS_SCHEMA)
    if most_common := dim_counts_df.orderBy(F.desc("count"), "length").first():
        dim, count = most_common
        corpus_df, queries_df = (
            df.filter(F.size("vector") == dim) for df in (corpus_df, queries_df)
        )
        sample = collect_bounded_sample(
            corpus_df, max(64, sample_values // dim), "forest", count
        )
        vectors = _Vectors.of(sample, dim).values
        max_leaves = min(count // leaf_size, len(vectors) // _MIN_SAMPLES_PER_LEAF)
        forest = Forest.grow(
            vectors, num_trees, max(1, max_leaves).bit_length() - 1, seed
        )
        layout = _IndexLayout.of(forest, vectors, count, block_rows)
        broadcast_layout = corpus.sparkSession.sparkContext.broadcast(layout)
        query_sample = _Vectors.of(
            collect_bounded_sample(queries_df, tuning_queries, "tuning"), dim
        )
        candidates_df = _search_candidates(
            corpus_df,
            queries_df,
            broadcast_layout,
            _tune_leaves_per_query(corpus_df, query_sample, forest, k, target_recall),
            k,
        )
    return _rank_top_k(candidates_df, k).select(
        "query_id", "rank", F.col("id").alias(id_column), "score"
    )


class _Vectors(NamedTuple):
    ids: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch | pa.Table, dim: int) -> _Vectors:
        return cls(
            column_to_numpy(batch, "id"),
            column_to_matrix(batch, "vector", dim).astype(np.float64),
        )


@dataclass(frozen=True)
class _IndexLayout:
    """The forest, with each leaf's sample count and assigned range of blocks."""

    forest: Forest
    sampled: np.ndarray
    first_block: np.ndarray
    blocks: np.ndarray

    @classmethod
    def of(
        cls, forest: Forest, sample: np.ndarray, count: int, block_rows: int
    ) -> _IndexLayout:
        """Assign leaves to blocks, combining adjacent small leaves and splitting large ones.

        Blocks are never shared between trees, so a row appears at most once per block.
        """
        sample_counts = np.bincount(
            forest.leaves_of(sample).ravel(), minlength=forest.cuts.size
        )
        estimated_rows = sample_counts * count // len(sample)
        block_counts = np.maximum(1, -(-estimated_rows // block_rows))
        tree_ids = np.arange(len(sample_counts)) // forest.leaves_per_tree
        return cls(
            forest,
            sample_counts,
            sizes_to_offsets(estimated_rows)[:-1] // block_rows + tree_ids,
            block_counts,
        )

    @property
    def width(self) -> int:
        return self.forest.normals.shape[2]

    def index(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in _slice_batches(batches, _BATCH_ROWS):
            ids, vectors = _Vectors.of(batch, self.width)
            for leaf_ids in self.forest.leaves_of(vectors):
                salt = mix64(ids.view(np.uint64)).view(np.int64) % self.blocks[leaf_ids]
                block_ids = self.first_block[leaf_ids] + salt
                yield {
                    "block": block_ids,
                    "id": ids,
                    "vector": batch["vector"],
                    "leaf": leaf_ids,
                }

    def probe(
        self, batches: Iterator[pa.RecordBatch], leaves_per_query: int, k: int
    ) -> Iterator[Columns]:
        """Emit one row per query and block, listing the leaves to probe in that block."""
        max_visits = int(np.sort(self.blocks)[-leaves_per_query:].sum())
        for batch in _slice_batches(
            batches, max(1, _LEAF_VISITS_PER_BATCH // max_visits)
        ):
            vectors = _Vectors.of(batch, self.width).values
            selected_leaves = [
                self._wanted(vector, leaves_per_query, k) for vector in vectors
            ]
            leaf_ids = np.concatenate(selected_leaves)
            query_idx = np.repeat(
                np.arange(len(batch)), list(map(len, selected_leaves))
            )
            block_ids = concat_ranges(self.first_block[leaf_ids], self.blocks[leaf_ids])
            probes = np.vstack(
                [
                    np.repeat([leaf_ids, query_idx], self.blocks[leaf_ids], axis=1),
                    block_ids,
                ]
            )
            leaf_ids, query_idx, block_ids = probes[:, np.lexsort(probes)]
            offsets = find_run_offsets(query_idx, block_ids)
            query_rows = batch.take(query_idx[offsets[:-1]])
            yield {
                "block": block_ids[offsets[:-1]],
                "id": query_rows["id"],
                "vector": query_rows["vector"],
                "leaves": pa.ListArray.from_arrays(offsets, leaf_ids),
            }

    def _wanted(self, vector: np.ndarray, leaves_per_query: int, k: int) -> list[int]:
        """Select the nearest leaves, adding more until one tree is guaranteed to yield over k rows."""
        selected_leaves = []
        leaves_per_tree = self.forest.leaves_per_tree
        nearest_leaves = self.forest.leaves_near(vector)
        while next_leaves := list(itertools.islice(nearest_leaves, leaves_per_query)):
            selected_leaves += next_leaves
            if (
                np.bincount(
                    np.array(selected_leaves) // leaves_per_tree,
                    self.sampled[selected_leaves],
                ).max()
                > k
            ):
                break
        return selected_leaves


def _select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str, vector_type: str
) -> DataFrame:
    vectors_df = df.select(
        F.col(id_column).cast("long").alias("id"),
        F.col(vector_column).cast(vector_type).alias("vector"),
    )
    # Spark orders NaN above infinity, so the upper bound also filters out NaN.
    return deduplicate_by_id(vectors_df, "id", "vector").filter(
        """size(array_compact(vector)) = size(vector)
        AND array_min(vector) > double('-inf') AND array_max(vector) < double('inf')
        AND (array_min(vector) < 0 OR array_max(vector) > 0)"""
    )


def _tune_leaves_per_query(
    corpus_df: DataFrame,
    query_sample: _Vectors,
    forest: Forest,
    k: int,
    target_recall: float,
) -> int:
    """Return the minimum leaves per query needed to reach ``target_recall`` on the query sample."""
    dim = query_sample.values.shape[1]

    def brute_force_search(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in _slice_batches(batches, _BATCH_ROWS):
            all_pairs = np.arange(len(query_sample.ids)), np.arange(len(batch))
            yield _find_k_nearest(query_sample, _Vectors.of(batch, dim), [all_pairs], k)

    ground_truth = _rank_top_k(
        map_batches(
            corpus_df,
            lambda batches: _merged(brute_force_search(batches), k),
            _NEIGHBOURS_SCHEMA,
        ),
        k,
    )
    ground_truth = corpus_df.join(F.broadcast(ground_truth), "id").toArrow()
    neighbour_leaves = forest.leaves_of(_Vectors.of(ground_truth, dim).values)
    first_hit_ranks = []
    for query_id, vector in zip(*query_sample):
        leaf_ranks = np.argsort(np.fromiter(forest.leaves_near(vector), np.int64))
        first_hit_ranks += (
            leaf_ranks[
                neighbour_leaves[
                    :, column_to_numpy(ground_truth, "query_id") == query_id
                ]
            ]
            .min(axis=0)
            .tolist()
        )
    return (
        int(np.quantile(first_hit_ranks or [0], target_recall, method="inverted_cdf"))
        + 1
    )


def _search_candidates(
    corpus_df: DataFrame,
    queries_df: DataFrame,
    layout: Broadcast,
    leaves_per_query: int,
    k: int,
) -> DataFrame:
    def rerank(
        corpus_batch: pa.RecordBatch, query_batches: Iterator[pa.RecordBatch]
    ) -> Iterator[Columns]:
        candidates = _Vectors.of(corpus_batch, layout.value.width)
        candidate_leaves = column_to_numpy(corpus_batch, "leaf")
        for batch in _slice_batches(query_batches, _QUERY_BATCH_SIZE):
            probed_leaves = pc.list_flatten(batch["leaves"]).to_numpy()
            query_idx = np.repeat(
                np.arange(len(batch)), pc.list_value_length(batch["leaves"])
            )
            comparison_groups = (
                (
                    query_idx[probed_leaves == leaf],
                    np.flatnonzero(candidate_leaves == leaf),
                )
                for leaf in np.unique(probed_leaves)
            )
            yield _find_k_nearest(
                _Vectors.of(batch, layout.value.width), candidates, comparison_groups, k
            )

    base_schema = f"block long, id long, vector {dict(corpus_df.dtypes)['vector']}"
    index_df = map_batches(
        corpus_df,
        lambda batches: layout.value.index(batches),
        f"{base_schema}, leaf long",
    )
    probes_df = map_batches(
        queries_df,
        lambda batches: layout.value.probe(batches, leaves_per_query, k),
        f"{base_schema}, leaves array<long>",
    )
    combined_df = index_df.unionByName(probes_df, allowMissingColumns=True)
    return map_groups(
        combined_df,
        ["block"],
        rerank,
        _NEIGHBOURS_SCHEMA,
        F.isnull("leaf"),
        partial(_merged, k=k),
    )


def _rank_top_k(candidates_df: DataFrame, k: int) -> DataFrame:
    """Return the distinct top k per query. Duplicates from multiple trees share a score and rank."""
    rank = F.dense_rank().over(Window.partitionBy("query_id").orderBy("score", "id"))
    return candidates_df.withColumn("rank", rank).filter(F.col("rank") <= k).distinct()


def _slice_batches(
    batches: Iterable[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    return (
        batch[start : start + batch_size]
        for batch in batches
        for start in range(0, len(batch), batch_size)
    )


def _find_k_nearest(
    queries: _Vectors,
    candidates: _Vectors,
    comparison_groups: Iterable[tuple[np.ndarray, np.ndarray]],
    k: int,
) -> Columns:
    """Find each query's k nearest among the candidates paired with it in ``comparison_groups``.

    Distances are first approximated with matrix products. Candidates no farther than the k-th,
    allowing for rounding error, are then rescored exactly, so that neither scores nor ties depend
    on how rows were grouped.
    """
    query_sq_norms, candidate_sq_norms = (
        np.square(vectors.values).sum(axis=1) for vectors in (queries, candidates)
    )
    tolerance = 1e-11 * (query_sq_norms + candidate_sq_norms.max())
    top_k = np.full((len(query_sq_norms), k), np.inf)
    shortlist = []
    for query_group, candidate_group in comparison_groups:
        approx_sq_dist = (
            query_sq_norms[query_group, None]
            + candidate_sq_norms[candidate_group]
            - 2 * queries.values[query_group] @ candidates.values[candidate_group].T
        )
        approx_sq_dist[
            queries.ids[query_group, None] == candidates.ids[candidate_group]
        ] = np.nan
        top_k[query_group] = np.partition(
            np.hstack([top_k[query_group], approx_sq_dist]), k - 1
        )[:, :k]
        rows, cols = np.nonzero(
            approx_sq_dist <= (top_k[query_group, -1] + tolerance[query_group])[:, None]
        )
        shortlist.append(
            (query_group[rows], candidate_group[cols], approx_sq_dist[rows, cols])
        )
    query_idx, candidate_idx, approx_sq_dist = map(np.concatenate, zip(*shortlist))
    keep_mask = approx_sq_dist <= (top_k[:, -1] + tolerance)[query_idx]
    query_idx = query_idx[keep_mask]
    candidate_idx = candidate_idx[keep_mask]
    distances = np.empty(keep_mask.sum())
    for chunk in slice_by_weight(np.ones(len(distances)), _BATCH_ROWS):
        diff = (
            queries.values[query_idx[chunk]] - candidates.values[candidate_idx[chunk]]
        )
        distances[chunk] = np.sqrt(np.square(diff).sum(axis=1))
    return {
        "query_id": queries.ids[query_idx],
        "id": candidates.ids[candidate_idx],
        "score": distances,
    }


def _merged(results: Iterable[Columns], k: int) -> Iterator[Columns]:
    """Reduce a task's results to the top k per query, flushing periodically to bound memory."""

    def merge_top_k(chunks: list[Columns]) -> Columns:
        combined = {
            name: np.concatenate([chunk[name] for chunk in chunks])
            for name in chunks[0]
        }
        order = np.lexsort((combined["id"], combined["score"], combined["query_id"]))
        order = order[is_run_start(combined["query_id"][order], combined["id"][order])]
        order = order[
            concat_ranges(0, np.diff(find_run_offsets(combined["query_id"][order]))) < k
        ]
        return {name: values[order] for name, values in combined.items()}

    buffer, buffered_rows = [], 0
    for result in results:
        buffer.append(result)
        buffered_rows += len(result["id"])
        if buffered_rows > _MAX_BUFFERED_RESULTS:
            yield merge_top_k(buffer)
            buffer, buffered_rows = [], 0
    if buffer:
        yield merge_top_k(buffer)
