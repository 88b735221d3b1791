import math

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import read_table_as_dict, table, with_clashing_columns
from tests.support import assert_same_rows, collect_sorted_rows
from tillflow.llm.neighbours import _IndexLayout, nearest_neighbours
from tillflow.llm.projection_forest import Forest
from tillflow.llm.queries import embedding_neighbours

SCHEMA = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})


def brute_force_knn(vectors, query_ids, k=10):
    ids = np.array(list(vectors))
    values = np.array(list(vectors.values()), np.float32).astype(float)
    for query_id in query_ids:
        distances = np.sqrt(np.square(values - values[ids == query_id]).sum(axis=1))
        nearest = [i for i in np.lexsort((ids, distances)) if ids[i] != query_id][:k]
        yield from (
            (query_id, rank, ids[i], distances[i]) for rank, i in enumerate(nearest, 1)
        )


def compute_recall(actual, vectors, query_ids):
    expected = {(row[0], row[2]) for row in brute_force_knn(vectors, query_ids)}
    assert len(actual) == len(expected)
    return len(expected & {(row[0], row[2]) for row in actual}) / len(expected)


def test_query_reaches_90_percent_recall_with_exact_distances(spark, large):
    vectors = read_table_as_dict(large, "embeddings", "vec_id", "embedding")
    result_df = embedding_neighbours(spark, large)
    assert result_df.columns == ["query_id", "rank", "vec_id", "score"]
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    actual = collect_sorted_rows(result_df)
    assert compute_recall(actual, vectors, [n for n in vectors if n % 100 == 0]) >= 0.9
    assert actual == sorted(actual, key=lambda row: (row[0], row[3], row[2]))
    for query_id, _, vec_id, score in actual:
        assert score == pytest.approx(
            math.dist(vectors[query_id], vectors[vec_id]), rel=1e-14
        )


def test_recall_holds_for_out_of_sample_queries_and_rows(spark):
    vectors = dict(
        enumerate(np.random.default_rng(1).normal(size=(6_000, 12)).tolist())
    )
    df = table(spark, SCHEMA, list(vectors.items()))
    result_df = nearest_neighbours(
        df,
        df.filter("vec_id < 600"),
        sample_values=12_000,
        tuning_queries=60,
        block_rows=40,
    )
    assert compute_recall(collect_sorted_rows(result_df), vectors, range(600)) >= 0.9


def test_duplicate_vector_ties_are_broken_by_smallest_id(spark):
    values = np.random.default_rng(2).normal(size=(900, 5))
    values[::3] = values[0]
    vectors = dict(enumerate(values.tolist()))
    df = table(spark, SCHEMA, list(vectors.items()))
    result_df = nearest_neighbours(df, df.filter("vec_id IN (3, 600)"), block_rows=50)
    assert_same_rows(result_df, brute_force_knn(vectors, [3, 600]))


def test_skewed_leaf_is_split_across_blocks():
    sample = np.random.default_rng(3).normal(size=(900, 5))
    sample[::3] = sample[0]
    forest = Forest.grow(sample, trees=2, depth=5, seed=0)
    layout = _IndexLayout.of(forest, sample, count=900_000, block_rows=1_000)
    assert (layout.blocks[forest.leaves_of(sample[:1])] >= 300).all()


def test_probe_order_starts_with_containing_leaves_and_covers_all_leaves():
    sample = np.random.default_rng(4).normal(size=(512, 6))
    forest = Forest.grow(sample, trees=3, depth=4, seed=0)
    probe_order = list(forest.leaves_near(sample[7]))
    assert probe_order[:3] == forest.leaves_of(sample[7:8]).ravel().tolist()
    assert sorted(probe_order) == list(range(48))
    assert set(np.bincount(forest.leaves_of(sample).ravel())) == {32}


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid = {-5: [1, 0], 1: [0, 1], 2: [0, -1], 3: [3e38, 3e38], 4: [-0.0, 1e-40]}
    invalid = [
        None,
        [],
        [0, -0.0],
        [1, None],
        [1, math.nan],
        [math.inf, 1],
        [1, -math.inf],
        [1, 2, 3],
    ]
    rows = [
        *valid.items(),
        *enumerate(invalid, 10),
        (1, [0, 1]),
        (2, [-1, 9]),
        (None, [1, 1]),
    ]
    df = with_clashing_columns(table(spark, SCHEMA, rows))
    assert_same_rows(nearest_neighbours(df, df), brute_force_knn(valid, valid))


def test_empty_or_single_row_input_returns_no_neighbours(spark):
    empty_df = table(spark, SCHEMA, [])
    single_df = table(spark, SCHEMA, [(0, [1, 2])])
    for corpus, queries in (
        (empty_df, single_df),
        (single_df, empty_df),
        (single_df, single_df),
    ):
        assert nearest_neighbours(corpus, queries).collect() == []
