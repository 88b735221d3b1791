import itertools
import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents_df,
    generate_text,
    read_document_texts,
    with_clashing_columns,
    generate_words,
)
from tests.support import collect_sorted_rows
from tillflow.llm import jaccard
from tillflow.llm.arrays import RaggedArray
from tillflow.llm.incidence import IncidenceMatrix
from tillflow.llm.jaccard import drop_near_duplicates, find_jaccard_clusters
from tillflow.llm.queries import near_duplicate_classes
from tillflow.llm.shingles import LEVEL_MASK, JaccardBounds
from tillflow.llm.tasks import map_groups

COLUMNS = "n_shingles", "component_id", "n_links"


def brute_force_jaccard_clusters(texts, shingle_size, threshold_pct):
    def get_shingles(text):
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - shingle_size + 1, any(words)))
        return {tuple(words[i : i + shingle_size]) for i in starts}

    shingles = {doc_id: get_shingles(text) for doc_id, text in texts.items()}
    components = {doc_id: {doc_id} for doc_id in shingles}
    degrees = Counter()
    for (a, set_a), (b, set_b) in itertools.combinations(shingles.items(), 2):
        if set_a and 100 * min(len(set_a), len(set_b)) >= threshold_pct * max(
            len(set_a), len(set_b)
        ):
            if 100 * len(set_a & set_b) >= threshold_pct * len(set_a | set_b):
                degrees.update((a, b))
                components.update(
                    dict.fromkeys(merged := components[a] | components[b], merged)
                )
    return {
        doc_id: (len(shingles[doc_id]), min(components[doc_id]), degrees[doc_id])
        for doc_id in shingles
    }


def apply_random_edits(words, num_edits, rng):
    edited = list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(edited) + 1)
        edited[pos : pos + rng.randrange(2)] = generate_words(
            rng.randrange(3), rng.random()
        )
    return edited


def to_ragged_array(sets):
    values = np.array([value for row in sets for value in sorted(row)], np.uint64)
    return RaggedArray(values, np.array(list(map(len, sets))))


def test_query_matches_brute_force(spark, typical):
    expected = brute_force_jaccard_clusters(read_document_texts(typical), 3, 90)
    assert (
        collect_by_doc_id(near_duplicate_classes(spark, typical), *COLUMNS) == expected
    )


@pytest.mark.parametrize(
    ("size", "percent", "block_bytes", "count_links"),
    [(5, 80, 9_000, True), (5, 80, 9_000, False), (1, 50, 1 << 20, True)],
)
def test_large_clusters_chains_and_boilerplate_match_brute_force(
    spark, size, percent, block_bytes, count_links
):
    rng = random.Random(size)
    boilerplate = generate_words(70, "passage")
    cluster_specs = [
        (generate_words(length, length), 6) for length in range(1, 150, 4)
    ] + [(boilerplate, 120)]
    texts = [
        apply_random_edits(base, rng.randrange(4), rng)
        for base, n in cluster_specs
        for _ in range(n)
    ]
    texts += [
        boilerplate + generate_words(rng.randrange(40), rng.random()) for _ in range(60)
    ]
    texts += [
        generate_words(400, "chain")[start : start + 100] for start in range(0, 300, 7)
    ]
    texts += rng.choices(texts, k=80)
    rng.shuffle(texts)
    texts = dict(enumerate(map(" ".join, texts), -50))
    result_df = find_jaccard_clusters(
        create_documents_df(spark, list(texts.items())),
        words_per_shingle=size,
        threshold=percent / 100,
        count_links=count_links,
        block_bytes=block_bytes,
    )
    expected = [
        (doc_id, *values)
        for doc_id, values in brute_force_jaccard_clusters(texts, size, percent).items()
    ]
    assert collect_sorted_rows(result_df) == [
        row[: 3 + count_links] for row in expected
    ]


@pytest.mark.parametrize(("own_words", "classes"), [(1, 1), (11, 3_000)])
def test_clustering_templated_documents_takes_linear_work(
    spark, monkeypatch, own_words, classes
):
    def spy_map_groups(df, *args):
        row_counts.append(df.count())
        return map_groups(df, *args)

    row_counts, template = [], generate_text(80, 1)
    monkeypatch.setattr(jaccard, "map_groups", spy_map_groups)
    texts = [
        f"{template} {n} {generate_text(own_words - 1, n + 2)}" for n in range(3_000)
    ]
    result_df = find_jaccard_clusters(
        create_documents_df(spark, texts), count_links=False, block_bytes=100_000
    )
    assert set(collect_by_doc_id(result_df, "component_id").values()) == set(
        range(classes)
    )
    assert sum(row_counts) < 3 * 3_000


@pytest.mark.parametrize("threshold", ["1/2", "4/5", "9/10"])
def test_sets_at_threshold_share_more_signatures_than_can_be_pruned(threshold):
    bounds = JaccardBounds(Fraction(threshold))
    rng = random.Random(1)
    for num_shared in [*range(9, 400), 5_000]:
        num_different = int(num_shared / bounds.threshold) - num_shared
        values = [rng.getrandbits(64) for _ in range(num_shared + num_different)]
        split = rng.choice([0, rng.randint(0, num_different)])
        sets = to_ragged_array([values[split:], values[: split + num_shared]])
        set_ids, signatures = bounds.signatures(sets)
        common = set(signatures[set_ids == 0].tolist()) & set(
            signatures[set_ids == 1].tolist()
        )
        counts_by_level = Counter(signature & LEVEL_MASK for signature in common)
        assert max(counts_by_level.values()) > bounds.spare_signatures(sets.sizes).max()


def test_incidence_matrix_overlaps_count_rare_and_common_shingles():
    rng = random.Random(2)
    left, right = (
        [
            {*rng.sample(range(9_000), 90), *rng.sample(range(1_500), 300)}
            for _ in range(num_rows)
        ]
        for num_rows in (70, 90)
    )
    overlaps = IncidenceMatrix(to_ragged_array(left)).overlaps(
        IncidenceMatrix(to_ragged_array(right))
    )
    assert overlaps.tolist() == [
        [len(set_a & set_b) for set_b in right] for set_a in left
    ]


def test_shared_signatures_are_found_across_batches_in_bucket(monkeypatch):
    monkeypatch.setattr(jaccard, "_PORTION_BYTES", 1)
    payloads = [
        ([1, 2, 3], [10, 10, 10]),
        ([1, 2, 4], [10, 20, 20]),
        ([4, 2], [30, 30]),
    ]
    batches = (
        pa.record_batch(
            [[False], *([np.array(values, "<i8").tobytes()] for values in payload)],
            ["is_shared", "signatures", "keys"],
        )
        for payload in payloads
    )
    actual = {
        pair
        for part in jaccard._filter_shared_entries(batches, ())
        for pair in zip(*part.values())
    }
    assert actual == {(2, 10), (2, 20), (2, 30), (4, 20), (4, 30)}


def test_handles_edge_case_rows(spark):
    long_text = generate_text(400_000, 1)
    nine_shingles = "a b c d e f g h i j k"
    boundary_texts = [
        nine_shingles,
        f"{nine_shingles} l",
        f"{nine_shingles} x y",
        "One two",
        "one\tTWO",
        "one",
        "É",
        "é",
    ]
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
                *boundary_texts,
                long_text,
                f"{long_text} end",
            ]
        )
    )
    df = create_documents_df(
        spark, [*texts.items(), (14, nine_shingles), (14, "a"), (None, nine_shingles)]
    )
    result_df = find_jaccard_clusters(
        with_clashing_columns(df), words_per_shingle=3, threshold=0.9
    )
    assert collect_by_doc_id(result_df, *COLUMNS) == brute_force_jaccard_clusters(
        texts, 3, 90
    )


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = generate_text(90, 1)
    df = create_documents_df(
        spark, [(5, text), *[(3, f"{text} more")] * 2, (1, None), (2, "")]
    )
    deduped_df = drop_near_duplicates(with_clashing_columns(df))
    assert deduped_df.columns == with_clashing_columns(df).columns
    assert collect_sorted_rows(deduped_df, "doc_id") == [(1,), (2,), (3,)]


def test_empty_input_returns_no_rows(spark):
    assert find_jaccard_clusters(create_documents_df(spark, [])).collect() == []
