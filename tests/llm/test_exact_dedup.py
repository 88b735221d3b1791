import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    query_corpus_rows,
    create_documents_df,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, contents, collect_sorted_rows
from tillflow.llm.exact_dedup import (
    MatchConfig,
    DedupSnapshot,
    add_batch,
    drop_exact_duplicates,
    select_canonical_documents,
    find_exact_duplicates,
)
from tillflow.llm.fuse_filter import FuseFilter
from tillflow.llm.queries import exact_duplicate_groups


def normalise_text(text):
    return re.sub("[\x20\x09-\x0d]", "", text or "")


def brute_force_exact_dedup(texts):
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups[normalise_text(text)].append((-len(text or ""), doc_id))
    return {
        doc_id: (min(group)[1], len(group))
        for group in groups.values()
        for _, doc_id in group
    }


@pytest.mark.parametrize("count", [0, 1, 2, 3, 40, 3_000, 200_000])
def test_fuse_filter_has_no_false_negatives_and_few_false_positives(count):
    keys, absent_keys = np.split(np.arange(count + 100_000, dtype=np.uint64), [count])
    fuse_filter = FuseFilter.build(np.tile(keys, 2))
    assert fuse_filter.may_contain(keys).all()
    assert fuse_filter.may_contain(absent_keys).mean() < 1.3 / 256
    assert len(fuse_filter.cells) < 1.2 * count + 1_000


def test_query_matches_reference_sql(spark, typical):
    expected = query_corpus_rows(typical, exact_duplicate_groups)
    assert_same_rows(exact_duplicate_groups(spark, typical), expected)


def test_handles_edge_case_rows(spark):
    long_text = generate_text(400_000, 1)
    variants = [
        "ab",
        "a b",
        "a\nb",
        "a b",
        "AB",
        long_text,
        f"{long_text} ",
        f"{long_text}.",
    ]
    texts = dict(enumerate([*EDGE_CASE_TEXTS, *variants, *["a third of all"] * 8], -3))
    df = create_documents_df(
        spark, [*texts.items(), (4, "ab"), (4, "aa"), (None, "ab")]
    )
    result_df = find_exact_duplicates(with_clashing_columns(df))
    assert collect_by_doc_id(
        result_df, "keep_id", "group_size"
    ) == brute_force_exact_dedup(texts)
    digests = {
        doc_id: hashlib.sha256(normalise_text(text).encode()).digest()
        for doc_id, text in texts.items()
    }
    assert collect_by_doc_id(result_df, "digest") == digests


@pytest.mark.parametrize("batches", [1, 3])
def test_hash_collisions_are_resolved_by_byte_comparison(spark, batches):
    texts = {n: f"text {n % 37}{' ' * (n % 3)}" for n in range(100)}
    weak_hash_config = MatchConfig(
        digest=lambda content: F.length(content).cast("string").cast("binary")
    )
    result_df = find_exact_duplicates(
        create_documents_df(spark, list(texts.items())),
        equality=weak_hash_config,
        batches=batches,
    )
    assert collect_by_doc_id(
        result_df, "keep_id", "group_size"
    ) == brute_force_exact_dedup(texts)


def test_incremental_batch_is_deduplicated_against_reopened_snapshot(spark, tmp_path):
    texts = {n: f"text {n % 70}" if n < 90 else "new" + " " * n for n in range(93)}
    old_df, new_df = (
        create_documents_df(spark, list(texts.items())[part])
        for part in (slice(50), slice(50, 93))
    )
    add_batch(old_df, f"{tmp_path}/old", digests_per_filter=8)
    old_snapshot = DedupSnapshot.open(f"{tmp_path}/old", old_df)
    original_contents = contents(tmp_path / "old")
    new_snapshot = add_batch(new_df, f"{tmp_path}/new", [old_snapshot])
    assert collect_sorted_rows(new_snapshot.members.filter("is_first"), "id") == [
        (n,) for n in (*range(50, 70), 90)
    ]
    assert collect_by_doc_id(
        select_canonical_documents([old_snapshot, new_snapshot]),
        "keep_id",
        "group_size",
    ) == brute_force_exact_dedup(texts)
    unseen_df = spark.range(5_000).select(
        F.unhex(F.md5(F.col("id").cast("string"))).alias("digest")
    )
    assert old_snapshot.screen(unseen_df, 30_000_000).count() < 50
    assert old_snapshot.screen(old_snapshot.members, 30_000_000).count() == 50
    with pytest.raises(FileExistsError):
        add_batch(new_df, f"{tmp_path}/old")
    assert contents(tmp_path / "old") == original_contents


def test_deduplication_preserves_input_columns(spark):
    df = create_documents_df(
        spark, [(1, "a b"), (2, "a  b"), (2, "a  b"), (3, None), (None, "c")]
    )
    deduped_df = drop_exact_duplicates(with_clashing_columns(df))
    assert deduped_df.columns == with_clashing_columns(df).columns
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == [(2, "a  b"), (3, None)]


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(create_documents_df(spark, [])).collect() == []
