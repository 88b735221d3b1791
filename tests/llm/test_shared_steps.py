import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import create_documents_df, with_clashing_columns
from tests.support import collect_sorted_rows
from tillflow.llm import compact, frames
from tillflow.llm.arrays import slice_by_weight
from tillflow.llm.components import connected_components, label_components
from tillflow.llm.tasks import map_groups
from tillflow.llm.words import hash_words
from tillflow.session import overridden_settings


@settings(deadline=None)
@given(st.lists(st.text("aAbÉé\0 \t\n\x0b\x1c ", max_size=90), min_size=1))
def test_word_hashes_match_iff_words_are_equal(texts):
    texts = [
        *texts,
        *(
            f"{'x' * size}{suffix}"
            for size in (7, 8, 15, 31, 32, 99)
            for suffix in "yz\0"
        ),
    ]
    expected = [
        re.findall(rb"[^\x20\x09-\x0d]+", text.encode().lower()) for text in texts
    ]
    hashes = hash_words(pa.array(texts))
    assert hashes.sizes.tolist() == list(map(len, expected))
    words = [word for row in expected for word in row]
    assert (
        len(set(words))
        == len(set(hashes.values))
        == len(set(zip(words, hashes.values)))
    )


def test_slice_by_weight_covers_all_items_and_isolates_oversized_item():
    slices = list(slice_by_weight(np.array([2, 2, 9, 1, 3, 1]), 4))
    assert slices == [slice(0, 2), slice(2, 3), slice(3, 5), slice(5, 6)]


@settings(deadline=None)
@given(st.lists(st.integers(0, 300) | st.integers(0, 2**48 - 1), min_size=1))
def test_compact_encodings_round_trip(numbers):
    values = np.array(numbers)
    offsets = np.array([0, 0, len(numbers) // 2, len(numbers)])
    assert (
        compact.unpack_counts(compact.pack_counts(values, offsets)).tolist() == numbers
    )
    hashes = compact.unpack_low_bytes(
        compact.pack_low_bytes(values + 2**50, 6, offsets), 6
    )
    assert (
        hashes.values.tolist() == numbers and (hashes.sizes == np.diff(offsets)).all()
    )
    tokens = pa.array(numbers).dictionary_encode().indices.to_numpy()
    assert (compact.unpack_tokens(compact.pack_tokens(tokens)) == tokens).all()


def test_map_groups_preserves_groups_across_arrow_batches(spark):
    def count_rows(buffered, streamed_batches):
        yield {
            "key": buffered["key"][:1],
            "held": [len(buffered)],
            "passed": [sum(map(len, streamed_batches))],
        }

    df = spark.range(100).withColumn("key", F.col("id") % 4)
    is_streamed = F.expr("key = 3 OR key > 0 AND id >= 40")
    with overridden_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    ):
        counts_df = map_groups(
            df, ["key"], count_rows, "key long, held int, passed int", is_streamed
        )
        assert collect_sorted_rows(counts_df) == [(0, 25, 0), (1, 10, 15), (2, 10, 15)]


def test_deduplicate_by_id_keeps_one_row_per_id_and_all_columns(spark):
    rows = [(1, "a"), (1, "b"), (1, None), (2, None), (2, None), (3, "c"), (None, "d")]
    docs_df = with_clashing_columns(
        create_documents_df(spark, rows).select("text", "doc_id")
    )
    deduplicated_df = frames.deduplicate_by_id(docs_df, "doc_id", "text")
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (1, "b"),
        (2, None),
        (3, "c"),
    ]


def test_ids_are_broadcast_only_up_to_threshold(spark, monkeypatch, capsys):
    monkeypatch.setattr(frames, "MOST_BROADCAST_IDS", 5)
    with overridden_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for count in (5, 6):
            joined_df = spark.range(9).join(
                frames.broadcast_ids_if_small(spark.range(count)), "id", "semi"
            )
            joined_df.explain()
            assert ("Broadcast" in capsys.readouterr().out) == (count == 5)
            assert joined_df.count() == count


def test_connected_components_of_long_shuffled_chains(spark):
    chains = np.random.default_rng(1).permutation(240).reshape(3, -1)
    left = chains[:, 1:].ravel()
    right = chains[:, :-1].ravel()
    expected = {int(node): int(chain.min()) for chain in chains for node in chain}
    assert dict(enumerate(label_components(240, left, right))) == expected
    edges = pa.table({"node": np.maximum(left, right), "root": np.minimum(left, right)})
    actual = collect_sorted_rows(connected_components(spark.createDataFrame(edges)))
    assert actual == sorted(
        (node, root) for node, root in expected.items() if node != root
    )
