import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents_df,
    generate_text,
    read_table_as_dict,
    table,
    with_clashing_columns,
)
from tillflow.llm.quality import score_quality
from tillflow.llm.queries import document_quality

LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
PAGES_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "site": pa.string()}
)


def test_held_out_labels_are_predicted_with_calibrated_scores(spark, large):
    ground_truth = read_table_as_dict(large, "labels", "doc_id", "quality")
    predictions = collect_by_doc_id(
        document_quality(spark, large), "held_out", "kept", "quality_score"
    )
    assert (
        predictions.keys()
        == read_table_as_dict(large, "documents", "doc_id", "lang").keys()
    )
    labels, kept, scores = np.array(
        [
            (ground_truth[i], *predictions[i][1:])
            for i in ground_truth
            if predictions[i][0]
        ]
    ).T
    assert kept[labels == 1].mean() >= 0.97 and kept[labels == 0].mean() <= 0.3
    assert scores.mean() == pytest.approx(labels.mean(), abs=0.02)


def test_co_training_learns_patterns_absent_from_labelled_data(spark):
    """Only the text view separates the new sites; only metadata flags "!!!" as low quality."""
    styles = {
        "plain": lambda text: text,
        "symbols": lambda text: text.replace(" ", "### "),
        "shouting": lambda text: f"{text}!!!",
    }
    labelled = [("plain", "library"), ("symbols", "spam")] * 60
    unlabelled = [
        ("plain", "new library"),
        ("symbols", "new spam"),
        ("shouting", "spam"),
    ] * 100
    rng = random.Random(1)
    doc_groups = dict(enumerate(labelled + unlabelled))
    texts = [generate_text(rng.randint(80, 120), i) for i in doc_groups]
    rows = [
        (i, styles[style](texts[i]), site) for i, (style, site) in doc_groups.items()
    ]
    pages_df = table(spark, PAGES_SCHEMA, rows)
    labels_df = table(
        spark, LABELS_SCHEMA, [(i, 1 - i % 2) for i in range(len(labelled))]
    )

    def compute_mean_scores(exchanges):
        scored_df = score_quality(pages_df, labels_df, ["site"], exchanges=exchanges)
        scores = collect_by_doc_id(scored_df, "text_score", "metadata_score")
        return [
            np.mean([scores[i] for i in doc_groups if doc_groups[i] == group], 0)
            for group in unlabelled[:3]
        ]

    new_library, new_spam, shouting = compute_mean_scores(exchanges=0)
    assert new_library[1] == pytest.approx(new_spam[1]) and shouting[0] > 0.5
    new_library, new_spam, shouting = compute_mean_scores(exchanges=2)
    assert new_library[1] > 0.8 and new_spam[1] < 0.2 and shouting[0] < 0.2


def test_scoring_handles_edge_case_rows(spark):
    texts = [generate_text(50, i) if i % 2 else "$$$ " * (20 + i) for i in range(40)]
    texts += [*EDGE_CASE_TEXTS, generate_text(400_000, 1), texts[1]]
    docs_df = create_documents_df(
        spark, [*enumerate(texts), (1, texts[1]), (1, ""), (None, "no id")]
    )
    labels = [(i, i % 2) for i in range(30)] * 2 + [
        (0, 1),
        (31, None),
        (32, 7),
        (None, 1),
        (999, 0),
    ]
    input_dfs = map(
        with_clashing_columns, (docs_df, table(spark, LABELS_SCHEMA, labels))
    )
    scored_df = score_quality(*input_dfs, [F.lit(None)], exchanges=1)
    scores = collect_by_doc_id(scored_df, "quality_score")
    assert sorted(scores) == list(range(len(texts))) and all(
        0 <= s <= 1 for s in scores.values()
    )
    assert [round(scores[i]) for i in range(40)] == [0, 1] * 20
    assert scores[1] == scores[len(texts) - 1]


def test_scores_are_constant_without_both_label_classes(spark):
    docs_df = create_documents_df(spark, ["one text", "### ###", None])

    def collect_distinct_scores(df, labels):
        scored_df = score_quality(
            df, table(spark, LABELS_SCHEMA, labels), [], exchanges=1
        )
        return set(collect_by_doc_id(scored_df, "quality_score").values())

    assert collect_distinct_scores(docs_df, []) == {0.5}
    assert len(collect_distinct_scores(docs_df, [(0, 1), (1, 1)])) == 1
    assert collect_distinct_scores(create_documents_df(spark, []), [(0, 1)]) == set()
