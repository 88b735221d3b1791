"""All documents and PII in this file are synthetic test data."""

import pyarrow as pa
import pytest

import corpus_pipeline
from tests.llm.support import (
    collect_by_doc_id,
    generate_text,
    read_document_texts,
    table,
    with_clashing_columns,
)
from tests.support import collect_sorted_rows
from tillflow.sinks.parquet import materialize

NUMBER, TEXT = pa.int64(), pa.string()
DOCUMENTS_SCHEMA = pa.schema(
    dict(doc_id=NUMBER, text=TEXT, lang=TEXT, source=TEXT, n_chars=NUMBER)
)


def generate_alphabetic_text(num_words, seed):
    return generate_text(num_words, seed).translate(
        str.maketrans("0123456789", "aeioulmnrs")
    )


def test_stage_results_propagate_downstream(spark):
    original_text = generate_alphabetic_text(200, 1)
    pii_text = f"{generate_alphabetic_text(30, 2)} write to me@home.example"
    texts = {
        1: original_text,
        2: f"{original_text}\n",
        3: f"{original_text} wale",
        4: pii_text,
        5: generate_alphabetic_text(100_000, 3),
        6: None,
        7: "",
        8: "12 34",
        9: "άγνωστη γραφή",
        None: "wale wine",
    }
    rows = [
        (doc_id, text, None if doc_id in (4, 9) else "xx", None, None)
        for doc_id, text in texts.items()
    ]
    docs_df = with_clashing_columns(table(spark, DOCUMENTS_SCHEMA, rows + rows[3:4]))
    ids_by_stage, expected_dtypes = {}, docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == expected_dtypes
        previous_df, docs_df = docs_df, materialize(stage(spark, docs_df, ""), name)
        ids_by_stage[name] = [
            doc_id for (doc_id,) in collect_sorted_rows(docs_df, "doc_id")
        ]
    assert ids_by_stage["language_id"] == [None, 1, 2, 3, 4, 4, 5]
    assert ids_by_stage["exact_dedup"] == [2, 3, 4, 5]
    assert (
        ids_by_stage["near_dedup"]
        == ids_by_stage["pii"]
        == sorted(set(ids_by_stage["packing"]))
        == [2, 4, 5]
    )
    redacted_text = pii_text.replace("me@home.example", "[EMAIL]")
    assert collect_by_doc_id(previous_df, "text", "lang", "n_chars")[4] == (
        redacted_text,
        "xx",
        len(redacted_text),
    )
    assert collect_by_doc_id(previous_df, "text")[2] == texts[2]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_empty_input_and_null_values(spark, name, stage):
    assert stage(spark, table(spark, DOCUMENTS_SCHEMA, []), "").collect() == []
    nulls_df = table(spark, DOCUMENTS_SCHEMA, [(1, None, None, None, None)])
    assert collect_sorted_rows(stage(spark, nulls_df, ""), "doc_id") == [(1,)]


def test_pipeline_deduplicates_texts_and_retains_most_documents(spark, sparse):
    texts = read_document_texts(sparse)
    packed_ids = {
        doc_id
        for (doc_id,) in collect_sorted_rows(
            corpus_pipeline.run(spark, sparse), "doc_id"
        )
    }
    assert (
        len({texts[doc_id] for doc_id in packed_ids})
        == len(packed_ids)
        >= 0.8 * len(texts)
    )
