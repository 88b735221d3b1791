import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    collect_by_doc_id,
    create_documents_df,
    read_table_as_dict,
    table,
    with_clashing_columns,
)
from tests.support import collect_sorted_rows
from tillflow.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from tillflow.llm.queries import document_languages
from tillflow.llm.viterbi import viterbi_decode

SAMPLES = {
    "en": "the weather was fine and they walked through the old town with their children all day",
    "de": "das Wetter war schön und sie gingen mit ihren Kindern den ganzen Tag durch die Stadt",
    "ru": "погода была хорошая и они весь день гуляли с детьми по старому городу",
    "hi": "मौसम अच्छा था और वे पूरे दिन बच्चों के साथ पुराने शहर में घूमते रहे",
    "ja": "天気が良かったので一日中子供たちと古い町を歩きました",
}
LABELLED_SCHEMA = pa.schema({"lang": pa.string(), "text": pa.string()})


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [
        (None, "ohne Angabe"),
        ("xx", None),
        ("xx", "1234"),
        *[("en", SAMPLES["en"])] * 2,
    ]
    return fit_language_model(
        with_clashing_columns(
            table(spark, LABELLED_SCHEMA, [*SAMPLES.items(), *edge_cases])
        )
    )


def compute_best_path_score(scores, penalty):
    totals = scores[:, 0]
    for step_scores in scores.T[1:]:
        totals = np.maximum(totals, totals.max() - penalty) + step_scores
    return totals.max()


@pytest.mark.parametrize("penalty", [0, 3, 40, 5_000])
def test_viterbi_finds_optimal_path(penalty):
    sizes = [1, 2, 250, 1, 251, 1_700, 5]
    scores = np.random.default_rng(penalty).integers(-9, 1, (3, sum(sizes)), np.int32)
    starts = np.cumsum([0, *sizes[:-1]])
    labels = viterbi_decode(scores, np.isin(np.arange(sum(sizes)), starts), penalty)
    for seq_scores, path in zip(
        np.hsplit(scores, starts[1:]), np.split(labels, starts[1:])
    ):
        total = (
            seq_scores[path, np.arange(len(path))].sum()
            - penalty * (np.diff(path) != 0).sum()
        )
        assert total == compute_best_path_score(seq_scores, penalty)


def test_predicts_language_of_held_out_documents(spark, typical):
    labels = read_table_as_dict(typical, "documents", "doc_id", "lang")
    actual = collect_by_doc_id(
        document_languages(spark, typical), "held_out", "lang_pred", "score"
    )
    held_out = {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    assert (
        actual.keys() == labels.keys()
        and {doc_id for doc_id in actual if actual[doc_id][0]} == held_out
    )
    assert sum(
        actual[doc_id][1] == labels[doc_id] for doc_id in held_out
    ) >= 0.98 * len(held_out)
    assert all(0 <= score <= 1 for _, _, score in actual.values())


def test_labels_each_span_of_multilingual_text(spark, model):
    text = "\U0001f375 " + ". ".join(SAMPLES.values())
    (row,) = identify_languages(create_documents_df(spark, [text]), model).collect()
    assert {lang: text[start:end] for start, end, lang in row.lang_spans} == SAMPLES
    assert 0.2 < row.lang_score < 0.3


def test_single_foreign_word_starts_span_only_with_low_switch_penalty(spark, model):
    df = create_documents_df(
        spark, ["they walked through die old town with their children"]
    )
    for penalty, expected in (16, ["en"]), (1, ["en", "de", "en"]):
        spans = identify_languages(df, model, switch_penalty=penalty).first().lang_spans
        assert [span.lang for span in spans] == expected


def test_handles_edge_case_texts(spark, model):
    without_letters = [None, "", "12 + 30 = 42", "́ \U0001f375"]
    long_text = f"{SAMPLES['en']} " * 9_000 + f"{SAMPLES['de']}\n" * 30_000
    texts = [*without_letters, "άγνωστη γραφή", SAMPLES["de"].upper(), long_text]
    actual = collect_by_doc_id(
        identify_languages(create_documents_df(spark, texts), model),
        "lang_pred",
        "lang_score",
    )
    assert [actual[doc_id] for doc_id in range(5)] == [("und", 0)] * 4 + [("en", 0)]
    assert actual[5] == ("de", pytest.approx(1))
    assert actual[6] == ("de", pytest.approx(0.77, abs=0.02))


def test_preserves_input_rows_and_columns_and_overwrites_output_columns(spark, model):
    df = create_documents_df(
        spark, [*[(1, SAMPLES["ru"])] * 2, (None, SAMPLES["de"]), (2, "")]
    )
    df = with_clashing_columns(df).withColumn("lang_pred", F.lit(7))
    labelled_df = identify_languages(df, model)
    assert labelled_df.columns == [*df.columns, "lang_score", "lang_spans"]
    assert collect_sorted_rows(labelled_df, "lang_pred") == [
        ("de",),
        ("ru",),
        ("ru",),
        ("und",),
    ]
    filtered_df = filter_by_language(df, model)
    assert filtered_df.columns == [*df.columns, "lang"]
    assert collect_sorted_rows(filtered_df, "lang", "lang_pred") == [
        ("de", 7),
        ("ru", 7),
        ("ru", 7),
    ]
    assert collect_sorted_rows(
        filter_by_language(df, model, wanted=["de"]), "doc_id"
    ) == [(None,)]


def test_handles_empty_input_and_empty_training_set(spark, model):
    assert identify_languages(create_documents_df(spark, []), model).collect() == []
    untrained_model = fit_language_model(table(spark, LABELLED_SCHEMA, []))
    df = create_documents_df(spark, ["some words"])
    assert collect_by_doc_id(identify_languages(df, untrained_model), "lang_pred") == {
        0: "und"
    }
    assert filter_by_language(df, untrained_model).count() == 1
