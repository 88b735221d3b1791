"""All addresses, numbers and tokens in this file are synthetic test data."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents_df,
    read_document_texts,
    with_clashing_columns,
)
from tests.support import collect_sorted_rows
from tillflow.llm.pii import detect_pii, redact_pii
from tillflow.llm.queries import personal_data_report


def extract_digits(found):
    return [int(character) for character in found if character.isdigit()]


def passes_luhn(found):
    weighted = (
        digit * (1 + position % 2)
        for position, digit in enumerate(reversed(extract_digits(found)))
    )
    return (
        13 <= len(extract_digits(found)) <= 19
        and sum(n - 9 * (n > 9) for n in weighted) % 10 == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda found: max(map(int, found.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", passes_luhn),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda found: 9 <= len(extract_digits(found)) <= 15,
    ),
}


def plain_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def collect_pii_spans(spark, texts, **options):
    spans_by_doc_id = collect_by_doc_id(
        detect_pii(create_documents_df(spark, texts), **options), "pii_spans"
    )
    return [spans_by_doc_id[doc_id] for doc_id in range(len(texts))]


def test_personal_data_report_matches_reference_rules(spark, typical):
    def build_expected_row(text):
        spans = plain_spans(text)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES)
        return *counts, hashlib.sha256(serialized.encode()).hexdigest()

    columns = *(f"n_{kind}" for kind in REFERENCE_RULES), "base_sha256"
    actual = collect_by_doc_id(personal_data_report(spark, typical), *columns)
    assert actual == {
        doc_id: build_expected_row(text)
        for doc_id, text in read_document_texts(typical).items()
    }


def test_detection_matches_reference_rules_on_fuzzed_near_misses(spark):
    rng = random.Random(1)
    fragments = [
        *"@@...--  ++()_%aé\U0001f3750129٣",
        "1.2",
        "255",
        "256",
        "0000",
        "4111 1111",
        "x.y",
    ]
    fragments += ["4111111111111111", " version ", "a@b.c"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=60)) for _ in range(4_000)),
    ]
    actual = [
        [s[:3] for s in spans if s.kind in REFERENCE_RULES]
        for spans in collect_pii_spans(spark, texts)
    ]
    assert actual == list(map(plain_spans, texts))
    assert {span[0] for spans in actual for span in spans} == REFERENCE_RULES.keys()


def test_additional_pii_types_are_validated_by_checksum_and_context(spark):
    cases = {
        "pay to GB82 WEST 1234 5698 7654 32 soon": ["iban"],
        "pay to GB82WEST12345698765433 soon": [],
        "SSN 123-45-6789": ["ssn"],
        "SSN 666-45-6789": [],
        "part 123-45-6789": [],
        "routing number 123456780": ["routing_number"],
        "routing number 123456781": [],
        "call (202) 555-0199": ["local_phone"],
        "order 202-555-0199": [],
        "seen at 2001:db8::17, at 12:30:45, in a::b": ["ipv6"],
        'api_key = "0a1b2c3d4e5f6a7b8c9d0e1f"': ["secret"],
        'commit = "0a1b2c3d4e5f6a7b8c9d0e1f"': [],
        "password: your_password_goes_right_here": [],
    }
    actual = collect_pii_spans(spark, list(cases))
    assert {
        text: [span.kind for span in spans] for text, spans in zip(cases, actual)
    } == cases


def test_context_words_adjust_score(spark):
    texts = [
        "Server 10.1.2.3",
        "see 10.1.2.3",
        "version 10.1.2.3",
        f"server {'x ' * 40}10.1.2.3",
    ]
    scores = [span.score for (span,) in collect_pii_spans(spark, texts)]
    assert scores == pytest.approx([1.0, 0.75, 0.5, 0.75])
    assert list(map(len, collect_pii_spans(spark, texts, least_score=0.7))) == [
        1,
        1,
        0,
        1,
    ]


def test_long_repetitive_input_avoids_catastrophic_backtracking(spark):
    prefixes = [
        "a" * 10**6,
        "1" * 10**6,
        "+1" + "(" * 10**6,
        "1 " * 10**5,
        "=" + "a" * 10**6,
    ]
    pii_suffix = " x@y.z, 1.2.3.4, +1 202 555 0199, 4111111111111111"
    for spans in collect_pii_spans(spark, [prefix + pii_suffix for prefix in prefixes]):
        assert [span.kind for span in spans] == list(REFERENCE_RULES)


def test_redaction_changes_only_pii_spans(spark):
    text = "\U0001f375 a@b.example, +4222222222222 and x@1.2.3.4."
    docs_df = create_documents_df(
        spark, [(1, text), (1, text), (None, "clean"), (2, None), (3, "")]
    )
    docs_df = with_clashing_columns(docs_df).withColumn("redacted", F.lit(7))
    redacted_df = redact_pii(docs_df)
    assert redacted_df.columns == docs_df.columns
    assert collect_sorted_rows(redacted_df, "doc_id", "text", "redacted") == [
        (None, "clean", 7),
        *[(1, "\U0001f375 [EMAIL], [PHONE] and [EMAIL].", 7)] * 2,
        (2, None, 7),
        (3, "", 7),
    ]


def test_empty_input_returns_no_rows(spark):
    assert detect_pii(create_documents_df(spark, [])).collect() == []
    assert redact_pii(create_documents_df(spark, [])).collect() == []
