"""Detect and redact personally identifiable information (PII).

A regex matches candidate spans, a validator checks them, and context words adjust their scores.
Every pattern runs in linear time, even on long runs of digits or letters.
"""

from __future__ import annotations

import ipaddress
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.frames import sanitize_text
from tillflow.llm.tasks import Columns, with_computed_columns

_CONTEXT_BEFORE, _CONTEXT_AFTER = 48, 24
_SUPPORT, _DOUBT = 0.35, 0.25
# Context words that suggest a number is a non-PII identifier.
_NEGATIVE_CONTEXT_WORDS = frozenset(
    "build invoice isbn order release serial sku tracking version".split()
)

_WORD = regex.compile(r"\p{L}+")
_NON_DIGITS = regex.compile(r"[^0-9]+")
_SPANS_SCHEMA = (
    "pii_spans array<struct<kind: string, start: long, end: long, score: double>>"
)


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one type of PII.

    ``trace`` is a cheap RE2 prefilter that must match every text that ``pattern`` matches.
    ``score`` is the base confidence of a validated span before context adjustment, and ``context``
    lists the lower-case words that boost it.
    """

    kind: str
    pattern: str
    trace: str
    score: float
    context: str
    confirms: Callable[[str], bool] = bool

    def spans(self, text: str) -> Iterator[Span]:
        """Yield a scored span for each leftmost non-overlapping match that passes validation."""
        for match in regex.finditer(self.pattern, text):
            if self.confirms(match[0]):
                start, end = match.span()
                left_context = text[max(0, start - _CONTEXT_BEFORE) : start]
                context_words = set(
                    _WORD.findall(
                        f"{left_context} {text[end : end + _CONTEXT_AFTER]}".lower()
                    )
                )
                score = self.score
                score += _SUPPORT * (not context_words.isdisjoint(self.context.split()))
                score -= _DOUBT * (
                    not context_words.isdisjoint(_NEGATIVE_CONTEXT_WORDS)
                )
                yield Span(self.kind, start, end, round(min(1.0, max(0.0, score)), 6))


def is_card_number(found: str) -> bool:
    """Check for 13 to 19 digits with a valid Luhn checksum."""
    digits = _NON_DIGITS.sub("", found)
    if not 13 <= len(digits) <= 19:
        return False
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def is_iban(found: str) -> bool:
    """Check for 15 to 34 characters with a valid IBAN mod-97 checksum."""
    normalized = found.replace(" ", "")
    digits = "".join(
        str(int(character, 36)) for character in normalized[4:] + normalized[:4]
    )
    return 15 <= len(normalized) <= 34 and int(digits) % 97 == 1


def is_routing_number(found: str) -> bool:
    """Validate the 3-7-1 weighted checksum of a nine-digit ABA routing number."""
    checksum = sum(int(digit) * weight for digit, weight in zip(found, (3, 7, 1) * 3))
    return checksum > 0 and checksum % 10 == 0


def is_social_security_number(found: str) -> bool:
    area, group, serial = map(int, found.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def is_ipv4(found: str) -> bool:
    octets = (octet.lstrip("0") for octet in found.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def is_ipv6(found: str) -> bool:
    """Check for a valid public or private IPv6 address.

    At least three groups are required, to avoid false positives such as ``a::b`` in source code.
    """
    try:
        ipaddress.IPv6Address(found)
    except ValueError:
        return False
    return sum(map(bool, found.split(":"))) >= 3


def is_phone_number(found: str) -> bool:
    return 9 <= len(_NON_DIGITS.sub("", found)) <= 15


def looks_random(found: str) -> bool:
    return len(set(found)) >= 10 and 2 <= len(_NON_DIGITS.sub("", found)) < len(found)


# The first five score at least 0.5 in any context; the last four need a context boost to reach it.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        trace=r"@[A-Za-z0-9-]+\.",
        score=0.9,
        context="contact correo courriel email mail mailto",
    ),
    Recognizer(
        "ip",
        r"[0-9]++(*SKIP)(?:\.[0-9]++){3}",
        trace=r"[0-9]\.[0-9]+\.[0-9]+\.[0-9]",
        score=0.75,
        context="address client host ip server",
        confirms=is_ipv4,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9]){12,}+",
        trace=r"[0-9](?:[ -]?[0-9]){12}",
        score=0.8,
        context="amex card carte credit debit karte kreditkarte mastercard tarjeta visa",
        confirms=is_card_number,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        trace=r"\+[0-9]",
        score=0.75,
        context="call fax mobile phone tel telefon teléfono téléphone",
        confirms=is_phone_number,
    ),
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)\b",
        trace=r"[A-Z]{2}[0-9]{2} ?[A-Z0-9]{4}",
        score=0.85,
        context="account bank compte cuenta iban konto",
        confirms=is_iban,
    ),
    Recognizer(
        "ipv6",
        r"(?<![\w:])[0-9A-Fa-f]{0,4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])",
        trace=r":[0-9A-Fa-f]{0,4}:",
        score=0.6,
        context="address client host ip ipv server",
        confirms=is_ipv6,
    ),
    Recognizer(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        trace=r"[0-9]{3}-[0-9]{2}-[0-9]{4}",
        score=0.4,
        context="security social ssn taxpayer",
        confirms=is_social_security_number,
    ),
    Recognizer(
        "routing_number",
        r"(?<![\w.-])[0-9]{9}(?![\w-])",
        trace=r"\b[0-9]{9}\b",
        score=0.2,
        context="aba ach routing",
        confirms=is_routing_number,
    ),
    Recognizer(
        "local_phone",
        r"(?<![\w+]|[0-9][ .-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])",
        trace=r"[0-9]{3}[ .-][0-9]{4}",
        score=0.4,
        context="call fax mobile phone tel telefon teléfono téléphone",
    ),
    Recognizer(
        "secret",
        r"""(?:[:=] {0,2}["']?|Bearer )\K[A-Za-z0-9_+-][A-Za-z0-9_+/-]{19,}+""",
        trace=r"""(?:[:=] {0,2}["']?|Bearer )[A-Za-z0-9_+/-]{20}""",
        score=0.3,
        context="apikey authorization bearer key password secret token",
        confirms=looks_random,
    ),
)


def detect_pii(
    documents: DataFrame,
    *,
    text_column: str = "text",
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    least_score: float = 0.5,
) -> DataFrame:
    """Add ``pii_spans``: the kind, start, end and score of spans scoring at least ``least_score``.

    Offsets are in code points and end-exclusive. Spans are ordered by ``recognizers``, then by start
    offset, and spans of different kinds may overlap. Null or empty texts have no spans, and texts
    are never truncated. All rows are preserved, including duplicates, and an existing ``pii_spans``
    column is replaced. No shuffle is required.
    """

    def detect_batch(texts: pa.Array) -> Columns:
        spans_by_row = _find_spans_by_row(texts, recognizers, least_score)
        return {
            "pii_spans": [
                spans_by_row.get(row_idx, []) for row_idx in range(len(texts))
            ]
        }

    return with_computed_columns(
        documents, sanitize_text(text_column), detect_batch, _SPANS_SCHEMA
    )


def redact_pii(
    documents: DataFrame,
    *,
    text_column: str = "text",
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    least_score: float = 0.5,
) -> DataFrame:
    """Replace each span found by :func:`detect_pii` with a placeholder such as ``[EMAIL]``.

    Overlapping spans are merged and take the kind of the earliest span, or the longest on a tie.
    Null texts and texts with no spans are unchanged. All rows and other columns are preserved.
    """

    def redact_batch(texts: pa.Array) -> Columns:
        redacted = [None] * len(texts)
        for row_idx, spans in _find_spans_by_row(
            texts, recognizers, least_score
        ).items():
            redacted[row_idx] = "".join(
                _iter_redacted_parts(texts[row_idx].as_py(), spans)
            )
        return {"redacted": redacted}

    wrapped_df = documents.select(
        F.struct("*").alias("row"), F.col(text_column).alias("text")
    )
    redacted_df = with_computed_columns(
        wrapped_df, sanitize_text("text"), redact_batch, "redacted string"
    )
    redacted_row = F.col("row").withField(text_column, F.coalesce("redacted", "text"))
    return redacted_df.select(redacted_row.alias("row")).select("row.*")


def _find_spans_by_row(
    texts: pa.Array, recognizers: Sequence[Recognizer], least_score: float
) -> dict[int, list[Span]]:
    def find_matching_rows(pattern: str, values: pa.Array) -> np.ndarray:
        return pc.indices_nonzero(pc.match_substring_regex(values, pattern)).to_numpy()

    candidate_rows = find_matching_rows(
        "|".join(f"(?:{rec.trace})" for rec in recognizers), texts
    )
    candidates = texts.take(candidate_rows)
    candidate_strings = candidates.to_pylist()
    spans_by_row = {}
    for recognizer in recognizers:
        for candidate_idx in find_matching_rows(recognizer.trace, candidates):
            for span in recognizer.spans(candidate_strings[candidate_idx]):
                if span.score >= least_score:
                    spans_by_row.setdefault(
                        int(candidate_rows[candidate_idx]), []
                    ).append(span)
    return spans_by_row


def _iter_redacted_parts(text: str, spans: Iterable[Span]) -> Iterator[str]:
    cursor = 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            yield f"{text[cursor : span.start]}[{span.kind.upper()}]"
        cursor = max(cursor, span.end)
    yield text[cursor:]
