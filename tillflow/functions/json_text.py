"""Strict parsing of JSON objects from raw bytes, and nested literals built from JSON."""

from __future__ import annotations

import json
import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructType

from tillflow.functions import ColumnOrName, as_column
from tillflow.schemas import build_schema

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "doubtful",
}

# Matches one JSON string. Possessive quantifiers avoid a regex stack overflow on very long strings.
_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
_STRING_MARKER = "s"
# Matches the start of a string value, up to anything that could be a syntax error. A word
# character can't follow a closing quote, so in well-formed JSON this is always an opening quote.
_PLAIN_VALUE_PATTERN = r': ?"\w(?:[^"\\\x00-\x1f]++|\\u\p{XDigit}{4})*+'
# The envelope's field name, randomized so that a crafted payload can't close the envelope early.
_SENTINEL_FIELD = f"seal_{secrets.token_hex(8)}"
# Matches Spark's output when it reads an array, object, fractional number or -0 as a string.
_RESERIALIZED_PATTERN = r'\A(?:[\[{]|(?:0|-?\d++\.[\dE-]++|"?-?Infinity"?)\z)'
# Matches one token: a string, a JSON structural character, or the text between them.
_TOKEN_PATTERN = _STRING_PATTERN + r'|[\[\]{},:]|[^"\[\]{},:]++'


def try_decode_utf8(raw: ColumnOrName) -> Column:
    """Decode bytes as UTF-8, returning null if they are invalid."""
    return F.try_validate_utf8(as_column(raw).cast("string"))


def parse_with_envelope(text: Column, schema: StructType | MapType) -> Column:
    """Parse ``text`` with ``schema``. Use ``unwrap_envelope`` to extract the result.

    ``from_json`` stops after the first value and ignores trailing content. To detect that in a
    single pass, the text is wrapped in an array and followed by a sentinel object. The sentinel is
    the second of two elements only if the text is exactly one value.
    """
    item_schema = (
        build_schema(schema, **{_SENTINEL_FIELD: StringType()})
        if isinstance(schema, StructType)
        else schema
    )
    envelope_schema = build_schema(
        **{_SENTINEL_FIELD: ArrayType(item_schema)}, doubtful=StringType()
    )
    prefix = F.lit(f'{{"{_SENTINEL_FIELD}":[')
    suffix = F.lit(f',{{"{_SENTINEL_FIELD}":""}}]}}')
    return F.from_json(
        F.concat(prefix, text, suffix), envelope_schema, _STRICT_JSON_OPTIONS
    )


def unwrap_envelope(envelope: ColumnOrName) -> Column:
    """Return the parsed object, or null unless the input was exactly one well-formed object."""
    body = as_column(envelope)[_SENTINEL_FIELD]
    corrupt_record = as_column(envelope)["doubtful"]
    # Spark tolerates type mismatches, which we accept, and some syntax errors, which we don't.
    # Reparse only the few records flagged as corrupt to distinguish the two cases.
    is_well_formed = (
        corrupt_record.isNull() | F.json_object_keys(corrupt_record).isNotNull()
    )
    is_single_value = (F.array_size(body) == 2) & F.get(body, 1)[
        _SENTINEL_FIELD
    ].isNotNull()
    return F.when(is_single_value & is_well_formed, F.get(body, 0))


def may_be_reserialized(value: Column) -> Column:
    """Check whether a parsed string could be a non-string value that Spark reserialized."""
    return value.rlike(_RESERIALIZED_PATTERN)


def extract_raw_non_strings(json_col: str) -> Column:
    """Map each key of a well-formed JSON object to the raw text of its value.

    Strings and nulls map to null. This scans the column ``json_col`` token by token, which is slow,
    so use it only for the rare messages that need it.
    """
    is_value_end = "seen.depth = 1 AND token IN (',', '}') AND seen.name IS NOT NULL"
    raw_value = (
        rf"btrim(substr({json_col}, seen.start, seen.next - seen.start), ' \t\r\n')"
    )
    return F.expr(f"""aggregate(
            regexp_extract_all({json_col}, r'{_TOKEN_PATTERN}', 0),
            struct(1 AS next, 0 AS depth, string(NULL) AS name, 0 AS start,
                   CAST(map() AS MAP<STRING, STRING>) AS found),
            (seen, token) -> struct(
                seen.next + length(token) AS next,
                seen.depth + int(token IN ('{{', '[')) - int(token IN ('}}', ']')) AS depth,
                CASE WHEN {is_value_end} THEN NULL
                     WHEN seen.name IS NULL AND startswith(token, '"')
                     THEN get_json_object(token, '$') ELSE seen.name END AS name,
                if(seen.depth = 1 AND token = ':', seen.next + 1, seen.start) AS start,
                if({is_value_end},
                   map_concat(
                       map_filter(seen.found, (name, earlier) -> name <> seen.name),
                       map(seen.name, if({raw_value} RLIKE r'\\A(?:"|null)', NULL, {raw_value}))),
                   seen.found) AS found),
            seen -> seen.found)""")


def normalize_string_values(text: Column) -> Column:
    """Replace most JSON string values with a placeholder, so similar messages compare equal.

    Preserves keys, value types and whether the JSON is well-formed.
    """
    return F.regexp_replace(text, _PLAIN_VALUE_PATTERN, ':"x')


def mark_strings(text: Column) -> Column:
    """Prefix the content of every JSON string, including keys, with a marker character.

    ``"1"`` and ``1`` are identical when parsed as strings. The marker lets
    ``infer_marked_json_type`` distinguish them.
    """
    return F.regexp_replace(text, _STRING_PATTERN, f'"{_STRING_MARKER}$1"')


def strip_string_marker(text: Column) -> Column:
    return F.substr(text, F.lit(len(_STRING_MARKER) + 1))


def infer_marked_json_type(value: Column) -> Column:
    """Infer the JSON type of a value parsed as a string from the output of ``mark_strings``."""
    return (
        F.when(value.isNull(), "null")
        .when(value.startswith(_STRING_MARKER), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .when(value.rlike(r"\A-?\d+\z"), "integer")
        .otherwise("fractional")
    )


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Convert nested lists or dicts, such as model parameters, to a literal of ``data_type``."""
    return F.from_json(F.lit(json.dumps(value)), data_type)
