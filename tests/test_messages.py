"""Test message decoding, encoding and schema drift detection against Python's JSON parser.

The malformed messages in this module are synthetic test data.
"""

import json
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import (
    parse_utc,
    create_df,
    make_message,
    parametrize_tables,
    order,
    records,
    collect_sorted_rows,
    query_rows,
)
from tillflow.operators.messages import decode_orders
from tillflow.operators.topic_health import detect_schema_drift
from tillflow.plans.cross_checks import load_cross_check_sql
from tillflow.plans.ingest.queries import (
    encode_order_messages,
    pending_orders_to_bronze,
)
from tillflow.schemas import BRONZE, MESSAGE, ORDER

NON_OBJECT_PAYLOADS = [
    None,
    b"",
    b"not json",
    b"null",
    b"7",
    b'"ping"',
    b'[{"order_id": "a"}]',
    b'{"order_id": "a"',
    b'{"order_id": "a",}',
    b"{'order_id': 'a'}",
    b'{"order_id": "a"} trailing',
    b'{"order_id": "a"}{"order_id": "b"}',
    b'{"order_id": "a"},{"order_id": "b"}',
    b'{"order_id": "a"}]} trailing',
    b'{"order_id":"a","total_price":9}],"x":[1',
    b'{"order_id":"a","total_price":9}],"closed":true}',
    b'{"order_id":"a"},{"order_id":"b"}],"x":[1',
    b'1],"body":[{"order_id":"a","total_price":9}',
    b'{"order_id": "a", "unit_price": NaN}',
    b'{"order_id": "a", "quantity": 01}',
    b'{"order_id": "raw\ttab"}',
    b'{"quantity": 1, "order_id": "bad \\q, "unit_price": 1}',
    b'{"order_id": "\xff"}',
]


def create_messages_df(spark, payloads):
    return create_df(
        spark,
        [make_message(payload, offset) for offset, payload in enumerate(payloads)],
        MESSAGE,
    )


def decode_payloads(spark, payloads, columns=BRONZE.names):
    decoded_df = decode_orders(
        create_messages_df(spark, payloads), columns, keep=["msg_offset"]
    )
    return [row[1:] for row in collect_sorted_rows(decoded_df)]


def test_non_object_payloads_decode_to_all_nulls(spark):
    rows = decode_payloads(spark, NON_OBJECT_PAYLOADS, [*BRONZE.names, "is_readable"])
    assert dict(zip(NON_OBJECT_PAYLOADS, rows)) == dict.fromkeys(
        NON_OBJECT_PAYLOADS, (None,) * 8 + (False,)
    )


def test_empty_object_is_readable(spark):
    assert decode_payloads(spark, [b" {}\n"], ["order_id", "is_readable"]) == [
        (None, True)
    ]


def test_type_mismatch_nulls_only_affected_field(spark):
    bad_quantity_orders = [
        order(quantity=value)
        for value in ("2", 1.0, True, 2**31, [1], {"quantity": 1}, "")
    ]
    bad_price_orders = [
        order(total_price=value)
        for value in ("4.15", "NaN", "Infinity", {"amount": 1}, False)
    ]
    columns = ["order_id", "quantity", "total_price", "event_ts"]
    assert set(decode_payloads(spark, bad_quantity_orders, columns)) == {
        ("order", None, 2.5, parse_utc("12:00:00"))
    }
    assert set(decode_payloads(spark, bad_price_orders, columns)) == {
        ("order", 1, None, parse_utc("12:00:00"))
    }


def test_fields_match_by_exact_top_level_name_and_preserve_text(spark):
    value = (
        b'{"till": {"quantity": 40}, "Quantity": 2, "total_price": 3, "order_id": 17,\n'
        b' "store_id": " caf\\u00e9 ", "product_id": ["a",true], "event_time": "soon"}'
    )
    (row,) = decode_payloads(spark, [value])
    assert row == ("17", " café ", '["a",true]', None, None, 3.0, "soon", None)


def test_non_string_value_in_string_field_preserves_raw_json(spark):
    json_literals = [
        "1.50",
        "1e2",
        "-0",
        "0",
        "1E999",
        "1756821600.25",
        '{"a": 1}',
        "[ ]",
        "true",
    ]
    json_literals += ['{"order_id": [1.0, "},:\\" \\u00e9 \U0001f375"]}']
    templates = [
        '{"order_id":%s}',
        '{"é": {"order_id": 2.0}, "order_id": 3.0, "x": "{", "order\\u005fid" :\n%s\t, "": null}',
    ]
    for template in templates:
        payloads = [(template % text).encode() for text in json_literals]
        assert decode_payloads(spark, payloads, ["order_id"]) == [
            (text,) for text in json_literals
        ]
    mixed_payload = b'{"order_id": "1.50", "store_id": 1.50, "product_id": null, "event_time": "[\\n"}'
    assert decode_payloads(spark, [mixed_payload]) == [
        ("1.50", "1.50", None, None, None, None, "[\n", None)
    ]


@parametrize_tables("typical", "awkward")
def test_encoded_messages_match_priced_orders(spark, tables_dir):
    bronze_rows = query_rows(tables_dir, load_cross_check_sql(pending_orders_to_bronze))
    expected_by_id = {row[0]: row[:7] for row in bronze_rows}
    messages = records(encode_order_messages(spark, tables_dir))
    assert sorted(row["order_id"] for row in messages) == sorted(expected_by_id)
    for row in messages:
        payload = json.loads(row["msg_value"])
        assert list(payload.items()) == list(
            zip(ORDER.names, expected_by_id[row["order_id"]])
        )
        assert not isinstance(payload["quantity"], float)
        assert row["msg_key"] == payload["store_id"]
        for name in ("unit_price", "total_price", "event_time"):
            assert row[name] == payload[name]


_TEXTS = st.text(st.sampled_from('ab1 :,"\\{}[]\n\té'), max_size=6)
_SCALARS = st.none() | st.booleans() | st.integers() | _TEXTS | st.floats(-1e30, 1e30)
_VALUES = st.recursive(
    _SCALARS,
    lambda inner: st.lists(inner, max_size=2)
    | st.dictionaries(_TEXTS, inner, max_size=2),
)
_FIELD_NAMES = st.sampled_from(["quantity", "unit_price"]) | _TEXTS
_OBJECTS = st.dictionaries(_FIELD_NAMES, _VALUES, max_size=4)


@st.composite
def _payloads(draw):
    """Generate a serialized JSON object plus every variant with one character deleted."""
    text = json.dumps(draw(_OBJECTS), ensure_ascii=draw(st.booleans()))
    return [
        text.encode(),
        *((text[:i] + text[i + 1 :]).encode() for i in range(len(text))),
    ]


def _fields(value):
    """Return a JSON object's top-level (name, value) pairs, or ``None`` for any other input."""
    try:
        parsed = json.loads(value, object_pairs_hook=tuple)
    except ValueError:
        return None
    return parsed if isinstance(parsed, tuple) else None


_JSON_TYPE_NAMES = {
    str: "string",
    int: "integer",
    float: "fractional",
    bool: "boolean",
    tuple: "object",
}
_JSON_TYPE_NAMES |= {list: "array", type(None): "null"}
_BATCHES = st.lists(_payloads(), min_size=8, max_size=8).map(
    lambda groups: sum(groups, [])
)
_hypothesis_settings = settings(
    max_examples=12, deadline=None, derandomize=True, database=None
)


@_hypothesis_settings
@given(_BATCHES)
def test_payload_is_readable_iff_valid_json_object(spark, values):
    readable_flags = [
        row[0]
        for row in decode_payloads(
            spark, values, ["is_readable", "quantity", "unit_price"]
        )
    ]
    assert readable_flags == [_fields(value) is not None for value in values]


@_hypothesis_settings
@given(_BATCHES)
def test_schema_drift_counts_messages_by_field_name_and_type(spark, values):
    expected = Counter()
    for fields in map(_fields, values):
        field_types = {
            (name, _JSON_TYPE_NAMES[type(value)]) for name, value in fields or ()
        }
        expected.update([(None, "unreadable")] if fields is None else field_types)
    drift_df = detect_schema_drift(create_messages_df(spark, values))
    drift_rows = collect_sorted_rows(
        drift_df, "field_name", "value_kind", "message_count"
    )
    assert {
        (name, json_type): count for name, json_type, count in drift_rows
    } == expected


def test_schema_drift_classifies_numbers_by_literal_syntax(spark):
    value = b'{"a": 1e0, "b": 1.0, "c": -0, "d": 1%s, "e": 1e999, "f": 1, "f": 2}' % (
        b"0" * 50
    )
    drift_df = detect_schema_drift(create_messages_df(spark, [value]))
    assert collect_sorted_rows(
        drift_df, "field_name", "value_kind", "message_count"
    ) == [
        ("a", "fractional", 1),
        ("b", "fractional", 1),
        ("c", "integer", 1),
        ("d", "integer", 1),
        ("e", "fractional", 1),
        ("f", "integer", 1),
    ]
