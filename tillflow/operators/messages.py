"""Serialize and deserialize orders as keyed JSON messages."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tillflow.functions.json_text import (
    unwrap_envelope,
    may_be_reserialized,
    extract_raw_non_strings,
    parse_with_envelope,
    try_decode_utf8,
)
from tillflow.functions.money import line_total
from tillflow.functions.times import format_event_time, parse_event_time
from tillflow.operators.lookups import join_lookup
from tillflow.schemas import BRONZE, ORDER


def decode_orders(
    messages: DataFrame,
    columns: Sequence[str] = tuple(BRONZE.names),
    keep: Sequence[str] = (),
    known_fields: StructType = ORDER,
) -> DataFrame:
    """Decode each batch or streaming message into a typed row, never failing on malformed input.

    A value that isn't a single well-formed UTF-8 JSON object yields all nulls. A missing or
    mistyped field nulls only that field, and unknown fields are ignored. A non-string value in a
    string field keeps its raw JSON text. ``event_ts`` is ``event_time`` parsed as ISO-8601.

    Args:
        columns: Bronze columns to decode; the parser skips other fields. May also include
            ``is_readable``, which distinguishes malformed JSON from an object with no order fields.
        keep: Columns of ``messages`` to pass through, placed before the decoded columns.
        known_fields: Schema of the message payload.
    """
    field_names = {"event_time" if name == "event_ts" else name for name in columns}
    schema = StructType([field for field in known_fields if field.name in field_names])
    string_cols = [field.name for field in schema if field.dataType == StringType()]
    order = F.col("order")
    needs_raw = reduce(
        or_, (may_be_reserialized(order[name]) for name in string_cols), F.lit(False)
    )
    raw_values = F.when(needs_raw, extract_raw_non_strings("text")).alias("written")
    exprs = {
        name: F.coalesce(F.col("written")[name], order[name]) for name in string_cols
    }
    exprs |= {
        "event_ts": parse_event_time(order["event_time"]),
        "is_readable": order.isNotNull(),
    }
    decoded = F.struct(*(exprs.get(name, order[name]).alias(name) for name in columns))
    return (
        messages.select(*keep, try_decode_utf8("msg_value").alias("text"))
        .select("*", parse_with_envelope(F.col("text"), schema).alias("envelope"))
        .select(*keep, "text", unwrap_envelope("envelope").alias("order"))
        .select(*keep, "order", raw_values)
        # The generator blocks predicate pushdown. With a plain projection, downstream filters would
        # be pushed down and re-parse each message for every column they reference.
        .select(*keep, F.inline(F.array(decoded)))
    )


def decode_timed_orders(
    messages: DataFrame, columns: Sequence[str] = (), keep: Sequence[str] = ()
) -> DataFrame:
    """Decode ``columns`` and ``event_ts``, dropping messages without a parseable event time."""
    decoded = decode_orders(messages, [*columns, "event_ts"], keep)
    return decoded.filter(F.col("event_ts").isNotNull())


def price_orders(pending_orders: DataFrame, products: DataFrame) -> DataFrame:
    """Prepare pending orders for sending by applying list prices and formatting the event time."""
    return (
        join_lookup(pending_orders, products, "product_id")
        .withColumns(
            {
                "unit_price": F.col("price"),
                "total_price": line_total("price", "quantity"),
                "event_time": format_event_time("ordered_at"),
            }
        )
        .select(*ORDER.names)
    )


def encode_orders(orders: DataFrame) -> DataFrame:
    """Serialize orders to ``msg_key`` (store id) and ``msg_value`` (JSON), both UTF-8 encoded."""
    payload = F.to_json(F.struct(*ORDER.names), {"ignoreNullFields": "false"})
    return orders.select(
        F.col("store_id").cast("binary").alias("msg_key"),
        payload.cast("binary").alias("msg_value"),
    )
