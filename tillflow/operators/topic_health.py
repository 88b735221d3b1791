"""Topic health checks: partition audits and schema drift detection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType

from tillflow.functions import json_text
from tillflow.operators.messages import decode_orders
from tillflow.schemas import ORDER

_WORD_BITS = 6


def count_offset_runs(messages: DataFrame) -> DataFrame:
    """Count the ``runs`` of consecutive offsets in each partition without sorting it.

    Offsets are packed into a bitmap of 64-bit words, and runs are counted by their start bits. A
    run that crosses a word boundary is counted twice, so one is subtracted at that boundary.
    """
    bit_index = F.col("msg_offset").bitwiseAND((1 << _WORD_BITS) - 1).cast("int")
    bitmap_words = messages.groupBy(
        "msg_partition", F.shiftright("msg_offset", _WORD_BITS).alias("word")
    ).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)).alias(
            "bits"
        )
    )

    def make_edge(boundary: Column, is_set: Column, run_count: Column) -> Column:
        return F.struct(
            boundary.alias("seam"), is_set.alias("is_set"), run_count.alias("runs")
        )

    word_index, bits = F.col("word"), F.col("bits")
    run_starts = bits.bitwiseAND(F.bitwise_not(F.shiftleft(bits, 1)))
    low_edge = make_edge(word_index, bits.bitwiseAND(1) == 1, F.bit_count(run_starts))
    high_edge = make_edge(word_index + 1, bits < 0, F.lit(0))
    return (
        bitmap_words.select("msg_partition", F.inline(F.array(low_edge, high_edge)))
        .groupBy("msg_partition", "seam")
        .agg((F.sum("runs") - (F.count_if("is_set") == 2).cast("int")).alias("runs"))
        .groupBy("msg_partition")
        .agg(F.sum("runs").alias("runs"))
    )


def audit_partitions(messages: DataFrame) -> DataFrame:
    """Report each partition's load, offset gaps and count of messages not keyed by store ID."""
    with_size = messages.withColumn("size", F.zeroifnull(F.octet_length("msg_value")))
    expected_key = F.col("store_id").cast("binary")
    is_miskeyed = expected_key.isNotNull() & ~F.col("msg_key").eqNullSafe(expected_key)
    partition_stats = (
        decode_orders(
            with_size,
            ["store_id"],
            keep=["msg_partition", "msg_offset", "msg_key", "size"],
        )
        .groupBy("msg_partition")
        .agg(
            F.count("*").alias("message_count"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            F.sum("size").alias("value_bytes"),
            F.count_if(is_miskeyed).alias("miskeyed"),
        )
    )
    message_count = F.col("message_count")
    return partition_stats.join(count_offset_runs(messages), "msg_partition").select(
        "msg_partition",
        message_count,
        (message_count / F.sum(message_count).over(Window.partitionBy())).alias(
            "load_share"
        ),
        "first_offset",
        "last_offset",
        (F.col("last_offset") - F.col("first_offset") - message_count + 1).alias(
            "missing_offsets"
        ),
        (F.col("runs") - 1).alias("gap_count"),
        "value_bytes",
        "miskeyed",
    )


def detect_schema_drift(messages: DataFrame) -> DataFrame:
    """Report the observed top-level fields, their JSON types and whether they are in the schema.

    Messages that aren't a single well-formed UTF-8 JSON object are counted as ``unreadable``.
    """
    # Millions of messages share a JSON shape, so aggregate by shape first and parse each only once.
    shape_counts = messages.groupBy(
        json_text.normalize_string_values(json_text.try_decode_utf8("msg_value")).alias(
            "outline"
        )
    ).agg(
        F.count("*").alias("messages"),
        F.min("broker_ts").alias("first_seen"),
        F.max("broker_ts").alias("last_seen"),
    )
    marked_json = json_text.mark_strings(F.col("outline"))
    envelope = json_text.parse_with_envelope(
        marked_json, MapType(StringType(), StringType())
    )

    def make_entry(name: Column, json_type: Column) -> Column:
        return F.struct(name.alias("name"), json_type.alias("kind"))

    fields = F.transform(
        F.map_entries(json_text.unwrap_envelope("envelope")),
        lambda field: make_entry(
            field["key"], json_text.infer_marked_json_type(field["value"])
        ),
    )
    unreadable = F.array(make_entry(F.lit(None), F.lit("unreadable")))
    return (
        shape_counts.withColumn("envelope", envelope)
        .withColumn(
            "entry", F.explode(F.coalesce(F.array_distinct(fields), unreadable))
        )
        .groupBy(
            json_text.strip_string_marker(F.col("entry.name")).alias("field_name"),
            F.col("entry.kind").alias("value_kind"),
        )
        .agg(
            F.sum("messages").alias("message_count"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .withColumn(
            "in_schema", F.coalesce(F.col("field_name").isin(ORDER.names), F.lit(False))
        )
    )
