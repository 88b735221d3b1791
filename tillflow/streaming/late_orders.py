"""Capture late orders that silver's watermark would otherwise drop silently."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType, TimestampType

from tillflow import files
from tillflow.config import WATERMARK_DELAY
from tillflow.functions.times import MINUTE, floor_timestamp, shift_timestamp
from tillflow.operators.lateness import filter_plausible_timestamps
from tillflow.operators.messages import decode_timed_orders
from tillflow.schemas import BRONZE, POSITION, build_schema
from tillflow.sinks.parquet import write_once
from tillflow.streaming.outputs import Output

_ORDER_COLUMNS = ("order_id", "store_id", "total_price")
LATE_ORDERS_SCHEMA = build_schema(
    POSITION,
    StructType([BRONZE[name] for name in _ORDER_COLUMNS]),
    event_ts=TimestampType(),
    late_limit=TimestampType(),
)

# Each batch writes a marker with the maximum event time so far, in milliseconds like a watermark.
_MAX_EVENT_TIME_MARKER = "_NEWEST_EVENT_"
_MIN_EVENT_TIME = -(10**14)


def start_late_order_capture(
    messages: DataFrame, output: Output, max_clock_lead: timedelta | None = None
) -> StreamingQuery:
    """Append messages whose one-minute window was closed by earlier batches, with the watermark.

    Each batch reads the previous batch's marker and never its own, so a retry produces the same
    rows. Pass silver's ``max_clock_lead`` to make the watermark advance as silver's does.
    """
    files.create_directory(messages.sparkSession, output.path)

    def write_late_orders(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        markers = files.list_numeric_suffixes(
            spark, output.batch_path(batch_id - 1), _MAX_EVENT_TIME_MARKER
        )
        previous_max_event_ms = F.lit(max(markers, default=_MIN_EVENT_TIME))
        watermark = shift_timestamp(
            F.timestamp_millis(previous_max_event_ms), -WATERMARK_DELAY
        )
        window_end = shift_timestamp(floor_timestamp("event_ts", MINUTE), MINUTE)
        max_event_ms = F.greatest(
            F.max(F.unix_millis("event_ts")), previous_max_event_ms
        )
        # Observe the maximum event time during the write, so the batch is decoded only once.
        observation = Observation()
        late_orders = batch_df.observe(
            observation, max_event_ms.alias("newest")
        ).filter(window_end <= watermark)
        write_once(
            late_orders.withColumn("late_limit", watermark), output.batch_path(batch_id)
        )
        files.get_or_create_numbered_marker(
            spark,
            output.batch_path(batch_id),
            _MAX_EVENT_TIME_MARKER,
            observation.get["newest"],
        )

    if max_clock_lead is None:
        orders = decode_timed_orders(messages, _ORDER_COLUMNS, POSITION.names)
    else:
        orders = filter_plausible_timestamps(
            messages, _ORDER_COLUMNS, max_clock_lead, POSITION.names
        )
    return output.for_each_batch(orders, write_late_orders)
