"""Event-time window aggregations over a stream of topic messages or bronze rows.

A window is closed and emitted once, after an order ``WATERMARK_DELAY`` past its end has been
seen. Orders that arrive for it later are dropped. Each task pre-aggregates its rows before the
shuffle, so a hot key (a busy store or minute) adds no load to the task that holds its state.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StringType, TimestampType

from tillflow.config import WATERMARK_DELAY
from tillflow.functions import ColumnOrName
from tillflow.functions.money import sum_dollars
from tillflow.functions.times import duration_text, shift_timestamp
from tillflow.operators.kpis import minute_revenue, order_aggregates
from tillflow.operators.lookups import join_lookup
from tillflow.operators.messages import decode_orders
from tillflow.operators.ranking import top_n_per_group
from tillflow.operators.sketches import distinct_sketch
from tillflow.schemas import build_schema
from tillflow.streaming.outputs import Output

TOP_PRODUCTS_SCHEMA = build_schema(
    hour_start=TimestampType(),
    place=IntegerType(),
    product_id=StringType(),
    units=LongType(),
)

# Spark's watermark starts at 1970, and a till whose clock was reset may send an earlier timestamp.
# Event times are shifted forward by this offset before windowing, which moves even year 1 past it.
_EVENT_TIME_SHIFT = timedelta(days=720_000)


def restore_event_time(ts: ColumnOrName) -> Column:
    """Convert a timestamp shifted by ``apply_order_watermark`` back to the original event time."""
    return shift_timestamp(ts, -_EVENT_TIME_SHIFT)


def restore_window_bounds(name: str) -> list[Column]:
    """Return the unshifted bounds of window column ``name`` as ``<name>_start`` and ``<name>_end``."""
    return [
        restore_event_time(f"{name}.{bound}").alias(f"{name}_{bound}")
        for bound in ("start", "end")
    ]


def apply_order_watermark(source: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` and a watermarked ``event_ts`` from orders with a non-null event time.

    All of these orders count toward the watermark. ``event_ts`` is shifted forward by whole days;
    use ``restore_event_time`` to shift results back.
    """
    required_columns = [*columns, "event_ts"]
    is_encoded = "msg_value" in source.columns
    orders = (
        decode_orders(source, required_columns)
        if is_encoded
        else source.select(required_columns)
    )
    timestamped_df = orders.filter(F.col("event_ts").isNotNull())
    shifted_df = timestamped_df.withColumn(
        "event_ts", shift_timestamp("event_ts", _EVENT_TIME_SHIFT)
    )
    return shifted_df.withWatermark("event_ts", duration_text(WATERMARK_DELAY))


def aggregate_revenue_by_minute(source: DataFrame) -> DataFrame:
    """Aggregate revenue by minute for the silver layer."""
    minute_totals = minute_revenue(apply_order_watermark(source, "total_price"))
    return minute_totals.withColumns(
        {name: restore_event_time(name) for name in ("minute_start", "minute_end")}
    )


def aggregate_by_city_and_minute(source: DataFrame, stores: DataFrame) -> DataFrame:
    """Aggregate order count and revenue by city and minute, grouping unknown cities under null."""
    orders = apply_order_watermark(source, "store_id", "total_price")
    return (
        join_lookup(orders, stores.select("store_id", "city"), "store_id")
        .groupBy("city", F.window("event_ts", "1 minute").alias("minute"))
        .agg(*order_aggregates("revenue"))
        .select("city", *restore_window_bounds("minute"), "orders_count", "revenue")
    )


def sliding_store_revenue(
    source: DataFrame,
    length: timedelta = timedelta(minutes=15),
    every: timedelta = timedelta(minutes=5),
) -> DataFrame:
    """Aggregate each store's order count and revenue over sliding windows."""
    sliding_window = F.window(
        "event_ts", *map(duration_text, (length, every, _EVENT_TIME_SHIFT % every))
    )
    return (
        apply_order_watermark(source, "store_id", "total_price")
        .groupBy("store_id", sliding_window.alias("window"))
        .agg(*order_aggregates("revenue"))
        .select("store_id", *restore_window_bounds("window"), "orders_count", "revenue")
    )


def hours_from_minutes(source: DataFrame) -> DataFrame:
    """Roll up minutes to hours in a single query, with each hour's earliest peak-revenue minute."""
    minute_totals = (
        apply_order_watermark(source, "total_price")
        .groupBy(F.window("event_ts", "1 minute"))
        .agg(*order_aggregates("revenue"))
    )
    sort_key = F.struct("revenue", (-F.unix_micros("window.start")).alias("earliness"))
    return (
        minute_totals.withColumn(
            "standing", F.when(F.col("revenue").isNotNull(), sort_key)
        )
        .groupBy(F.window("window", "1 hour").alias("hour"))
        .agg(
            F.count("*").alias("active_minutes"),
            F.sum("orders_count").alias("orders_count"),
            sum_dollars("revenue").alias("revenue"),
            F.max("standing").alias("peak"),
        )
        .select(
            restore_event_time("hour.start").alias("hour_start"),
            "active_minutes",
            "orders_count",
            "revenue",
            F.col("peak.revenue").alias("peak_revenue"),
            restore_event_time(F.timestamp_micros(-F.col("peak.earliness"))).alias(
                "peak_minute"
            ),
        )
    )


def hourly_distinct_orders(source: DataFrame) -> DataFrame:
    """Return hourly message counts with approximate distinct counts of orders and stores."""
    return (
        apply_order_watermark(source, "order_id", "store_id")
        .groupBy(F.window("event_ts", "1 hour").alias("hour"))
        .agg(
            F.count("*").alias("message_count"),
            F.hll_sketch_estimate(distinct_sketch("order_id")).alias("distinct_orders"),
            F.hll_sketch_estimate(distinct_sketch("store_id")).alias("active_stores"),
        )
        .withColumn("hour_start", restore_event_time("hour.start"))
        .select("hour_start", "message_count", "distinct_orders", "active_stores")
    )


def store_sessions(
    source: DataFrame, pause: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Aggregate each store's orders into session windows with a gap duration of ``pause``."""
    return (
        apply_order_watermark(source, "store_id", "total_price")
        .groupBy("store_id", F.session_window("event_ts", duration_text(pause)))
        .agg(*order_aggregates("revenue"))
        .withColumnRenamed("session_window", "session")
        .select(
            "store_id", *restore_window_bounds("session"), "orders_count", "revenue"
        )
    )


def start_hourly_top_products(
    source: DataFrame, output: Output, top_n: int = 3
) -> StreamingQuery:
    """Start a query that appends the ``top_n`` products by units sold for each closed hour.

    All product totals for an hour are emitted in the same micro-batch, so ranking within that
    batch is sufficient.
    """
    # Drop incomplete orders only after aggregation, since they also advance the watermark.
    hourly_units = (
        apply_order_watermark(source, "product_id", "quantity")
        .groupBy(F.window("event_ts", "1 hour").alias("hour"), "product_id")
        .agg(F.sum("quantity").alias("units"))
        .select(
            restore_event_time("hour.start").alias("hour_start"), "product_id", "units"
        )
    )

    def rank_products(batch_df: DataFrame) -> DataFrame:
        sort_order = [F.desc("units"), F.asc("product_id")]
        return top_n_per_group(batch_df.dropna(), ["hour_start"], sort_order, top_n)

    return output.append_batches(hourly_units, rank_products)
