"""Store traffic analysis: hourly profiles, inactivity gaps and peak load."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.money import to_cents, to_dollars
from tillflow.functions.times import (
    DAY,
    MINUTE,
    SECOND,
    epoch_index,
    to_micros,
    utc_day,
    utc_hour,
    utc_weekday,
)
from tillflow.operators.kpis import filter_dated_orders, order_aggregates
from tillflow.operators.lookups import join_lookup, with_store_local_time
from tillflow.operators.ranking import keep_greatest
from tillflow.sinks.parquet import materialize

# Metrics summed over a sliding window: order count, priced order count and revenue in cents.
_WINDOW_METRICS = ("orders", "priced", "revenue")


def hour_of_week_profile(orders: DataFrame, stores: DataFrame) -> DataFrame:
    """Return each known store's order count, revenue and order share by local weekday and hour."""
    store_order_count = F.sum("orders_count").over(Window.partitionBy("store_id"))
    return (
        with_store_local_time(orders, stores, "inner")
        .groupBy(
            "store_id",
            utc_weekday("local_ts").alias("local_weekday"),
            utc_hour("local_ts").alias("local_hour"),
        )
        .agg(*order_aggregates())
        .withColumn("order_share", F.col("orders_count") / store_order_count)
    )


def find_inactivity_gaps(orders: DataFrame) -> DataFrame:
    """Find gaps of more than 24 hours between a store's consecutive orders.

    No such gap fits within a day, so only each day's first and last order times are compared.
    """
    daily_bounds = (
        filter_dated_orders(orders, "store_id")
        .groupBy("store_id", "event_date")
        .agg(F.min("event_ts").alias("first_ts"), F.max("event_ts").alias("last_ts"))
    )
    previous_ts = F.lag("last_ts").over(
        Window.partitionBy("store_id").orderBy("event_date")
    )
    gap_micros = F.unix_micros("gap_end") - F.unix_micros("gap_start")
    return (
        daily_bounds.select(
            "store_id",
            previous_ts.alias("gap_start"),
            F.col("first_ts").alias("gap_end"),
        )
        .filter(gap_micros > to_micros(DAY))
        .withColumn(
            "gap_seconds", F.call_function("div", gap_micros, F.lit(to_micros(SECOND)))
        )
    )


def peak_load(orders: DataFrame, window_minutes: int = 15) -> DataFrame:
    """Find the busiest sliding window per store and day, ending at an order, to the microsecond.

    Sliding a window over all of a store's orders would put the busiest store in one task. To avoid
    that skew, per-minute totals identify the few candidate minutes a day's peak can end in. Only
    those are evaluated order by order, each in its own window partition.
    """
    events = filter_dated_orders(orders, "store_id").select(
        "store_id",
        epoch_index("event_ts", MINUTE).alias("minute"),
        F.unix_micros("event_ts").alias("moment"),
        F.lit(1).alias("orders"),
        F.col("total_price").isNotNull().cast("int").alias("priced"),
        F.zeroifnull(to_cents()).alias("revenue"),
    )
    candidates = materialize(
        _find_peak_candidate_minutes(events, window_minutes), "peak-minutes"
    )
    window_metrics = _compute_window_metrics(candidates, events, window_minutes).select(
        "store_id",
        utc_day(F.timestamp_micros("moment")).alias("event_date"),
        F.timestamp_micros("moment").alias("peak_end"),
        F.col("orders").alias("peak_orders"),
        F.when(F.col("priced") > 0, to_dollars("revenue")).alias("peak_revenue"),
        (-F.col("moment")).alias("earliness"),
    )
    peaks = keep_greatest(
        window_metrics, ["store_id", "event_date"], ["peak_orders", "earliness"]
    )
    return peaks.drop("earliness")


def _find_peak_candidate_minutes(events: DataFrame, window_minutes: int) -> DataFrame:
    """Find the minutes a day's peak window could end in, with the window metrics at their start.

    The order count of minutes ``m - window_minutes`` to ``m`` is an upper bound for any window
    ending in minute ``m``. Excluding the first of those minutes gives a lower bound for the window
    ending at the last order in ``m``.
    """
    minute = F.col("minute")
    minutes_per_day = DAY // MINUTE
    event_day, last_affected_day = (
        F.floor((minute + offset) / minutes_per_day) for offset in (0, window_minutes)
    )
    # Replicate a day's last minutes into the next day so each store-day partition is independent.
    minute_totals = (
        events.groupBy("store_id", "minute")
        .agg(*(F.sum(name).alias(name) for name in _WINDOW_METRICS))
        .withColumn("day", F.explode(F.sequence(event_day, last_affected_day)))
    )
    store_day_window = Window.partitionBy("store_id", "day")
    lookback_window = store_day_window.orderBy(minute).rangeBetween(-window_minutes, -1)
    oldest_minute_window = store_day_window.orderBy(minute).rangeBetween(
        -window_minutes, -window_minutes
    )
    opening_metrics = {
        f"opening_{name}": F.zeroifnull(F.sum(name).over(lookback_window))
        for name in _WINDOW_METRICS
    }
    upper_bound = F.col("opening_orders") + F.col("orders")
    return (
        minute_totals.withColumns(
            {
                **opening_metrics,
                "leaving": F.zeroifnull(F.sum("orders").over(oldest_minute_window)),
            }
        )
        .filter(F.col("day") == event_day)
        .withColumn(
            "to_beat", F.max(upper_bound - F.col("leaving")).over(store_day_window)
        )
        .filter(upper_bound >= F.col("to_beat"))
        .select("store_id", minute.alias("end_minute"), *opening_metrics)
    )


def _compute_window_metrics(
    candidates: DataFrame, events: DataFrame, window_minutes: int
) -> DataFrame:
    """Compute metrics for the sliding window ending at each order time in the candidate minutes.

    As the window slides through a minute, that minute's orders are added and the orders from
    ``window_minutes`` earlier are subtracted.
    """
    end_minute = F.col("end_minute")
    entering = F.struct(end_minute.alias("minute"), F.lit(1).alias("sign"))
    leaving = F.struct(
        (end_minute - window_minutes).alias("minute"), F.lit(-1).alias("sign")
    )
    signed_minutes = candidates.select("*", F.inline(F.array(entering, leaving)))
    effective_micros = F.col("moment") + (end_minute - F.col("minute")) * to_micros(
        MINUTE
    )
    deltas = (
        join_lookup(events, signed_minutes, "store_id", "minute", how="inner")
        .groupBy(*candidates.columns, effective_micros.alias("moment"))
        .agg(
            F.bool_or(F.col("sign") > 0).alias("has_order"),
            *(
                F.sum(F.col("sign") * F.col(name)).alias(name)
                for name in _WINDOW_METRICS
            ),
        )
    )
    running_window = Window.partitionBy("store_id", "end_minute").orderBy("moment")
    running_totals = {
        name: F.col(f"opening_{name}") + F.sum(name).over(running_window)
        for name in _WINDOW_METRICS
    }
    return deltas.withColumns(running_totals).filter("has_order")
