"""Measure order arrival delays and the impact of late data on silver and gold."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.config import WATERMARK_DELAY
from tillflow.functions.money import to_cents, to_dollars
from tillflow.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    arrival_delay,
    epoch_index,
    to_micros,
    shift_timestamp,
)
from tillflow.operators.messages import decode_timed_orders
from tillflow.operators.percentiles import exact_percentiles
from tillflow.sinks.parquet import materialize

ALLOWANCE_MINUTES_TO_COMPARE = (1, 5, 15, 60, 360, 1440)
WAIT_HOURS_TO_COMPARE = (0, 1, 3, 6, 12, 24)


def filter_plausible_timestamps(
    messages: DataFrame,
    columns: Sequence[str],
    max_lead: timedelta,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Decode ``columns`` and ``event_ts`` for orders dated at most ``max_lead`` after arrival."""
    orders = decode_timed_orders(messages, columns, keep=[*keep, "broker_ts"])
    return orders.filter(arrival_delay() >= -to_micros(max_lead)).drop("broker_ts")


def arrival_delays(messages: DataFrame) -> DataFrame:
    """Compute early and late message counts and exact delay percentiles per store."""
    orders = decode_timed_orders(messages, ["store_id"], keep=["broker_ts"])
    # Three scans follow; reading two materialized columns is cheaper than decoding again.
    delays = materialize(
        orders.select("store_id", arrival_delay().alias("delay")), "arrival-delays"
    )
    delay = F.col("delay")
    counts = delays.groupBy("store_id").agg(
        F.count("*").alias("message_count"),
        F.count_if(delay < 0).alias("early_count"),
        F.count_if(delay > to_micros(WATERMARK_DELAY)).alias("late_count"),
        F.max(delay).alias("max"),
    )
    percentiles = exact_percentiles(delays, "store_id", "delay", [50, 95])
    join_condition = F.col("store_id").eqNullSafe(F.col("ranked_store"))
    joined = counts.join(
        percentiles.withColumnRenamed("store_id", "ranked_store"), join_condition
    )
    return joined.select(
        "store_id",
        "message_count",
        "early_count",
        "late_count",
        *(
            (F.col(n) / to_micros(SECOND)).alias(f"{n}_seconds")
            for n in ("p50", "p95", "max")
        ),
    )


def _aggregate_by_lateness(messages: DataFrame) -> DataFrame:
    """Aggregate orders and revenue by minutes ``behind`` the max event time of earlier batches.

    Each arrival minute is treated as a micro-batch. The running max of event time is computed
    within each arrival hour, then carried forward across hours, of which there are few.
    """
    minute_totals = materialize(
        decode_timed_orders(messages, ["total_price"], keep=["broker_ts"])
        .groupBy(
            epoch_index("broker_ts", HOUR).alias("hour"),
            epoch_index("broker_ts", MINUTE).alias("batch"),
            epoch_index("event_ts", MINUTE).alias("minute"),
        )
        .agg(F.count("*").alias("orders"), F.sum(to_cents()).alias("revenue")),
        "arrival-minutes",
    )
    earlier_hours = Window.orderBy("hour").rangeBetween(Window.unboundedPreceding, -1)
    prior_hours_max = (
        minute_totals.groupBy("hour")
        .agg(F.max("minute").alias("newest"))
        .select("hour", F.max("newest").over(earlier_hours).alias("newest_before_hour"))
    )
    earlier_batches = (
        Window.partitionBy("hour")
        .orderBy("batch")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    max_event_minute = F.greatest(
        "newest_before_hour", F.max("minute").over(earlier_batches)
    )
    lateness = max_event_minute - (F.col("minute") + 1)
    return minute_totals.join(prior_hours_max, "hour").select(
        lateness.alias("behind"), "orders", "revenue"
    )


def allowance_tradeoff(
    messages: DataFrame, delay_minutes: Sequence[int] = ALLOWANCE_MINUTES_TO_COMPARE
) -> DataFrame:
    """Compute the orders and revenue silver would drop for each candidate watermark delay."""
    return _compute_losses_by_wait(
        _aggregate_by_lateness(messages), delay_minutes, "allowance_minutes"
    )


def daily_wait_tradeoff(
    messages: DataFrame, wait_hours: Sequence[int] = WAIT_HOURS_TO_COMPARE
) -> DataFrame:
    """Compute what gold would miss if the daily job ran once, ``wait_hours`` after end of day."""
    next_midnight = (epoch_index("event_ts", DAY) + 1) * (DAY // HOUR)
    arrivals = decode_timed_orders(
        messages, ["total_price"], keep=["broker_ts"]
    ).select(
        (epoch_index("broker_ts", HOUR) - next_midnight).alias("behind"),
        F.lit(1).alias("orders"),
        to_cents().alias("revenue"),
    )
    return _compute_losses_by_wait(arrivals, wait_hours, "wait_hours")


def _compute_losses_by_wait(
    arrivals: DataFrame, waits: Sequence[int], wait_as: str
) -> DataFrame:
    """For each wait, sum the ``orders`` and ``revenue`` of late rows (``behind >= wait``)."""

    def build_loss_struct(wait: int) -> Column:
        def sum_late(metric: str) -> Column:
            return F.zeroifnull(F.sum(F.when(F.col("behind") >= wait, F.col(metric))))

        return F.struct(
            F.lit(wait).alias(wait_as),
            sum_late("orders").alias("lost_orders"),
            to_dollars(sum_late("revenue")).alias("lost_revenue"),
            F.try_divide(sum_late("orders"), F.sum("orders")).alias("lost_share"),
        )

    outcomes = F.array(*map(build_loss_struct, waits)).alias("outcomes")
    return arrivals.agg(outcomes).select(F.inline("outcomes"))


def reconcile_minutes(bronze_minutes: DataFrame, silver: DataFrame) -> DataFrame:
    """Reconcile per-minute revenue between bronze and silver, giving each minute a ``status``.

    The status is ``open`` if the stream hasn't finalized the window, ``missed`` if all of its
    orders arrived too late, ``differs`` if some of its revenue did, and ``equal`` otherwise.
    """
    # Also infer the watermark from silver, in case bronze's most recent days weren't read.
    bronze_cutoffs = bronze_minutes.select(
        shift_timestamp("minute_start", -WATERMARK_DELAY).alias("minute_end")
    )
    watermark = (
        bronze_cutoffs.union(silver.select("minute_end"))
        .agg(F.max("minute_end"))
        .scalar()
    )
    silver_minutes = silver.select(
        "minute_start",
        F.col("revenue").alias("silver_revenue"),
        F.lit(True).alias("in_silver"),
    )
    status = (
        F.when(F.col("minute_end") > watermark, "open")
        .when(F.isnull("in_silver"), "missed")
        .when(
            F.zeroifnull(to_cents("revenue"))
            != F.zeroifnull(to_cents("silver_revenue")),
            "differs",
        )
        .otherwise("equal")
    )
    return bronze_minutes.join(silver_minutes, "minute_start", "left").select(
        "minute_start",
        F.col("revenue").alias("bronze_revenue"),
        "silver_revenue",
        status.alias("status"),
    )
