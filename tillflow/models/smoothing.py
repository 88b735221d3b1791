"""Store revenue forecasts: next-day exponential smoothing and end-of-day projection."""

from __future__ import annotations

import math
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.config import BadParameter
from tillflow.functions.money import to_cents, to_dollars, sum_dollars
from tillflow.functions.times import DAY, start_of_day, timestamp_literal, to_micros
from tillflow.operators.kpis import filter_dated_orders

# Orders of magnitude the weights may span. Doubles reach 1e308, with about 16 significant digits.
_WEIGHT_DECADES = 100


def smooth_daily_revenue(orders: DataFrame, weight: float = 0.3) -> DataFrame:
    """Apply exponential smoothing to each store's daily revenue over its trading days.

    The level starts at the first day's revenue and is updated with smoothing factor ``weight``.
    ``expected_usd`` is the one-step-ahead forecast: the level before that day's update.

    The recurrence unrolls to a cumulative sum of revenues scaled by powers of ``1 - weight``, which
    a window computes in one pass. The exponent resets for each block of days to avoid overflow,
    and each block carries over the previous block's final level.
    """
    if not 0 < weight < 1:
        raise BadParameter(f"the weight must lie between 0 and 1, got {weight}")
    decay = 1 - weight
    block_days = math.ceil(_WEIGHT_DECADES / -math.log10(decay))
    store_window = Window.partitionBy("store_id").orderBy("event_date")
    preceding_window = store_window.rowsBetween(Window.unboundedPreceding, -1)
    day_no = F.col("day_no")
    revenue = F.col("revenue_usd")
    block_window = Window.partitionBy("store_id", F.floor(day_no / block_days)).orderBy(
        "event_date"
    )
    block_offset = day_no % block_days
    decay_factor = F.pow(F.lit(decay), block_offset)
    contribution = F.when(day_no == 0, revenue).otherwise(weight * revenue)
    closing_level = F.when(block_offset == block_days - 1, F.col("block_level"))
    prev_block_level = F.zeroifnull(
        F.last(closing_level, ignorenulls=True).over(preceding_window)
    )
    return (
        filter_dated_orders(orders, "store_id", "total_price")
        .groupBy("store_id", "event_date")
        .agg(sum_dollars().alias("revenue_usd"))
        .withColumn("day_no", F.row_number().over(store_window) - 1)
        .withColumn(
            "block_level",
            F.sum(contribution / decay_factor).over(block_window) * decay_factor,
        )
        .withColumn(
            "smoothed_usd",
            F.col("block_level") + prev_block_level * decay * decay_factor,
        )
        .withColumn("expected_usd", F.lag("smoothed_usd").over(store_window))
        .select("store_id", "event_date", "revenue_usd", "expected_usd", "smoothed_usd")
    )


def project_day_end_revenue(orders: DataFrame, as_of: datetime) -> DataFrame:
    """Project each store's total revenue for the UTC day of ``as_of`` from its revenue so far.

    ``morning_share`` is the fraction of its historical revenue earned before that time of day.
    """
    as_of_ts = timestamp_literal(as_of)
    midnight = start_of_day(as_of.astimezone(UTC).date())
    time_of_day = F.pmod(F.unix_micros("event_ts"), F.lit(to_micros(DAY)))
    is_history = F.col("event_ts") < midnight
    is_before_cutoff = time_of_day < F.unix_micros(as_of_ts) - F.unix_micros(midnight)
    filters = {
        "today": ~is_history,
        "mornings": is_history & is_before_cutoff,
        "history": is_history,
    }
    pre_cutoff_cents = F.col("mornings")
    history_cents = F.col("history")
    share = F.when(
        (pre_cutoff_cents > 0) & (history_cents > 0), pre_cutoff_cents / history_cents
    )
    return (
        filter_dated_orders(orders, "store_id", "total_price")
        .filter(F.col("event_ts") < as_of_ts)
        .groupBy("store_id")
        .agg(
            *(
                F.sum(F.when(filters[name], to_cents()).otherwise(0)).alias(name)
                for name in filters
            )
        )
        .select(
            "store_id",
            to_dollars("today").alias("revenue_so_far"),
            share.alias("morning_share"),
            (to_dollars("today") / share).alias("projected_usd"),
        )
    )
