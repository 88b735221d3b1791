"""Detect minutes with unusually high revenue for their time of day."""

from __future__ import annotations

import sys
from collections import defaultdict
from math import inf, isqrt, nextafter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.json_text import nested_literal
from tillflow.functions.money import to_cents, to_dollars
from tillflow.functions.times import MINUTE, floor_timestamp, utc_hour
from tillflow.operators.kpis import filter_dated_orders
from tillflow.session import checkpoint_dataframe


def compute_spike_threshold(
    count: int, total: int, sum_squares: int, num_stddevs: int
) -> int:
    """Return ``floor(mean + num_stddevs * stddev)`` using exact integer arithmetic.

    Exactness matters at the boundary: one high minute among sixteen equal ones is exactly four
    standard deviations above the mean, so floating-point error would decide whether it is a spike.
    """
    return (total + isqrt(num_stddevs**2 * (count * sum_squares - total**2))) // count


def detect_revenue_spikes(orders: DataFrame, num_stddevs: int = 4) -> DataFrame:
    """Return the minutes whose revenue is a high outlier for their UTC hour of the day.

    Large spikes inflate the standard deviation and mask smaller ones, so spikes are removed
    iteratively until no more are found. ``round_no`` is the iteration that flagged the minute, and
    ``baseline_revenue`` is the mean for its hour, excluding all spikes.
    """
    max_double = F.lit(sys.float_info.max)
    minutes = checkpoint_dataframe(
        filter_dated_orders(orders, "total_price")
        .groupBy(floor_timestamp("event_ts", MINUTE).alias("minute_start"))
        .agg(
            F.greatest(F.least(F.sum(to_cents()), max_double), -max_double).alias(
                "amount"
            )
        )
        .withColumn("hour", utc_hour("minute_start").cast("string"))
    )
    amount, hour = F.col("amount"), F.col("hour")
    # Split extreme amounts into an integer mantissa of at most 55 bits and a base-2 exponent.
    # Summing the mantissas per exponent is exact and cannot overflow.
    exponent = F.greatest(F.floor(F.log2(F.abs(amount) + 1)) - 53, F.lit(0))
    mantissa = (amount / F.pow(2.0, exponent)).cast("long").cast("decimal(18, 0)")
    thresholds: dict[str, list[float]] = defaultdict(list)
    means: dict[str, float] = {}
    found_spikes = True
    while found_spikes:
        hour_thresholds = nested_literal(thresholds, "map<string, array<double>>")[hour]
        is_spike = F.coalesce(amount > F.array_min(hour_thresholds), F.lit(False))
        grouped = minutes.filter(~is_spike).groupBy(hour, exponent)
        stats = grouped.agg(
            F.count("*"), F.sum(mantissa), F.sum(mantissa * mantissa), F.max(amount)
        )
        moments = defaultdict(list)
        for hour_key, shift, count, total, sum_squares, peak in stats.collect():
            moments[hour_key].append(
                (count, int(total) << shift, int(sum_squares) << 2 * shift, peak)
            )
        found_spikes = False
        for hour_key, partials in moments.items():
            counts, totals, sum_squares, peak = zip(*partials)
            means[hour_key] = sum(totals) / sum(counts)
            threshold = compute_spike_threshold(
                sum(counts), sum(totals), sum(sum_squares), num_stddevs
            )
            if max(peak) > threshold:
                thresholds[hour_key].append(
                    min(float(threshold), nextafter(max(peak), -inf))
                )
                found_spikes = True
    return minutes.filter(is_spike).select(
        "minute_start",
        to_dollars(amount).alias("revenue"),
        (
            F.size(F.filter(hour_thresholds, lambda threshold: amount <= threshold)) + 1
        ).alias("round_no"),
        to_dollars(nested_literal(means, "map<string, double>")[hour]).alias(
            "baseline_revenue"
        ),
    )
