"""Approximate aggregations using bounded-size sketches that merge across tasks and days."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.operators.kpis import filter_dated_orders
from tillflow.operators.trends import explode_periods

# 2**14 HyperLogLog buckets: 16 KB for a standard error of 0.8%.
_HLL_BUCKET_BITS = 14
# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
# A key's count error is at most 3.5 / _MAX_TRACKED_KEYS of the total message count.
_MAX_TRACKED_KEYS = 4096


def distinct_sketch(column: str) -> Column:
    """Aggregate the distinct non-null values of a string column into an HLL sketch."""
    # Hash the values first: the sketch skips empty strings, which must be counted here.
    hashed = F.when(F.col(column).isNotNull(), F.xxhash64(column))
    return F.hll_sketch_agg(hashed, _HLL_BUCKET_BITS)


def daily_order_sketches(orders: DataFrame) -> DataFrame:
    """Return each day's count of rows with an order ID and an HLL sketch of those IDs."""
    return (
        filter_dated_orders(orders, "order_id")
        .groupBy("event_date")
        .agg(
            F.count("*").alias("row_count"),
            distinct_sketch("order_id").alias("order_ids"),
        )
    )


def distinct_orders_by_period(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct orders by day, week, month and overall."""
    return (
        explode_periods(sketches, "day", "week", "month", "all")
        .groupBy("period_kind", "period_start")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("order_ids")).alias(
                "distinct_orders"
            ),
        )
    )


def order_value_quantiles(
    orders: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Return each store's priced order count and approximate order value ``percentiles``."""
    probabilities = [pct / 100 for pct in percentiles]
    estimates = F.percentile_approx("total_price", probabilities, QUANTILE_ACCURACY)
    return (
        orders.filter(F.col("total_price").isNotNull())
        .groupBy("store_id")
        .agg(
            F.count("*").alias("priced_orders"),
            *(
                estimates[index].alias(f"p{pct}_usd")
                for index, pct in enumerate(percentiles)
            ),
        )
    )


def find_hot_keys(messages: DataFrame, min_share: float = 0.015) -> DataFrame:
    """Return the keys whose estimated share of all keyed messages is at least ``min_share``."""
    # Hex-encode the keys so that those that aren't valid UTF-8 stay distinct byte for byte.
    top_keys = F.call_function(
        "approx_top_k",
        F.hex("msg_key"),
        F.lit(int(2 / min_share)),
        F.lit(_MAX_TRACKED_KEYS),
    )
    return (
        messages.filter(F.col("msg_key").isNotNull())
        .agg(top_keys.alias("keys"), F.count("*").alias("keyed_messages"))
        .select(F.inline("keys"), "keyed_messages")
        .filter(F.col("count") >= F.col("keyed_messages") * min_share)
        .select(
            F.make_valid_utf8(F.unhex("item").cast("string")).alias("hot_key"),
            F.col("count").alias("estimated_messages"),
            "keyed_messages",
        )
    )
