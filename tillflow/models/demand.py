"""Hourly demand baselines and forecasts per store."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.config import DayRange
from tillflow.functions.money import sum_dollars
from tillflow.functions.times import (
    DAY,
    HOUR,
    SECOND,
    start_of_day,
    epoch_index,
    floor_timestamp,
    utc_hour,
    utc_weekday,
    to_local_time,
    within_days,
)
from tillflow.operators.lookups import with_default_time_zone

# Seasonality is fitted as multiplicative factors on the store mean, from coarse to fine. Each is
# shrunk towards 1 by a prior of this many orders, so that low-volume stores don't overfit.
_FACTORS = (
    (("day_part",), 1),
    (("local_hour",), 8),
    (("is_weekend",), 8),
    (("local_weekday",), 300),
    (("is_weekend", "local_hour"), 100),
)
_HOURS_PER_DAY_PART = 3


def aggregate_hourly_orders(orders: DataFrame) -> DataFrame:
    """Aggregate total, distinct and priced order counts and revenue per store and non-empty UTC hour."""
    distinct_ids = F.least(F.approx_count_distinct("order_id"), F.count("order_id"))
    return (
        orders.filter(F.col("event_ts").isNotNull())
        .groupBy("store_id", floor_timestamp("event_ts", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("orders_count"),
            (distinct_ids + F.count_if(F.isnull("order_id"))).alias("different_orders"),
            F.count("total_price").alias("priced_orders"),
            sum_dollars().alias("revenue_usd"),
        )
    )


def build_store_hour_grid(
    hourly_orders: DataFrame, stores: DataFrame, epoch_hours: Column
) -> DataFrame:
    """Zero-fill ``aggregate_hourly_orders`` for each given store and epoch hour, adding local times."""
    grid = (
        with_default_time_zone(stores)
        .withColumn("hour_no", F.explode(epoch_hours))
        .withColumn(
            "hour_start", F.timestamp_seconds(F.col("hour_no") * (HOUR // SECOND))
        )
        .select("store_id", "time_zone", "hour_start")
    )
    return (
        grid.join(hourly_orders, ["store_id", "hour_start"], "left")
        .fillna(0, ["orders_count", "different_orders", "priced_orders", "revenue_usd"])
        # The data is small but expensive to fit, so Spark would otherwise use too few partitions.
        .repartition(stores.sparkSession.sparkContext.defaultParallelism, "store_id")
        .withColumn("local_ts", to_local_time("hour_start", "time_zone"))
        .withColumns(
            {
                "local_hour": utc_hour("local_ts"),
                "local_weekday": utc_weekday("local_ts"),
            }
        )
        .drop("time_zone", "local_ts")
    )


def with_expected_orders(store_hours: DataFrame, is_training: Column) -> DataFrame:
    """Add ``expected_orders`` to ``build_store_hour_grid`` output, fitted on ``is_training`` rows."""
    store_window = Window.partitionBy("store_id")
    store_hours = store_hours.withColumns(
        {
            "day_part": F.floor(F.col("local_hour") / _HOURS_PER_DAY_PART),
            "is_weekend": F.col("local_weekday") > 5,
            # Train on distinct orders so that bursts of duplicates don't inflate demand.
            "lesson": F.when(is_training, F.col("different_orders")),
        }
    ).withColumn("expected_orders", F.zeroifnull(F.avg("lesson").over(store_window)))
    expected = F.col("expected_orders")
    for columns, prior_orders in _FACTORS:
        factor_window = Window.partitionBy("store_id", *columns)
        observed = F.zeroifnull(F.sum("lesson").over(factor_window))
        fitted = F.zeroifnull(F.sum(F.when(is_training, expected)).over(factor_window))
        factor = (observed + prior_orders) / (fitted + prior_orders)
        store_hours = store_hours.withColumn("expected_orders", expected * factor)
    return store_hours.drop("day_part", "is_weekend", "lesson")


def forecast_hourly_orders(
    orders: DataFrame, stores: DataFrame, training_days: DayRange, horizon_days: int = 7
) -> DataFrame:
    """Return hourly forecast and actual orders after ``training_days`` for each store in ``stores``."""
    days = DayRange(
        training_days.first, training_days.last + timedelta(days=horizon_days)
    )
    is_training = within_days("hour_start", training_days)
    first_hour = epoch_index(start_of_day(days.first), HOUR)
    epoch_hours = F.sequence(first_hour, first_hour + (len(days) * (DAY // HOUR) - 1))
    hourly_orders = aggregate_hourly_orders(
        orders.filter(within_days("event_ts", days))
    )
    return (
        with_expected_orders(
            build_store_hour_grid(hourly_orders, stores, epoch_hours), is_training
        )
        .filter(~is_training)
        .select(
            "store_id",
            "hour_start",
            F.col("orders_count").alias("actual_orders"),
            F.col("expected_orders").alias("forecast_orders"),
        )
    )
