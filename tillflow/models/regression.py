"""Least-squares fits with a single slope, solved in closed form from centred sums."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.config import DayRange
from tillflow.functions.money import sum_dollars
from tillflow.functions.times import within_days
from tillflow.operators.kpis import with_event_date
from tillflow.operators.prices import daily_prices

_EPSILON = 1e-6


def _zero_if_negligible(estimate: Column) -> Column:
    """Replace estimates small enough to be floating-point error with zero."""
    return F.when(F.abs(estimate) < _EPSILON, 0.0).otherwise(estimate)


def estimate_store_growth(
    orders: DataFrame, stores: DataFrame, days: DayRange
) -> DataFrame:
    """Estimate the weekday-adjusted daily revenue trend over ``days`` for each store in ``stores``.

    The model has weekday fixed effects and one slope. Demeaning revenue and day number by weekday
    removes the fixed effects, leaving a regression through the origin. Missing days count as 0.
    """
    daily_revenue = (
        with_event_date(orders.filter(within_days("event_ts", days)))
        .groupBy(
            "store_id", F.datediff("event_date", F.lit(days.first)).alias("day_no")
        )
        .agg(sum_dollars().alias("revenue"))
    )
    day_numbers = F.sequence(F.lit(0), F.lit(len(days) - 1))
    weekday_window = Window.partitionBy("store_id", F.col("day_no") % 7)
    x = F.col("x")
    y = F.col("y")
    slope = F.col("slope")
    store_window = Window.partitionBy("store_id")
    return (
        stores.select("store_id", F.explode(day_numbers).alias("day_no"))
        .join(daily_revenue, ["store_id", "day_no"], "left")
        .fillna({"revenue": 0.0})
        .repartition("store_id")
        .withColumns(
            {
                "x": F.col("day_no") - F.avg("day_no").over(weekday_window),
                "y": F.col("revenue") - F.avg("revenue").over(weekday_window),
            }
        )
        .withColumn(
            "slope",
            F.try_divide(
                F.sum(x * y).over(store_window), F.sum(x * x).over(store_window)
            ),
        )
        .groupBy("store_id")
        .agg(
            _zero_if_negligible(sum_dollars("revenue") / len(days)).alias(
                "mean_daily_usd"
            ),
            _zero_if_negligible(F.max(slope)).alias("slope_usd_per_day"),
            _zero_if_negligible(
                F.sqrt(F.avg((y - F.zeroifnull(slope) * x) ** 2))
            ).alias("residual_usd"),
        )
    )


def estimate_price_elasticity(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate the price elasticity of daily order share for each product in ``products``.

    Elasticity is the slope of log share on log price, weighted by the product's daily order count.
    It is null for a product whose price never changed.
    """
    product_ids = products.select("product_id")
    product_days = daily_prices(orders.filter(F.col("unit_price") > 0)).join(
        product_ids, "product_id"
    )
    weight = F.col("orders")
    x = F.col("x")
    y = F.col("y")
    product_window = Window.partitionBy("product_id")

    def demean(value: Column) -> Column:
        return value - F.sum(weight * value).over(product_window) / F.sum(weight).over(
            product_window
        )

    fits = (
        product_days.withColumn(
            "share", weight / F.sum(weight).over(Window.partitionBy("event_date"))
        )
        .withColumns({"x": demean(F.log("unit_price")), "y": demean(F.log("share"))})
        .groupBy("product_id")
        .agg(
            F.count("*").alias("days_seen"),
            F.count_distinct("unit_price").alias("price_levels"),
            F.try_divide(F.sum(weight * x * y), F.sum(weight * x * x)).alias("slope"),
        )
    )
    return product_ids.join(fits, "product_id", "left").select(
        "product_id",
        F.zeroifnull("days_seen").alias("days_seen"),
        F.zeroifnull("price_levels").alias("price_levels"),
        F.when(F.col("price_levels") > 1, _zero_if_negligible(F.col("slope"))).alias(
            "elasticity"
        ),
    )
