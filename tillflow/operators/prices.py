"""Compare charged prices with list prices and track price changes over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.money import to_cents, to_dollars
from tillflow.operators.kpis import filter_dated_orders
from tillflow.operators.lookups import join_lookup
from tillflow.operators.messages import decode_orders


def price_list_deviations(messages: DataFrame, products: DataFrame) -> DataFrame:
    """Report deviations from the list price and their revenue impact per store and product."""
    price_diff = to_cents("unit_price") - to_cents("price")
    orders = decode_orders(
        messages, ["store_id", "product_id", "unit_price", "quantity"]
    )
    priced_orders = orders.filter(F.col("unit_price").isNotNull())
    return (
        join_lookup(priced_orders, products, "product_id", how="inner")
        .groupBy("store_id", "product_id", F.col("price").alias("list_price"))
        .agg(
            F.count("*").alias("checked_orders"),
            F.count_if(price_diff < 0).alias("below_list"),
            F.count_if(price_diff > 0).alias("above_list"),
            to_dollars(F.sum(price_diff * F.zeroifnull("quantity"))).alias("gap_usd"),
        )
        .filter(F.col("below_list") + F.col("above_list") > 0)
    )


def daily_prices(orders: DataFrame) -> DataFrame:
    """Compute the order count and modal ``unit_price`` (highest on ties) per product and day."""
    return (
        filter_dated_orders(orders, "product_id", "unit_price")
        .groupBy("product_id", "event_date", "unit_price")
        .agg(F.count("*").alias("orders"))
        .groupBy("product_id", "event_date")
        .agg(
            F.max(F.struct("orders", "unit_price"))["unit_price"].alias("unit_price"),
            F.sum("orders").alias("orders"),
        )
    )


def price_history(orders: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each product's daily modal price; ``valid_to`` is exclusive."""
    date_window = Window.partitionBy("product_id").orderBy("event_date")
    prices = daily_prices(orders).withColumns(
        {
            "price_before": F.lag("unit_price").over(date_window),
            "day_no": F.row_number().over(date_window),
            "day_count": F.count("*").over(Window.partitionBy("product_id")),
        }
    )
    next_change = F.coalesce(F.lead("day_no").over(date_window), F.col("day_count") + 1)
    return prices.filter(~F.col("unit_price").eqNullSafe(F.col("price_before"))).select(
        "product_id",
        F.col("event_date").alias("valid_from"),
        F.lead("event_date").over(date_window).alias("valid_to"),
        "unit_price",
        (next_change - F.col("day_no")).alias("days_seen"),
    )
