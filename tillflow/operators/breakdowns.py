"""Daily KPIs broken down by store, product and city."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.money import to_cents, to_dollars
from tillflow.functions.times import utc_day
from tillflow.operators.kpis import (
    filter_dated_orders,
    order_aggregates,
    with_event_date,
)
from tillflow.operators.lookups import with_store_local_time
from tillflow.operators.percentiles import get_values_at_ranks
from tillflow.operators.ranking import top_n_per_group
from tillflow.sinks.parquet import materialize

# Dimensions of the subtotal cube, mapped to their labels in ``grouped_by``.
_DIMENSIONS = {"event_date": "day", "store_id": "store", "product_id": "product"}


def store_daily_kpis(orders: DataFrame) -> DataFrame:
    """Compute order count, units, revenue, and mean and exact median order value per store and day.

    Orders are scanned once and aggregated to a count per amount. The median is then found by
    bucketing, so no task sorts a busy store's entire day, even if all its totals are distinct.
    """
    store_day = F.struct("store_id", "event_date").alias("store_day")
    amounts = (
        filter_dated_orders(orders)
        .groupBy("store_id", "event_date", to_cents().alias("amount"))
        .agg(
            F.count("*").alias("orders"),
            F.count("total_price").alias("priced"),
            F.sum("quantity").alias("units"),
        )
    )
    amounts = materialize(amounts, "store-amounts").withColumn("store_day", store_day)
    ranks = {"lower": F.expr("(n + 1) div 2"), "upper": F.expr("n div 2 + 1")}
    median_bounds = get_values_at_ranks(
        amounts.filter("priced > 0"), "store_day", "amount", ranks, F.col("priced")
    )
    revenue = to_dollars(F.sum(F.col("amount") * F.col("priced")))
    totals = amounts.groupBy("store_day").agg(
        F.sum("orders").alias("orders_count"),
        F.sum("units").alias("units"),
        revenue.alias("revenue_usd"),
        F.try_divide(revenue, F.sum("priced")).alias("mean_order_usd"),
    )
    median = to_dollars((F.col("lower") + F.col("upper")) / 2).alias("median_order_usd")
    joined = totals.join(median_bounds, "store_day", "left")
    return joined.select("store_day.*", *totals.columns[1:], median)


def product_daily_kpis(orders: DataFrame) -> DataFrame:
    """Compute order count, store count, units, revenue and revenue share per product and day.

    The product ids sent by tills have unbounded cardinality, so daily revenue is added with a join.
    A window would put all of a day's products in one partition.
    """
    by_product = filter_dated_orders(orders).groupBy("product_id", "event_date")
    product_totals = by_product.agg(
        F.count("*").alias("orders_count"),
        F.count_distinct("store_id").alias("stores_selling"),
        F.sum("quantity").alias("units"),
        F.sum(to_cents()).alias("revenue"),
    )
    product_totals = materialize(product_totals, "product-days")
    daily_totals = product_totals.groupBy("event_date").agg(
        F.sum("revenue").alias("day_revenue")
    )
    return product_totals.join(daily_totals, "event_date").select(
        "product_id",
        "event_date",
        "orders_count",
        "stores_selling",
        "units",
        to_dollars("revenue").alias("revenue_usd"),
        F.try_divide("revenue", "day_revenue").alias("revenue_share"),
    )


def city_local_day_kpis(orders: DataFrame, stores: DataFrame) -> DataFrame:
    """Compute KPIs per city and store-local date, and count orders whose UTC date differs."""
    local_date = utc_day("local_ts")
    shifted_count = F.count_if(local_date != utc_day("event_ts"))
    return (
        with_store_local_time(orders, stores, "left")
        .groupBy("city", local_date.alias("local_date"))
        .agg(*order_aggregates(), shifted_count.alias("shifted_orders"))
    )


def kpi_subtotals(orders: DataFrame) -> DataFrame:
    """Compute order count and revenue for every grouping set of day, store and product.

    ``grouped_by`` labels the grouping set. The cube expands its input eightfold, so orders are
    pre-aggregated to the finest grain first.
    """
    base_totals = (
        with_event_date(orders)
        .groupBy(*_DIMENSIONS)
        .agg(F.count("*").alias("orders"), F.sum(to_cents()).alias("revenue"))
    )
    labels = (
        F.when(F.grouping(column) == 0, label) for column, label in _DIMENSIONS.items()
    )
    grouping_set = F.coalesce(
        F.nullif(F.concat_ws("_", *labels), F.lit("")), F.lit("total")
    )
    return (
        base_totals.cube(*_DIMENSIONS)
        .agg(
            grouping_set.alias("grouped_by"),
            F.sum("orders").alias("orders_count"),
            to_dollars(F.sum("revenue")).alias("revenue_usd"),
        )
        .select("grouped_by", *_DIMENSIONS, "orders_count", "revenue_usd")
    )


def top_products_per_store_week(orders: DataFrame, n: int = 3) -> DataFrame:
    """Return the top ``n`` products by revenue per store and week. Weeks start on Monday."""
    weekly_totals = (
        filter_dated_orders(orders, "store_id", "product_id", "total_price")
        .groupBy(
            "store_id", F.trunc("event_date", "week").alias("week_start"), "product_id"
        )
        .agg(*order_aggregates())
    )
    order_by = [F.desc("revenue_usd"), F.asc("product_id")]
    return top_n_per_group(
        weekly_totals, ["store_id", "week_start"], order_by, n
    ).select(
        "store_id", "week_start", "place", "product_id", "orders_count", "revenue_usd"
    )
