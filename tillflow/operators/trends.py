"""Revenue trends: intraday running totals, rolling 7-day totals and period-over-period growth."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.money import to_cents, to_dollars, growth_rate
from tillflow.functions.times import DAY, MINUTE, SECOND, epoch_index
from tillflow.operators.kpis import filter_dated_orders

_MINUTES_PER_DAY = DAY // MINUTE


def explode_periods(df: DataFrame, *period_kinds: str) -> DataFrame:
    """Explode each row into one per period kind, adding ``period_kind`` and ``period_start``.

    Supported kinds are ``day``, ``week`` (starting Monday), ``month`` and ``all`` (null start).
    """
    period_starts = {
        "day": F.col("event_date"),
        "week": F.trunc("event_date", "week"),
        "month": F.trunc("event_date", "month"),
        "all": F.lit(None).cast("date"),
    }
    periods = (
        F.struct(
            F.lit(kind).alias("period_kind"), period_starts[kind].alias("period_start")
        )
        for kind in period_kinds
    )
    return df.select("*", F.inline(F.array(*periods)))


def weekly_monthly_kpis(orders: DataFrame) -> DataFrame:
    """Compute weekly and monthly KPIs, with revenue growth over the previous calendar period."""
    daily_totals = (
        filter_dated_orders(orders)
        .groupBy("event_date")
        .agg(F.count("*").alias("orders"), F.sum(to_cents()).alias("revenue"))
    )
    period_totals = (
        explode_periods(daily_totals, "week", "month")
        .groupBy("period_kind", "period_start")
        .agg(
            F.count("*").alias("active_days"),
            F.sum("orders").alias("orders_count"),
            F.sum("revenue").alias("revenue"),
        )
    )
    week_index = F.floor(F.unix_date("period_start") / 7)
    month_index = F.year("period_start") * 12 + F.month("period_start")
    period_index = F.when(F.col("period_kind") == "week", week_index).otherwise(
        month_index
    )
    prior_window = (
        Window.partitionBy("period_kind").orderBy(period_index).rangeBetween(-1, -1)
    )
    return period_totals.withColumns(
        {
            "revenue_usd": to_dollars("revenue"),
            "revenue_growth": growth_rate(
                F.col("revenue"), F.sum("revenue").over(prior_window)
            ),
        }
    ).drop("revenue")


def store_kpi_trends(orders: DataFrame) -> DataFrame:
    """Compute each store's daily, rolling 7-day, month-to-date and week-over-week revenue."""
    revenue = F.sum(to_cents()).alias("revenue")
    daily_revenue = (
        filter_dated_orders(orders).groupBy("store_id", "event_date").agg(revenue)
    )
    day_index = F.unix_date("event_date")
    store_window = Window.partitionBy("store_id").orderBy(day_index)
    month_window = Window.partitionBy(
        "store_id", F.trunc("event_date", "month")
    ).orderBy(day_index)
    revenue_week_ago = F.sum("revenue").over(store_window.rangeBetween(-7, -7))
    return daily_revenue.select(
        "store_id",
        "event_date",
        to_dollars("revenue").alias("revenue_usd"),
        to_dollars(F.sum("revenue").over(store_window.rangeBetween(-6, 0))).alias(
            "revenue_7d"
        ),
        to_dollars(F.sum("revenue").over(month_window)).alias("month_to_date"),
        to_dollars(revenue_week_ago).alias("revenue_week_ago"),
        growth_rate(F.col("revenue"), revenue_week_ago).alias("week_growth"),
    )


def intraday_running_revenue(orders: DataFrame) -> DataFrame:
    """Compute running totals since midnight for every minute of each UTC day that has orders.

    Gaps are filled without a calendar join: each minute with orders generates the empty minutes up
    to the next one, and a day's first such minute also generates those since midnight.
    """
    minute_totals = (
        filter_dated_orders(orders)
        .groupBy(epoch_index("event_ts", MINUTE).alias("busy_minute"))
        .agg(
            F.count("*").alias("orders"),
            F.zeroifnull(F.sum(to_cents())).alias("revenue"),
        )
        .withColumn(
            "midnight",
            F.floor(F.col("busy_minute") / _MINUTES_PER_DAY) * _MINUTES_PER_DAY,
        )
    )
    active_minute = F.col("busy_minute")
    midnight = F.col("midnight")
    day_window = Window.partitionBy(midnight).orderBy(active_minute)
    next_start = F.coalesce(
        F.lead(active_minute).over(day_window), midnight + _MINUTES_PER_DAY
    )
    fill_ranges = minute_totals.withColumns(
        {
            "orders_so_far": F.sum("orders").over(day_window),
            "revenue_so_far": F.sum("revenue").over(day_window),
            "first": F.when(F.row_number().over(day_window) == 1, midnight).otherwise(
                active_minute
            ),
            "last": next_start - 1,
        }
    )
    is_active = F.col("minute") == active_minute
    has_sales_to_date = F.col("minute") >= active_minute
    return fill_ranges.withColumn(
        "minute", F.explode(F.sequence("first", "last"))
    ).select(
        F.timestamp_seconds(F.col("minute") * (MINUTE // SECOND)).alias("minute_start"),
        F.when(is_active, F.col("orders")).otherwise(0).alias("orders_count"),
        F.when(is_active, to_dollars("revenue")).otherwise(0.0).alias("revenue"),
        F.when(has_sales_to_date, F.col("orders_so_far"))
        .otherwise(0)
        .alias("running_orders"),
        F.when(has_sales_to_date, to_dollars("revenue_so_far"))
        .otherwise(0.0)
        .alias("running_revenue"),
    )
