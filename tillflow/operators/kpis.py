"""Core pipeline KPIs: revenue per minute, and order count and revenue per UTC day.

Orders are not deduplicated. Revenue ignores null totals and is null if there are no non-null ones.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.config import DayRange
from tillflow.functions.money import sum_dollars
from tillflow.functions.times import utc_day, window_bounds, within_days
from tillflow.operators.ranking import keep_greatest, top_n_per_group
from tillflow.schemas import DAILY_KPIS


def order_aggregates(revenue_as: str = "revenue_usd") -> list[Column]:
    """Return the aggregate expressions shared by most reports: ``orders_count`` and revenue."""
    return [F.count("*").alias("orders_count"), sum_dollars().alias(revenue_as)]


def with_event_date(orders: DataFrame) -> DataFrame:
    """Add ``event_date``, the UTC date of ``event_ts``, or null if the timestamp is null."""
    return orders.withColumn("event_date", utc_day("event_ts"))


def filter_dated_orders(orders: DataFrame, *required_cols: str) -> DataFrame:
    """Drop orders with a null in ``event_ts`` or ``required_cols``, and add ``event_date``."""
    for name in ("event_ts", *required_cols):
        orders = orders.filter(F.col(name).isNotNull())
    return with_event_date(orders)


def minute_revenue(orders: DataFrame) -> DataFrame:
    """Compute revenue for each minute with orders. Shared by the streaming and batch jobs."""
    return (
        orders.groupBy(F.window("event_ts", "1 minute").alias("minute"))
        .agg(sum_dollars().alias("revenue"))
        .select(*window_bounds("minute"), "revenue")
    )


def totals_by_event_date(orders: DataFrame) -> DataFrame:
    """Compute order count and revenue per ``event_date``; null timestamps get a null date."""
    return with_event_date(orders).groupBy("event_date").agg(*order_aggregates())


def daily_kpis(orders: DataFrame) -> DataFrame:
    """Compute KPIs for each day with orders, from a batch or streaming DataFrame."""
    return (
        filter_dated_orders(orders)
        .groupBy(F.col("event_date").alias("date"))
        .agg(*order_aggregates())
    )


def is_trading_day(kpis: DataFrame) -> Column:
    """Return a predicate for days with at least 10% of the order-weighted mean daily order count.

    This separates real trading days from days that only have orders because of clock skew.
    """
    count = F.col("orders_count").cast("double")
    return (
        10 * count
        >= kpis.agg(F.try_divide(F.sum(count * count), F.sum(count))).scalar()
    )


def kpis_for_day(orders: DataFrame, day: date) -> DataFrame:
    """Return exactly one row of KPIs for ``day``, even if it has no orders."""
    day_orders = orders.filter(within_days("event_ts", DayRange(day, day)))
    return day_orders.agg(F.lit(day).alias("date"), *order_aggregates())


def kpis_for_range(orders: DataFrame, days: DayRange) -> DataFrame:
    """Compute the same KPIs as ``kpis_for_day`` for each of ``days``, in a single scan."""
    calendar = orders.sparkSession.range(len(days), numPartitions=1).select(
        F.date_add(F.lit(days.first), F.col("id").cast("int")).alias("date")
    )
    kpis = daily_kpis(orders.filter(within_days("event_ts", days)))
    return calendar.join(kpis, "date", "left").fillna({"orders_count": 0})


def get_earliest_days(kpis: DataFrame, n: int = 10) -> DataFrame:
    """Return the earliest ``n`` rows of a daily KPI table, numbered in ``row_no``."""
    order_by = [F.asc(name) for name in DAILY_KPIS.names]
    ranked = top_n_per_group(kpis.orderBy(*order_by).limit(n), [], order_by, n)
    return ranked.select(F.col("place").alias("row_no"), *DAILY_KPIS.names)


def get_latest_gold_rows(
    gold_lines: DataFrame, count_as: str | None = None
) -> DataFrame:
    """Deduplicate ``parse_gold_lines`` output, keeping the most recently written row per day."""
    write_order = ["modified_at", "file_path", "line_no"]
    return keep_greatest(gold_lines, ["date"], write_order, count_as).drop(*write_order)


def merge_daily_kpis(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into ``existing`` by date, recording each outcome in ``merge_action``."""
    metrics = F.struct("orders_count", "revenue_usd")
    joined = existing.select("date", metrics.alias("stored")).join(
        updates.select("date", metrics.alias("fresh")), "date", "full"
    )
    action = (
        F.when(F.isnull("fresh"), "kept")
        .when(F.isnull("stored"), "inserted")
        .otherwise("replaced")
    )
    return joined.withColumn("winner", F.coalesce("fresh", "stored")).select(
        "date", "winner.*", action.alias("merge_action")
    )
