"""Reconcile gold against bronze to find the days that need a rerun of the daily job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.money import to_cents
from tillflow.operators.kpis import daily_kpis, is_trading_day, get_latest_gold_rows
from tillflow.sinks.parquet import materialize

# Statuses for which rerunning the daily job can only improve gold.
REPAIRABLE_STATUSES = ("missing", "stale")


def audit_days(gold_lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Compare gold and bronze KPIs for each day that has orders or is within gold's date range.

    The ``gold_lines`` column counts the day's lines in gold, and the other ``gold_`` metrics come
    from the most recently written one. Unprefixed metrics come from bronze. ``status`` is one of:

    - ``current``: gold and bronze match to the cent.
    - ``missing``: bronze has orders, but gold has no line.
    - ``stale``: gold has fewer orders than bronze, or the same count but different revenue.
    - ``history``: gold includes orders that are not in bronze, so it cannot be rebuilt from bronze.
    - ``unknown``: neither layer has data for the day.

    Bronze orders dated before its first trading day are caused by clock skew, so those days are
    never ``missing`` or ``stale``.
    """
    bronze_kpis = materialize(daily_kpis(orders), "bronze-days")
    first_trading_day = (
        bronze_kpis.filter(is_trading_day(bronze_kpis)).agg(F.min("date")).scalar()
    )
    gold_kpis = get_latest_gold_rows(
        gold_lines, count_as="gold_lines"
    ).withColumnsRenamed(
        {"orders_count": "gold_orders", "revenue_usd": "gold_revenue_usd"}
    )
    date_range = gold_lines.agg(F.sequence(F.min("date"), F.max("date")).alias("days"))
    calendar = date_range.select(F.explode("days").alias("date"))
    gold_count = F.col("gold_orders")
    bronze_count = F.col("orders_count")
    revenue_matches = to_cents("gold_revenue_usd").eqNullSafe(to_cents("revenue_usd"))
    has_bronze_data = (bronze_count > 0) & (F.col("date") >= first_trading_day)
    status = (
        F.when(
            F.col("gold_lines") == 0,
            F.when(has_bronze_data, "missing").otherwise("unknown"),
        )
        .when((gold_count == bronze_count) & revenue_matches, "current")
        .when((gold_count > bronze_count) | ~has_bronze_data, "history")
        .otherwise("stale")
    )
    return (
        calendar.join(gold_kpis, "date", "left")
        .join(bronze_kpis, "date", "full")
        .fillna(0, ["gold_lines", "orders_count"])
        .withColumn("status", status)
    )
