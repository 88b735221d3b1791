"""Sales reports from bronze."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillflow.operators import breakdowns, prices, traffic, trends
from tillflow.sources.tables import Tables


def store_daily_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute daily KPIs by store, including units sold and mean and median order value."""
    return breakdowns.store_daily_kpis(Tables(spark, tables_dir).orders())


def product_daily_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute daily KPIs by product, including reach and share of daily revenue."""
    return breakdowns.product_daily_kpis(Tables(spark, tables_dir).orders())


def city_local_day_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute daily KPIs by city, using each store's local date."""
    tables = Tables(spark, tables_dir)
    return breakdowns.city_local_day_kpis(tables.orders(), tables.stores())


def kpi_subtotals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate orders and revenue over a cube of day, store and product for drill-down."""
    return breakdowns.kpi_subtotals(Tables(spark, tables_dir).orders())


def top_products_per_store_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top three products by revenue for each store and week."""
    return breakdowns.top_products_per_store_week(Tables(spark, tables_dir).orders())


def weekly_monthly_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute weekly and monthly KPIs with period-over-period growth."""
    return trends.weekly_monthly_kpis(Tables(spark, tables_dir).orders())


def store_kpi_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute week-over-week, rolling seven-day and month-to-date revenue by store and day."""
    return trends.store_kpi_trends(Tables(spark, tables_dir).orders())


def intraday_running_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build a gap-filled minute series with running totals for each day."""
    return trends.intraday_running_revenue(Tables(spark, tables_dir).orders())


def store_hour_of_week_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile each store's traffic by local weekday and hour."""
    tables = Tables(spark, tables_dir)
    return traffic.hour_of_week_profile(tables.orders(), tables.stores())


def store_peak_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the busiest rolling 15-minute window for each store and day."""
    return traffic.peak_load(Tables(spark, tables_dir).orders())


def store_silence_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find gaps of more than a day between orders, which suggest store closures or data loss."""
    return traffic.find_inactivity_gaps(Tables(spark, tables_dir).orders())


def product_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconstruct each product's price history and validity periods from the prices charged."""
    return prices.price_history(Tables(spark, tables_dir).orders())
