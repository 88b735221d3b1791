"""Models fitted on bronze or on the recorded topic."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillflow.config import DayRange
from tillflow.models import (
    demand,
    incidents,
    late_arrivals,
    missing_days,
    regression,
    segments,
    smoothing,
    spikes,
)
from tillflow.sources.tables import Tables

# Default date ranges for model fitting. Forecasts reserve the last week as a holdout.
COMPLETE_DAYS = DayRange(date(2025, 8, 1), date(2025, 9, 1))
TRAINING_DAYS = DayRange(date(2025, 8, 1), date(2025, 8, 25))


def minute_revenue_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detect minutes with unusually high revenue for their time of day."""
    return spikes.detect_revenue_spikes(Tables(spark, tables_dir).orders())


def smooth_store_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast each store's next-day revenue by exponential smoothing of its daily revenue."""
    return smoothing.smooth_daily_revenue(Tables(spark, tables_dir).orders())


def day_end_revenue_projection(
    spark: SparkSession,
    tables_dir: str,
    as_of: datetime = datetime(2025, 9, 2, 12, tzinfo=UTC),
) -> DataFrame:
    """Project each store's full-day revenue from a partial day and its historical pattern."""
    return smoothing.project_day_end_revenue(Tables(spark, tables_dir).orders(), as_of)


def estimate_missing_store_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impute order counts for store-days with no data."""
    tables = Tables(spark, tables_dir)
    return missing_days.estimate_store_day_orders(tables.orders(), tables.stores())


def store_demand_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster stores into four segments by intraday demand, e.g. morning, lunch or evening peak."""
    tables = Tables(spark, tables_dir)
    return segments.cluster_stores_by_demand(tables.orders(), tables.stores())


def store_hourly_demand_forecast(
    spark: SparkSession, tables_dir: str, training: DayRange = TRAINING_DAYS
) -> DataFrame:
    """Forecast each store's hourly orders for a week and return them alongside the actuals."""
    tables = Tables(spark, tables_dir)
    return demand.forecast_hourly_orders(tables.orders(), tables.stores(), training)


def store_incident_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detect store-hours that suggest an outage, a demand surge or a faulty till."""
    tables = Tables(spark, tables_dir)
    return incidents.detect_store_incidents(tables.orders(), tables.stores())


def store_revenue_growth(
    spark: SparkSession, tables_dir: str, days: DayRange = COMPLETE_DAYS
) -> DataFrame:
    """Estimate each store's revenue trend, controlling for day-of-week seasonality."""
    tables = Tables(spark, tables_dir)
    return regression.estimate_store_growth(tables.orders(), tables.stores(), days)


def product_price_response(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the price elasticity of each product's share of orders."""
    tables = Tables(spark, tables_dir)
    return regression.estimate_price_elasticity(tables.orders(), tables.products())


def late_arrival_model(
    spark: SparkSession,
    tables_dir: str,
    trained_until: datetime = datetime(2025, 9, 4, tzinfo=UTC),
) -> DataFrame:
    """Train on earlier messages and predict each later message's probability of arriving late."""
    return late_arrivals.backtest_lateness(
        Tables(spark, tables_dir).messages(), trained_until
    )
