"""Approximate distinct counts, quantiles and hot keys in bounded memory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillflow.jobs.bronze import build_order_id_sketches
from tillflow.operators import sketches
from tillflow.plans.workspace import create_lake_from_tables
from tillflow.sources.tables import Tables


def approx_distinct_orders_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write daily HLL sketches of order IDs and use them to estimate distinct orders by period."""
    daily_sketches = build_order_id_sketches(
        spark, create_lake_from_tables(spark, tables_dir)
    )
    return sketches.distinct_orders_by_period(daily_sketches)


def approx_order_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of each store's order value."""
    return sketches.order_value_quantiles(Tables(spark, tables_dir).orders())


def approx_hot_message_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the hot message keys that cause topic partition skew."""
    return sketches.find_hot_keys(Tables(spark, tables_dir).message_keys())
