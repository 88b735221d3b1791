"""Per-minute revenue from bronze, which unlike silver includes late orders and open windows."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillflow.config import DayRange, parse_day
from tillflow.functions.times import within_days
from tillflow.lake import Lake
from tillflow.operators.kpis import minute_revenue
from tillflow.operators.lateness import reconcile_minutes
from tillflow.schemas import MINUTE_METRICS
from tillflow.sinks.extracts import read_extract, write_extract
from tillflow.sinks.parquet import write_and_read_back
from tillflow.sinks.tables import get_published_table
from tillflow.sources.layers import read_bronze_days, read_order_history, read_silver


def run_minute_metrics(spark: SparkSession, lake: Lake) -> DataFrame:
    """Write and return per-minute revenue for all of bronze, separately from streaming silver."""
    return write_and_read_back(
        minute_revenue(read_order_history(spark, lake)), lake.batch_minutes
    )


def export_minutes(
    spark: SparkSession, lake: Lake, day: str | date | None = None
) -> DataFrame:
    """Write one UTC day's minute extract from bronze, and return the written rows."""
    day = parse_day(day)
    write_extract(
        minute_revenue(read_bronze_days(spark, lake, [day])), lake.minute_extract(day)
    )
    return read_extract(spark, lake.minute_extract(day), MINUTE_METRICS)


def reconcile_silver(
    spark: SparkSession, lake: Lake, days: DayRange | None = None
) -> DataFrame:
    """Publish ``minute_metrics`` from bronze, and return a per-minute comparison with silver.

    If ``days`` is given, only those days are read and compared, and other rows are preserved.
    """
    silver = read_silver(spark, lake)
    table = get_published_table(spark, lake, "minute_metrics", MINUTE_METRICS)
    corrected = minute_revenue(read_order_history(spark, lake, days))
    if days is None:
        table.replace(corrected)
        return reconcile_minutes(table.read(), silver)
    table.upsert(corrected, ["minute_start"])
    return reconcile_minutes(table.read(), silver).filter(
        within_days("minute_start", days)
    )
