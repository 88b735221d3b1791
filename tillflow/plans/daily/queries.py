"""Bronze-to-gold batch jobs and incremental updates of their metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillflow.jobs import daily
from tillflow.jobs.minutes import run_minute_metrics
from tillflow.operators.kpis import daily_kpis
from tillflow.plans.workspace import REPORT_DAY, create_lake_from_tables, create_output
from tillflow.schemas import DAILY_KPIS
from tillflow.sinks.tables import VersionedTable
from tillflow.sources.gold import read_gold
from tillflow.sources.layers import stream_all_bronze
from tillflow.sources.tables import Tables
from tillflow.streaming.gold_refresh import read_last_refresh, start_gold_refresh
from tillflow.streaming.ingest import start_bronze
from tillflow.streaming.live_tables import (
    get_minute_metrics_table,
    start_daily_kpis,
    start_minute_metrics,
)
from tillflow.streaming.outputs import Output, await_all
from tillflow.streaming.replay import replay_bronze


def daily_kpis_for_day(
    spark: SparkSession, tables_dir: str, day: str = REPORT_DAY
) -> DataFrame:
    """Write one UTC day's order count and revenue to gold and return that row."""
    return daily.run_daily_kpis(spark, create_lake_from_tables(spark, tables_dir), day)


def daily_kpis_backfill(
    spark: SparkSession,
    tables_dir: str,
    first_day: str = "2025-08-01",
    last_day: str = "2025-09-03",
) -> DataFrame:
    """Backfill gold partitions for a date range, including empty days, and return their rows."""
    return daily.backfill_daily_kpis(
        spark, create_lake_from_tables(spark, tables_dir), first_day, last_day
    )


def daily_kpis_all_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute KPIs for every day with orders in bronze, without writing anything."""
    return daily_kpis(Tables(spark, tables_dir).orders())


def batch_minute_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return per-minute revenue for all of bronze, including late orders."""
    return run_minute_metrics(spark, create_lake_from_tables(spark, tables_dir))


def refresh_gold_for_touched_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the topic to bronze, then refresh and return gold for the days with new rows."""
    lake = create_lake_from_tables(spark, tables_dir)
    await_all(start_bronze(Tables(spark, tables_dir).message_backlog(), lake))
    await_all(start_gold_refresh(spark, lake))
    return read_last_refresh(spark, lake)


def gold_audit_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconcile gold with bronze by day to find missed, premature or repeated daily runs."""
    return daily.audit_gold(spark, create_lake_from_tables(spark, tables_dir))


def repair_gold_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite gold for missing or stale days only and return the full gold table."""
    lake = create_lake_from_tables(spark, tables_dir)
    daily.repair_gold(spark, lake)
    return read_gold(spark, lake)


def upsert_daily_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert daily KPIs computed from bronze into gold and return each day's merge result."""
    return daily.upsert_daily_kpis(spark, create_lake_from_tables(spark, tables_dir))


def stream_daily_kpis_upsert(
    spark: SparkSession, tables_dir: str, batches: int = 3
) -> DataFrame:
    """Stream bronze in micro-batches, upsert daily KPIs and return the resulting table."""
    tables = Tables(spark, tables_dir)
    sink = create_output(spark, "gold/live_daily_kpis")
    orders = replay_bronze(spark, tables.path("bronze_orders"), batches)
    await_all(start_daily_kpis(orders, sink))
    return VersionedTable(spark, sink.path, DAILY_KPIS).read()


def stream_minute_metrics_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate bronze by minute, ingest the topic, upsert changed minutes and return the table."""
    lake = create_lake_from_tables(spark, tables_dir)
    sink = Output.in_lake(lake, "silver/live_minute_metrics")
    orders = stream_all_bronze(spark, lake, sink.checkpoint)
    await_all(start_minute_metrics(orders, sink))
    await_all(start_bronze(Tables(spark, tables_dir).message_backlog(), lake))
    await_all(start_minute_metrics(orders, sink))
    return get_minute_metrics_table(spark, sink.path).read()
