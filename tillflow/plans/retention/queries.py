"""Queries that archive old orders and purge orders from selected stores."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import replace
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.money import sum_dollars
from tillflow.functions.times import timestamp_literal
from tillflow.jobs import retention
from tillflow.jobs.daily import run_daily_kpis
from tillflow.jobs.minutes import run_minute_metrics
from tillflow.jobs.publish import MinuteSource, publish_snapshot
from tillflow.lake import Lake
from tillflow.operators.kpis import daily_kpis, totals_by_event_date
from tillflow.plans.workspace import (
    REPORT_DAY,
    create_empty_topic,
    create_lake_from_tables,
)
from tillflow.sinks.gold import collect_gold_dates, write_gold_days
from tillflow.sinks.parquet import materialize
from tillflow.sources.layers import read_archive, read_bronze
from tillflow.sources.tables import Tables
from tillflow.sources.topics import Start
from tillflow.streaming.ingest import stream_topic, start_bronze
from tillflow.streaming.outputs import await_all
from tillflow.streaming.replay import replay


def archive_old_bronze(
    spark: SparkSession,
    tables_dir: str,
    cutoffs: Sequence[str] = ("2025-09-01", "2025-09-02"),
    first_run_at: datetime = datetime(2025, 9, 3, tzinfo=UTC),
) -> DataFrame:
    """Ingest and archive in two runs; return daily bronze and archive totals after each run."""
    lake = create_lake_from_tables(spark, tables_dir)
    topic = create_empty_topic(spark)
    messages = stream_topic(topic, lake, Start.EARLIEST)
    summaries = []
    phase = (F.col("broker_ts") >= timestamp_literal(first_run_at)).cast("int")
    for run_index in replay(
        Tables(spark, tables_dir).messages(), topic, phase, parts=range(2)
    ):
        await_all(start_bronze(messages, lake))
        retention.archive_bronze(spark, lake, cutoffs[run_index])
        for layer, read_layer in ("bronze", read_bronze), ("archive", read_archive):
            daily_totals = totals_by_event_date(read_layer(spark, lake))
            summaries.append(
                daily_totals.select(F.lit(run_index + 1), F.lit(layer), "*")
            )
    columns = "run_no", "place", "event_date", "row_count", "revenue_usd"
    return reduce(DataFrame.union, summaries).toDF(*columns)


def purge_stores_from_lake(
    spark: SparkSession,
    tables_dir: str,
    store_ids: Collection[str] = ("store_oskavel_02", "store_popup_01"),
    day: str = REPORT_DAY,
) -> DataFrame:
    """Purge stores from a published lake; return daily deletion counts and republished metrics."""
    purge_result = retention.purge_stores(
        spark, _build_published_lake(spark, tables_dir, day), store_ids, day
    )
    order_counts = (
        purge_result.snapshot.orders.read()
        .groupBy(F.col("event_date").alias("day"))
        .count()
    )
    published_metrics = purge_result.snapshot.days_with_minutes().withColumnRenamed(
        "date", "event_date"
    )
    daily_counts = purge_result.removed.join(
        order_counts, F.equal_null("event_date", "day"), "left"
    )
    return daily_counts.join(published_metrics, "event_date", "left").select(
        "event_date",
        "removed_rows",
        F.zeroifnull("count").alias("order_rows"),
        F.col("orders_count").alias("gold_count"),
        F.col("revenue_usd").alias("gold_revenue"),
        F.zeroifnull("minutes_published").alias("minute_rows"),
        "minute_revenue",
    )


def _build_published_lake(spark: SparkSession, tables_dir: str, day: str) -> Lake:
    """Build a lake with minute metrics, gold and a snapshot derived from the input bronze table."""
    lake = replace(create_lake_from_tables(spark, tables_dir), gold_archive=None)
    run_minute_metrics(spark, lake)
    kpis = materialize(daily_kpis(read_bronze(spark, lake)), "kpis")
    if days := collect_gold_dates(kpis):
        write_gold_days(kpis, lake, days)
    else:
        run_daily_kpis(spark, lake, day)
    publish_snapshot(spark, lake, day, MinuteSource.BATCH_MINUTES)
    return lake
