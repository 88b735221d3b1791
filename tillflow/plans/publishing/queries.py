"""Queries that publish the lake's layers as catalog tables and CSV extracts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow import files
from tillflow.config import DayRange
from tillflow.functions.money import sum_dollars
from tillflow.functions.times import utc_day
from tillflow.jobs import minutes, publish
from tillflow.jobs.full_run import ingest_and_publish
from tillflow.jobs.handover import hand_over
from tillflow.operators.kpis import get_earliest_days, totals_by_event_date
from tillflow.plans.workspace import (
    REPORT_DAY,
    create_empty_lake,
    create_empty_topic,
    create_lake_from_tables,
)
from tillflow.session import new_scratch_path
from tillflow.sources.gold import parse_gold_lines
from tillflow.sources.tables import Tables
from tillflow.sources.topics import Start
from tillflow.streaming.ingest import (
    FROM_BRONZE,
    stream_topic,
    start_bronze,
    start_bronze_and_silver,
)
from tillflow.streaming.outputs import await_all
from tillflow.streaming.replay import replay_by_day


def orders_end_to_end(
    spark: SparkSession,
    tables_dir: str,
    first_day: str = REPORT_DAY,
    last_day: str = "2025-09-04",
) -> DataFrame:
    """Process the topic through bronze, silver and gold; return the snapshot's daily metrics."""
    messages = Tables(spark, tables_dir).message_backlog()
    day_range = DayRange.parse(first_day, last_day)
    return ingest_and_publish(
        messages, create_empty_lake(spark), day_range, FROM_BRONZE
    ).days_with_minutes()


def publish_snapshot(
    spark: SparkSession, tables_dir: str, day: str = REPORT_DAY
) -> DataFrame:
    """Publish bronze and gold as three tables and two extracts; return a summary of each."""
    return publish.publish_snapshot(
        spark, create_lake_from_tables(spark, tables_dir), day
    ).summary()


def publish_standalone_snapshot(
    spark: SparkSession, tables_dir: str, day: str = REPORT_DAY
) -> DataFrame:
    """Publish, ingest the topic, republish and export; return daily totals per exported table.

    The export is read as an external consumer would: as plain Parquet, via each pointer file.
    """
    lake = create_lake_from_tables(spark, tables_dir)
    export_path = new_scratch_path(spark, "handover")
    publish.publish_snapshot(spark, lake, day)
    await_all(start_bronze(Tables(spark, tables_dir).message_backlog(), lake))
    hand_over(publish.publish_snapshot(spark, lake, day), export_path)
    exprs_by_table = {
        "orders": (utc_day("event_ts"), sum_dollars()),
        "minute_metrics": (utc_day("minute_start"), sum_dollars("revenue")),
        "daily_kpis": (F.col("date"), F.sum("revenue_usd")),
    }

    def summarize_by_day(name: str) -> DataFrame:
        live_subdir = files.read_small_file(
            spark, f"{export_path}/tables/{name}/CURRENT"
        ).decode()
        df = spark.read.schema(publish.TABLES[name]).parquet(
            f"{export_path}/tables/{name}/{live_subdir}"
        )
        day_expr, revenue_expr = exprs_by_table[name]
        grouped = df.groupBy(F.lit(name).alias("table_name"), day_expr.alias("day"))
        return grouped.agg(
            F.count("*").alias("row_count"), revenue_expr.alias("revenue")
        )

    return reduce(DataFrame.union, map(summarize_by_day, exprs_by_table))


def publish_minutes_of_day(
    spark: SparkSession, tables_dir: str, day: str = REPORT_DAY
) -> DataFrame:
    """Publish a snapshot with minute metrics from one day of bronze; return those metrics."""
    lake = create_lake_from_tables(spark, tables_dir)
    source = publish.MinuteSource.BRONZE_DAY
    return publish.publish_snapshot(spark, lake, day, source).minute_metrics.read()


def publish_orders_incrementally(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish bronze, ingest the topic, then publish only the new orders; return daily totals."""
    lake = create_lake_from_tables(spark, tables_dir)
    publish.publish_new_orders(spark, lake)
    await_all(start_bronze(Tables(spark, tables_dir).message_backlog(), lake))
    return totals_by_event_date(publish.publish_new_orders(spark, lake).read())


def publish_daily_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consolidate the gold files into a typed table and a sorted extract; return the table."""
    return publish.publish_daily_kpis(spark, create_lake_from_tables(spark, tables_dir))


def preview_daily_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the ten earliest daily KPI rows in gold."""
    return get_earliest_days(parse_gold_lines(Tables(spark, tables_dir).gold_files()))


def export_minute_metrics_day(
    spark: SparkSession, tables_dir: str, day: str = REPORT_DAY
) -> DataFrame:
    """Export one day's minute revenue from bronze as a sorted CSV file; return its rows."""
    return minutes.export_minutes(
        spark, create_lake_from_tables(spark, tables_dir), day
    )


def reconcile_silver_with_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay by day, publish minute metrics corrected from bronze, and compare them with silver."""
    lake = create_empty_lake(spark)
    topic = create_empty_topic(spark)
    messages = stream_topic(topic, lake, Start.EARLIEST)
    for _ in replay_by_day(Tables(spark, tables_dir).messages(), topic):
        await_all(*start_bronze_and_silver(messages, lake, silver=FROM_BRONZE))
    return minutes.reconcile_silver(spark, lake)


def sample_orders_for_sharing(
    spark: SparkSession, tables_dir: str, seed: int = 1
) -> DataFrame:
    """Publish a weighted 5% sample, stratified by store, as the orders table and return it."""
    return publish.publish_order_sample(
        spark, create_lake_from_tables(spark, tables_dir), seed
    )
