"""Publish the analyst snapshot: three catalog tables and two CSV extracts."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date
from enum import StrEnum
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tillflow import files
from tillflow.config import DayRange, parse_day
from tillflow.functions.money import sum_dollars
from tillflow.functions.times import utc_day, within_days
from tillflow.lake import Lake
from tillflow.operators.kpis import get_earliest_days, minute_revenue, with_event_date
from tillflow.operators.sampling import sample_by_store, with_row_keys
from tillflow.schemas import (
    BRONZE,
    BRONZE_BY_DAY,
    DAILY_KPIS,
    MINUTE_METRICS,
    build_schema,
)
from tillflow.session import run_concurrently
from tillflow.sinks.extracts import read_extract, write_extract
from tillflow.sinks.tables import VersionedTable, get_published_table
from tillflow.sources.gold import read_gold
from tillflow.sources.layers import (
    list_bronze_folders,
    has_day_partitions,
    read_bronze,
    read_bronze_days,
    read_silver,
    stream_all_bronze,
)
from tillflow.sources.parquet import read_parquet
from tillflow.streaming.open_minutes import read_silver_with_open_minutes
from tillflow.streaming.outputs import Output, await_all

logger = logging.getLogger(__name__)

TABLES = {
    "orders": BRONZE_BY_DAY,
    "minute_metrics": MINUTE_METRICS,
    "daily_kpis": DAILY_KPIS,
}


class MinuteSource(StrEnum):
    """Data source for the ``minute_metrics`` table."""

    # Streaming silver output, even if empty. Falls back to all of bronze if silver is unreadable.
    SILVER_OR_BRONZE = "silver_or_bronze"
    # Bronze for the extract day only. Complete even while the stream has open windows.
    BRONZE_DAY = "bronze_day"
    # Silver plus the stream's open minute windows. Up to date without scanning orders.
    SILVER_AND_OPEN = "silver_and_open"
    # The latest batch-computed metrics. Unlike the streaming output, these can be restated.
    BATCH_MINUTES = "batch_minutes"


@dataclass(frozen=True)
class Snapshot:
    """A lake's published tables and extracts. ``day`` is the date of the minute extract."""

    spark: SparkSession
    lake: Lake
    day: date
    orders: VersionedTable
    minute_metrics: VersionedTable
    daily_kpis: VersionedTable

    @classmethod
    def of(cls, spark: SparkSession, lake: Lake, day: date) -> Snapshot:
        tables = {
            name: get_published_table(spark, lake, name, TABLES[name])
            for name in TABLES
        }
        return cls(spark, lake, day, **tables)

    def preview(self) -> DataFrame:
        """Return the first ten days of ``daily_kpis``."""
        return get_earliest_days(self.daily_kpis.read())

    def summary(self) -> DataFrame:
        """Read back each table and extract and return its row count, revenue and date range."""
        daily_csv = read_extract(self.spark, self.lake.daily_extract, DAILY_KPIS)
        minute_csv = read_extract(
            self.spark, self.lake.minute_extract(self.day), MINUTE_METRICS
        )
        # Older gold data isn't in whole cents, so sum it without rounding.
        daily_exprs = F.sum("revenue_usd"), F.col("date")
        minute_exprs = sum_dollars("revenue"), utc_day("minute_start")
        summaries = (
            _summarise_output(
                "orders", self.orders.read(), sum_dollars(), utc_day("event_ts")
            ),
            _summarise_output(
                "minute_metrics", self.minute_metrics.read(), *minute_exprs
            ),
            _summarise_output("daily_kpis", self.daily_kpis.read(), *daily_exprs),
            _summarise_output("daily_kpis_csv", daily_csv, *daily_exprs),
            _summarise_output("minute_metrics_csv", minute_csv, *minute_exprs),
        )
        return reduce(DataFrame.union, summaries)

    def days_with_minutes(self) -> DataFrame:
        """Join ``daily_kpis`` with the count and revenue of each day's published minutes."""
        minute_totals = (
            self.minute_metrics.read()
            .groupBy(utc_day("minute_start").alias("date"))
            .agg(
                F.count("*").alias("minutes_published"),
                sum_dollars("revenue").alias("minute_revenue"),
            )
        )
        return (
            self.daily_kpis.read()
            .join(minute_totals, "date", "left")
            .fillna({"minutes_published": 0})
        )


def _summarise_output(
    name: str, df: DataFrame, revenue: Column, day: Column
) -> DataFrame:
    return df.agg(
        F.lit(name).alias("output_name"),
        F.count("*").alias("row_count"),
        revenue.alias("revenue"),
        F.min(day).alias("first_day"),
        F.max(day).alias("last_day"),
    )


def publish_snapshot(
    spark: SparkSession,
    lake: Lake,
    day: str | date | None = None,
    minute_source: MinuteSource = MinuteSource.SILVER_OR_BRONZE,
    *,
    incremental: bool = False,
) -> Snapshot:
    """Replace the ``orders``, ``minute_metrics`` and ``daily_kpis`` tables and both extracts.

    With ``incremental``, ``orders`` is loaded by ``publish_new_orders``, yielding the same rows.
    Raises ``FileNotFoundError`` before writing anything if bronze or gold is missing.
    """
    day, minute_source = parse_day(day), MinuteSource(minute_source)
    is_partitioned = all(
        has_day_partitions(spark, folder) for folder in list_bronze_folders(spark, lake)
    )
    gold = read_gold(spark, lake)
    snapshot = Snapshot.of(spark, lake, day)

    def publish_orders() -> None:
        if incremental:
            publish_new_orders(spark, lake)
        else:
            orders = with_event_date(read_bronze(spark, lake))
            # Rebalance input that isn't partitioned by day to avoid one file per task per day.
            snapshot.orders.replace(
                orders if is_partitioned else orders.hint("rebalance", "event_date")
            )

    def publish_minute_metrics() -> None:
        table = snapshot.minute_metrics
        if minute_source is MinuteSource.BRONZE_DAY:
            table.replace(minute_revenue(read_bronze_days(spark, lake, [day])))
        elif minute_source is MinuteSource.SILVER_AND_OPEN:
            table.replace(read_silver_with_open_minutes(spark, lake))
        elif minute_source is MinuteSource.BATCH_MINUTES:
            table.replace(read_parquet(spark, lake.batch_minutes, MINUTE_METRICS))
        elif not _try_copy_silver(lake, table):
            table.replace(minute_revenue(read_bronze(spark, lake)))
        day_metrics = table.read().filter(
            within_days("minute_start", DayRange(day, day))
        )
        write_extract(day_metrics, lake.minute_extract(day))

    publish_kpis = partial(
        _publish_kpi_table_and_extract, gold, lake, snapshot.daily_kpis
    )
    run_concurrently(spark, publish_orders, publish_minute_metrics, publish_kpis)
    return snapshot


def publish_new_orders(spark: SparkSession, lake: Lake) -> VersionedTable:
    """Sync the ``orders`` table with bronze, copying only rows added since the last call.

    Bronze is append-only, so a streaming checkpoint can identify new files, including those with
    late-arriving orders for earlier days. Each call's orders become visible to readers atomically.
    """
    checkpoint = lake.checkpoint("published_orders")
    orders = with_event_date(stream_all_bronze(spark, lake, checkpoint))
    table = get_published_table(spark, lake, "orders", BRONZE_BY_DAY)
    await_all(
        Output(table.growing_folder, checkpoint).append(orders, table.partition_by)
    )
    table.go_live(table.growing_folder)
    return table


def _publish_kpi_table_and_extract(
    gold: DataFrame, lake: Lake, table: VersionedTable
) -> None:
    table.replace(gold)
    write_extract(table.read(), lake.daily_extract)


def _try_copy_silver(lake: Lake, table: VersionedTable) -> bool:
    """Replace ``table`` with silver. Return ``False`` if silver is missing or unreadable."""
    spark = table.spark
    if not files.glob_exists(spark, f"{lake.silver}/{{_spark_metadata,*.parquet}}"):
        return False
    try:
        table.replace(read_silver(spark, lake))
    except Exception as error:
        if "FAILED_READ_FILE" not in str(error):
            raise
        logger.warning(
            "silver at %s is damaged; taking minutes from bronze", lake.silver
        )
        return False
    return True


def query_snapshot(spark: SparkSession, lake: Lake, sql: str) -> DataFrame:
    """Run Spark SQL on the published tables by unqualified name. No metastore is required."""
    for name, schema in TABLES.items():
        if live_version := VersionedTable(spark, lake.table(name), schema).live():
            spark.read.parquet(live_version.folder).createOrReplaceTempView(name)
    return spark.sql(sql)


def publish_daily_kpis(spark: SparkSession, lake: Lake) -> DataFrame:
    """Publish only the ``daily_kpis`` table and its extract, and return the table."""
    gold = read_gold(spark, lake)
    table = get_published_table(spark, lake, "daily_kpis", DAILY_KPIS)
    _publish_kpi_table_and_extract(gold, lake, table)
    return table.read()


def publish_order_sample(
    spark: SparkSession, lake: Lake, seed: int, one_in: int = 20
) -> DataFrame:
    """Publish a weighted sample as ``orders`` and return it. Use if bronze is too big to share."""
    sample = sample_by_store(with_row_keys(read_bronze(spark, lake)), seed, one_in)
    table = get_published_table(
        spark, lake, "orders", build_schema(BRONZE, sample_weight=DoubleType())
    )
    table.replace(sample)
    return table.read()
