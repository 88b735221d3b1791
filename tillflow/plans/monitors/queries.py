"""Streaming monitoring queries, each processing the recorded topic as a single backlog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillflow.plans.workspace import create_output
from tillflow.sinks.tables import VersionedTable
from tillflow.sources.parquet import read_parquet
from tillflow.sources.tables import Tables
from tillflow.streaming import live_tables, windows
from tillflow.streaming.outputs import await_all


def stream_city_minute_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate orders and revenue by city for each finalized one-minute window."""
    tables = Tables(spark, tables_dir)
    return _materialize_stream(
        windows.aggregate_by_city_and_minute(tables.message_backlog(), tables.stores()),
        "city_minutes",
    )


def stream_sliding_store_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate orders and revenue by store over 15-minute windows sliding every 5 minutes."""
    messages = Tables(spark, tables_dir).message_backlog()
    return _materialize_stream(
        windows.sliding_store_revenue(messages), "sliding_store_revenue"
    )


def stream_hourly_from_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roll up minute revenue into finalized hourly windows, with each hour's peak minute."""
    messages = Tables(spark, tables_dir).message_backlog()
    return _materialize_stream(windows.hours_from_minutes(messages), "hours")


def stream_store_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each store's finished stretches of continuous trading."""
    messages = Tables(spark, tables_dir).message_backlog()
    return _materialize_stream(windows.store_sessions(messages), "store_sessions")


def stream_approx_distinct_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate distinct orders and active stores per finalized hour to detect resend spikes."""
    messages = Tables(spark, tables_dir).message_backlog()
    return _materialize_stream(
        windows.hourly_distinct_orders(messages), "hourly_distinct_orders"
    )


def stream_hourly_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the three best-selling products for each finalized hourly window."""
    output = create_output(spark, "silver/hourly_top_products")
    messages = Tables(spark, tables_dir).message_backlog()
    await_all(windows.start_hourly_top_products(messages, output))
    return read_parquet(spark, output.path, windows.TOP_PRODUCTS_SCHEMA)


def stream_approx_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute approximate arrival delay percentiles by arrival hour."""
    output = create_output(spark, "silver/hourly_delays")
    await_all(
        live_tables.start_hourly_delays(
            Tables(spark, tables_dir).message_backlog(), output
        )
    )
    return VersionedTable(spark, output.path, live_tables.HOURLY_DELAYS_SCHEMA).read()


def stream_store_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the latest message and inactivity status of every store in the reference table."""
    tables = Tables(spark, tables_dir)
    output = create_output(spark, "silver/store_status")
    await_all(
        live_tables.start_store_status(
            tables.message_backlog(), tables.stores(), output
        )
    )
    return VersionedTable(spark, output.path, live_tables.STORE_STATUS_SCHEMA).read()


def _materialize_stream(windowed_df: DataFrame, name: str) -> DataFrame:
    """Append a windowed stream to a new directory until caught up, then read the output."""
    output = create_output(windowed_df.sparkSession, f"silver/{name}")
    await_all(output.append(windowed_df))
    return read_parquet(windowed_df.sparkSession, output.path, windowed_df.schema)
