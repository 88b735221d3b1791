"""Batch audits of recorded messages from the order topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillflow.operators import lateness, prices, topic_health
from tillflow.sources.tables import Tables


def topic_partition_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each partition's load, offset gaps and messages not keyed by their store ID."""
    return topic_health.audit_partitions(Tables(spark, tables_dir).messages())


def payload_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile payload fields and types to show what the fixed schema drops or parses as null."""
    return topic_health.detect_schema_drift(Tables(spark, tables_dir).messages())


def price_list_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find stores whose prices deviate from the current list price."""
    tables = Tables(spark, tables_dir)
    return prices.price_list_deviations(tables.messages(), tables.products())


def store_arrival_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure event-to-broker latency by store to detect network problems and clock skew."""
    return lateness.arrival_delays(Tables(spark, tables_dir).messages())


def lateness_allowance_tradeoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the orders and revenue that silver would drop at different watermark delays."""
    return lateness.allowance_tradeoff(Tables(spark, tables_dir).messages())


def daily_job_wait_tradeoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the orders and revenue gold would miss, by the job's start delay after midnight."""
    return lateness.daily_wait_tradeoff(Tables(spark, tables_dir).messages())
