"""Queries that detect, measure and repair data quality issues in bronze."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.jobs import bronze
from tillflow.operators import quality, repeats
from tillflow.plans.workspace import create_lake_from_tables
from tillflow.schemas import BRONZE
from tillflow.sources.tables import Tables


def validate_bronze_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split bronze into valid and quarantined orders; return their union with reject reasons."""
    valid_df, rejected_df = bronze.validate_bronze(
        spark, create_lake_from_tables(spark, tables_dir)
    )
    return valid_df.unionByName(rejected_df, allowMissingColumns=True).select(
        *BRONZE.names, F.isnull("reject_reason").alias("is_valid"), "reject_reason"
    )


def deduplicate_bronze_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return the latest version of each order with its occurrence count."""
    return bronze.deduplicate_bronze(spark, create_lake_from_tables(spark, tables_dir))


def compact_bronze_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compact the bronze files by day; return a summary of each day's file layout."""
    return quality.layout_by_day(
        bronze.compact_bronze(spark, create_lake_from_tables(spark, tables_dir))
    )


def daily_kpis_net_of_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare reported and deduplicated daily KPIs to show how much resends inflate them."""
    return repeats.compare_deduplicated_kpis(Tables(spark, tables_dir).orders())


def store_resend_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report identical and modified order resends by store to detect faulty POS terminals."""
    return repeats.resends_by_store(Tables(spark, tables_dir).orders())


def repair_missing_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impute totals for orders that arrived without one, which the KPIs skip."""
    tables = Tables(spark, tables_dir)
    return quality.repair_missing_totals(tables.orders(), tables.products())


def bronze_quality_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count rows with missing fields, invalid quantities or incorrect totals by day."""
    return quality.quality_by_day(Tables(spark, tables_dir).orders())


def unlisted_id_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find store and product IDs that appear only in orders or only in the reference tables."""
    tables = Tables(spark, tables_dir)
    return quality.find_unmatched_ids(
        tables.orders(), tables.stores(), tables.products()
    )
