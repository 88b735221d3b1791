"""Scratch lakes, topics and sinks for the named queries."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tillflow.lake import Lake
from tillflow.session import new_scratch_path
from tillflow.sources.tables import Tables
from tillflow.sources.topics import FolderTopic
from tillflow.streaming.outputs import Output

# Default report date for single-day queries.
REPORT_DAY = "2025-09-02"

_DATABASE = "tillflow_queries"


def create_empty_lake(spark: SparkSession) -> Lake:
    return Lake(new_scratch_path(spark, "lake"), _DATABASE)


def create_lake_from_tables(spark: SparkSession, tables_dir: str) -> Lake:
    """Create a lake that uses the input bronze and gold tables as history, without copying them."""
    tables = Tables(spark, tables_dir)
    return Lake(
        new_scratch_path(spark, "lake"),
        _DATABASE,
        adopted_bronze=tables.path("bronze_orders"),
        gold_archive=tables.path("gold_files"),
    )


def create_empty_topic(spark: SparkSession) -> FolderTopic:
    return FolderTopic(spark, new_scratch_path(spark, "topic"))


def create_output(spark: SparkSession, name: str) -> Output:
    return Output.in_lake(create_empty_lake(spark), name)
