"""Register lake directories as external tables, so the catalog never owns the data files."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tillflow import files
from tillflow.functions import quoted_name
from tillflow.lake import Lake
from tillflow.session import overridden_settings

# Discover partitions from the file system so a table's location can be changed in one step.
_PARTITION_DISCOVERY_CONF = {"spark.sql.hive.manageFilesourcePartitions": "false"}


def quote_location(location: str) -> str:
    """Quote a qualified path as a SQL string literal."""
    return "'" + location.replace("\\", "\\\\").replace("'", "\\'") + "'"


def qualify_table_name(spark: SparkSession, lake: Lake, table_name: str) -> str:
    """Return the qualified table name, creating the lake's database if it does not exist."""
    database = quoted_name(lake.database)
    location = quote_location(files.qualify_path(spark, lake.tables))
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {location}")
    return f"{database}.{quoted_name(table_name)}"


@contextmanager
def short_lived_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique external table name for catalog-only operations; drop the table on exit."""
    table_name = f"tillflow_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def register_external_table(
    spark: SparkSession,
    table_name: str,
    path: str,
    schema: StructType,
    partition_by: Sequence[str],
) -> None:
    """Point an external table at a Parquet directory, in one step unless the schema changes.

    Raises ``ValueError`` if a managed table or view has that name, as the lake does not own it.
    """
    location = quote_location(files.qualify_path(spark, path))
    if spark.catalog.tableExists(table_name):
        if spark.catalog.getTable(table_name).tableType != "EXTERNAL":
            raise ValueError(
                f"{table_name} exists and is not an external table; use another database"
            )
        if spark.table(table_name).schema.simpleString() == schema.simpleString():
            spark.sql(f"ALTER TABLE {table_name} SET LOCATION {location}")
            return
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
    ddl = f"CREATE TABLE IF NOT EXISTS {table_name} ({schema.toDDL()}) USING parquet"
    if partition_by:
        ddl += f" PARTITIONED BY ({', '.join(partition_by)})"
    with overridden_settings(spark, _PARTITION_DISCOVERY_CONF if partition_by else {}):
        spark.sql(f"{ddl} LOCATION {location}")
