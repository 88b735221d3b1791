"""Bucketed Parquet datasets that can be joined on the bucket key without a shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillflow import files
from tillflow.session import PARQUET_DEFAULTS, default_settings
from tillflow.sinks.catalog import quote_location, short_lived_name
from tillflow.sources.parquet import read_parquet

_BUCKET_COUNT_PREFIX = "_BUCKETS_"


def write_buckets(df: DataFrame, path: str, key: str, num_buckets: int) -> None:
    """Overwrite ``path`` with ``df`` bucketed by ``key``, writing one file per bucket."""
    spark = df.sparkSession
    writer = df.repartition(num_buckets, key).write.bucketBy(num_buckets, key)
    with short_lived_name(spark) as table_name, default_settings(
        spark, PARQUET_DEFAULTS
    ):
        writer.saveAsTable(
            table_name, "parquet", "overwrite", path=files.qualify_path(spark, path)
        )
    files.create_marker_file(spark, f"{path}/{_BUCKET_COUNT_PREFIX}{num_buckets}")


def read_buckets(
    spark: SparkSession, path: str, key: str, schema: StructType
) -> DataFrame:
    """Read a Parquet dataset, with bucketing metadata if it was written by ``write_buckets``."""
    if not (
        bucket_counts := files.list_numeric_suffixes(spark, path, _BUCKET_COUNT_PREFIX)
    ):
        return read_parquet(spark, path, schema)
    with short_lived_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet"
            f" CLUSTERED BY ({key}) INTO {bucket_counts[0]} BUCKETS"
            f" LOCATION {quote_location(files.qualify_path(spark, path))}"
        )
        return spark.table(table_name)
