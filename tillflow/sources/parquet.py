"""Parquet readers that use an explicit schema to avoid a schema inference job."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillflow import files
from tillflow.functions import quoted_name

# A Parquet row group can reach this size and can't be split across tasks.
_ROW_GROUP_BYTES = 128 * 2**20
# Below this on-disk size, the overhead of launching a task exceeds the processing time.
_MIN_TASK_BYTES = 2**20


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.range(0).select(
        *(F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
    )


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the columns of ``schema`` from a Parquet file or directory.

    Directories are read by path, never by glob, so that for streaming output Spark uses the sink's
    commit log and skips files from uncommitted batches.
    """
    return (
        spark.read.schema(schema).parquet(path).select(*map(quoted_name, schema.names))
    )


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a Parquet directory or a single Parquet file as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if files.is_file(spark, path):
        # The file source only accepts directories and globs; "{file_name}" is a glob for one file.
        folder, _, file_name = files.qualify_path(spark, path).rpartition("/")
        path = f"{folder}/{{{file_name}}}"
    return reader.parquet(path)


def repartition_single_file(
    df: DataFrame, path: str, *partition_keys: str
) -> DataFrame:
    """Repartition data read from a single file if too few row groups would leave most cores idle.

    Use this when processing the rows costs much more than shuffling them. Data read from a
    directory, or from a file with enough row groups, is returned unchanged.
    """
    spark = df.sparkSession
    if not files.is_file(spark, path):
        return df
    size_bytes = files.get_size_in_bytes(spark, path)
    num_partitions = min(
        spark.sparkContext.defaultParallelism, size_bytes // _MIN_TASK_BYTES
    )
    if num_partitions <= 2 * math.ceil(size_bytes / _ROW_GROUP_BYTES):
        return df
    return df.repartition(num_partitions, *partition_keys)
