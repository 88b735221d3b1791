"""Sorted, single-file CSV extracts for manual review and spreadsheets."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillflow import files

_CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "timeZone": "UTC",
}


def write_extract(df: DataFrame, path: str) -> None:
    """Overwrite the CSV file at ``path`` with ``df``, sorted by all columns from left to right.

    A single task writes the file, so use this only for small results, such as one row per day or
    per minute of a single day. Upstream stages still run in parallel.
    """
    spark = df.sparkSession
    sorted_df = df.repartition(1).sortWithinPartitions(*df.columns)
    with files.staging_folder(spark, posixpath.dirname(path)) as staging_dir:
        sorted_df.write.options(**_CSV_OPTIONS).csv(f"{staging_dir}/csv")
        (part_file,) = files.list_names(spark, f"{staging_dir}/csv", "part-")
        files.rename_with_overwrite(spark, f"{staging_dir}/csv/{part_file}", path)


def read_extract(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an extract and prepend ``line_no``, the 1-based row number excluding the header."""
    # multiLine keeps the file in one partition, so the generated IDs are consecutive in file order.
    df = spark.read.schema(schema).options(multiLine="true", **_CSV_OPTIONS).csv(path)
    return df.select(
        (F.monotonically_increasing_id() + 1).cast("int").alias("line_no"), "*"
    )
