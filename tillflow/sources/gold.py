"""Readers for the gold layer, which stores each day as a directory with one small CSV file."""

from __future__ import annotations

import posixpath
import re
from collections.abc import Sequence
from contextlib import AbstractContextManager
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow import files
from tillflow.functions.times import parse_iso_date
from tillflow.lake import GOLD_PREFIX, Lake
from tillflow.schemas import DAILY_KPIS, FILE_LISTING, GOLD
from tillflow.session import default_settings
from tillflow.sources.parquet import read_parquet

# Matches committed data files only, excluding markers, notes and output under _temporary.
_DATA_FILE_PATTERN = rf"\A{re.escape(GOLD_PREFIX)}[^/]*/part-[^/]*\.csv\z"
# Stricter than Java's parser, which also accepts 12d, 0x1p3, NaN and Inf as numbers.
_NUMBER_PATTERN = r"\A\s*[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\s*\z"
_LINE_SCHEMA = "date STRING, orders_count BIGINT, revenue_usd STRING"


def _limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Cap listing parallelism so Spark doesn't launch one task per single-file daily directory."""
    config_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    return default_settings(
        spark, {config_key: str(spark.sparkContext.defaultParallelism)}
    )


def _list_folder(spark: SparkSession, lake: Lake) -> DataFrame:
    root = files.qualify_path(spark, lake.root).rstrip("/") + "/"
    reader = spark.read.options(recursiveFileLookup="true", pathGlobFilter="part-*.csv")
    with _limit_listing_parallelism(spark):
        binary_files = reader.format("binaryFile").load(
            root + posixpath.dirname(GOLD_PREFIX)
        )
    return binary_files.select(
        F.substr("path", F.lit(len(root) + 1)).alias("file_path"),
        F.col("modificationTime").alias("modified_at"),
        F.col("content").cast("string").alias("file_text"),
    )


def list_gold_files(spark: SparkSession, lake: Lake) -> DataFrame:
    """List gold files with their path relative to the data root, modification time and content.

    If a day's directory exists in both the lake and its archive, the lake's copy is a rerun and
    takes precedence.
    """
    pattern = f"{lake.gold('*')}/part-*.csv"
    live_files = (
        _list_folder(spark, lake) if files.glob_exists(spark, pattern) else None
    )
    if lake.gold_archive is None:
        if live_files is None:
            raise FileNotFoundError(
                f"there is no gold layer: nothing matches {pattern}"
            )
        return live_files
    archived_files = read_parquet(spark, lake.gold_archive, FILE_LISTING)
    if live_files is None:
        return archived_files
    folder = F.regexp_replace("file_path", r"[^/]*\z", "").alias("folder")
    archive_only_files = archived_files.select("*", folder).join(
        live_files.select(folder), "folder", "left_anti"
    )
    return live_files.unionByName(archive_only_files.drop("folder"))


def parse_gold_lines(listing: DataFrame) -> DataFrame:
    """Parse each data file into typed rows with their source file and line number.

    Headers and lines without a valid date are dropped. Malformed numeric values become null.
    """
    lines = listing.filter(F.col("file_path").rlike(_DATA_FILE_PATTERN)).select(
        "file_path",
        "modified_at",
        F.posexplode(F.split("file_text", r"\r\n|\r|\n")).alias("line_no", "line"),
    )
    revenue = F.col("revenue_usd")
    return (
        lines.filter(F.col("line_no") > 0)
        .withColumn("fields", F.from_csv("line", _LINE_SCHEMA))
        .select("fields.*", "file_path", "modified_at", "line_no")
        .withColumn("date", parse_iso_date("date"))
        .withColumn(
            "revenue_usd",
            F.when(revenue.rlike(_NUMBER_PATTERN), revenue.try_cast("double")),
        )
        .filter(F.col("date").isNotNull())
    )


def read_gold(spark: SparkSession, lake: Lake) -> DataFrame:
    """Read all of gold as daily KPI rows. Days that appear in several files aren't deduplicated."""
    return parse_gold_lines(list_gold_files(spark, lake)).select(*DAILY_KPIS.names)


def read_gold_days(spark: SparkSession, lake: Lake, days: Sequence[date]) -> DataFrame:
    """Read the rows in the gold directories for ``days``, exactly as written."""
    with _limit_listing_parallelism(spark):
        return spark.read.csv([lake.gold(day) for day in days], GOLD, header=True)
