"""Writers for the gold layer. Writing a day overwrites only that day's directory."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence
from dataclasses import replace
from datetime import MAXYEAR, MINYEAR, date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow import files
from tillflow.lake import Lake
from tillflow.schemas import GOLD
from tillflow.sinks.catalog import quote_location, qualify_table_name

logger = logging.getLogger(__name__)


def to_gold_format(kpis: DataFrame) -> DataFrame:
    """Cast the ``date`` column to a string to match the gold schema."""
    return kpis.withColumn("date", F.col("date").cast("string"))


def is_valid_gold_date() -> Column:
    """Check whether ``date`` fits the YYYY-MM-DD format required by gold paths and rows."""
    return F.year("date").between(MINYEAR, MAXYEAR)


def collect_gold_dates(daily_df: DataFrame) -> list[date]:
    """Collect the valid gold dates in sorted order, logging a warning for out-of-range dates."""
    rows = to_gold_format(daily_df.select("date", is_valid_gold_date())).collect()
    if invalid_dates := sorted(date_str for date_str, is_valid in rows if not is_valid):
        logger.warning(
            "gold can't hold these days, which stay in bronze: %s",
            ", ".join(invalid_dates),
        )
    return sorted(
        date.fromisoformat(date_str) for date_str, is_valid in rows if is_valid
    )


def write_gold_day(kpis: DataFrame, lake: Lake, day: date) -> None:
    """Write the single KPI row for ``day``."""
    to_gold_format(kpis).coalesce(1).write.csv(
        lake.gold(day), mode="overwrite", header=True
    )


def write_gold_days(kpis: DataFrame, lake: Lake, days: Sequence[date]) -> None:
    """Write one KPI row for each of ``days`` in a single Spark job.

    Gold directories do not use Hive-style partition names, so ``partitionBy`` cannot produce them.
    Instead, they are registered as partition locations of a temporary external table, and a
    dynamic partition overwrite replaces them once all tasks have succeeded.
    """
    spark = kpis.sparkSession
    lake = replace(lake, root=files.qualify_path(spark, lake.root))
    table_name = qualify_table_name(spark, lake, f"gold_writer_{uuid.uuid4().hex}")
    partition_specs = " ".join(
        f"PARTITION (day = '{day}') LOCATION {quote_location(lake.gold(day))}"
        for day in days
    )
    gold_df = to_gold_format(kpis.filter(is_valid_gold_date())).select(
        *GOLD.names, F.col("date").alias("day")
    )
    num_partitions = min(len(days), spark.sparkContext.defaultParallelism)
    with files.staging_folder(spark, lake.data("gold")) as staging_dir:
        spark.sql(
            f"CREATE TABLE {table_name} ({GOLD.toDDL()}, day STRING) USING csv"
            " OPTIONS (header 'true', partitionOverwriteMode 'dynamic')"
            f" PARTITIONED BY (day) LOCATION {quote_location(staging_dir)}"
        )
        try:
            spark.sql(f"ALTER TABLE {table_name} ADD {partition_specs}")
            gold_df.repartition(num_partitions, "day").write.insertInto(
                table_name, overwrite=True
            )
        finally:
            spark.sql(f"DROP TABLE {table_name}")
