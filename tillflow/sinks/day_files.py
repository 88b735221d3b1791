"""Minute or hourly tables with one file per UTC day, so upserts rewrite only affected days."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillflow import files
from tillflow.functions.times import utc_day
from tillflow.operators.ranking import keep_greatest
from tillflow.session import cached
from tillflow.sinks.parquet import write_parquet
from tillflow.sources.parquet import create_empty_df, read_parquet


@dataclass(frozen=True)
class DailyParquetFiles:
    """A table of ``<day>.parquet`` files, with one row per value of the timestamp column ``key``.

    Each file is replaced by a single rename, so a failure loses no data. Requires a single writer.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: str

    def read(self) -> DataFrame:
        if not files.exists(self.spark, self.path):
            return create_empty_df(self.spark, self.schema)
        return read_parquet(self.spark, self.path, self.schema)

    def upsert(self, df: DataFrame) -> None:
        """Upsert ``df`` on the timestamp key, reading and rewriting only the affected days."""
        day_expr = utc_day(self.key).cast("string").alias("day")
        with cached(
            df.select(*self.schema.names, F.lit(True).alias("is_fresh"))
        ) as merged_df:
            days = [day for (day,) in merged_df.select(day_expr).distinct().collect()]
            target_paths = {day: f"{self.path}/{day}.parquet" for day in days}
            if existing_paths := [
                path for path in target_paths.values() if files.exists(self.spark, path)
            ]:
                existing_df = self.spark.read.schema(self.schema).parquet(
                    *existing_paths
                )
                merged_df = merged_df.unionByName(
                    existing_df.withColumn("is_fresh", F.lit(False))
                )
            latest_df = keep_greatest(merged_df, [self.key], ["is_fresh"]).select(
                *self.schema.names, day_expr
            )
            num_partitions = max(
                1, min(len(days), self.spark.sparkContext.defaultParallelism)
            )
            with files.staging_folder(self.spark, self.path) as staging_dir:
                write_parquet(
                    latest_df.repartition(num_partitions, "day"),
                    f"{staging_dir}/days",
                    ["day"],
                )
                for day, target_path in target_paths.items():
                    (part_file,) = files.list_names(
                        self.spark, f"{staging_dir}/days/day={day}", "part-"
                    )
                    files.rename_with_overwrite(
                        self.spark,
                        f"{staging_dir}/days/day={day}/{part_file}",
                        target_path,
                    )
