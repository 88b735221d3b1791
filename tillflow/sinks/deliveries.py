"""A Parquet dataset appended to atomically in numbered batches (deliveries)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillflow import files
from tillflow.sinks.parquet import write_parquet

_PREFIX = "delivery="


@dataclass(frozen=True)
class DeliveryFolder:
    """A sink that stages each delivery and commits it by rename, so readers see no partial writes.

    Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str

    def next_number(self) -> int:
        return (
            max(files.list_numeric_suffixes(self.spark, self.path, _PREFIX), default=0)
            + 1
        )

    def take_in(self, staged_path: str) -> str:
        """Commit a fully written directory as the next delivery and return its new path."""
        files.create_directory(self.spark, self.path)
        target_path = f"{self.path}/{_PREFIX}{self.next_number()}"
        files.move_folder(self.spark, staged_path, target_path)
        return target_path

    def add(self, df: DataFrame, partition_by: Sequence[str] = ()) -> str:
        """Write ``df`` as the next delivery and return its path."""
        with files.staging_folder(self.spark, self.path) as staging_dir:
            write_parquet(df, f"{staging_dir}/rows", partition_by)
            return self.take_in(f"{staging_dir}/rows")
