"""Readers for input tables, each a Parquet file or directory named ``<table>.parquet``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillflow import schemas
from tillflow.sources.parquet import read_parquet
from tillflow.sources.topics import FolderTopic


@dataclass(frozen=True)
class Tables:
    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def orders(self) -> DataFrame:
        """Read the existing bronze orders: one unvalidated row per message received."""
        return read_parquet(self.spark, self.path("bronze_orders"), schemas.BRONZE)

    def messages(self) -> DataFrame:
        """Read a snapshot of the order topic."""
        return FolderTopic(self.spark, self.path("order_messages")).read()

    def fast_clock_messages(self) -> DataFrame:
        """Read the snapshot's additional messages from tills whose clocks run ahead."""
        return FolderTopic(self.spark, self.path("fast_clock_messages")).read()

    def message_keys(self) -> DataFrame:
        """Read only the snapshot's ``msg_key`` column, which needs no decoding."""
        messages = read_parquet(
            self.spark, self.path("order_messages"), schemas.MESSAGE
        )
        return messages.select("msg_key")

    def message_backlog(self) -> DataFrame:
        """Stream the topic snapshot in place, as a single micro-batch."""
        return FolderTopic(self.spark, self.path("order_messages")).backlog()

    def pending_orders(self) -> DataFrame:
        """Read orders that were entered at a till but aren't priced or published yet."""
        return read_parquet(
            self.spark, self.path("pending_orders"), schemas.PENDING_ORDER
        )

    def gold_files(self) -> DataFrame:
        """Read a listing of the gold directory, including each file's content."""
        return read_parquet(self.spark, self.path("gold_files"), schemas.FILE_LISTING)

    def stores(self) -> DataFrame:
        return read_parquet(self.spark, self.path("stores"), schemas.STORE)

    def products(self) -> DataFrame:
        """Read the current price list."""
        return read_parquet(self.spark, self.path("products"), schemas.PRODUCT)
