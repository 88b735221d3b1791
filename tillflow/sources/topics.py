"""The order topic, backed by either a Kafka cluster or a directory that emulates one.

Both implementations return messages in the ``MESSAGE`` schema, so jobs can use either.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from enum import StrEnum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tillflow import files
from tillflow.schemas import MESSAGE, POSITION, build_schema
from tillflow.sinks.deliveries import DeliveryFolder
from tillflow.sources.parquet import (
    read_parquet,
    repartition_single_file,
    stream_parquet,
)

# A broker address with this prefix refers to a directory of topics instead of a Kafka cluster.
FOLDER_SCHEME = "folder:"
KAFKA_FORMAT = "kafka"

_START_MARKER = "first_delivery_"
# The low bits of monotonically_increasing_id(), which hold the row index within a partition.
_ROW_BITS = 33


class Start(StrEnum):
    """Starting position for a new stream. A stream with a checkpoint always resumes from it."""

    EARLIEST = "earliest"
    LATEST = "latest"


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka connector records to the ``MESSAGE`` schema."""
    return records.select(
        F.col("timestamp").alias("broker_ts"),
        F.col("partition").cast("long").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka cluster. ``options`` are passed through to Spark's Kafka connector."""

    spark: SparkSession
    brokers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read_options(self, start: Start) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": self.name,
            "startingOffsets": Start(start).value,
            # Messages are keyed by store, so split a busy store's skewed partition across tasks.
            "maxRecordsPerPartition": "1000000",
            **self.options,
        }

    def stream(self, checkpoint: str, start: Start = Start.LATEST) -> DataFrame:
        """Stream the topic. The connector tracks its own offsets in the query's checkpoint."""
        reader = self.spark.readStream.format(KAFKA_FORMAT).options(
            **self.read_options(start)
        )
        return from_kafka_records(reader.load())

    def read(self) -> DataFrame:
        """Read all messages that the topic still retains."""
        reader = self.spark.read.format(KAFKA_FORMAT).options(
            **self.read_options(Start.EARLIEST)
        )
        return from_kafka_records(reader.load())

    def send(self, messages: DataFrame) -> None:
        """Publish rows of ``msg_key`` and ``msg_value``. Task retries may produce duplicates."""
        options = {
            "kafka.bootstrap.servers": self.brokers,
            "topic": self.name,
            **self.options,
        }
        records = messages.select(
            F.col("msg_key").alias("key"), F.col("msg_value").alias("value")
        )
        records.write.format(KAFKA_FORMAT).options(**options).save(mode="append")


@dataclass(frozen=True)
class FolderTopic:
    """A Parquet-backed topic: a growing directory of numbered deliveries, or a static snapshot."""

    spark: SparkSession
    path: str

    def stream(self, checkpoint: str, start: Start = Start.LATEST) -> DataFrame:
        """Stream the topic. The first call records the starting delivery in ``checkpoint``."""
        if not files.exists(self.spark, self.path):
            files.create_directory(self.spark, self.path)
        messages = stream_parquet(
            self.spark, self.path, build_schema(MESSAGE, delivery=LongType())
        )
        first_delivery = self._first_delivery(checkpoint, Start(start))
        if first_delivery:
            messages = messages.filter(F.col("delivery") >= first_delivery)
        return self._spread(messages.select(*MESSAGE.names))

    def backlog(self) -> DataFrame:
        """Stream the topic from its earliest message."""
        return self._spread(
            stream_parquet(self.spark, self.path, MESSAGE).select(*MESSAGE.names)
        )

    def _first_delivery(self, checkpoint: str, start: Start) -> int:
        first_delivery = (
            DeliveryFolder(self.spark, self.path).next_number()
            if start is Start.LATEST
            else 0
        )
        return files.get_or_create_numbered_marker(
            self.spark, checkpoint, _START_MARKER, first_delivery
        )

    def read(self) -> DataFrame:
        """Read all messages in the topic."""
        return self._spread(read_parquet(self.spark, self.path, MESSAGE))

    def _spread(self, messages: DataFrame) -> DataFrame:
        """Repartition a single-file topic, as decoding costs several times more than shuffling."""
        return repartition_single_file(messages, self.path, *POSITION.names)

    def send(self, messages: DataFrame) -> None:
        """Append rows of ``msg_key`` and ``msg_value`` as one delivery, assigning each an offset.

        Each write task acts as a topic partition, which avoids both a shuffle and key skew.
        """
        deliveries = DeliveryFolder(self.spark, self.path)
        row_index = F.monotonically_increasing_id() % (1 << _ROW_BITS)
        deliveries.add(
            messages.select(
                F.current_timestamp().alias("broker_ts"),
                F.spark_partition_id().cast("long").alias("msg_partition"),
                (row_index + (deliveries.next_number() << _ROW_BITS)).alias(
                    "msg_offset"
                ),
                "msg_key",
                "msg_value",
            )
        )


Topic = KafkaTopic | FolderTopic


def open_topic(
    spark: SparkSession,
    brokers: str,
    name: str,
    kafka_options: Mapping[str, str] | None = None,
) -> Topic:
    """Open topic ``name`` at ``brokers``: a Kafka ``host:port`` list or ``folder:<path>``."""
    if brokers.startswith(FOLDER_SCHEME):
        return FolderTopic(spark, f"{brokers.removeprefix(FOLDER_SCHEME)}/{name}")
    return KafkaTopic(spark, brokers, name, kafka_options or {})
