"""Replay a recorded topic or stored bronze data in parts, to reprocess history as it arrived."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from tillflow import files
from tillflow.functions.times import DAY, epoch_index
from tillflow.schemas import BRONZE
from tillflow.session import overridden_settings, new_scratch_path
from tillflow.sinks.deliveries import DeliveryFolder
from tillflow.sinks.parquet import write_and_read_back, write_parquet
from tillflow.sources.layers import stream_bronze
from tillflow.sources.parquet import read_parquet
from tillflow.sources.topics import FolderTopic

_PART_COLUMN = "replay_part"


def replay(
    messages: DataFrame,
    topic: FolderTopic,
    part_expr: Column,
    parts: Sequence[int] | None = None,
) -> Iterator[int]:
    """Publish ``messages`` to ``topic`` one part at a time, yielding the part ID after each.

    The messages are partitioned in a single pass, so publishing a part is only a rename.

    Args:
        part_expr: Integer expression that assigns each message a part ID.
        parts: Part IDs to publish and yield, even if empty. Defaults to the non-empty parts, or
            to a single empty part if there are no messages.
    """
    spark = topic.spark
    with files.staging_folder(spark, topic.path) as staging:
        write_parquet(
            messages.withColumn(_PART_COLUMN, part_expr),
            f"{staging}/parts",
            [_PART_COLUMN],
        )
        non_empty_parts = files.list_numeric_suffixes(
            spark, f"{staging}/parts", f"{_PART_COLUMN}="
        )
        for part_id in parts or non_empty_parts or [0]:
            if part_id in non_empty_parts:
                DeliveryFolder(spark, topic.path).take_in(
                    f"{staging}/parts/{_PART_COLUMN}={part_id}"
                )
            yield part_id


def replay_by_day(messages: DataFrame, topic: FolderTopic) -> Iterator[int]:
    """Replay ``messages`` with one part per UTC arrival date, oldest first."""
    return replay(messages, topic, epoch_index("broker_ts", DAY))


def replay_bronze(spark: SparkSession, path: str, batches: int) -> DataFrame:
    """Stream the bronze rows at ``path`` in approximately ``batches`` micro-batches.

    Each batch consists of whole files. Files are read in place unless there are too few, in which
    case they are first copied into smaller files without a shuffle.
    """
    orders = read_parquet(spark, path, BRONZE)
    if len(orders.inputFiles()) < batches:
        path = new_scratch_path(spark, "bronze")
        rows_per_file = math.ceil(orders.count() / batches)
        with overridden_settings(
            spark, {"spark.sql.files.maxRecordsPerFile": str(rows_per_file)}
        ):
            orders = write_and_read_back(orders, path)
    return stream_bronze(spark, path, math.ceil(len(orders.inputFiles()) / batches))
