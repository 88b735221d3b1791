"""Bronze maintenance jobs: validation, deduplication, compaction, sketches and replay.

Only the replay modifies bronze. The other jobs write to separate locations.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tillflow import files
from tillflow.config import DayRange
from tillflow.functions.rules import reject_reason
from tillflow.lake import Lake
from tillflow.operators.kpis import with_event_date
from tillflow.operators.messages import decode_orders
from tillflow.operators.repeats import get_latest_versions, find_missing_orders
from tillflow.operators.sketches import daily_order_sketches
from tillflow.schemas import BRONZE, MESSAGE, POSITION, build_schema
from tillflow.session import default_settings
from tillflow.sinks.deliveries import DeliveryFolder
from tillflow.sinks.parquet import materialize, write_and_read_back, write_parquet
from tillflow.sinks.tables import VersionedTable
from tillflow.sources.generations import resolve_live_generation
from tillflow.sources.layers import read_bronze, read_order_history
from tillflow.sources.parquet import read_parquet

_VALID_VERDICT = "valid"
# Concurrent writers avoid a per-task sort on the verdict partition column.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "8"}


class ValidationResult(NamedTuple):
    valid: DataFrame
    rejected: DataFrame


def validate_bronze(spark: SparkSession, lake: Lake) -> ValidationResult:
    """Write valid bronze orders and quarantine the rejected ones in a single scan.

    Valid orders go to the ``verdict=valid`` partition. Each reject reason gets its own partition.
    """
    verdict = F.coalesce(reject_reason(), F.lit(_VALID_VERDICT))
    validated = read_bronze(spark, lake).withColumn("verdict", verdict)
    with default_settings(spark, _CONCURRENT_WRITERS_CONF):
        write_parquet(validated, lake.validated_orders, ["verdict"])
    written = read_parquet(
        spark, lake.validated_orders, build_schema(BRONZE, verdict=StringType())
    )
    is_valid = F.col("verdict") == _VALID_VERDICT
    rejected = written.filter(~is_valid).withColumnRenamed("verdict", "reject_reason")
    return ValidationResult(written.filter(is_valid).drop("verdict"), rejected)


def deduplicate_bronze(spark: SparkSession, lake: Lake) -> DataFrame:
    """Write the latest version of each order in bronze, and return the written rows."""
    return write_and_read_back(
        get_latest_versions(read_bronze(spark, lake)),
        lake.data("curated/latest_orders"),
    )


def compact_bronze(spark: SparkSession, lake: Lake) -> DataFrame:
    """Compact bronze into a few files per day, sorted by event time, and return the result.

    The new version replaces the previous one only after its row count is verified.
    """
    orders = with_event_date(read_bronze(spark, lake))

    def verify_row_count(written: DataFrame) -> None:
        expected, actual = orders.count(), written.count()
        if actual != expected:
            raise RuntimeError(f"compaction wrote {actual} rows of {expected}")

    # Unlike a repartition, a rebalance splits a skewed day across multiple tasks and files.
    sorted_orders = orders.hint("rebalance", "event_date").sortWithinPartitions(
        "event_date", "event_ts"
    )
    table = VersionedTable(
        spark, lake.compacted_bronze, orders.schema, partition_by=["event_date"]
    )
    table.replace(sorted_orders, verify=verify_row_count)
    return table.read()


def build_order_id_sketches(
    spark: SparkSession, lake: Lake, days: DayRange | None = None
) -> DataFrame:
    """Store a mergeable sketch of each day's order IDs, and return all stored sketches.

    If ``days`` is given, only those days are recomputed and the other sketches are preserved.
    """
    sketches = daily_order_sketches(read_bronze(spark, lake, days))
    table = VersionedTable(
        spark, lake.data("silver/daily_order_sketches"), sketches.schema
    )
    if days:
        table.upsert(sketches, ["event_date"])
    else:
        table.replace(sketches)
    return table.read()


def replay_into_bronze(
    spark: SparkSession, lake: Lake, messages: DataFrame
) -> DataFrame:
    """Append and return the orders in ``messages`` missing from bronze after a lost checkpoint.

    Messages without an order ID can't be matched against bronze, so each is quarantined once in
    its raw form. Archived orders are not re-added.
    """
    is_missing_id = F.isnull("order_id")
    raw_cols = {
        name: F.when(is_missing_id, F.col(name)) for name in ("msg_key", "msg_value")
    }
    decoded = materialize(
        decode_orders(messages, keep=MESSAGE.names).withColumns(raw_cols), "decoded"
    )
    delivery_path = DeliveryFolder(
        spark, resolve_live_generation(spark, lake).replayed_bronze
    ).add(
        with_event_date(find_missing_orders(read_order_history(spark, lake), decoded)),
        ["event_date"],
    )
    quarantine_path = lake.data("quarantine/unidentified_messages")
    unidentified = decoded.filter(is_missing_id)
    if files.exists(spark, quarantine_path):
        quarantined = read_parquet(spark, quarantine_path, POSITION)
        unidentified = unidentified.join(quarantined, POSITION.names, "left_anti")
    DeliveryFolder(spark, quarantine_path).add(unidentified.select(*MESSAGE.names))
    return read_parquet(spark, delivery_path, BRONZE)
