"""The main streaming job, which ingests the order topic into bronze and silver."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import timedelta
from enum import StrEnum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillflow import files
from tillflow.config import BadParameter, Settings
from tillflow.lake import Lake
from tillflow.operators.kpis import with_event_date
from tillflow.operators.lateness import filter_plausible_timestamps
from tillflow.operators.messages import decode_orders
from tillflow.schemas import BRONZE, BRONZE_BY_DAY, EMPTY_SCHEMA, ORDER, build_schema
from tillflow.session import overridden_settings
from tillflow.sources.generations import (
    resolve_live_generation,
    resolve_stream_generation,
)
from tillflow.sources.layers import stream_bronze
from tillflow.sources.topics import Start, Topic, open_topic
from tillflow.streaming.outputs import (
    BACKLOG_TRIGGER,
    LIVE_TRIGGER,
    Output,
    Pace,
    await_all,
    await_first,
    use_small_state_settings,
    stopped_on_failure,
)
from tillflow.streaming.windows import aggregate_revenue_by_minute

BRONZE_CHECKPOINT = "bronze_orders"
SILVER_CHECKPOINT = "minute_metrics"

# Without AQE skew handling, rebalancing by date would send all of today's orders to one task.
_SKEW_SPLIT_CONFIG = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.streaming.stateless.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
}


class SilverSource(StrEnum):
    """The source of the silver stream. The checkpoint depends on it, so a lake can't switch."""

    # Lowest latency and independent of bronze, at the cost of decoding every message twice.
    TOPIC = "topic"
    # Reads two Parquet columns instead of JSON. Each batch lists bronze, so it suits large batches.
    BRONZE = "bronze"


@dataclass(frozen=True)
class SilverInput:
    """Input configuration for the silver stream.

    Attributes:
        max_clock_lead: If set, drop orders whose event time is ahead of their broker timestamp by
            more than this. One such order would otherwise advance the watermark, and all stores'
            orders would be dropped as late until event time caught up. Bronze keeps them either way.
    """

    source: SilverSource = SilverSource.TOPIC
    max_clock_lead: timedelta | None = None

    def __post_init__(self) -> None:
        if (
            SilverSource(self.source) is SilverSource.BRONZE
            and self.max_clock_lead is not None
        ):
            raise BadParameter(
                "bronze has no arrival times to check the tills' clocks against"
            )


FROM_TOPIC = SilverInput(SilverSource.TOPIC)
FROM_BRONZE = SilverInput(SilverSource.BRONZE)


def stream_topic(topic: Topic, lake: Lake, start: Start = Start.LATEST) -> DataFrame:
    """Stream the topic for the lake's bronze and silver. ``start`` applies to the first run."""
    return topic.stream(lake.checkpoint(BRONZE_CHECKPOINT), start)


def start_bronze(
    messages: DataFrame,
    lake: Lake,
    pace: Pace = BACKLOG_TRIGGER,
    *,
    few_files: bool | None = None,
    added_fields: StructType = EMPTY_SCHEMA,
) -> StreamingQuery:
    """Append a typed row to bronze for every message, including malformed and duplicate ones.

    Each task writes one file per event date it sees, so late orders produce many small files.
    ``few_files`` first rebalances each batch by date, at the cost of a shuffle. It defaults to
    ``pace.continuous`` and can be changed between runs.

    ``added_fields`` are extra message fields to store from this run on. The checkpoint and existing
    files are unchanged, and ``read_bronze_with_added_fields`` reads old and new files as one table.
    """
    if conflicting_columns := {name.lower() for name in added_fields.names} & set(
        BRONZE_BY_DAY.names
    ):
        raise BadParameter(
            f"bronze already has {', '.join(sorted(conflicting_columns))}"
        )
    lake = resolve_live_generation(messages.sparkSession, lake)
    if files.glob_exists(messages.sparkSession, f"{lake.bronze}/*.parquet"):
        # Once a directory has partitions, Spark's readers ignore data files at its top level.
        raise BadParameter(
            f"{lake.bronze} isn't partitioned by day; stream into a new data root that adopts it"
        )
    output = Output(lake.bronze, lake.checkpoint(BRONZE_CHECKPOINT), pace)
    columns = BRONZE.names + added_fields.names
    payload_schema = build_schema(ORDER, added_fields)
    orders = with_event_date(
        decode_orders(messages, columns, known_fields=payload_schema)
    )
    if not (pace.continuous if few_files is None else few_files):
        return output.append(orders, partition_by=["event_date"])
    with overridden_settings(messages.sparkSession, _SKEW_SPLIT_CONFIG):
        return output.append(
            orders.hint("rebalance", "event_date"), partition_by=["event_date"]
        )


def start_silver(
    messages: DataFrame,
    lake: Lake,
    pace: Pace = BACKLOG_TRIGGER,
    silver: SilverInput = FROM_TOPIC,
) -> StreamingQuery:
    """Append each one-minute window's revenue to silver once the watermark passes it."""
    source = messages
    if silver.source == SilverSource.BRONZE:
        lake = resolve_stream_generation(
            messages.sparkSession, lake, lake.checkpoint(SILVER_CHECKPOINT)
        )
        source = stream_bronze(messages.sparkSession, lake.bronze)
    elif silver.max_clock_lead is not None:
        source = filter_plausible_timestamps(
            messages, ["total_price"], silver.max_clock_lead
        )
    output = Output(lake.silver, lake.checkpoint(SILVER_CHECKPOINT), pace)
    with use_small_state_settings(messages.sparkSession):
        return output.append(aggregate_revenue_by_minute(source))


def start_bronze_and_silver(
    messages: DataFrame,
    lake: Lake,
    pace: Pace = BACKLOG_TRIGGER,
    silver: SilverInput = FROM_TOPIC,
    *,
    few_files: bool | None = None,
    added_fields: StructType = EMPTY_SCHEMA,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the bronze and silver queries, each with its own checkpoint."""
    bronze_query = start_bronze(
        messages, lake, pace, few_files=few_files, added_fields=added_fields
    )
    with stopped_on_failure(bronze_query):
        if silver.source == SilverSource.BRONZE and not pace.continuous:
            # A backlog run only processes data available at startup, so bronze must finish first.
            bronze_query.awaitTermination()
        return bronze_query, start_silver(messages, lake, pace, silver)


def run_order_stream(
    spark: SparkSession,
    settings: Settings | None = None,
    *,
    start: Start = Start.LATEST,
    pace: Pace = LIVE_TRIGGER,
    silver: SilverInput = FROM_TOPIC,
    few_files: bool | None = None,
    added_fields: StructType = EMPTY_SCHEMA,
    kafka_options: Mapping[str, str] | None = None,
) -> None:
    """Ingest the order topic into bronze and silver.

    If ``pace.continuous`` is set, run until either query stops or fails. Otherwise, run until the
    backlog is processed.
    """
    settings = settings or Settings()
    lake = Lake(settings.data_root)
    topic = open_topic(spark, settings.brokers, settings.topic, kafka_options)
    messages = stream_topic(topic, lake, start)
    await_termination = await_first if pace.continuous else await_all
    queries = start_bronze_and_silver(
        messages, lake, pace, silver, few_files=few_files, added_fields=added_fields
    )
    await_termination(*queries)
