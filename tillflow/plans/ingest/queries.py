"""Publish orders and stream a recorded topic into bronze, silver and their variants."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tillflow.config import Settings
from tillflow.functions.times import (
    MINUTE,
    floor_timestamp,
    timestamp_literal,
    shift_timestamp,
)
from tillflow.jobs.bronze import replay_into_bronze
from tillflow.jobs.send import send_orders
from tillflow.lake import Lake
from tillflow.operators.kpis import totals_by_event_date
from tillflow.operators.messages import decode_orders
from tillflow.plans.workspace import (
    create_empty_lake,
    create_empty_topic,
    create_lake_from_tables,
    create_output,
)
from tillflow.schemas import POSITION, build_schema
from tillflow.sources.layers import (
    read_bronze,
    read_silver,
    read_bronze_with_added_fields,
)
from tillflow.sources.parquet import read_parquet
from tillflow.sources.tables import Tables
from tillflow.sources.topics import FOLDER_SCHEME, Start, Topic
from tillflow.streaming import ingest, validation
from tillflow.streaming.current_orders import CurrentOrdersTable, start_current_orders
from tillflow.streaming.first_arrivals import (
    FIRST_ARRIVALS_SCHEMA,
    start_first_arrivals,
)
from tillflow.streaming.late_orders import LATE_ORDERS_SCHEMA, start_late_order_capture
from tillflow.streaming.open_minutes import read_silver_with_open_minutes
from tillflow.streaming.outputs import (
    BACKLOG_TRIGGER,
    LIVE_TRIGGER,
    await_all,
    stopped_on_failure,
)
from tillflow.streaming.replay import replay, replay_by_day


def encode_order_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price the pending orders, publish them to a topic and return the messages read back."""
    tables = Tables(spark, tables_dir)
    topic = create_empty_topic(spark)
    send_orders(tables.pending_orders(), tables.products(), topic)
    fields = ["order_id", "unit_price", "total_price", "event_time"]
    raw_cols = ["msg_key", "msg_value"]
    sent_orders = decode_orders(topic.read(), fields, keep=raw_cols)
    return sent_orders.select(
        *fields, *(F.col(name).cast("string") for name in raw_cols)
    )


def pending_orders_to_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish and ingest the pending orders as a producer-to-consumer round-trip check."""
    tables = Tables(spark, tables_dir)
    topic = create_empty_topic(spark)
    lake = create_empty_lake(spark)
    send_orders(tables.pending_orders(), tables.products(), topic)
    await_all(
        ingest.start_bronze(ingest.stream_topic(topic, lake, Start.EARLIEST), lake)
    )
    return read_bronze(spark, lake)


def stream_orders_to_bronze_and_silver(
    spark: SparkSession, tables_dir: str
) -> DataFrame:
    """Run the streaming job over the whole topic and compare bronze and silver by minute."""
    lake = create_empty_lake(spark)
    settings = Settings(lake.root, FOLDER_SCHEME + tables_dir, "order_messages.parquet")
    ingest.run_order_stream(
        spark,
        settings,
        start=Start.EARLIEST,
        pace=BACKLOG_TRIGGER,
        silver=ingest.FROM_BRONZE,
    )
    return _compare_layers_by_minute(spark, lake)


def stream_orders_live_broker(
    spark: SparkSession, tables_dir: str, topic: Topic | None = None
) -> DataFrame:
    """Run the streaming job while messages arrive, then compare bronze and silver by minute.

    The job subscribes to ``topic`` at the latest offsets and runs micro-batches as fast as it can.
    The recorded messages are then published to that topic, and the job stops once it has caught up.
    Pass a dedicated ``KafkaTopic`` to test a broker; the default is a new directory-backed topic.
    """
    lake = create_empty_lake(spark)
    topic = topic or create_empty_topic(spark)
    queries = ingest.start_bronze_and_silver(
        ingest.stream_topic(topic, lake), lake, LIVE_TRIGGER
    )

    def process_all_available() -> None:
        for query in queries:
            query.processAllAvailable()

    with stopped_on_failure(*queries):
        # A query resolves its starting offsets in its first trigger, which must run before sending.
        process_all_available()
        topic.send(Tables(spark, tables_dir).messages())
        process_all_available()
    for query in queries:
        query.stop()
    return _compare_layers_by_minute(spark, lake)


def stream_bronze_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the topic into bronze, restarting the stream after each day, and return bronze."""
    lake = create_empty_lake(spark)
    topic = create_empty_topic(spark)
    messages = ingest.stream_topic(topic, lake, Start.EARLIEST)
    for _ in replay_by_day(Tables(spark, tables_dir).messages(), topic):
        await_all(ingest.start_bronze(messages, lake))
    return read_bronze(spark, lake)


def stream_bronze_schema_upgrade(
    spark: SparkSession,
    tables_dir: str,
    field_name: str = "channel",
    field_type: str = "string",
    upgraded_at: datetime = datetime(2025, 9, 4, tzinfo=UTC),
) -> DataFrame:
    """Restart the bronze stream from its checkpoint with a new schema field and return bronze."""
    lake = create_empty_lake(spark)
    topic = create_empty_topic(spark)
    added_fields = build_schema(**{field_name: DataType.fromDDL(field_type)})
    messages = ingest.stream_topic(topic, lake, Start.EARLIEST)
    phase = (F.col("broker_ts") >= timestamp_literal(upgraded_at)).cast("int")
    for is_upgraded in replay(
        Tables(spark, tables_dir).messages(), topic, phase, parts=range(2)
    ):
        fields = added_fields if is_upgraded else build_schema()
        await_all(ingest.start_bronze(messages, lake, added_fields=fields))
    return read_bronze_with_added_fields(spark, lake, added_fields)


def stream_silver_with_late_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and return silver from messages that include late arrivals, restarting each day."""
    return _build_silver_by_day(Tables(spark, tables_dir).messages(), ingest.FROM_TOPIC)


def stream_silver_with_clock_guard(
    spark: SparkSession, tables_dir: str, max_clock_lead: timedelta = MINUTE
) -> DataFrame:
    """Build and return silver day by day, keeping fast till clocks from advancing the watermark."""
    tables = Tables(spark, tables_dir)
    recorded_messages = tables.messages().union(tables.fast_clock_messages())
    return _build_silver_by_day(
        recorded_messages, ingest.SilverInput(max_clock_lead=max_clock_lead)
    )


def stream_silver_with_open_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build silver and return it with the open minute windows still held in the state store."""
    lake = create_empty_lake(spark)
    await_all(ingest.start_silver(Tables(spark, tables_dir).message_backlog(), lake))
    return read_silver_with_open_minutes(spark, lake)


def stream_start_from_latest(
    spark: SparkSession,
    tables_dir: str,
    first_start: datetime = datetime(2025, 9, 3, tzinfo=UTC),
    stop: datetime = datetime(2025, 9, 4, tzinfo=UTC),
) -> DataFrame:
    """Start at the latest offsets, stop, resume without a gap and return daily bronze totals."""
    lake = create_empty_lake(spark)
    topic = create_empty_topic(spark)
    broker_ts = F.col("broker_ts")
    phase = (
        F.when(broker_ts < timestamp_literal(first_start), 0)
        .when(broker_ts < timestamp_literal(stop), 1)
        .otherwise(2)
    )
    replay_phases = replay(
        Tables(spark, tables_dir).messages(), topic, phase, parts=range(3)
    )
    next(replay_phases)
    # The first start pins the starting offsets. Later runs also request the latest, but resume.
    ingest.stream_topic(topic, lake, Start.LATEST)
    for _ in replay_phases:
        await_all(
            ingest.start_bronze(ingest.stream_topic(topic, lake, Start.LATEST), lake)
        )
    return totals_by_event_date(read_bronze(spark, lake))


def stream_validated_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream valid orders to bronze, quarantine the rest and return each message's outcome."""
    sink = create_output(spark, "bronze/validated_orders")
    messages = Tables(spark, tables_dir).message_backlog()
    await_all(validation.start_validated_ingest(messages, sink))
    id_cols = [*POSITION.names, "order_id"]
    accepted = validation.read_accepted(spark, sink.path).select(
        *id_cols, F.lit("accepted")
    )
    rejected = validation.read_quarantine(spark, sink.path).select(*id_cols, "reason")
    return accepted.union(rejected).toDF(*id_cols, "outcome")


def stream_deduplicated_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicate the stream across daily restarts and return the first message of each order."""
    sink = create_output(spark, "curated/first_arrivals")
    topic = create_empty_topic(spark)
    messages = topic.stream(sink.checkpoint, Start.EARLIEST)
    for _ in replay_by_day(Tables(spark, tables_dir).messages(), topic):
        await_all(start_first_arrivals(messages, sink))
    return read_parquet(spark, sink.path, FIRST_ARRIVALS_SCHEMA)


def stream_late_order_capture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Capture and return the late messages that silver drops when the topic is replayed by day."""
    sink = create_output(spark, "quarantine/late_orders")
    topic = create_empty_topic(spark)
    messages = topic.stream(sink.checkpoint, Start.EARLIEST)
    for _ in replay_by_day(Tables(spark, tables_dir).messages(), topic):
        await_all(start_late_order_capture(messages, sink))
    return read_parquet(spark, sink.path, LATE_ORDERS_SCHEMA)


def stream_upsert_current_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bootstrap the current orders table from bronze, upsert the topic and return the table."""
    tables = Tables(spark, tables_dir)
    sink = create_output(spark, "curated/current_orders")
    await_all(start_current_orders(tables.message_backlog(), tables.orders(), sink))
    return CurrentOrdersTable(spark, sink.path).read()


def replay_topic_into_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the whole topic, append the orders missing from bronze and return the added rows."""
    messages = Tables(spark, tables_dir).messages()
    return replay_into_bronze(
        spark, create_lake_from_tables(spark, tables_dir), messages
    )


def _build_silver_by_day(
    recorded_messages: DataFrame, silver: ingest.SilverInput
) -> DataFrame:
    spark = recorded_messages.sparkSession
    lake = create_empty_lake(spark)
    topic = create_empty_topic(spark)
    messages = ingest.stream_topic(topic, lake, Start.EARLIEST)
    for _ in replay_by_day(recorded_messages, topic):
        await_all(ingest.start_silver(messages, lake, silver=silver))
    return read_silver(spark, lake)


def _compare_layers_by_minute(spark: SparkSession, lake: Lake) -> DataFrame:
    """Left-join per-minute bronze row counts, including the null minute, to silver's metrics."""
    bronze_counts = (
        read_bronze(spark, lake)
        .groupBy(floor_timestamp("event_ts", MINUTE).alias("minute_start"))
        .agg(F.count("*").alias("bronze_rows"))
    )
    return bronze_counts.join(read_silver(spark, lake), "minute_start", "left").select(
        "minute_start",
        shift_timestamp("minute_start", MINUTE).alias("minute_end"),
        "bronze_rows",
        F.isnotnull("minute_end").alias("in_silver"),
        "revenue",
    )
