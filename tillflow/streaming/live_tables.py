"""Small tables maintained by streaming queries: daily KPIs, minute metrics, store status, delays.

Running aggregates are held in Spark's checkpointed state, and each micro-batch overwrites the
stored values instead of incrementing them. Reprocessing a batch is therefore idempotent.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)

from tillflow.functions.times import SECOND, arrival_delay, to_micros, shift_timestamp
from tillflow.operators.kpis import daily_kpis, minute_revenue
from tillflow.operators.lookups import join_lookup
from tillflow.operators.messages import decode_orders, decode_timed_orders
from tillflow.operators.sketches import QUANTILE_ACCURACY
from tillflow.schemas import ARRIVAL, DAILY_KPIS, MINUTE_METRICS, build_schema
from tillflow.session import cached
from tillflow.sinks.day_files import DailyParquetFiles
from tillflow.sinks.tables import VersionedTable
from tillflow.streaming.outputs import (
    ROCKSDB_STATE_CONFIG,
    Output,
    use_small_state_settings,
)

STORE_STATUS_SCHEMA = build_schema(
    store_id=StringType(),
    message_count=LongType(),
    last_seen=TimestampType(),
    last_order_id=StringType(),
    last_event_ts=TimestampType(),
    is_silent=BooleanType(),
)
HOURLY_DELAYS_SCHEMA = build_schema(
    hour_start=TimestampType(),
    message_count=LongType(),
    p50_seconds=DoubleType(),
    p95_seconds=DoubleType(),
    p99_seconds=DoubleType(),
)


def get_minute_metrics_table(spark: SparkSession, path: str) -> DailyParquetFiles:
    """Return the table that ``start_minute_metrics`` maintains at ``path``."""
    return DailyParquetFiles(spark, path, MINUTE_METRICS, "minute_start")


def _start_upserts(
    updates: DataFrame,
    output: Output,
    schema: StructType,
    key_column: str,
    settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        VersionedTable(batch_df.sparkSession, output.path, schema).upsert(
            batch_df, [key_column]
        )

    with use_small_state_settings(updates.sparkSession):
        return output.for_each_batch(updates, upsert_batch, "update", settings)


def start_daily_kpis(orders: DataFrame, output: Output) -> StreamingQuery:
    """Start a query that upserts daily KPIs from a stream of bronze rows.

    There is no watermark, so late rows are always counted. The state holds one row per day.
    """
    return _start_upserts(daily_kpis(orders), output, DAILY_KPIS, "date")


def start_minute_metrics(orders: DataFrame, output: Output) -> StreamingQuery:
    """Start a query that upserts per-minute revenue from a stream of bronze rows.

    Unlike silver, it includes the latest minutes and updates earlier ones for late orders. Unlike
    the batch job, it reads each order only once. The state grows by half a million rows a year and
    is stored on disk. Each micro-batch rewrites only the affected days.
    """

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        get_minute_metrics_table(batch_df.sparkSession, output.path).upsert(batch_df)

    with use_small_state_settings(orders.sparkSession):
        return output.for_each_batch(
            minute_revenue(orders), upsert_batch, "update", ROCKSDB_STATE_CONFIG
        )


def start_hourly_delays(messages: DataFrame, output: Output) -> StreamingQuery:
    """Start a query that upserts approximate delay percentiles per hour of broker arrival.

    There is no watermark, so no message is dropped as late. The state holds one bounded-size
    quantile sketch per hour and is stored on disk.
    """
    percentiles = (50, 95, 99)
    delay_seconds = arrival_delay() / to_micros(SECOND)
    quantiles = F.percentile_approx(
        delay_seconds, [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    hourly_delays = (
        decode_timed_orders(messages, keep=["broker_ts"])
        .groupBy(F.window("broker_ts", "1 hour").alias("hour"))
        .agg(
            F.count("*").alias("message_count"),
            *(
                quantiles[index].alias(f"p{p}_seconds")
                for index, p in enumerate(percentiles)
            ),
        )
        .withColumn("hour_start", F.col("hour.start"))
    )
    return _start_upserts(
        hourly_delays, output, HOURLY_DELAYS_SCHEMA, "hour_start", ROCKSDB_STATE_CONFIG
    )


def start_store_status(
    messages: DataFrame,
    stores: DataFrame,
    output: Output,
    inactivity_threshold: timedelta = timedelta(minutes=30),
) -> StreamingQuery:
    """Start a query that tracks each known store's latest message and whether it is inactive.

    Inactivity is measured against the topic's latest message rather than wall-clock time, so a
    stream that is processing a backlog raises no false alarms.
    """
    store_ids = stores.select("store_id")
    orders = decode_orders(
        messages, ["store_id", "order_id", "event_ts"], keep=ARRIVAL.names
    )
    # Group messages without a known store under a null key, so the store list bounds the state.
    store_activity = (
        join_lookup(
            orders, store_ids.withColumn("known_id", F.col("store_id")), "store_id"
        )
        .groupBy(F.col("known_id").alias("store_id"))
        .agg(
            F.count("*").alias("messages"),
            F.max(F.struct(*ARRIVAL.names, "order_id", "event_ts")).alias("last"),
        )
    )

    def overwrite_status(batch_df: DataFrame, _batch_id: int) -> None:
        cutoff_ts = shift_timestamp(
            batch_df.agg(F.max("last.broker_ts")).scalar(), -inactivity_threshold
        )
        status_df = batch_df.join(store_ids, "store_id", "right").select(
            "store_id",
            F.zeroifnull("messages").alias("message_count"),
            F.col("last.broker_ts").alias("last_seen"),
            F.col("last.order_id").alias("last_order_id"),
            F.col("last.event_ts").alias("last_event_ts"),
            F.coalesce(F.col("last.broker_ts") < cutoff_ts, F.lit(True)).alias(
                "is_silent"
            ),
        )
        with cached(batch_df):
            # Every state store partition must be evaluated, even if the join needs none of its rows.
            batch_df.count()
            VersionedTable(
                batch_df.sparkSession, output.path, STORE_STATUS_SCHEMA
            ).replace(status_df)

    return output.for_each_batch(store_activity, overwrite_status, mode="complete")
