"""Sinks, triggers and helpers for starting and awaiting streaming queries."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillflow import files
from tillflow.config import BadParameter
from tillflow.functions.times import duration_text
from tillflow.lake import Lake
from tillflow.session import (
    PARQUET_DEFAULTS,
    default_settings,
    overridden_settings,
    is_local_mode,
)
from tillflow.sinks.parquet import write_once

BATCH_PREFIX = "batch_id="

_STREAMING = "org.apache.spark.sql.execution.streaming"
_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_PARTITIONS_PER_SMALL_STORE = 64

_STREAM_DEFAULTS = {
    **PARQUET_DEFAULTS,
    # Without this, all rows for a key are shuffled to one task before being merged into sessions.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    # A task that builds sketches for more windows than this falls back to sort-based aggregation.
    # Late orders alone can span more hours than Spark's default of 128.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
}

# Marker file that versions a checkpoint's state semantics, which Spark can't infer from the schema.
_STATE_FORMAT = "state_format_2"
# For state that is too large for the executors' heaps. Each batch uploads only a changelog.
ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Pace:
    """Trigger mode and micro-batch interval of a streaming query.

    Attributes:
        continuous: Whether the query runs until stopped. If false, it processes the available
            data, writes the windows that close as a result, and terminates.
        interval: Minimum time between micro-batches when ``continuous`` is true. Every batch adds
            files, so use an interval of minutes for a high-volume topic.
    """

    continuous: bool
    interval: timedelta = timedelta(0)

    def trigger(self) -> dict[str, str | bool]:
        if self.continuous:
            return {"processingTime": duration_text(self.interval)}
        return {"availableNow": True}


BACKLOG_TRIGGER = Pace(continuous=False)
LIVE_TRIGGER = Pace(continuous=True)


@dataclass(frozen=True)
class Output:
    """Output path, checkpoint location and trigger of a streaming query."""

    path: str
    checkpoint: str
    pace: Pace = BACKLOG_TRIGGER

    @classmethod
    def in_lake(cls, lake: Lake, name: str, pace: Pace = BACKLOG_TRIGGER) -> Output:
        """Create a sink at ``data/<name>`` in the lake, for a name like ``silver/city_minutes``."""
        return cls(lake.data(name), lake.checkpoint(name.rpartition("/")[2]), pace)

    def batch_path(self, batch_id: int) -> str:
        return f"{self.path}/{BATCH_PREFIX}{batch_id}"

    def append(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        settings: Mapping[str, str] | None = None,
    ) -> StreamingQuery:
        """Append ``df`` as Parquet. The file sink's commit log guarantees exactly-once output."""
        writer = df.writeStream.format("parquet").option("path", self.path)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        return self._start(df.sparkSession, writer, settings)

    def append_batches(
        self,
        df: DataFrame,
        transform: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
        mode: str = "append",
        settings: Mapping[str, str] | None = None,
    ) -> StreamingQuery:
        """Append each micro-batch after applying ``transform``, which may use batch-only operations.

        Each batch is written atomically to its own subdirectory, which a retry leaves unchanged.
        """
        files.create_directory(df.sparkSession, self.path)

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            write_once(transform(batch_df), self.batch_path(batch_id))

        return self.for_each_batch(df, write_batch, mode, settings)

    def for_each_batch(
        self,
        df: DataFrame,
        handler: Callable[[DataFrame, int], None],
        mode: str = "append",
        settings: Mapping[str, str] | None = None,
    ) -> StreamingQuery:
        """Call ``handler`` on each micro-batch. The last batch may be replayed after a failure."""
        writer = df.writeStream.outputMode(mode).foreachBatch(handler)
        return self._start(df.sparkSession, writer, settings)

    def _start(
        self,
        spark: SparkSession,
        writer: DataStreamWriter,
        settings: Mapping[str, str] | None,
    ) -> StreamingQuery:
        self._check_resumable(spark)
        check_state_format(spark, self.checkpoint)
        # The query name labels progress logs and metrics, and prevents a second writer to the path.
        writer = writer.queryName(self.path).option(
            "checkpointLocation", self.checkpoint
        )
        writer = writer.trigger(**self.pace.trigger())
        query_settings = {
            **_STREAM_DEFAULTS,
            **_get_single_machine_settings(spark),
            **(settings or {}),
        }
        # A query copies the session's settings at startup.
        with default_settings(spark, query_settings):
            return writer.start()

    def _check_resumable(self, spark: SparkSession) -> None:
        """Raise if the output contains batches but its checkpoint is missing.

        A new checkpoint restarts batch IDs at 0, which would skip or overwrite orders.
        """
        if files.exists(spark, f"{self.checkpoint}/offsets"):
            return
        batch_glob = f"{{_spark_metadata/[0-9]*,{BATCH_PREFIX}*,*/{BATCH_PREFIX}*}}"
        if files.glob_exists(spark, f"{self.path}/{batch_glob}"):
            raise BadParameter(
                f"{self.path} holds batches, but their checkpoint {self.checkpoint} is gone;"
                " restore it or use a new data root"
            )


def check_state_format(spark: SparkSession, checkpoint: str) -> None:
    """Reject state from an earlier release, whose window timestamps would be misinterpreted."""
    if not files.exists(spark, f"{checkpoint}/{_STATE_FORMAT}"):
        if files.exists(spark, f"{checkpoint}/state"):
            raise BadParameter(
                f"{checkpoint} holds state of an older format; use a new data root"
            )
        files.create_marker_file(spark, f"{checkpoint}/{_STATE_FORMAT}")


def _get_single_machine_settings(spark: SparkSession) -> dict[str, str]:
    """Return local-mode settings that use one state store per core instead of the default 200."""
    if not is_local_mode(spark):
        return {}
    return {_SHUFFLE_PARTITIONS: str(spark.sparkContext.defaultParallelism)}


def use_small_state_settings(spark: SparkSession) -> AbstractContextManager:
    """Temporarily reduce shuffle partitions to start a query with one state row per minute or day.

    Every state store writes a file in every batch, even if it is empty. A partition count sized for
    the order volume would produce thousands of files for a handful of open minutes.
    """
    num_partitions = max(
        2, int(spark.conf.get(_SHUFFLE_PARTITIONS)) // _PARTITIONS_PER_SMALL_STORE
    )
    return overridden_settings(spark, {_SHUFFLE_PARTITIONS: str(num_partitions)})


@contextmanager
def stopped_on_failure(*queries: StreamingQuery) -> Iterator[None]:
    """Stop all ``queries`` if the block raises an exception or is interrupted."""
    try:
        yield
    except BaseException:
        for query in queries:
            query.stop()
        raise


def await_all(*queries: StreamingQuery) -> None:
    """Wait until every query has processed its backlog and terminated."""
    with stopped_on_failure(*queries):
        for query in queries:
            query.awaitTermination()


def await_first(*queries: StreamingQuery) -> None:
    """Wait until any query ends or fails, then stop the rest to avoid a partially running job."""
    with stopped_on_failure(*queries):
        while not any(query.awaitTermination(timeout=1) for query in queries):
            continue
    for query in queries:
        query.stop()
