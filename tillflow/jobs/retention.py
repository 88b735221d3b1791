"""Bronze retention jobs: archive old orders and purge selected stores.

A run that finds matching rows writes the remaining rows as the next bronze generation. No files
are deleted: each run returns the folders the lake no longer reads, for their owner to delete. Stop
the order stream before running; it can resume from its checkpoint afterwards.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Collection, Sequence
from dataclasses import replace
from datetime import UTC, date, datetime, time
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillflow import files
from tillflow.config import BadParameter, parse_day
from tillflow.functions.times import timestamp_literal, utc_day
from tillflow.jobs.publish import TABLES, MinuteSource, Snapshot, publish_snapshot
from tillflow.lake import Lake
from tillflow.operators.kpis import daily_kpis, minute_revenue, with_event_date
from tillflow.schemas import BRONZE_BY_DAY, MINUTE_METRICS
from tillflow.sinks.gold import collect_gold_dates, write_gold_days
from tillflow.sinks.parquet import materialize, write_parquet
from tillflow.sources import generations
from tillflow.sources.layers import (
    list_bronze_folders,
    read_archive,
    read_bronze_with_added_fields,
)
from tillflow.sources.parquet import read_parquet

_COMMIT_LOG = "_spark_metadata"
_EMPTY_BATCH_LOG_ENTRY = b"v1"


class PurgeResult(NamedTuple):
    removed: DataFrame
    snapshot: Snapshot
    retired_folders: list[str]


def archive_bronze(spark: SparkSession, lake: Lake, cutoff: str | date) -> list[str]:
    """Archive orders before the UTC date ``cutoff`` and return the retired folders.

    Orders with a null timestamp remain in bronze. The job is idempotent: rerunning it after a
    complete or partial run never loses or duplicates rows.
    """
    rewrite = _BronzeRewrite(spark, lake)
    is_expired = F.col("event_ts") < timestamp_literal(
        datetime.combine(parse_day(cutoff), time.min, UTC)
    )
    expired_orders = rewrite.bronze.filter(is_expired)
    if not expired_orders.isEmpty():
        retained_orders = rewrite.bronze.filter(~is_expired | F.isnull("event_ts"))
        rewrite.commit(
            retained_orders,
            [*rewrite.parts, rewrite.write_archive_part(expired_orders)],
        )
    return retired_folders(spark, lake)


def purge_stores(
    spark: SparkSession,
    lake: Lake,
    store_ids: Collection[str],
    day: str | date | None = None,
) -> PurgeResult:
    """Purge the stores' orders from bronze and the archive, restate affected days, and republish.

    The result's ``removed`` holds a ``removed_rows`` count for every ``event_date`` that had
    orders. ``day`` is the date of the minute extract. Aggregates are restated before rows are
    removed, so a retry after an interruption finds the same affected days. The streaming silver
    output is append-only and is left unchanged.
    """
    rewrite = _BronzeRewrite(spark, lake)
    should_purge = F.coalesce(F.col("store_id").isin(list(store_ids)), F.lit(False))
    orders = with_event_date(rewrite.bronze.union(rewrite.archive))
    removed_counts = orders.groupBy("event_date").agg(
        F.count_if(should_purge).alias("removed_rows")
    )
    removed_counts = materialize(removed_counts, "removed")
    affected_days = removed_counts.filter("removed_rows > 0").select("event_date")
    if not files.exists(spark, f"{lake.batch_minutes}/_SUCCESS"):
        write_parquet(minute_revenue(orders), lake.batch_minutes)
    if not affected_days.isEmpty():
        _recompute_aggregates(
            lake, orders.filter(~should_purge), affected_days.dropna()
        )
        parts = rewrite.parts
        if not rewrite.archive.filter(should_purge).isEmpty():
            parts = [rewrite.write_archive_part(rewrite.archive.filter(~should_purge))]
        rewrite.commit(rewrite.bronze.filter(~should_purge), parts)
    snapshot = publish_snapshot(spark, lake, day, MinuteSource.BATCH_MINUTES)
    idle_folders = [
        folder for name in TABLES for folder in getattr(snapshot, name).idle_folders()
    ]
    return PurgeResult(
        removed_counts, snapshot, retired_folders(spark, lake) + idle_folders
    )


def retired_folders(spark: SparkSession, lake: Lake) -> list[str]:
    """List the existing folders of previous generations and unreferenced archive parts."""
    live_generation = generations.resolve_live_generation(spark, lake).generation
    base_lake = replace(lake, generation=0)
    candidates = (
        [base_lake.bronze, base_lake.replayed_bronze, base_lake.adopted_bronze]
        if live_generation
        else []
    )
    candidates += [
        replace(lake, generation=number).generation_folder
        for number in range(1, live_generation)
    ]
    written_parts = set(files.list_names(spark, lake.archive, "part_"))
    orphaned_parts = sorted(
        written_parts - set(generations.list_archive_parts(spark, lake))
    )
    candidates += [f"{lake.archive}/{part}" for part in orphaned_parts]
    return [folder for folder in candidates if folder and files.exists(spark, folder)]


def _recompute_aggregates(lake: Lake, orders: DataFrame, days: DataFrame) -> None:
    """Recompute batch minute metrics and gold for ``days``. Days left empty report 0 orders."""
    orders = orders.join(days, "event_date", "semi")
    stored_metrics = read_parquet(
        orders.sparkSession, lake.batch_minutes, MINUTE_METRICS
    )
    unaffected = stored_metrics.join(
        days, utc_day("minute_start") == F.col("event_date"), "anti"
    )
    write_parquet(
        materialize(unaffected.union(minute_revenue(orders)), "minutes"),
        lake.batch_minutes,
    )
    dates = days.toDF("date")
    if gold_dates := collect_gold_dates(dates):
        kpis = dates.join(daily_kpis(orders), "date", "left").fillna(
            {"orders_count": 0}
        )
        write_gold_days(kpis, lake, gold_dates)


class _BronzeRewrite:
    """Reads the current bronze and archive data and commits the next generation."""

    def __init__(self, spark: SparkSession, lake: Lake) -> None:
        if consumer_checkpoints := generations.list_consumer_checkpoints(spark, lake):
            raise BadParameter(
                f"these streams read bronze and couldn't resume: {', '.join(consumer_checkpoints)}"
            )
        self._spark = spark
        self._lake = generations.resolve_live_generation(spark, lake)
        self._batches, self._deliveries = self._additions()
        added_fields = self._added_fields()
        self.bronze = read_bronze_with_added_fields(spark, lake, added_fields)
        self.archive = read_archive(spark, lake, added_fields)
        self.parts = generations.list_archive_parts(spark, lake)

    def write_archive_part(self, orders: DataFrame) -> str:
        """Write ``orders`` to a new archive part, visible only once a generation references it."""
        part = f"part_{uuid.uuid4().hex}"
        _write_by_day(orders, f"{self._lake.archive}/{part}")
        return part

    def commit(self, retained_orders: DataFrame, parts: Sequence[str]) -> None:
        """Replace bronze with ``retained_orders`` and the archive with ``parts`` in one rename."""
        spark, lake = self._spark, self._lake
        with files.staging_folder(spark, lake.data("bronze")) as staging:
            staged_generation = f"{staging}/generation"
            _write_by_day(
                retained_orders, f"{staged_generation}/{generations.KEPT_ORDERS}"
            )
            manifest = "\n".join(parts).encode()
            files.write_new_file(
                spark, f"{staged_generation}/{generations.ARCHIVE_PARTS}", manifest
            )
            # The stream must still see its batches as committed, even though their rows have moved.
            commit_log = (
                f"{staged_generation}/{posixpath.basename(lake.bronze)}/{_COMMIT_LOG}"
            )
            for batch in self._batches:
                files.write_new_file(
                    spark, f"{commit_log}/{batch}", _EMPTY_BATCH_LOG_ENTRY
                )
            if self._additions() != (self._batches, self._deliveries):
                raise BadParameter(
                    "bronze gained orders meanwhile; stop the stream and run again"
                )
            next_lake = replace(lake, generation=lake.generation + 1)
            files.move_folder(spark, staged_generation, next_lake.generation_folder)

    def _additions(self) -> tuple[set[str], set[str]]:
        """Return the names of the committed streaming batches and the replay deliveries."""
        batches = files.list_names(
            self._spark, f"{self._lake.bronze}/{_COMMIT_LOG}", "[0-9]"
        )
        deliveries = files.list_names(
            self._spark, self._lake.replayed_bronze, "delivery="
        )
        return set(batches), set(deliveries)

    def _added_fields(self) -> StructType:
        """Return the extra fields found in any bronze file, so the rewrite preserves them."""
        reader, fields = self._spark.read.option("mergeSchema", "true"), {}
        for folder in list_bronze_folders(self._spark, self._lake):
            if read_parquet(self._spark, folder, BRONZE_BY_DAY).inputFiles():
                fields |= {field.name: field for field in reader.parquet(folder).schema}
        base_columns = {*BRONZE_BY_DAY.names, "delivery"}
        return StructType(
            [field for name, field in fields.items() if name not in base_columns]
        )


def _write_by_day(orders: DataFrame, folder: str) -> None:
    rebalanced = with_event_date(orders).hint("rebalance", "event_date")
    write_parquet(rebalanced, folder, ["event_date"], mode="errorifexists")
