"""Readers for a lake's bronze and silver layers. Only committed rows are returned."""

from __future__ import annotations

import zlib
from collections.abc import Collection
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructType

from tillflow import files
from tillflow.config import BadParameter, DayRange
from tillflow.functions.times import utc_day, within_days
from tillflow.lake import Lake
from tillflow.schemas import (
    BRONZE,
    BRONZE_BY_DAY,
    MINUTE_METRICS,
    EMPTY_SCHEMA,
    build_schema,
)
from tillflow.sinks.tables import VersionedTable, Version
from tillflow.sources.generations import (
    list_archive_parts,
    resolve_live_generation,
    resolve_stream_generation,
)
from tillflow.sources.parquet import create_empty_df, read_parquet, stream_parquet

_REPLAYED_BRONZE_SCHEMA = build_schema(
    BRONZE, delivery=LongType(), event_date=DateType()
)


def _get_adopted_version(spark: SparkSession, lake: Lake) -> Version | None:
    if lake.adopted_bronze is None:
        return None
    path = files.qualify_path(spark, lake.adopted_bronze)
    return VersionedTable(spark, path, BRONZE_BY_DAY).live() or Version(0, path)


def list_bronze_folders(spark: SparkSession, lake: Lake) -> list[str]:
    """List the bronze data directories. Raises ``FileNotFoundError`` if there are none."""
    lake = resolve_live_generation(spark, lake)
    folders = [
        path
        for path in (lake.bronze, lake.replayed_bronze)
        if files.exists(spark, path)
    ]
    if adopted_version := _get_adopted_version(spark, lake):
        folders.append(adopted_version.folder)
    if not folders:
        raise FileNotFoundError(f"there is no bronze layer at {lake.bronze}")
    return folders


def read_bronze(
    spark: SparkSession, lake: Lake, days: DayRange | None = None
) -> DataFrame:
    """Read streamed, replayed and adopted orders from bronze.

    If ``days`` is given, read only those days and include their archived orders.
    """
    if days is not None:
        return read_bronze_days(spark, lake, days.days())
    return _read_all_bronze(spark, lake, BRONZE)


def read_bronze_with_added_fields(
    spark: SparkSession, lake: Lake, added_fields: StructType
) -> DataFrame:
    """Read all of bronze with its schema extended by ``added_fields``, null in older rows."""
    return _read_all_bronze(spark, lake, build_schema(BRONZE, added_fields))


def read_archive(
    spark: SparkSession, lake: Lake, added_fields: StructType = EMPTY_SCHEMA
) -> DataFrame:
    """Read the orders that have aged out of bronze. The result is empty if there is no archive."""
    schema = build_schema(BRONZE, added_fields)
    dfs = (
        read_parquet(spark, folder, schema)
        for folder in _list_archive_folders(spark, lake)
    )
    return reduce(DataFrame.union, dfs, create_empty_df(spark, schema))


def read_order_history(
    spark: SparkSession, lake: Lake, days: DayRange | None = None
) -> DataFrame:
    """Read orders from both bronze and the archive, optionally filtered to ``days``."""
    orders = read_bronze(spark, lake, days)
    return orders.union(read_archive(spark, lake)) if days is None else orders


def _list_archive_folders(spark: SparkSession, lake: Lake) -> list[str]:
    return [f"{lake.archive}/{part}" for part in list_archive_parts(spark, lake)]


def _read_all_bronze(spark: SparkSession, lake: Lake, schema: StructType) -> DataFrame:
    dfs = (
        read_parquet(spark, folder, schema)
        for folder in list_bronze_folders(spark, lake)
    )
    return reduce(DataFrame.union, dfs)


def has_day_partitions(spark: SparkSession, folder: str) -> bool:
    """Return whether a bronze directory, or each delivery in it, has ``event_date`` partitions."""
    return files.glob_exists(spark, f"{folder}/{{event_date=*,delivery=*}}")


def read_bronze_days(
    spark: SparkSession, lake: Lake, days: Collection[date]
) -> DataFrame:
    """Read orders for the given UTC days, pruning other days' partitions and row groups."""
    return _read_days(
        spark,
        list_bronze_folders(spark, lake) + _list_archive_folders(spark, lake),
        days,
    )


def read_adopted_days(
    spark: SparkSession, lake: Lake, days: Collection[date]
) -> DataFrame:
    """Read only the adopted and archived subset of ``read_bronze_days``."""
    return _read_days(
        spark,
        [_get_adopted_version(spark, lake).folder, *_list_archive_folders(spark, lake)],
        days,
    )


def _read_days(
    spark: SparkSession, folders: list[str], days: Collection[date]
) -> DataFrame:
    day_range = DayRange(min(days), max(days))
    partition_filter = F.col("event_date").between(day_range.first, day_range.last)
    event_time_filter = within_days("event_ts", day_range)
    if len(set(days)) < len(day_range):
        partition_filter = F.col("event_date").isin(*days)
        event_time_filter &= utc_day("event_ts").isin(*days)

    def read_folder(folder: str) -> DataFrame:
        # In unpartitioned directories event_date is null, so filter on event time alone.
        predicate = (
            partition_filter & event_time_filter
            if has_day_partitions(spark, folder)
            else event_time_filter
        )
        return (
            read_parquet(spark, folder, BRONZE_BY_DAY)
            .filter(predicate)
            .select(*BRONZE.names)
        )

    return reduce(DataFrame.union, map(read_folder, folders))


def stream_bronze(
    spark: SparkSession, folder: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream orders from a bronze directory."""
    return stream_parquet(spark, folder, BRONZE_BY_DAY, max_files_per_trigger).select(
        *BRONZE.names
    )


def stream_bronze_additions(spark: SparkSession, lake: Lake) -> DataFrame:
    """Stream all orders appended to bronze by the ingest stream or by a replay."""
    lake = resolve_live_generation(spark, lake)
    for missing_folder in {lake.bronze, lake.replayed_bronze} - set(
        list_bronze_folders(spark, lake)
    ):
        files.create_directory(spark, missing_folder)
    replayed_orders = stream_parquet(
        spark, lake.replayed_bronze, _REPLAYED_BRONZE_SCHEMA
    )
    return stream_bronze(spark, lake.bronze).union(
        replayed_orders.select(*BRONZE.names)
    )


def stream_all_bronze(spark: SparkSession, lake: Lake, checkpoint: str) -> DataFrame:
    """Stream the rows that ``read_bronze`` returns, plus any appended later.

    The file source tracks files by path, so it would reprocess moved or compacted orders as new.
    ``checkpoint`` is therefore pinned to the adopted bronze version it was created against.
    """
    lake = resolve_stream_generation(spark, lake, checkpoint)
    additions = stream_bronze_additions(spark, lake)
    adopted_version = _get_adopted_version(spark, lake)
    orders = (
        additions.union(stream_bronze(spark, adopted_version.folder))
        if adopted_version
        else additions
    )
    fingerprint = (
        zlib.crc32(f"{adopted_version.number} {adopted_version.folder}".encode())
        if adopted_version
        else 0
    )
    if (
        files.get_or_create_numbered_marker(
            spark, checkpoint, "adopted_bronze_", fingerprint
        )
        != fingerprint
    ):
        raise BadParameter(
            f"the adopted bronze has changed since {checkpoint} began; use a new data root"
        )
    return orders


def read_silver(spark: SparkSession, lake: Lake) -> DataFrame:
    """Read the metrics for finalized one-minute windows from silver."""
    return read_parquet(spark, lake.silver, MINUTE_METRICS)
