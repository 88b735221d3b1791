"""Incremental gold refresh that rewrites only the days affected by new or late orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType

from tillflow.config import BadParameter
from tillflow.functions.money import sum_dollars
from tillflow.lake import Lake
from tillflow.operators.kpis import daily_kpis
from tillflow.schemas import DAILY_KPIS, build_schema
from tillflow.session import cached
from tillflow.sinks.gold import (
    to_gold_format,
    collect_gold_dates,
    is_valid_gold_date,
    write_gold_days,
)
from tillflow.sinks.tables import VersionedTable
from tillflow.sources.generations import resolve_stream_generation
from tillflow.sources.layers import read_adopted_days, stream_bronze_additions
from tillflow.streaming.outputs import BACKLOG_TRIGGER, Output, Pace

_CHECKPOINT = "gold_refresh"
_TOTALS_SCHEMA = build_schema(DAILY_KPIS, added_orders=LongType())


def start_gold_refresh(
    spark: SparkSession, lake: Lake, pace: Pace = BACKLOG_TRIGGER
) -> StreamingQuery:
    """Stream from bronze and rewrite gold for each day that receives new rows.

    Each order is read once. Daily running totals are stored in the checkpoint and versioned by
    batch id, so a retried batch isn't double-counted. Adopted orders are added to a day's total on
    its first update. Gold is never read, so existing errors in it don't propagate.
    """
    checkpoint = lake.checkpoint(_CHECKPOINT)
    lake = resolve_stream_generation(spark, lake, checkpoint)

    def refresh_changed_days(batch_df: DataFrame, batch_id: int) -> None:
        totals_table = _get_totals_table(batch_df.sparkSession, lake)
        live_version = totals_table.live()
        if live_version is None and batch_id > 0:
            raise BadParameter(
                f"{checkpoint} has no totals; start again without that folder"
            )
        if live_version is None or live_version.number < batch_id:
            with cached(daily_kpis(batch_df)) as batch_totals:
                totals_table.replace(
                    _merge_daily_totals(totals_table.read(), batch_totals, lake),
                    version=batch_id,
                )
        changed_totals = totals_table.read().filter("added_orders > 0")
        if days := collect_gold_dates(changed_totals):
            write_gold_days(changed_totals, lake, days)

    new_orders = stream_bronze_additions(spark, lake).select("event_ts", "total_price")
    return Output(_get_totals_table(spark, lake).path, checkpoint, pace).for_each_batch(
        new_orders, refresh_changed_days
    )


def read_last_refresh(spark: SparkSession, lake: Lake) -> DataFrame:
    """Return the gold rows written by the latest refresh, with their ``added_orders`` counts."""
    return to_gold_format(
        _get_totals_table(spark, lake)
        .read()
        .filter("added_orders > 0")
        .filter(is_valid_gold_date())
    )


def _get_totals_table(spark: SparkSession, lake: Lake) -> VersionedTable:
    return VersionedTable(
        spark, f"{lake.checkpoint(_CHECKPOINT)}/totals", _TOTALS_SCHEMA
    )


def _merge_daily_totals(
    existing_totals: DataFrame, batch_totals: DataFrame, lake: Lake
) -> DataFrame:
    base_totals = existing_totals.drop("added_orders")
    if lake.adopted_bronze and (
        new_days := collect_gold_dates(
            batch_totals.join(existing_totals, "date", "left_anti")
        )
    ):
        base_totals = base_totals.union(
            daily_kpis(read_adopted_days(existing_totals.sparkSession, lake, new_days))
        )
    batch_totals = batch_totals.withColumn("added_orders", F.col("orders_count"))
    return (
        batch_totals.unionByName(base_totals, allowMissingColumns=True)
        .groupBy("date")
        .agg(
            F.sum("orders_count").alias("orders_count"),
            sum_dollars("revenue_usd").alias("revenue_usd"),
            F.sum("added_orders").alias("added_orders"),
        )
    )
