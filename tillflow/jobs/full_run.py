"""End-to-end pipeline from topic to snapshot, for deployments without a long-running stream."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillflow.config import DayRange
from tillflow.jobs.daily import backfill_daily_kpis
from tillflow.jobs.publish import Snapshot, publish_snapshot
from tillflow.lake import Lake
from tillflow.streaming.ingest import FROM_TOPIC, SilverInput, start_bronze_and_silver
from tillflow.streaming.outputs import BACKLOG_TRIGGER, await_all


def ingest_and_publish(
    messages: DataFrame,
    lake: Lake,
    days: DayRange,
    silver_input: SilverInput = FROM_TOPIC,
    *,
    few_files: bool = False,
    incremental: bool = False,
) -> Snapshot:
    """Ingest the backlog of the ``messages`` stream, write gold for ``days``, and publish.

    The minute extract covers the first day. Each step either resumes or overwrites its output, so
    it is safe to rerun after a failure at any point.
    """
    spark = messages.sparkSession
    await_all(
        *start_bronze_and_silver(
            messages, lake, BACKLOG_TRIGGER, silver_input, few_files=few_files
        )
    )
    backfill_daily_kpis(spark, lake, days.first, days.last)
    return publish_snapshot(spark, lake, days.first, incremental=incremental)
