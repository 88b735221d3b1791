"""Jobs that aggregate bronze into gold and build the daily KPI table from both layers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.config import DayRange, parse_day
from tillflow.lake import Lake
from tillflow.operators import gold_audit, kpis
from tillflow.schemas import DAILY_KPIS
from tillflow.sinks.gold import collect_gold_dates, write_gold_day, write_gold_days
from tillflow.sinks.parquet import write_and_read_back
from tillflow.sinks.tables import get_published_table
from tillflow.sources.gold import parse_gold_lines, list_gold_files, read_gold_days
from tillflow.sources.layers import read_bronze_days, read_order_history


def run_daily_kpis(
    spark: SparkSession, lake: Lake, day: str | date | None = None
) -> DataFrame:
    """Write and return the gold KPI row for one UTC day, defaulting to today."""
    day = parse_day(day)
    write_gold_day(
        kpis.kpis_for_day(read_bronze_days(spark, lake, [day]), day), lake, day
    )
    return read_gold_days(spark, lake, [day])


def backfill_daily_kpis(
    spark: SparkSession, lake: Lake, first_day: str | date, last_day: str | date
) -> DataFrame:
    """Backfill gold for a date range in one pass over bronze, and return the written rows."""
    day_range = DayRange.parse(first_day, last_day)
    days = day_range.days()
    write_gold_days(
        kpis.kpis_for_range(read_bronze_days(spark, lake, days), day_range), lake, days
    )
    return read_gold_days(spark, lake, days)


def audit_gold(
    spark: SparkSession, lake: Lake, days: DayRange | None = None
) -> DataFrame:
    """Compare gold KPIs with those recomputed from bronze for ``days``, defaulting to all."""
    lines = parse_gold_lines(list_gold_files(spark, lake))
    audit = gold_audit.audit_days(lines, read_order_history(spark, lake, days))
    return audit.filter(F.col("date").between(days.first, days.last)) if days else audit


def repair_gold(
    spark: SparkSession, lake: Lake, days: DayRange | None = None
) -> DataFrame:
    """Rewrite gold for missed or premature daily runs, and return their pre-repair audit rows.

    Reuses the KPIs computed by the audit, so bronze (limited to ``days``, if given) is read once.
    """
    repairable = audit_gold(spark, lake, days).filter(
        F.col("status").isin(*gold_audit.REPAIRABLE_STATUSES)
    )
    repair_log = write_and_read_back(repairable, lake.data("logs/gold_repair"))
    if days_to_repair := collect_gold_dates(repair_log):
        write_gold_days(repair_log, lake, days_to_repair)
    return repair_log


def upsert_daily_kpis(
    spark: SparkSession, lake: Lake, days: DayRange | None = None
) -> DataFrame:
    """Upsert bronze KPIs for ``days`` (default: all) into ``daily_kpis`` and return the merge log.

    Days no longer in bronze are preserved. If the table is missing or has duplicate dates, as a
    published table may, it is first rebuilt from the latest gold row for each day.
    """
    table = get_published_table(spark, lake, "daily_kpis", DAILY_KPIS)
    if table.live() is None or _has_duplicate_dates(table.read()):
        table.replace(
            kpis.get_latest_gold_rows(parse_gold_lines(list_gold_files(spark, lake)))
        )
    merged = kpis.merge_daily_kpis(
        table.read(), kpis.daily_kpis(read_order_history(spark, lake, days))
    )
    merged = write_and_read_back(merged, lake.data("logs/daily_kpis_merge"))
    table.replace(merged)
    return merged


def _has_duplicate_dates(df: DataFrame) -> bool:
    return not df.groupBy("date").count().filter("count > 1").isEmpty()
