"""Test that jobs given a day range reprocess those days and leave all others unchanged."""

from datetime import date

import pytest

from tests.support import order, collect_sorted_rows, write_bronze
from tillflow.config import DayRange
from tillflow.jobs.bronze import build_order_id_sketches
from tillflow.jobs.daily import (
    audit_gold,
    backfill_daily_kpis,
    repair_gold,
    upsert_daily_kpis,
)
from tillflow.operators.sketches import distinct_orders_by_period
from tillflow.sources.gold import read_gold

FIRST, SECOND = date(2025, 9, 1), date(2025, 9, 2)
SECOND_DAY_RANGE = DayRange(SECOND, SECOND)


def add_an_order_to_each_day(lake, batch_name):
    boundary_timestamps = (f"{FIRST} 23:59:59.999999", f"{SECOND} 00:00")
    write_bronze(
        lake,
        [order(ts, order_id=f"{batch_name} {ts}") for ts in boundary_timestamps],
        batch_name,
    )


@pytest.fixture
def stale_lake(spark, lake):
    add_an_order_to_each_day(lake, "on-time")
    backfill_daily_kpis(spark, lake, FIRST, SECOND)
    add_an_order_to_each_day(lake, "late")
    return lake


def test_gold_audit_and_repair_respect_day_range(spark, stale_lake):
    audit_df = audit_gold(spark, stale_lake, SECOND_DAY_RANGE)
    assert collect_sorted_rows(audit_df, "date", "status") == [(SECOND, "stale")]
    repair_gold(spark, stale_lake, SECOND_DAY_RANGE)
    assert collect_sorted_rows(read_gold(spark, stale_lake)) == [
        (FIRST, 1, 2.5),
        (SECOND, 2, 5.0),
    ]


def test_daily_kpi_upsert_respects_day_range(spark, stale_lake):
    merged_df = upsert_daily_kpis(spark, stale_lake, SECOND_DAY_RANGE)
    assert collect_sorted_rows(merged_df) == [
        (FIRST, 1, 2.5, "kept"),
        (SECOND, 2, 5.0, "replaced"),
    ]


def test_rebuilt_sketches_merge_with_existing_sketches(spark, lake):
    add_an_order_to_each_day(lake, "on-time")
    build_order_id_sketches(spark, lake)
    add_an_order_to_each_day(lake, "late")
    sketches_df = build_order_id_sketches(spark, lake, SECOND_DAY_RANGE)
    assert collect_sorted_rows(sketches_df, "event_date", "row_count") == [
        (FIRST, 1),
        (SECOND, 2),
    ]
    assert collect_sorted_rows(distinct_orders_by_period(sketches_df))[0] == (
        "all",
        None,
        3,
        3,
    )
