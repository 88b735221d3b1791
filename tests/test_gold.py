from dataclasses import replace
from datetime import UTC, date, datetime
from pathlib import Path

import pytest

from tests.support import (
    contents,
    produce_messages,
    delete_last_commit,
    order,
    collect_sorted_rows,
    write_bronze,
    write_rows,
)
from tillflow.jobs.bronze import replay_into_bronze
from tillflow.jobs.daily import (
    audit_gold,
    backfill_daily_kpis,
    repair_gold,
    run_daily_kpis,
    upsert_daily_kpis,
)
from tillflow.jobs.publish import publish_daily_kpis
from tillflow.lake import Lake
from tillflow.schemas import FILE_LISTING
from tillflow.sources.gold import read_gold
from tillflow.sources.tables import Tables
from tillflow.sources.topics import Start
from tillflow.streaming.gold_refresh import read_last_refresh, start_gold_refresh
from tillflow.streaming.ingest import stream_topic, start_bronze
from tillflow.streaming.outputs import LIVE_TRIGGER, await_all

HEADER = "date,orders_count,revenue_usd\n"
ORDERS = [
    order("2025-09-01 23:59:59.999999", 100.0),
    order("00:00:00", 0.1),
    order("00:00:00", 0.1),
    order("12:00:00", None),
    order("23:59:59.999999", 0.1),
    order("2025-09-04 00:00:00", -7.0),
    order(None, 100.0),
]


def read_gold_csv(lake, day):
    (part_file,) = Path(lake.root, "data/gold", f"daily_key_metrics_{day}").glob(
        "part-*.csv"
    )
    return part_file.read_text()


def test_daily_job_writes_one_row_even_for_empty_day(spark, lake):
    write_bronze(lake, ORDERS)
    assert collect_sorted_rows(run_daily_kpis(spark, lake, "2025-09-02")) == [
        ("2025-09-02", 4, 0.3)
    ]
    assert collect_sorted_rows(run_daily_kpis(spark, lake, "2025-09-03")) == [
        ("2025-09-03", 0, None)
    ]
    assert read_gold_csv(lake, "2025-09-02") == HEADER + "2025-09-02,4,0.3\n"
    assert read_gold_csv(lake, "2025-09-03") == HEADER + "2025-09-03,0,\n"


def test_rerun_overwrites_only_target_day(spark, lake):
    write_bronze(lake, ORDERS)
    for day in ("2025-09-01", "2025-09-02"):
        run_daily_kpis(spark, lake, day)
    other_day_snapshot = contents(lake.gold("2025-09-01"))
    write_bronze(lake, ORDERS, "part-1")
    run_daily_kpis(spark, lake, "2025-09-02")
    assert read_gold_csv(lake, "2025-09-02") == HEADER + "2025-09-02,8,0.6\n"
    assert contents(lake.gold("2025-09-01")) == other_day_snapshot


def test_daily_job_defaults_to_today(spark, lake):
    write_bronze(lake, ORDERS)
    before = datetime.now(UTC).date()
    run_date = date.fromisoformat(run_daily_kpis(spark, lake).first().date)
    assert before <= run_date <= datetime.now(UTC).date()


def test_malformed_day_is_rejected_before_any_write(spark, lake):
    with pytest.raises(ValueError):
        run_daily_kpis(spark, lake, "02.09.2025")
    with pytest.raises(ValueError):
        backfill_daily_kpis(spark, lake, "2025-09-01", "tomorrow")
    assert not Path(lake.root).exists()


@pytest.mark.parametrize("root_name", ["lake", "the chain's 100% café"])
def test_backfill_matches_daily_runs_and_preserves_other_days(
    spark, tmp_path, root_name
):
    lake = Lake(str(tmp_path / root_name))
    days = ["2025-09-02", "2025-09-03", "2025-09-04"]
    write_bronze(lake, ORDERS)
    for day in ["2025-09-01", *days]:
        run_daily_kpis(spark, lake, day)
    daily_run_csvs = [read_gold_csv(lake, day) for day in days]
    other_day_snapshot = contents(lake.gold("2025-09-01"))
    for _ in range(2):
        assert backfill_daily_kpis(spark, lake, days[0], days[-1]).count() == 3
        assert [read_gold_csv(lake, day) for day in days] == daily_run_csvs
    assert contents(lake.gold("2025-09-01")) == other_day_snapshot
    assert (
        len(list(Path(lake.data("gold")).iterdir()))
        == read_gold(spark, lake).count()
        == 4
    )
    assert not spark.catalog.listTables(lake.database, "gold_writer*")


def test_refresh_rewrites_only_days_with_new_orders(spark, lake, topic):
    def ingest_and_refresh():
        await_all(start_bronze(stream_topic(topic, lake, Start.EARLIEST), lake))
        await_all(start_gold_refresh(spark, lake))
        return collect_sorted_rows(read_last_refresh(spark, lake))

    produce_messages(topic, *ORDERS)
    ingest_and_refresh()
    other_day_snapshot = contents(lake.gold("2025-09-02"))
    produce_messages(
        topic,
        order("2025-09-01 08:00", 1.0),
        order("2025-09-04 08:00", None),
        b"no time",
    )
    expected = [("2025-09-01", 2, 101.0, 1), ("2025-09-04", 2, -7.0, 1)]
    assert ingest_and_refresh() == expected
    assert ingest_and_refresh() == expected
    assert read_gold_csv(lake, "2025-09-01") == HEADER + "2025-09-01,2,101.0\n"
    assert contents(lake.gold("2025-09-02")) == other_day_snapshot


def test_refresh_logs_and_skips_out_of_range_date(spark, lake, topic, caplog):
    produce_messages(topic, order(), order(event_time="9999-12-31T23:00:00-05:00"))
    await_all(start_bronze(stream_topic(topic, lake, Start.EARLIEST), lake))
    await_all(start_gold_refresh(spark, lake))
    assert collect_sorted_rows(read_last_refresh(spark, lake)) == [
        ("2025-09-02", 1, 2.5, 1)
    ]
    assert "+10000-01-01" in caplog.text


def test_refresh_is_idempotent_on_batch_retry(spark, lake):
    write_rows(f"{lake.root}/adopted.parquet", [order(total=1.0)])
    lake = replace(lake, adopted_bronze=f"{lake.root}/adopted.parquet")
    for i in range(2):
        write_bronze(lake, [order()], f"part-{i}")
        await_all(start_gold_refresh(spark, lake))
        delete_last_commit(f"{lake.checkpoint('gold_refresh')}/commits")
        await_all(start_gold_refresh(spark, lake))
    assert read_gold_csv(lake, "2025-09-02") == HEADER + "2025-09-02,3,6.0\n"


def test_refresh_includes_replayed_orders(spark, lake, topic):
    produce_messages(topic, order(order_id="streamed"))
    await_all(start_bronze(stream_topic(topic, lake, Start.EARLIEST), lake))
    refresh_query = start_gold_refresh(spark, lake, LIVE_TRIGGER)
    try:
        refresh_query.processAllAvailable()
        produce_messages(topic, order(order_id="missed"))
        replay_into_bronze(spark, lake, topic.read())
        refresh_query.processAllAvailable()
    finally:
        refresh_query.stop()
    assert read_gold_csv(lake, "2025-09-02") == HEADER + "2025-09-02,2,5.0\n"


def test_gold_directory_and_archive_listing_return_same_rows(spark, lake, awkward):
    tables = Tables(spark, awkward)
    for path, text in collect_sorted_rows(
        tables.gold_files(), "file_path", "file_text"
    ):
        Path(lake.root, path).parent.mkdir(parents=True, exist_ok=True)
        Path(lake.root, path).write_bytes(text.encode())
    archive_lake = Lake(
        f"{lake.root}/elsewhere", gold_archive=tables.path("gold_files")
    )
    assert collect_sorted_rows(read_gold(spark, lake)) == collect_sorted_rows(
        read_gold(spark, archive_lake)
    )
    assert read_gold(spark, lake).count() == 7


def _with_archive(lake, **lines_by_folder):
    listing = [
        {
            "file_path": f"data/gold/daily_key_metrics_{folder}/part-0.csv",
            "modified_at": datetime(2025, 9, 5, minute=minute, tzinfo=UTC),
            "file_text": HEADER + line,
        }
        for minute, (folder, line) in enumerate(lines_by_folder.items())
    ]
    write_rows(f"{lake.root}/archive.parquet", listing, FILE_LISTING)
    return replace(lake, gold_archive=f"{lake.root}/archive.parquet")


def test_rerun_takes_precedence_over_archived_day(spark, lake):
    lake = _with_archive(
        lake, **{day: f"{day},9,9.0" for day in ("2025-09-01", "2025-09-02")}
    )
    write_bronze(lake, ORDERS)
    run_daily_kpis(spark, lake, "2025-09-02")
    archived_row, rerun_row = collect_sorted_rows(read_gold(spark, lake))
    assert (archived_row, rerun_row) == (
        (date(2025, 9, 1), 9, 9.0),
        (date(2025, 9, 2), 4, 0.3),
    )


@pytest.mark.parametrize("published_before", [False, True])
def test_upsert_keeps_latest_history_and_is_idempotent(spark, lake, published_before):
    lake = _with_archive(
        lake, z="2024-01-01,9,9.0", a="2024-01-01,2,2.0", b="2025-09-02,1,1.0"
    )
    write_bronze(lake, ORDERS[:5])
    if published_before:
        publish_daily_kpis(spark, lake)
    merged_rows = collect_sorted_rows(upsert_daily_kpis(spark, lake))
    assert merged_rows == [
        (date(2024, 1, 1), 2, 2.0, "kept"),
        (date(2025, 9, 1), 1, 100.0, "inserted"),
        (date(2025, 9, 2), 4, 0.3, "replaced"),
    ]
    upsert_daily_kpis(spark, lake)
    assert collect_sorted_rows(spark.table("tillflow.daily_kpis")) == [
        row[:3] for row in merged_rows
    ]


def test_repair_recomputes_missing_and_stale_days_and_preserves_history(spark, lake):
    lines = [
        "2025-08-30,3,7.5",
        "2025-09-01,50,125.0",
        "2025-09-02,2,0.2",
        "2025-09-03,0,",
    ]
    lake = _with_archive(lake, **{line[:10]: line for line in lines})
    write_bronze(lake, ORDERS)

    def get_audit_statuses():
        return [row[-1] for row in collect_sorted_rows(audit_gold(spark, lake))]

    assert get_audit_statuses() == [
        "history",
        "unknown",
        "history",
        "stale",
        "current",
        "missing",
    ]
    assert collect_sorted_rows(repair_gold(spark, lake), "date") == [
        (date(2025, 9, 2),),
        (date(2025, 9, 4),),
    ]
    assert get_audit_statuses() == [
        "history",
        "unknown",
        "history",
        "current",
        "current",
        "current",
    ]
    assert read_gold_csv(lake, "2025-09-02") == HEADER + "2025-09-02,4,0.3\n"

    repaired_snapshot = contents(lake.data("gold"))
    assert repair_gold(spark, lake).count() == 0
    assert contents(lake.data("gold")) == repaired_snapshot


def test_repair_does_not_backfill_historical_gaps_from_isolated_orders(spark, lake):
    lines = ["2025-08-29,900,2250.0", "2025-08-31,0,"]
    lake = _with_archive(lake, **{line[:10]: line for line in lines})
    write_bronze(
        lake, [order("2025-08-30 10:00"), order("2025-08-31 10:00"), *[order()] * 900]
    )
    assert collect_sorted_rows(repair_gold(spark, lake), "date") == [
        (date(2025, 9, 2),)
    ]


def test_revenue_parses_only_decimal_or_scientific_notation(spark, lake):
    expected_revenues = {
        "12d": None,
        "0x1p3": None,
        "NaN": None,
        "Inf": None,
        "-1.5E2": -150.0,
        ".5": 0.5,
    }
    lines = {
        f"f{n}": f"2025-01-01,{n},{text}" for n, text in enumerate(expected_revenues)
    }
    gold_rows = collect_sorted_rows(read_gold(spark, _with_archive(lake, **lines)))
    assert [row[-1] for row in gold_rows] == list(expected_revenues.values())
