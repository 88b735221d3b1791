"""Tests for the order stream: late data, restarts, crashes, starting offsets and continuous runs."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    parse_utc,
    contents,
    produce_messages,
    delete_last_commit,
    make_message,
    order,
    collect_sorted_rows,
    write_bronze,
)
from tillflow.config import BadParameter, Settings
from tillflow.lake import Lake
from tillflow.operators.kpis import minute_revenue
from tillflow.sources.layers import read_bronze, read_silver
from tillflow.sources.topics import Start
from tillflow.streaming import ingest
from tillflow.streaming.ingest import FROM_BRONZE, FROM_TOPIC, SilverInput, SilverSource
from tillflow.streaming.open_minutes import read_silver_with_open_minutes
from tillflow.streaming.outputs import BACKLOG_TRIGGER, LIVE_TRIGGER, Pace, await_all

parametrize_silver_sources = pytest.mark.parametrize(
    "source", [FROM_TOPIC, FROM_BRONZE]
)


@pytest.fixture
def run(spark, lake, topic):
    settings = Settings(lake.root, f"folder:{Path(topic.path).parent}", "orders")

    def run_stream(start=Start.EARLIEST, pace=BACKLOG_TRIGGER, **options):
        ingest.run_order_stream(spark, settings, start=start, pace=pace, **options)

    return run_stream


def silver(spark, lake):
    return dict(
        collect_sorted_rows(read_silver(spark, lake), "minute_start", "revenue")
    )


def read_bronze_totals(spark, lake):
    return [
        total
        for (total,) in collect_sorted_rows(read_bronze(spark, lake), "total_price")
    ]


@parametrize_silver_sources
def test_silver_applies_watermark_and_bronze_retains_late_orders(
    spark, lake, topic, run, source
):
    produce_messages(
        topic,
        order("00:00:30.123456", 2.5),
        order("00:00:59.999999", 3.0),
        order("00:01:31"),
    )
    run(silver=source)
    assert silver(spark, lake) == {}

    produce_messages(topic, order("00:07:30", 1.0))
    run(silver=source)
    closed_windows = {parse_utc("00:00:00"): 5.5, parse_utc("00:01:00"): 2.5}
    assert silver(spark, lake) == closed_windows

    late_in_closed_window = order("00:00:10", 100.0)
    late_in_open_window = order("00:02:05", 4.0)
    produce_messages(
        topic, late_in_closed_window, late_in_open_window, order("00:20:00", 1.0)
    )
    for _ in ("with the new messages", "without any"):
        run(silver=source)
        assert silver(spark, lake) == closed_windows | {
            parse_utc("00:02:00"): 4.0,
            parse_utc("00:07:00"): 1.0,
        }
        assert read_silver(spark, lake).count() == 4
        assert read_bronze(spark, lake).count() == 7
    assert collect_sorted_rows(minute_revenue(read_bronze(spark, lake)))[0][2] == 105.5


def test_window_closes_exactly_five_minutes_after_its_end(spark, lake, topic, run):
    produce_messages(topic, order("00:00:00"), order("00:05:59.999999"))
    run()
    assert silver(spark, lake) == {}
    produce_messages(topic, order("00:06:00", None))
    run()
    assert silver(spark, lake) == {parse_utc("00:00:00"): 2.5}


@pytest.mark.parametrize(
    ("max_clock_lead", "revenue"), [(None, 1.0), (timedelta(minutes=1), 7.0)]
)
def test_future_timestamp_advances_watermark_unless_clock_lead_is_limited(
    spark, lake, topic, run, max_clock_lead, revenue
):
    years_ahead = make_message(order("2035-01-01 00:00"), 1, arrival="10:00:00")
    one_minute_ahead = make_message(order("10:00:30", 4.0), 2, arrival="09:59:30")
    batches = [
        [order("10:00:00", 1.0), years_ahead],
        [order("10:00:10", 2.0), one_minute_ahead, order("10:06:00")],
    ]
    for batch in batches:
        produce_messages(topic, *batch)
        run(silver=SilverInput(max_clock_lead=max_clock_lead))
    assert silver(spark, lake) == {parse_utc("10:00:00"): revenue}
    assert read_bronze(spark, lake).count() == 5


@parametrize_silver_sources
def test_open_minutes_report_partial_revenue(spark, lake, topic, run, source):
    def run_and_collect_minutes():
        run(silver=source)
        minutes_df = read_silver_with_open_minutes(spark, lake)
        return collect_sorted_rows(minutes_df, "minute_start", "revenue", "is_closed")

    assert run_and_collect_minutes() == []
    produce_messages(topic, order("10:00:00", 0.1), order("10:00:59", 0.2))
    assert run_and_collect_minutes() == [(parse_utc("10:00:00"), 0.3, False)]
    produce_messages(topic, order("10:00:30", 1.0), order("10:06:00", None))
    assert run_and_collect_minutes() == [
        (parse_utc("10:00:00"), 1.3, True),
        (parse_utc("10:06:00"), None, False),
    ]


def test_window_in_both_silver_and_state_store_appears_once_as_closed(
    spark, lake, topic, run
):
    for batch in (
        [order("10:00:00", 1.0)],
        [order("10:00:30", 2.0), order("10:06:00", 4.0)],
    ):
        produce_messages(topic, *batch)
        run()
    delete_last_commit(f"{lake.checkpoint(ingest.SILVER_CHECKPOINT)}/commits")
    files_before = contents(lake.root)
    minutes_df = read_silver_with_open_minutes(spark, lake)
    assert collect_sorted_rows(minutes_df, "revenue", "is_closed") == [
        (3.0, True),
        (4.0, False),
    ]
    assert contents(lake.root) == files_before


def test_max_clock_lead_is_rejected_for_bronze_source():
    with pytest.raises(BadParameter, match="no arrival times"):
        SilverInput(SilverSource.BRONZE, timedelta(minutes=1))


def test_layers_and_checkpoints_use_separate_directories(lake, topic, run):
    produce_messages(topic, order("23:59:59"), b"not json")
    run()
    root = Path(lake.root)
    assert list(root.glob("data/bronze/orders/event_date=2025-09-02/*.parquet"))
    assert (root / "data/silver/minute_metrics/_spark_metadata").is_dir()
    assert {path.parent.name for path in root.glob("checkpoints/*/commits")} == {
        "bronze_orders",
        "minute_metrics",
    }


def test_unpartitioned_bronze_rejects_streaming_writes_but_can_be_adopted(
    spark, lake, topic, run
):
    write_bronze(lake, [order(total=1.0)])
    produce_messages(topic, order(total=2.0))
    with pytest.raises(BadParameter, match="new data root"):
        run()
    assert read_bronze_totals(spark, lake) == [1.0]

    new_lake = Lake(f"{lake.root}-next", adopted_bronze=lake.bronze)
    await_all(ingest.start_bronze(topic.backlog(), new_lake))
    assert read_bronze_totals(spark, new_lake) == [1.0, 2.0]


def test_latest_skips_backlog_only_on_first_start(spark, lake, topic, run):
    produce_messages(topic, order(total=1.0))
    run(Start.LATEST)
    assert read_bronze_totals(spark, lake) == []
    produce_messages(topic, order(total=2.0))
    run(Start.LATEST)
    produce_messages(topic, order(total=3.0))
    run(Start.EARLIEST)
    assert read_bronze_totals(spark, lake) == [2.0, 3.0]


def test_latest_is_ignored_when_resuming_stream_started_at_earliest(
    spark, lake, topic, run
):
    run(Start.EARLIEST)
    produce_messages(topic, order(total=1.0))
    run(Start.LATEST)
    assert read_bronze_totals(spark, lake) == [1.0]


def test_uncommitted_batch_files_are_ignored(spark, lake, topic, run):
    for total in (1.0, 2.0):
        produce_messages(topic, order(total=total))
        run()
    commits_dir = f"{lake.checkpoint(ingest.BRONZE_CHECKPOINT)}/commits"
    delete_last_commit(commits_dir, f"{lake.bronze}/_spark_metadata")
    assert read_bronze_totals(spark, lake) == [1.0]

    run()
    assert read_bronze_totals(spark, lake) == [1.0, 2.0]
    assert len(list(Path(lake.bronze).rglob("*.parquet"))) == 3


@parametrize_silver_sources
def test_continuous_job_processes_messages_on_arrival(spark, lake, topic, source):
    messages_df = ingest.stream_topic(topic, lake)
    queries = ingest.start_bronze_and_silver(messages_df, lake, LIVE_TRIGGER, source)
    try:
        for event_time in ("00:00:00", "00:06:00"):
            produce_messages(topic, order(event_time))
            for query in queries:
                query.processAllAvailable()
        assert silver(spark, lake) == {parse_utc("00:00:00"): 2.5}
        assert all(query.isActive for query in queries)
    finally:
        for query in queries:
            query.stop()


def test_open_minutes_are_readable_between_micro_batches(spark, lake, topic):
    query = ingest.start_silver(ingest.stream_topic(topic, lake), lake, LIVE_TRIGGER)
    try:
        for running_total in (2.5, 5.0, 7.5):
            produce_messages(topic, order())
            query.processAllAvailable()
            assert collect_sorted_rows(
                read_silver_with_open_minutes(spark, lake), "revenue"
            ) == [(running_total,)]
    finally:
        query.stop()


def test_messages_are_not_processed_until_next_trigger(spark, lake, topic):
    produce_messages(topic, order(total=1.0))
    slow_trigger = Pace(continuous=True, interval=timedelta(days=3650))
    query = ingest.start_bronze(
        ingest.stream_topic(topic, lake, Start.EARLIEST), lake, slow_trigger
    )
    try:
        while query.isActive and query.lastProgress is None:
            time.sleep(0.1)
        produce_messages(topic, order(total=2.0))
        assert not query.awaitTermination(timeout=2)
    finally:
        query.stop()
    assert read_bronze_totals(spark, lake) == [1.0]


def test_continuous_job_terminates_when_either_query_stops(spark, run):
    with ThreadPoolExecutor(1) as executor:
        future = executor.submit(run, pace=LIVE_TRIGGER)
        while len(spark.streams.active) < 2 and not future.done():
            time.sleep(0.1)
        spark.streams.active[0].stop()
        future.result(timeout=60)
    assert not spark.streams.active


def test_failure_stops_both_queries_and_propagates(spark, topic, run):
    produce_messages(topic, order())
    # Simulate a corrupt Parquet file.
    next(Path(topic.path).rglob("*.parquet")).write_text(
        "damaged on its way to the disk"
    )
    with pytest.raises(StreamingQueryException):
        run(pace=LIVE_TRIGGER)
    assert not spark.streams.active
