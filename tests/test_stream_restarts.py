"""Tests that streaming results are unaffected by micro-batch boundaries and batch retries."""

from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    parse_utc,
    contents,
    produce_messages,
    delete_last_commit,
    create_df,
    make_message,
    order,
    collect_sorted_rows,
    query_rows,
    write_bronze,
)
from tillflow.config import BadParameter
from tillflow.plans.cross_checks import load_cross_check_sql
from tillflow.plans.ingest import queries as ingest
from tillflow.plans.monitors import queries as monitors
from tillflow.schemas import DAILY_KPIS, MESSAGE, STORE
from tillflow.session import get_checkpoint_dir
from tillflow.sinks.tables import VersionedTable
from tillflow.sources.layers import stream_bronze
from tillflow.sources.parquet import read_parquet
from tillflow.sources.tables import Tables
from tillflow.sources.topics import Start
from tillflow.streaming import live_tables, validation, windows
from tillflow.streaming.current_orders import CurrentOrdersTable, start_current_orders
from tillflow.streaming.first_arrivals import (
    FIRST_ARRIVALS_SCHEMA,
    start_first_arrivals,
)
from tillflow.streaming.late_orders import LATE_ORDERS_SCHEMA, start_late_order_capture
from tillflow.streaming.outputs import await_all
from tillflow.streaming.replay import replay_by_day


@pytest.fixture
def messages(topic, output):
    return topic.stream(output.checkpoint, Start.EARLIEST)


@pytest.fixture
def run_twice(output):
    """Run a stream, delete its last commit, and restart it to reprocess the last batch."""

    def run(start_query):
        await_all(start_query())
        delete_last_commit(f"{output.checkpoint}/commits")
        await_all(start_query())

    return run


@pytest.fixture
def replay_awkward(spark, awkward, topic, run_twice):
    def replay(start_query):
        for _ in replay_by_day(Tables(spark, awkward).messages(), topic):
            run_twice(start_query)

    return replay


def get_expected_rows(tables_dir, query):
    return query_rows(tables_dir, load_cross_check_sql(query))


@pytest.mark.parametrize(
    "start",
    [
        validation.start_validated_ingest,
        start_first_arrivals,
        lambda stream, output: start_current_orders(
            stream, create_df(stream.sparkSession, []), output
        ),
    ],
)
def test_existing_output_is_not_modified_without_its_checkpoint(
    topic, messages, output, start
):
    produce_messages(topic, order())
    await_all(start(messages, output))
    original_contents = contents(output.path)
    produce_messages(topic, order(order_id="later"))
    with pytest.raises(BadParameter, match="checkpoint"):
        await_all(
            start(messages, replace(output, checkpoint=f"{output.checkpoint}-anew"))
        )
    assert contents(output.path) == original_contents


def test_first_arrivals(spark, awkward, messages, output, replay_awkward):
    replay_awkward(lambda: start_first_arrivals(messages, output))
    actual_df = read_parquet(spark, output.path, FIRST_ARRIVALS_SCHEMA)
    assert_same_rows(
        actual_df, get_expected_rows(awkward, ingest.stream_deduplicated_orders)
    )
    state_df = (
        spark.read.format("statestore")
        .load(output.checkpoint)
        .select("key.*", "value.*")
    )
    assert [dtype for _, dtype in state_df.dtypes] == ["string", "bigint"]


def test_retried_batch_does_not_rewrite_output_files(topic, messages, output):
    produce_messages(topic, order())
    await_all(start_first_arrivals(messages, output))
    original_contents = contents(output.path)
    delete_last_commit(f"{output.checkpoint}/commits")
    await_all(start_first_arrivals(messages, output))
    assert contents(output.path) == original_contents


def test_older_state_format_is_rejected(messages, output):
    Path(output.checkpoint, "state").mkdir()
    with pytest.raises(BadParameter, match="older format"):
        output.append(windows.aggregate_revenue_by_minute(messages))


def test_late_order_capture(spark, awkward, messages, output, replay_awkward):
    replay_awkward(lambda: start_late_order_capture(messages, output))
    actual_df = read_parquet(spark, output.path, LATE_ORDERS_SCHEMA)
    assert_same_rows(
        actual_df, get_expected_rows(awkward, ingest.stream_late_order_capture)
    )


def test_watermark_persists_across_batches_without_newer_events(
    spark, topic, messages, output
):
    for value in (
        b"no time",
        order("12:00:00"),
        b"no time",
        order("11:00:00"),
        order("11:54:59"),
    ):
        produce_messages(topic, value)
        await_all(start_late_order_capture(messages, output))
    assert collect_sorted_rows(
        read_parquet(spark, output.path, LATE_ORDERS_SCHEMA), "event_ts", "late_limit"
    ) == [
        (parse_utc("11:00:00"), parse_utc("11:55:00")),
        (parse_utc("11:54:59"), parse_utc("11:55:00")),
    ]


def test_store_status(spark, awkward, messages, output, replay_awkward):
    stores = Tables(spark, awkward).stores()
    checkpoint_files = set(Path(get_checkpoint_dir(spark)).rglob("*"))
    replay_awkward(lambda: live_tables.start_store_status(messages, stores, output))
    assert set(Path(get_checkpoint_dir(spark)).rglob("*")) == checkpoint_files
    status_df = VersionedTable(
        spark, output.path, live_tables.STORE_STATUS_SCHEMA
    ).read()
    assert_same_rows(
        status_df, get_expected_rows(awkward, monitors.stream_store_status)
    )


def test_current_orders(spark, awkward, messages, output, replay_awkward):
    replay_awkward(
        lambda: start_current_orders(messages, Tables(spark, awkward).orders(), output)
    )
    actual_df = CurrentOrdersTable(spark, output.path).read()
    assert_same_rows(
        actual_df, get_expected_rows(awkward, ingest.stream_upsert_current_orders)
    )


def test_small_batches_are_visible_without_table_rewrite(
    spark, topic, messages, output
):
    bronze = create_df(spark, [order(order_id=f"order {i}") for i in range(20_000)])
    for event_time, total in (("12:00:00", 1.0), ("11:00:00", 9.0)):
        produce_messages(topic, order(event_time, total, order_id="order 7"))
        await_all(start_current_orders(messages, bronze, output))
    table = CurrentOrdersTable(spark, output.path)
    assert table.unmerged_batches() == [0, 1]
    assert table.read().count() == 20_000
    updated_df = table.read().filter("origin = 'topic'")
    assert collect_sorted_rows(updated_df, "order_id", "total_price") == [
        ("order 7", 1.0)
    ]


def test_validated_ingest(spark, awkward, messages, output, replay_awkward):
    replay_awkward(lambda: validation.start_validated_ingest(messages, output))
    accepted_df = validation.read_accepted(spark, output.path).withColumn(
        "reason", F.lit("accepted")
    )
    quarantine_df = validation.read_quarantine(spark, output.path)
    combined_df = accepted_df.unionByName(quarantine_df, allowMissingColumns=True)
    assert_same_rows(
        combined_df.select("msg_partition", "msg_offset", "order_id", "reason"),
        get_expected_rows(awkward, ingest.stream_validated_ingest),
    )
    assert (
        quarantine_df.select(MESSAGE.names)
        .exceptAll(Tables(spark, awkward).messages())
        .isEmpty()
    )


def test_daily_kpis_count_rows_exactly_once_with_late_data(
    spark, lake, output, run_twice
):
    batches = [
        [order("2035-01-01 00:00"), order()],
        [order(total=None), order(None)],
        [order()],
    ]
    for i, rows in enumerate(batches):
        write_bronze(lake, rows, f"part-{i}")
        run_twice(
            lambda: live_tables.start_daily_kpis(
                stream_bronze(spark, lake.bronze), output
            )
        )
    kpis = VersionedTable(spark, output.path, DAILY_KPIS).read()
    assert collect_sorted_rows(kpis, "orders_count", "revenue_usd") == [
        (1, 2.5),
        (3, 5.0),
    ]


def test_minute_metrics_count_rows_exactly_once_with_late_data(
    spark, lake, output, run_twice
):
    future_order = order("2035-01-01 00:00", 1.0)
    pre_epoch_order = order("1969-12-31 23:59:30", None)
    for i, rows in enumerate(
        [[future_order, order()], [order(None), pre_epoch_order, order()]]
    ):
        write_bronze(lake, rows, f"part-{i}")
        run_twice(
            lambda: live_tables.start_minute_metrics(
                stream_bronze(spark, lake.bronze), output
            )
        )
    minute_metrics = live_tables.get_minute_metrics_table(spark, output.path).read()
    assert collect_sorted_rows(minute_metrics, "minute_start", "revenue") == [
        (parse_utc("1969-12-31 23:59"), None),
        (parse_utc("12:00:00"), 5.0),
        (parse_utc("2035-01-01 00:00"), 1.0),
    ]


def test_minute_metrics_batch_rewrites_only_affected_days(spark, lake, output):
    def ingest_batch(name, *rows):
        write_bronze(lake, rows, name)
        await_all(
            live_tables.start_minute_metrics(stream_bronze(spark, lake.bronze), output)
        )
        return {
            path.stem: path.stat().st_mtime_ns
            for path in Path(output.path).glob("*.parquet")
        }

    mtimes_before = ingest_batch("first", order("2025-09-01 08:00"), order())
    minute_metrics = live_tables.get_minute_metrics_table(spark, output.path).read()
    mtimes_after = ingest_batch(
        "second", *(order(f"13:{minute:02}:00") for minute in range(60))
    )
    assert [day for day in mtimes_after if mtimes_after[day] != mtimes_before[day]] == [
        "2025-09-02"
    ]
    assert len(minute_metrics.collect()) in (2, 62)


def test_future_broker_timestamp_does_not_drop_other_messages(
    spark, topic, messages, output
):
    for offset, broker_ts in enumerate(
        ["2025-12-02 12:00", "12:00:00", "12:00:01", "12:00:02"]
    ):
        produce_messages(topic, make_message(order(), offset, broker_ts))
        await_all(live_tables.start_hourly_delays(messages, output))
    hourly_delays = VersionedTable(
        spark, output.path, live_tables.HOURLY_DELAYS_SCHEMA
    ).read()
    assert collect_sorted_rows(hourly_delays, "message_count") == [(1,), (3,)]


def test_hourly_delays_accumulate_across_batches(
    spark, topic, messages, output, run_twice
):
    broker_ts = parse_utc("12:30:00")
    for delays in (range(1, 100, 2), range(2, 101, 2)):
        orders = {
            delay: order(broker_ts - timedelta(seconds=delay)) for delay in delays
        }
        produce_messages(
            topic,
            *(
                make_message(value, offset, broker_ts)
                for offset, value in orders.items()
            ),
        )
        run_twice(lambda: live_tables.start_hourly_delays(messages, output))
    hourly_delays = VersionedTable(
        spark, output.path, live_tables.HOURLY_DELAYS_SCHEMA
    ).read()
    assert collect_sorted_rows(hourly_delays) == [
        (parse_utc("12:00:00"), 100, 50.0, 95.0, 99.0)
    ]


def _city_minutes(source):
    stores = create_df(
        source.sparkSession, [{"store_id": "north", "city": "Aville"}], STORE
    )
    return windows.aggregate_by_city_and_minute(source, stores)


@pytest.mark.parametrize(
    ("window", "column", "values"),
    [
        (_city_minutes, "revenue", [3.0, 4.0]),
        (windows.sliding_store_revenue, "revenue", [3.0] * 3 + [4.0] * 3),
        (windows.hours_from_minutes, "peak_minute", [parse_utc("10:30:00")]),
        (windows.hourly_distinct_orders, "distinct_orders", [2]),
        (windows.store_sessions, "session_end", [parse_utc("11:00:20")]),
    ],
)
def test_open_windows_survive_restarts_and_are_written_once(
    spark, topic, messages, output, window, column, values
):
    first = order("10:00:10", 1.0)
    second = order("10:00:20", 2.0, order_id="")
    thirty_minutes_later = order("10:30:20", 4.0)
    watermark_order = order("11:05:20", store_id="south")
    for batch in ([first], [second, thirty_minutes_later], [watermark_order], []):
        produce_messages(topic, *batch)
        await_all(output.append(window(messages)))
    assert collect_sorted_rows(spark.read.parquet(output.path), column) == [
        (value,) for value in values
    ]


def test_hourly_ranking_is_emitted_once_and_any_order_advances_watermark(
    spark, topic, messages, output, run_twice
):
    sales = [("b", 2), ("a", 1), ("c", 5), ("d", 1), ("a", 1), ("c", -4), (None, 9)]
    orders = [
        order("10:59:00", product_id=product, quantity=units)
        for product, units in sales
    ]
    for batch in (
        orders[:4],
        orders[4:],
        [order("11:05:00", product_id=None, quantity=None)],
    ):
        produce_messages(topic, *batch)
        run_twice(lambda: windows.start_hourly_top_products(messages, output))
    top_products = read_parquet(spark, output.path, windows.TOP_PRODUCTS_SCHEMA)
    actual = collect_sorted_rows(top_products, "place", "product_id", "units")
    assert actual == [(1, "a", 2), (2, "b", 2), (3, "c", 1)]
