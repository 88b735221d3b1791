"""Tests for the jobs' scalability and the correctness of the optimizations behind it."""

import random
import re
from datetime import date, timedelta
from pathlib import Path
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql.types import LongType, StringType

from tests.support import (
    assert_same_rows,
    parse_utc,
    produce_messages,
    create_df,
    make_message,
    order,
    collect_sorted_rows,
    query_rows,
    write_bronze,
    write_tables,
)
from tillflow.jobs.bronze import compact_bronze
from tillflow.lake import Lake
from tillflow.operators import kpis, repeats
from tillflow.operators.lookups import join_lookup, with_store_local_time
from tillflow.operators.messages import decode_timed_orders
from tillflow.operators.percentiles import exact_percentiles
from tillflow.operators.topic_health import count_offset_runs
from tillflow.plans.cross_checks import load_cross_check_sql
from tillflow.plans.monitors.queries import stream_city_minute_revenue
from tillflow.plans.sales import queries as sales
from tillflow.schemas import MESSAGE, STORE, build_schema
from tillflow.session import default_settings, overridden_settings
from tillflow.sources.layers import read_bronze, read_bronze_days
from tillflow.sources.tables import Tables
from tillflow.sources.topics import Start
from tillflow.streaming.current_orders import CurrentOrdersTable, start_current_orders
from tillflow.streaming.ingest import stream_topic, start_bronze, start_silver
from tillflow.streaming.outputs import await_all
from tillflow.streaming.replay import replay_bronze
from tillflow.streaming.windows import store_sessions

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_daily_kpis_prune_partitions_and_columns(spark, lake, topic, plan_of):
    produce_messages(topic, order(), order("2025-09-03 00:00"))
    await_all(start_bronze(stream_topic(topic, lake, Start.EARLIEST), lake))
    day = date(2025, 9, 2)
    plan = plan_of(kpis.kpis_for_day(read_bronze_days(spark, lake, [day]), day))
    assert re.search(r"PartitionFilters: \[.*event_date.*2025-09-02", plan)
    assert re.search(
        r"PushedFilters: \[.*GreaterThanOrEqual\(event_ts.*LessThan\(event_ts", plan
    )
    assert "ReadSchema: struct<total_price:double,event_ts:timestamp>" in plan
    assert "partial_sum" in plan
    assert "isnull(event_date" not in plan


def test_adopted_compacted_bronze_supports_partition_pruning(spark, lake, plan_of):
    write_bronze(lake, [order(), order("2025-09-03 00:00"), order(None)])
    for _ in range(2):
        compact_bronze(spark, lake)
    new_lake = Lake(f"{lake.root}-next", adopted_bronze=lake.compacted_bronze)
    day_df = read_bronze_days(spark, new_lake, [date(2025, 9, 2)])
    assert re.search(r"PartitionFilters: \[.*event_date.*2025-09-02", plan_of(day_df))
    assert (day_df.count(), read_bronze(spark, new_lake).count()) == (1, 3)


def test_few_files_coalesces_late_orders_and_splits_large_partitions(
    spark, lake, topic
):
    def count_files(day):
        return len(list(Path(lake.bronze, f"event_date={day}").glob("*.parquet")))

    on_time_orders = [order(order_id=f"order {i}") for i in range(5000)]
    spark_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.files.minPartitionNum": "4",
    }
    for late_day, few_files in (("2025-08-30", False), ("2025-08-31", True)):
        for _ in range(4):
            produce_messages(topic, order(f"{late_day} 10:00"), *on_time_orders)
        with overridden_settings(spark, spark_conf):
            await_all(start_bronze(topic.backlog(), lake, few_files=few_files))
    assert (
        count_files("2025-08-30"),
        count_files("2025-08-31"),
        count_files("2025-09-02"),
    ) == (4, 1, 8)
    assert read_bronze(spark, lake).count() == 8 * 5001


def test_single_bronze_file_is_replayed_in_multiple_batches(spark, lake, output):
    write_bronze(lake, [order()] * 10)
    query = output.append(replay_bronze(spark, lake.bronze, batches=3))
    await_all(query)
    assert sorted(batch.numInputRows for batch in query.recentProgress) == [2, 4, 4]


def test_filters_do_not_duplicate_json_parsing(spark, typical, plan_of):
    orders = decode_timed_orders(Tables(spark, typical).messages(), ["total_price"])
    plan = plan_of(kpis.minute_revenue(orders.filter("total_price > 0")))
    assert plan.count("from_json") == 1
    assert "order_id" not in plan


def test_deduplication_uses_partial_aggregation(spark, typical, plan_of):
    plan = plan_of(repeats.get_latest_versions(Tables(spark, typical).orders()))
    assert "partial_max" in plan
    assert "Window" not in plan


def test_store_sessions_are_merged_before_shuffle(topic, output, capsys):
    produce_messages(topic, order())
    query = output.append(
        store_sessions(topic.stream(output.checkpoint, Start.EARLIEST))
    )
    await_all(query)
    query.explain()
    assert "MergingSessions" in capsys.readouterr().out.partition("Exchange")[2]


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_join_broadcasts_small_tables_and_salts_large_ones(
    spark, awkward, plan_of, how
):
    orders = Tables(spark, awkward).orders()
    stores = Tables(spark, awkward).stores()
    broadcast_df = join_lookup(orders, stores, "store_id", how=how)
    expected = collect_sorted_rows(
        orders.join(stores, "store_id", how).select(broadcast_df.columns)
    )
    assert "BroadcastHashJoin" in plan_of(broadcast_df) and "salt" not in plan_of(
        broadcast_df
    )
    assert collect_sorted_rows(broadcast_df) == expected
    with default_settings(spark, NO_BROADCAST_CONF):
        salted_df = join_lookup(orders, stores, "store_id", how=how)
        assert "Broadcast" not in plan_of(salted_df) and "salt" in plan_of(salted_df)
        assert collect_sorted_rows(salted_df) == expected


def test_stream_static_join_works_without_broadcast(spark, awkward):
    expected = query_rows(awkward, load_cross_check_sql(stream_city_minute_revenue))
    with default_settings(spark, NO_BROADCAST_CONF):
        assert_same_rows(stream_city_minute_revenue(spark, awkward), expected)


def test_current_orders_merge_shuffles_only_changes(spark, topic, output, plan_of):
    bronze = create_df(spark, [order(order_id=f"order {i}") for i in range(20_000)])
    newer = order("13:00:00", order_id="order 1")
    older = order("11:00:00", order_id="order 2")
    produce_messages(topic, newer, newer, older, order(order_id="unseen"))
    await_all(start_current_orders(topic.backlog(), bronze, output))
    table = CurrentOrdersTable(spark, output.path)
    current_rows = collect_sorted_rows(table.read())
    assert len(current_rows) == 20_001
    assert [row[0] for row in current_rows if row[-1] == "topic"] == [
        "order 1",
        "unseen",
    ]
    with default_settings(spark, NO_BROADCAST_CONF):
        merged_side_plan = re.findall(r"^ *:.*", plan_of(table.read()), re.MULTILINE)
        assert "Scan parquet" in merged_side_plan[-1] and "Exchange" not in "".join(
            merged_side_plan
        )
        assert collect_sorted_rows(table.read()) == current_rows


def _random_small_int(chance):
    return chance.randrange(-90, 90)


def _random_near_power_of_two(chance):
    return chance.choice([-1, 1]) * 2 ** chance.randrange(60) + chance.randrange(-2, 3)


@pytest.mark.parametrize("draw", [_random_small_int, _random_near_power_of_two])
@pytest.mark.parametrize("cell_bits", [0, 3, 40])
def test_percentiles_are_exact_for_any_bucket_size(spark, cell_bits, draw):
    rng = random.Random(cell_bits)
    group_sizes = {"hot": 2000, "twenty": 20, "one": 1, None: 7}
    values = {
        key: sorted(draw(rng) for _ in range(n)) for key, n in group_sizes.items()
    }
    rows = [{"key": key, "value": value} for key in values for value in values[key]]
    df = create_df(spark, rows, build_schema(key=StringType(), value=LongType()))
    percentiles = [1, *range(5, 101, 5)]
    expected = [
        (
            key,
            *(sorted_values[(len(sorted_values) * p - 1) // 100] for p in percentiles),
        )
        for key, sorted_values in values.items()
    ]
    assert_same_rows(
        exact_percentiles(df, "key", "value", percentiles, cell_bits), expected
    )


def test_offset_runs_are_counted_across_bitmap_word_boundaries(spark):
    rng = random.Random(1)
    partition_offsets = [
        set(range(-70, 300)),
        {63, 64},
        {63, 128},
        {0, 63, 2**40},
        {offset for offset in range(2000) if rng.random() < 0.9},
    ]
    partitions = list(enumerate(partition_offsets))
    rows = [
        make_message(None, offset, partition=n)
        for n, offsets in partitions
        for offset in offsets
    ]
    expected = [
        (n, sum(offset - 1 not in offsets for offset in offsets))
        for n, offsets in partitions
    ]
    assert (
        collect_sorted_rows(count_offset_runs(create_df(spark, rows, MESSAGE)))
        == expected
    )


def test_peak_load_matches_naive_sliding_window_at_high_volume(spark, tmp_path):
    rng = random.Random(1)
    orders = [
        order(
            parse_utc("23:00:00") + timedelta(seconds=rng.randrange(7200)),
            rng.choice([None, 2.5, -0.07]),
            store_id=f"store {rng.randrange(1 + rng.randrange(12))}",
        )
        for _ in range(20_000)
    ]
    tables_dir = write_tables(tmp_path, bronze_orders=orders)
    expected = query_rows(tables_dir, load_cross_check_sql(sales.store_peak_load))
    assert_same_rows(sales.store_peak_load(spark, tables_dir), expected)


def test_silver_state_partitions_ignore_session_shuffle_partitions(spark, lake, topic):
    produce_messages(topic, order())
    with overridden_settings(spark, {"spark.sql.shuffle.partitions": "320"}):
        query = start_silver(stream_topic(topic, lake, Start.EARLIEST), lake)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "320"
        await_all(query)
    assert query.lastProgress.stateOperators[0].numShufflePartitions == 5


def test_store_local_time_handles_common_and_rare_time_zones(spark):
    zones = [
        "Europe/Istanbul",
        "Pacific/Chatham",
        *(f"Etc/GMT{n:+}" for n in range(-12, 12)),
    ]
    stores = create_df(
        spark, [{"store_id": zone, "time_zone": zone} for zone in zones], STORE
    )
    timestamps = [parse_utc("2001-01-01 00:00"), parse_utc("2025-07-01 00:00")]
    unknown_store_id = "UTC"
    rows = [
        order(ts, store_id=zone)
        for zone in [*zones, unknown_store_id]
        for ts in timestamps
    ]
    local_time_df = with_store_local_time(create_df(spark, rows), stores, "left")
    actual = collect_sorted_rows(local_time_df, "store_id", "event_ts", "local_ts")
    assert len(actual) == len(rows)
    for zone, ts, local_ts in actual:
        assert local_ts - ts == ts.astimezone(ZoneInfo(zone)).utcoffset()
