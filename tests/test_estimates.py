"""Test that estimates and samples stay within their documented error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.support import (
    create_df,
    parametrize_tables,
    order,
    records,
    collect_sorted_rows,
    query_rows,
    write_bronze,
)
from tillflow.jobs.publish import publish_order_sample
from tillflow.lake import Lake
from tillflow.operators.sampling import sample_by_store, with_row_keys
from tillflow.operators.sketches import find_hot_keys, order_value_quantiles
from tillflow.plans.estimates import queries as estimates
from tillflow.plans.monitors import queries as monitors
from tillflow.plans.publishing.queries import sample_orders_for_sharing
from tillflow.schemas import BRONZE
from tillflow.sources.tables import Tables


def assert_approx_count(estimate, exact):
    assert abs(estimate - exact) <= (max(0.05 * exact, 2) if exact else 0)


def assert_quantiles(result_row, values, quantiles, slack):
    """Assert each estimate is in the sorted ``values`` with rank error <= ``slack * n + 1``."""
    count, *approx_quantiles = result_row
    assert count == len(values)
    assert approx_quantiles == sorted(approx_quantiles)
    for estimate, quantile in zip(approx_quantiles, quantiles, strict=True):
        min_rank = bisect_left(values, estimate) + 1
        max_rank = bisect_right(values, estimate)
        assert min_rank <= max_rank
        assert (
            min_rank - (slack * count + 1)
            <= quantile * count
            <= max_rank + (slack * count + 1)
        )


def index_by_key(rows, key_length=1):
    rows_by_key = {row[:key_length]: row[key_length:] for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


@parametrize_tables("large", "awkward")
def test_distinct_orders_by_period(spark, tables_dir):
    exact_sql = """
        SELECT kind, CASE WHEN kind <> 'all' THEN date_trunc(kind, event_date)::DATE END,
               count(*), count(DISTINCT order_id)
        FROM (SELECT *, unnest(['day', 'week', 'month', 'all']) AS kind FROM {{bronze}})
        WHERE order_id IS NOT NULL AND event_ts IS NOT NULL GROUP BY ALL
    """
    expected = index_by_key(query_rows(tables_dir, exact_sql), 2)
    actual = index_by_key(
        collect_sorted_rows(
            estimates.approx_distinct_orders_by_period(spark, tables_dir)
        ),
        2,
    )
    assert actual.keys() == expected.keys()
    for period, (row_count, order_count) in expected.items():
        assert actual[period][0] == row_count
        assert_approx_count(actual[period][1], order_count)


@parametrize_tables("large", "awkward")
def test_streaming_distinct_orders_and_stores_by_hour(spark, tables_dir):
    exact_sql = """
        SELECT hour_start, count(*), count(DISTINCT order_id), count(DISTINCT store_id)
        FROM {{timed}} WHERE hour_start + INTERVAL 1 HOUR <= watermark GROUP BY ALL
    """
    expected = index_by_key(query_rows(tables_dir, exact_sql))
    actual = index_by_key(
        collect_sorted_rows(monitors.stream_approx_distinct_orders(spark, tables_dir))
    )
    assert actual.keys() == expected.keys()
    for hour, (message_count, order_count, store_count) in expected.items():
        assert actual[hour][0] == message_count
        assert_approx_count(actual[hour][1], order_count)
        assert_approx_count(actual[hour][2], store_count)


@parametrize_tables("large", "awkward")
def test_order_value_quantiles(spark, tables_dir):
    exact_sql = """
        SELECT store_id, list(total_price ORDER BY total_price)
        FROM bronze_orders WHERE total_price IS NOT NULL GROUP BY ALL
    """
    totals_by_store = index_by_key(query_rows(tables_dir, exact_sql))
    actual = index_by_key(
        collect_sorted_rows(estimates.approx_order_value_quantiles(spark, tables_dir))
    )
    assert actual.keys() == totals_by_store.keys()
    for store, (totals,) in totals_by_store.items():
        assert_quantiles(actual[store], totals, (0.5, 0.9, 0.99), slack=0.002)


@parametrize_tables("large", "awkward")
def test_streaming_delay_quantiles_by_hour(spark, tables_dir):
    exact_sql = """
        SELECT date_trunc('hour', broker_ts),
               list_sort(list((epoch_us(broker_ts) - epoch_us(event_ts)) / 1e6))
        FROM {{timed}} GROUP BY ALL
    """
    delays_by_hour = index_by_key(query_rows(tables_dir, exact_sql))
    actual = index_by_key(
        collect_sorted_rows(monitors.stream_approx_delay_quantiles(spark, tables_dir))
    )
    assert actual.keys() == delays_by_hour.keys()
    for hour, (delays,) in delays_by_hour.items():
        assert_quantiles(actual[hour], delays, (0.5, 0.95, 0.99), slack=0.005)


@parametrize_tables("large", "awkward")
def test_hot_message_keys(spark, tables_dir):
    keys = query_rows(
        tables_dir, "SELECT msg_key FROM order_messages WHERE msg_key IS NOT NULL"
    )
    counts = Counter(key.decode(errors="replace") for (key,) in keys)
    total = len(keys)
    hot_keys = collect_sorted_rows(estimates.approx_hot_message_keys(spark, tables_dir))
    assert {key for key, count in counts.items() if count >= 0.02 * total} <= {
        r[0] for r in hot_keys
    }
    for key, estimate, keyed_messages in hot_keys:
        assert counts[key] >= 0.01 * total
        assert abs(estimate - counts[key]) <= 0.005 * total
        assert keyed_messages == total


def test_finds_hot_key_when_cardinality_exceeds_sketch_capacity(spark):
    key = F.when(F.col("id") % 50 == 0, "hot").otherwise(F.col("id").cast("string"))
    hot_keys = collect_sorted_rows(
        find_hot_keys(
            spark.range(1_000_000).select(key.cast("binary").alias("msg_key"))
        )
    )
    assert hot_keys == [("hot", pytest.approx(20_000, abs=5_000), 1_000_000)]


@parametrize_tables("large", "awkward")
def test_sample_has_exact_stratum_sizes_and_preserves_day_and_product_distributions(
    spark, tables_dir
):
    orders = records(Tables(spark, tables_dir).orders())
    sample = records(sample_orders_for_sharing(spark, tables_dir))

    def count_occurrences(rows):
        return Counter(tuple(row[name] for name in BRONZE.names) for row in rows)

    assert count_occurrences(sample) <= count_occurrences(orders)
    stratum_sizes = Counter(row["store_id"] for row in orders)
    sample_sizes = {
        store: math.ceil(size / 20) for store, size in stratum_sizes.items()
    }
    assert Counter(row["store_id"] for row in sample) == sample_sizes
    for row in sample:
        assert (
            row["sample_weight"]
            == stratum_sizes[row["store_id"]] / sample_sizes[row["store_id"]]
        )
    for key_func in (
        lambda r: r["product_id"],
        lambda r: r["event_ts"] and r["event_ts"].date(),
    ):
        weights = Counter()
        for row in sample:
            weights[key_func(row)] += row["sample_weight"]
        for key, size in Counter(map(key_func, orders)).items():
            assert abs(weights[key] - size) <= 25 * math.sqrt(size) + 60


def test_seed_determines_sample_and_duplicates_are_sampled_individually(spark, lake):
    write_bronze(lake, [order(order_id=str(i)) for i in range(4000)] + [order()] * 2000)
    sample, same_seed_sample, other_seed_sample = (
        collect_sorted_rows(publish_order_sample(spark, lake, seed))
        for seed in (1, 1, 2)
    )
    assert sample == same_seed_sample != other_seed_sample
    assert sum(row[0] == "order" for row in sample) == pytest.approx(100, abs=35)


def test_sample_selects_rows_with_lowest_hashes(spark):
    df = spark.range(30_001).selectExpr("id AS row_key", "id", "'north' AS store_id")
    sample_hash = F.shiftrightunsigned(F.xxhash64(F.lit(5).cast("long"), "row_key"), 2)
    expected_df = df.orderBy(sample_hash).limit(1501)
    assert collect_sorted_rows(
        sample_by_store(df, seed=5), "id"
    ) == collect_sorted_rows(expected_df, "id")


def test_sample_is_independent_of_file_layout_and_row_order(spark, lake):
    rows = [order(order_id=str(i % 700), store_id=str(i % 2)) for i in range(1000)]
    write_bronze(lake, rows)
    rewritten_lake = Lake(f"{lake.root}-rewritten")
    for part in range(3):
        write_bronze(rewritten_lake, rows[::-1][part::3], f"other-{part}")
    original_sample, rewritten_sample = (
        collect_sorted_rows(publish_order_sample(spark, source, 1))
        for source in (lake, rewritten_lake)
    )
    assert len(original_sample) == 50 and original_sample == rewritten_sample


def test_duplicates_get_stable_unique_row_keys_across_split_sizes(spark):
    rows = [order()] * 25 + [
        order(store_id=None),
        order(store_id="tea", product_id=None),
    ]
    unsplit_rows, split_rows = (
        collect_sorted_rows(with_row_keys(create_df(spark, rows), size))
        for size in (25, 4)
    )
    assert (
        unsplit_rows == split_rows
        and len({row[-1] for row in split_rows}) == len(split_rows) == 27
    )


def test_quantiles_avoid_window_sort_for_hot_store_with_distinct_totals(spark, capsys):
    orders_df = spark.range(300_000).selectExpr(
        "'hot' AS store_id", "id / 100 AS total_price"
    )
    quantiles_df = order_value_quantiles(orders_df)
    quantiles_df.explain()
    assert "Window" not in capsys.readouterr().out
    totals = [cents / 100 for cents in range(300_000)]
    assert_quantiles(quantiles_df.first()[1:], totals, (0.5, 0.9, 0.99), slack=0.002)
