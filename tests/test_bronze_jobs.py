import pytest
from pyspark.sql.types import IntegerType

from tests.support import (
    assert_same_rows,
    contents,
    produce_messages,
    create_df,
    parametrize_tables,
    order,
    collect_sorted_rows,
    query_rows,
    write_bronze,
)
from tillflow.config import BadParameter
from tillflow.jobs import bronze
from tillflow.jobs.daily import run_daily_kpis
from tillflow.jobs.publish import publish_snapshot
from tillflow.operators.repeats import get_latest_versions, resends_by_store
from tillflow.plans.quality.queries import compact_bronze_by_day
from tillflow.schemas import BRONZE, build_schema
from tillflow.sources.layers import read_bronze, read_bronze_with_added_fields
from tillflow.sources.topics import Start
from tillflow.streaming.ingest import stream_topic, start_bronze
from tillflow.streaming.outputs import await_all

ORDERS = [
    order(),
    order(),
    order("2025-09-03 00:00", quantity=0),
    order(None, order_id="untimed"),
    dict.fromkeys(order()),
    dict.fromkeys(order()),
]


def test_validation_and_deduplication_are_idempotent_and_leave_bronze_unchanged(
    spark, lake
):
    write_bronze(lake, ORDERS)
    original_files = contents(lake.bronze)
    for _ in range(2):
        valid_df, rejected_df = bronze.validate_bronze(spark, lake)
        latest_df = bronze.deduplicate_bronze(spark, lake)
        assert (valid_df.count(), rejected_df.count()) == (2, 4)
        copy_counts = collect_sorted_rows(latest_df, "order_id", "copies")
        assert copy_counts == [(None, 1), (None, 1), ("order", 3), ("untimed", 1)]
    assert spark.read.parquet(f"{lake.validated_orders}/verdict=valid").schema == BRONZE
    assert get_latest_versions(latest_df.drop("copies")).count() == 4
    assert contents(lake.bronze) == original_files


def test_compaction_preserves_rows_and_writes_one_file_per_small_partition(spark, lake):
    for part in range(10):
        write_bronze(lake, ORDERS, f"part-{part}")
    for _ in range(3):
        compacted_df = bronze.compact_bronze(spark, lake)
        assert collect_sorted_rows(compacted_df, *BRONZE.names) == collect_sorted_rows(
            read_bronze(spark, lake)
        )
        assert sorted(path.split("/")[-2] for path in compacted_df.inputFiles()) == [
            "event_date=2025-09-02",
            "event_date=2025-09-03",
            "event_date=__HIVE_DEFAULT_PARTITION__",
        ]


@parametrize_tables("typical", "awkward")
def test_compacted_partitions_match_bronze_daily_aggregates(spark, tables_dir):
    layout_df = compact_bronze_by_day(spark, tables_dir)
    expected_sql = """
        SELECT event_date, count(*), count(DISTINCT order_id), sum(amount)::DOUBLE,
               min(event_ts), max(event_ts)
        FROM {{bronze}} GROUP BY event_date
    """
    assert_same_rows(layout_df.drop("file_count"), query_rows(tables_dir, expected_sql))
    assert set(collect_sorted_rows(layout_df, "file_count")) == {(1,)}


def test_replay_backfills_missing_orders_into_streamed_bronze_once(spark, lake, topic):
    produce_messages(topic, order(order_id="streamed"))
    await_all(start_bronze(stream_topic(topic, lake, Start.EARLIEST), lake))
    streamed_files = contents(lake.bronze)
    resent_order = order(total=9.0, order_id="streamed")
    missed_order = order(total=1.0, order_id="missed")
    produce_messages(
        topic, resent_order, missed_order, order(total=9.0, order_id="missed"), b"no id"
    )

    inserted_df = bronze.replay_into_bronze(spark, lake, topic.read())
    assert collect_sorted_rows(inserted_df, "order_id", "total_price") == [
        ("missed", 1.0)
    ]
    assert bronze.replay_into_bronze(spark, lake, topic.read()).count() == 0

    assert collect_sorted_rows(run_daily_kpis(spark, lake, "2025-09-02")) == [
        ("2025-09-02", 2, 3.5)
    ]
    quarantined_df = spark.read.parquet(lake.data("quarantine/unidentified_messages"))
    assert collect_sorted_rows(quarantined_df, "msg_value") == [(b"no id",)]
    assert contents(lake.bronze) == streamed_files


def test_schema_evolution_adds_field_to_existing_bronze(spark, lake, topic):
    messages_df = stream_topic(topic, lake, Start.EARLIEST)
    added_fields = build_schema(till=IntegerType())
    produce_messages(topic, order(total=1.0, till=7))
    await_all(start_bronze(messages_df, lake))
    original_files = contents(lake.bronze)
    produce_messages(topic, order(total=2.0, till=8), order(total=4.0, till="ninth"))
    await_all(start_bronze(messages_df, lake, added_fields=added_fields))

    evolved_df = read_bronze_with_added_fields(spark, lake, added_fields)
    assert collect_sorted_rows(evolved_df, "total_price", "till") == [
        (1.0, None),
        (2.0, 8),
        (4.0, None),
    ]
    assert contents(lake.bronze).items() > original_files.items()
    assert collect_sorted_rows(run_daily_kpis(spark, lake, "2025-09-02")) == [
        ("2025-09-02", 3, 7.0)
    ]
    assert publish_snapshot(spark, lake, "2025-09-02").orders.read().count() == 3
    with pytest.raises(BadParameter, match="already has quantity"):
        start_bronze(
            messages_df, lake, added_fields=build_schema(Quantity=IntegerType())
        )


def test_resend_with_different_product_or_price_counts_as_changed(spark):
    changes = {
        "copy": {},
        "product": {"product_id": "coffee"},
        "price": {"unit_price": None},
    }
    rows = [
        order(store_id=name, **overrides)
        for name in changes
        for overrides in ({}, changes[name])
    ]
    actual = collect_sorted_rows(
        resends_by_store(create_df(spark, rows)), "store_id", "changed_orders"
    )
    assert actual == [("copy", 0), ("price", 1), ("product", 1)]
