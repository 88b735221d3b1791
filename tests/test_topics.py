from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    TimestampType,
)

from tests import stand_in_connector
from tests.support import (
    parse_utc,
    create_df,
    make_message,
    order,
    records,
    collect_sorted_rows,
    write_tables,
)
from tillflow.config import Settings
from tillflow.operators.messages import encode_orders
from tillflow.plans.ingest.queries import stream_orders_live_broker
from tillflow.schemas import MESSAGE, build_schema
from tillflow.session import default_settings
from tillflow.sources.layers import read_bronze, read_silver
from tillflow.sources.topics import (
    FolderTopic,
    KafkaTopic,
    Start,
    from_kafka_records,
    open_topic,
)
from tillflow.streaming.ingest import run_order_stream
from tillflow.streaming.outputs import BACKLOG_TRIGGER


def test_broker_address_determines_topic_type(spark):
    assert open_topic(spark, "folder:/topics", "orders") == FolderTopic(
        spark, "/topics/orders"
    )
    assert open_topic(spark, "a:1,b:2", "orders") == KafkaTopic(
        spark, "a:1,b:2", "orders"
    )


def test_kafka_read_options_include_brokers_topic_offsets_and_extras(spark):
    read_options = open_topic(
        spark, "a:1", "orders", {"failOnDataLoss": "false"}
    ).read_options
    assert read_options(Start.LATEST).items() >= {
        ("kafka.bootstrap.servers", "a:1"),
        ("subscribe", "orders"),
        ("startingOffsets", "latest"),
        ("failOnDataLoss", "false"),
    }
    assert read_options("earliest")["startingOffsets"] == "earliest"


def test_kafka_records_are_mapped_to_message_schema(spark):
    connector_schema = build_schema(
        key=BinaryType(),
        value=BinaryType(),
        topic=StringType(),
        partition=IntegerType(),
        offset=LongType(),
        timestamp=TimestampType(),
    )
    record = dict(
        zip(connector_schema.names, (b"k", b"v", "orders", 3, 9, parse_utc("12:00:00")))
    )
    messages = from_kafka_records(create_df(spark, [record], connector_schema))
    assert messages.schema == MESSAGE
    assert records(messages) == [make_message(b"v", offset=9, partition=3, key=b"k")]


def test_orders_sent_through_connector_reach_bronze_and_silver(
    spark, lake, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "tillflow.sources.topics.KAFKA_FORMAT", stand_in_connector.register(spark)
    )
    settings = Settings(lake.root, str(tmp_path / "broker"), "sales")
    topic = open_topic(spark, settings.brokers, settings.topic)
    for event_time, total in (("09:00:00", 1.0), ("10:00:00", 2.0), ("10:06:00", 4.0)):
        topic.send(encode_orders(create_df(spark, [order(event_time, total)])))
        with default_settings(spark, stand_in_connector.SPARK_CONF):
            run_order_stream(spark, settings, pace=BACKLOG_TRIGGER)

    assert collect_sorted_rows(topic.read(), "msg_offset", "msg_key") == [
        (n, b"north") for n in range(3)
    ]
    assert collect_sorted_rows(read_bronze(spark, lake), "total_price") == [
        (2.0,),
        (4.0,),
    ]
    assert collect_sorted_rows(read_silver(spark, lake)) == [
        (parse_utc("10:00:00"), parse_utc("10:01:00"), 2.0)
    ]


def test_running_stream_consumes_newly_produced_messages(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "tillflow.sources.topics.KAFKA_FORMAT", stand_in_connector.register(spark)
    )
    topic = KafkaTopic(spark, str(tmp_path / "broker"), "sales")
    topic.send(encode_orders(create_df(spark, [order("09:00:00")])))
    messages = [
        make_message(order(time), n)
        for n, time in enumerate(["10:00:00", "10:01:00", None])
    ]
    tables_dir = write_tables(tmp_path / "tables", order_messages=messages)
    result_df = stream_orders_live_broker(spark, tables_dir, topic)
    minute_counts = collect_sorted_rows(result_df, "minute_start", "bronze_rows")
    assert minute_counts == [
        (None, 1),
        (parse_utc("10:00:00"), 1),
        (parse_utc("10:01:00"), 1),
    ]
    assert not spark.streams.active


def test_folder_topic_assigns_unique_partition_offset_pairs(spark, topic):
    duplicates_df = create_df(spark, [make_message(b"v", key=b"k")] * 50, MESSAGE)
    topic.send(duplicates_df)
    topic.send(duplicates_df)
    assert (
        len(set(collect_sorted_rows(topic.read(), "msg_partition", "msg_offset")))
        == 100
    )
    assert (
        collect_sorted_rows(topic.read(), "msg_key", "msg_value")
        == [(b"k", b"v")] * 100
    )
