import shutil
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StringType

from tests.support import (
    parse_utc,
    contents,
    produce_messages,
    delete_last_commit,
    order,
    collect_sorted_rows,
    write_bronze,
)
from tillflow import files
from tillflow.cli import main
from tillflow.config import BadParameter
from tillflow.jobs import retention
from tillflow.jobs.bronze import replay_into_bronze
from tillflow.jobs.daily import backfill_daily_kpis, repair_gold, run_daily_kpis
from tillflow.jobs.publish import publish_new_orders, publish_snapshot
from tillflow.jobs.retention import archive_bronze, purge_stores
from tillflow.schemas import build_schema
from tillflow.sources.layers import (
    read_archive,
    read_bronze,
    read_bronze_with_added_fields,
)
from tillflow.sources.topics import Start
from tillflow.streaming.ingest import BRONZE_CHECKPOINT, stream_topic, start_bronze
from tillflow.streaming.outputs import await_all

DAY = "2025-09-02"
OLD = order("2025-09-01 23:59:59.999999", order_id="old")
NEW = order("00:00", order_id="new")


def ingest(topic, lake, *orders, **options):
    produce_messages(topic, *orders)
    await_all(start_bronze(stream_topic(topic, lake, Start.EARLIEST), lake, **options))


def read_bronze_and_archive_ids(spark, lake):
    dfs = read_bronze(spark, lake), read_archive(spark, lake)
    return [
        [order_id for (order_id,) in collect_sorted_rows(df, "order_id")] for df in dfs
    ]


def test_stream_resumes_after_archiving_and_deleting_retired_folder(spark, lake, topic):
    channel_schema = build_schema(channel=StringType())
    ingest(
        topic,
        lake,
        OLD,
        OLD,
        {**NEW, "channel": "app"},
        b"broken",
        added_fields=channel_schema,
    )
    delete_last_commit(f"{lake.checkpoint(BRONZE_CHECKPOINT)}/commits")
    files_before = contents(lake.bronze)
    assert archive_bronze(spark, lake, DAY) == [lake.bronze]
    assert contents(lake.bronze) == files_before
    shutil.rmtree(lake.bronze)

    ingest(topic, lake, {**OLD, "order_id": "late"})
    assert read_bronze_and_archive_ids(spark, lake) == [
        [None, "late", "new"],
        ["old", "old"],
    ]
    for _ in range(2):
        assert archive_bronze(spark, lake, DAY) == [lake.data("bronze/generation_1")]
        assert read_bronze_and_archive_ids(spark, lake) == [
            [None, "new"],
            ["late", "old", "old"],
        ]
    assert collect_sorted_rows(
        read_bronze_with_added_fields(spark, lake, channel_schema), "channel"
    ) == [(None,), ("app",)]


def test_archived_orders_are_included_in_gold_and_not_replayed(spark, lake, topic):
    ingest(topic, lake, OLD, NEW)
    archive_bronze(spark, lake, DAY)
    ingest(topic, lake, {**OLD, "order_id": "late"})
    assert collect_sorted_rows(run_daily_kpis(spark, lake, "2025-09-01")) == [
        ("2025-09-01", 2, 5.0)
    ]
    assert collect_sorted_rows(repair_gold(spark, lake), "date") == [
        (date(2025, 9, 2),)
    ]
    assert replay_into_bronze(spark, lake, topic.read()).count() == 0


def test_interrupted_archive_leaves_data_unchanged_and_can_be_retried(
    spark, lake, monkeypatch, capsys
):
    def fail(*_):
        raise OSError("interrupted")

    write_bronze(lake, [OLD, NEW])
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(files, "move_folder", fail)
        archive_bronze(spark, lake, DAY)
    assert read_bronze_and_archive_ids(spark, lake) == [["new", "old"], []]
    main(["archive", DAY, "--data-root", lake.root])
    assert read_bronze_and_archive_ids(spark, lake) == [["new"], ["old"]]
    assert lake.bronze in capsys.readouterr().out


def test_archive_aborts_on_concurrent_ingestion(spark, lake, topic, monkeypatch):
    def write_while_ingesting(*args, original_write=retention._write_by_day):
        original_write(*args)
        ingest(topic, lake, NEW)

    ingest(topic, lake, OLD)
    monkeypatch.setattr(retention, "_write_by_day", write_while_ingesting)
    with pytest.raises(BadParameter, match="stop the stream"):
        archive_bronze(spark, lake, DAY)
    assert read_bronze_and_archive_ids(spark, lake) == [["new", "new", "old"], []]


def test_archive_is_rejected_when_bronze_has_streaming_consumer(spark, lake, topic):
    ingest(topic, lake, OLD)
    publish_new_orders(spark, lake)
    with pytest.raises(BadParameter, match="published_orders"):
        archive_bronze(spark, lake, DAY)


def test_purge_recomputes_only_affected_days_and_lists_all_folders_with_purged_rows(
    spark, lake
):
    event_times = "2025-09-01 08:00", "09:00", "2025-09-03 08:00", None
    trial_orders = [order(event_time, store_id="trial") for event_time in event_times]
    write_bronze(
        lake,
        [
            *trial_orders,
            OLD,
            order(store_id=None),
            order("2025-09-04", store_id="Trial"),
        ],
    )
    backfill_daily_kpis(spark, lake, "2025-09-01", "2025-09-04")
    publish_snapshot(spark, lake, DAY)
    archive_bronze(spark, lake, DAY)
    unaffected_files = contents(lake.gold("2025-09-04"))
    for removed_counts in [0, 1, 1, 1, 1], [0, 0, 0]:
        result = purge_stores(spark, lake, ["trial"], DAY)
        assert collect_sorted_rows(result.removed, "removed_rows") == [
            (count,) for count in removed_counts
        ]
        daily_kpis = [
            row[1:] for row in collect_sorted_rows(result.snapshot.daily_kpis.read())
        ]
        assert daily_kpis == [(1, 2.5), (1, 2.5), (0, None), (1, 2.5)]
        minutes = collect_sorted_rows(
            result.snapshot.minute_metrics.read(), "minute_start"
        )
        assert minutes == [
            (parse_utc("2025-09-01 23:59"),),
            (parse_utc("12:00"),),
            (parse_utc("2025-09-04"),),
        ]
    assert contents(lake.gold("2025-09-04")) == unaffected_files

    for folder in result.retired_folders:
        shutil.rmtree(folder)
    remaining_tables = (
        pq.ParquetFile(path).read() for path in Path(lake.root).rglob("*.parquet")
    )
    assert "trial" not in {
        row.get("store_id") for table in remaining_tables for row in table.to_pylist()
    }
    assert read_bronze_and_archive_ids(spark, lake) == [["order", "order"], ["old"]]
