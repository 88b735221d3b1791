import shutil
from dataclasses import replace
from datetime import date
from pathlib import Path

import duckdb
import pytest

from tests.support import (
    parse_utc,
    contents,
    produce_messages,
    delete_last_commit,
    order,
    collect_sorted_rows,
    write_bronze,
)
from tillflow.config import BadParameter, DayRange
from tillflow.jobs.bronze import compact_bronze, replay_into_bronze
from tillflow.jobs.daily import backfill_daily_kpis, run_daily_kpis
from tillflow.jobs.full_run import ingest_and_publish
from tillflow.jobs.handover import hand_over
from tillflow.jobs.minutes import export_minutes, reconcile_silver, run_minute_metrics
from tillflow.jobs.publish import (
    MinuteSource,
    publish_new_orders,
    publish_order_sample,
    publish_snapshot,
    query_snapshot,
)
from tillflow.lake import Lake
from tillflow.schemas import BRONZE, BRONZE_BY_DAY
from tillflow.sources.topics import Start
from tillflow.streaming.ingest import stream_topic, start_bronze_and_silver
from tillflow.streaming.outputs import await_all

DAY = "2025-09-02"
TABLES = ("orders", "minute_metrics", "daily_kpis")
ORDERS = [
    order("10:07:00", 4.0),
    order("10:00:30", 1.0),
    order("2025-09-01 10:00", 8.0),
]
MINUTES_CSV = (
    "minute_start,minute_end,revenue\n"
    "2025-09-02 10:00:00,2025-09-02 10:01:00,1.0\n"
    "2025-09-02 10:07:00,2025-09-02 10:08:00,4.0\n"
)


def stream(lake, topic, *orders):
    produce_messages(topic, *orders)
    await_all(*start_bronze_and_silver(stream_topic(topic, lake, Start.EARLIEST), lake))


def read_published_revenues(spark):
    return [
        revenue
        for (revenue,) in collect_sorted_rows(
            spark.table("tillflow.minute_metrics"), "revenue"
        )
    ]


def read_published_totals(spark):
    return [
        total
        for (total,) in collect_sorted_rows(
            spark.table("tillflow.orders"), "total_price"
        )
    ]


def read_extract_text(lake, filename):
    return Path(lake.root, "artifacts", filename).read_text()


def test_snapshot_has_three_tables_and_two_sorted_extracts(spark, lake):
    write_bronze(lake, ORDERS)
    backfill_daily_kpis(spark, lake, "2025-09-01", "2025-09-03")
    for _ in range(3):
        snapshot = publish_snapshot(spark, lake, DAY)
        assert [spark.table(f"tillflow.{name}").count() for name in TABLES] == [3, 3, 3]
        assert read_extract_text(lake, f"minute_metrics_{DAY}.csv") == MINUTES_CSV
        assert read_extract_text(lake, "daily_kpis.csv") == (
            "date,orders_count,revenue_usd\n2025-09-01,1,8.0\n2025-09-02,2,5.0\n2025-09-03,0,\n"
        )
    assert spark.table("tillflow.orders").schema == BRONZE_BY_DAY
    assert collect_sorted_rows(snapshot.preview())[0] == (1, date(2025, 9, 1), 1, 8.0)
    assert not list(Path(lake.root).rglob("_staging*"))


def test_full_run_is_idempotent(spark, lake, topic):
    def run_and_collect_outputs():
        ingest_and_publish(topic.backlog(), lake, DayRange.parse(DAY, "2025-09-03"))
        tables = [
            collect_sorted_rows(spark.table(f"tillflow.{name}")) for name in TABLES
        ]
        return (
            tables,
            read_extract_text(lake, "daily_kpis.csv"),
            read_extract_text(lake, f"minute_metrics_{DAY}.csv"),
        )

    produce_messages(topic, *ORDERS)
    first_outputs = run_and_collect_outputs()
    assert list(map(len, first_outputs[0])) == [3, 2, 2]
    assert run_and_collect_outputs() == first_outputs


def test_minute_metrics_are_read_from_silver_even_when_empty(spark, lake, topic):
    stream(lake, topic, ORDERS[1])
    run_daily_kpis(spark, lake, DAY)
    publish_snapshot(spark, lake, DAY)
    assert read_published_revenues(spark) == []
    stream(lake, topic, ORDERS[0])
    publish_snapshot(spark, lake, DAY)
    assert read_published_revenues(spark) == [1.0]


def test_minute_metrics_for_one_day_can_be_computed_from_bronze(spark, lake, topic):
    stream(lake, topic, *ORDERS)
    run_daily_kpis(spark, lake, DAY)
    publish_snapshot(spark, lake, DAY, MinuteSource.BRONZE_DAY)
    assert read_published_revenues(spark) == [1.0, 4.0]
    assert read_extract_text(lake, f"minute_metrics_{DAY}.csv") == MINUTES_CSV


def test_open_minutes_can_be_published_with_silver(spark, lake, topic):
    stream(lake, topic, *ORDERS)
    run_daily_kpis(spark, lake, DAY)
    publish_snapshot(spark, lake, DAY, MinuteSource.SILVER_AND_OPEN)
    assert read_published_revenues(spark) == [1.0, 4.0, 8.0]
    assert read_extract_text(lake, f"minute_metrics_{DAY}.csv") == MINUTES_CSV


def test_corrupt_silver_falls_back_to_bronze(spark, lake):
    write_bronze(lake, ORDERS)
    run_daily_kpis(spark, lake, DAY)
    Path(lake.silver).mkdir(parents=True)
    # Simulate a corrupt Parquet file.
    Path(lake.silver, "part-0.parquet").write_text("damaged on its way to the disk")
    publish_snapshot(spark, lake, DAY)
    assert read_published_revenues(spark) == [1.0, 4.0, 8.0]


def test_publish_requires_bronze_and_gold(spark, lake):
    with pytest.raises(FileNotFoundError, match="no bronze"):
        publish_snapshot(spark, lake, DAY)
    write_bronze(lake, ORDERS)
    with pytest.raises(FileNotFoundError, match="no gold"):
        publish_snapshot(spark, lake, DAY)
    assert not Path(lake.root, "artifacts").exists()


def test_sample_and_full_publish_overwrite_same_orders_table(spark, lake):
    write_bronze(lake, ORDERS * 20)
    run_daily_kpis(spark, lake, DAY)
    for _ in range(2):
        publish_order_sample(spark, lake, seed=1)
        assert (
            collect_sorted_rows(spark.table("tillflow.orders"), "sample_weight")
            == [(20.0,)] * 3
        )
    publish_snapshot(spark, lake, DAY)
    assert spark.table("tillflow.orders").schema == BRONZE_BY_DAY
    assert spark.table("tillflow.orders").count() == 60


def test_minute_export_is_header_only_when_empty_and_overwritten_on_rerun(spark, lake):
    write_bronze(lake, ORDERS[2:])
    assert export_minutes(spark, lake, DAY).count() == 0
    assert (
        read_extract_text(lake, f"minute_metrics_{DAY}.csv")
        == "minute_start,minute_end,revenue\n"
    )
    write_bronze(lake, ORDERS[:2], "part-1")
    exported_df = export_minutes(spark, lake, DAY)
    assert collect_sorted_rows(exported_df, "line_no", "minute_start") == [
        (1, parse_utc("10:00:00")),
        (2, parse_utc("10:07:00")),
    ]
    assert read_extract_text(lake, f"minute_metrics_{DAY}.csv") == MINUTES_CSV


def test_batch_metrics_and_reconciliation_do_not_modify_stream_files(
    spark, lake, topic
):
    stream(lake, topic, order("10:00:00"), order("10:01:00"), order("10:10:00"))
    stream(lake, topic, order("10:01:30"), order("10:02:00"))
    stream_dirs = (lake.bronze, lake.silver, f"{lake.root}/checkpoints")
    files_before = [contents(folder) for folder in stream_dirs]

    for _ in range(2):
        assert run_minute_metrics(spark, lake).count() == 4
    statuses = [row[-1] for row in collect_sorted_rows(reconcile_silver(spark, lake))]
    assert statuses == ["equal", "differs", "missed", "open"]
    assert read_published_revenues(spark) == [2.5, 2.5, 2.5, 5.0]
    assert [contents(folder) for folder in stream_dirs] == files_before


def test_incremental_publish_appends_only_new_streamed_and_replayed_orders(
    spark, lake, topic
):
    stream(lake, topic, order(total=1.0))
    table = publish_new_orders(spark, lake)
    initial_files = contents(table.path)
    assert read_published_totals(spark) == [1.0]

    stream(
        lake, topic, order("2001-01-01 00:00", 2.0), order(None, 4.0), order(total=1.0)
    )
    produce_messages(topic, order(total=8.0, order_id="replayed"))
    replay_into_bronze(spark, lake, topic.read())
    for _ in range(2):
        publish_new_orders(spark, lake)
        assert read_published_totals(spark) == [1.0, 1.0, 2.0, 4.0, 8.0]
    assert contents(table.path).items() > initial_files.items()
    assert spark.table("tillflow.orders").schema == BRONZE_BY_DAY


def test_uncommitted_incremental_batch_is_not_visible_until_retried(spark, lake):
    for i, total in enumerate((1.0, 2.0)):
        write_bronze(lake, [order(total=total)], f"part-{i}")
        table = publish_new_orders(spark, lake)
    commits_dir = f"{lake.checkpoint('published_orders')}/commits"
    delete_last_commit(commits_dir, f"{table.growing_folder}/_spark_metadata")
    assert read_published_totals(spark) == [1.0]
    publish_new_orders(spark, lake)
    assert read_published_totals(spark) == [1.0, 2.0]


def test_full_and_incremental_snapshots_can_alternate(spark, lake):
    for run_number, incremental in enumerate((False, True, False, True), 1):
        write_bronze(lake, [order(total=float(run_number))], f"part-{run_number}")
        run_daily_kpis(spark, lake, DAY)
        publish_snapshot(spark, lake, DAY, incremental=incremental)
        assert read_published_totals(spark) == list(range(1, run_number + 1))
        assert query_snapshot(spark, lake, "SELECT * FROM orders").count() == run_number


def test_incremental_publish_rejects_changed_adopted_bronze(spark, lake):
    write_bronze(lake, [order(total=1.0)])
    compact_bronze(spark, lake)
    new_lake = Lake(f"{lake.root}-next", adopted_bronze=lake.compacted_bronze)
    publish_new_orders(spark, new_lake)
    compact_bronze(spark, lake)
    for changed_lake in (new_lake, replace(new_lake, adopted_bronze=None)):
        with pytest.raises(BadParameter, match="adopted bronze has changed"):
            publish_new_orders(spark, changed_lake)
    assert read_published_totals(spark) == [1.0]


def test_reconciliation_updates_only_requested_days(spark, lake, topic):
    stream(lake, topic, *ORDERS)
    stream(lake, topic, order("2025-09-01 10:00", 16.0), order("10:00:40", 2.0))
    for day, expected_revenues in (("2025-09-01", [24.0]), (DAY, [3.0, 4.0, 24.0])):
        reconciliation_df = reconcile_silver(spark, lake, DayRange.parse(day, day))
        assert read_published_revenues(spark) == expected_revenues
        assert reconciliation_df.filter("status = 'differs'").count() == 1
    assert collect_sorted_rows(reconciliation_df, "bronze_revenue", "status") == [
        (3.0, "differs"),
        (4.0, "open"),
    ]


@pytest.mark.parametrize("incremental", [False, True])
def test_published_orders_support_partition_pruning_by_date(
    spark, lake, capsys, incremental
):
    write_bronze(lake, [*ORDERS, order(None)])
    run_daily_kpis(spark, lake, DAY)
    publish_snapshot(spark, lake, DAY, incremental=incremental)
    day_df = spark.table("tillflow.orders").filter(f"event_date = '{DAY}'")
    day_df.explain("formatted")
    assert "PartitionFilters: [isnotnull(event_date" in capsys.readouterr().out
    assert (day_df.count(), spark.table("tillflow.orders").count()) == (2, 4)


def test_copy_of_republished_snapshot_is_readable_by_duckdb(spark, lake, tmp_path):
    for i, row in enumerate(ORDERS[:2]):
        write_bronze(lake, [row], f"part-{i}")
        run_daily_kpis(spark, lake, DAY)
        hand_over(publish_snapshot(spark, lake, DAY), f"{tmp_path}/handover")
    assert "CURRENT" in (tmp_path / "handover" / "README.txt").read_text()
    for i, folder in enumerate((lake.artifacts, tmp_path / "handover")):
        copy_dir = shutil.copytree(folder, tmp_path / f"copy-{i}")

        def read_table(name):
            current_version_dir = (
                copy_dir
                / "tables"
                / name
                / (copy_dir / "tables" / name / "CURRENT").read_text()
            )
            return duckdb.read_parquet(
                f"{current_version_dir}/**/*.parquet", hive_partitioning=False
            )

        assert [read_table(name).count("*").fetchall() for name in TABLES] == [
            [(2,)],
            [(2,)],
            [(1,)],
        ]
        assert read_table("orders").columns == BRONZE.names
        assert (copy_dir / f"minute_metrics_{DAY}.csv").read_text() == MINUTES_CSV
