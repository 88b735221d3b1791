"""CLI tests against a lake populated the same way as in a deployment."""

from pathlib import Path

import pytest

from tests.support import (
    produce_messages,
    make_message,
    order,
    collect_sorted_rows,
    query_rows,
)
from tillflow.cli import main
from tillflow.deployment import MONITORS, REPORTS
from tillflow.schemas import DAILY_KPIS
from tillflow.sinks.tables import VersionedTable

DAY = "2025-09-03"


@pytest.fixture(scope="module")
def root(tmp_path_factory):
    return tmp_path_factory.mktemp("deployment")


@pytest.fixture(scope="module")
def tillflow(spark, sparse, root):
    """Ingest the recorded topic into a lake and return a CLI runner for that lake."""
    location_options = {
        "--data-root": str(root),
        "--brokers": f"folder:{sparse}",
        "--topic": "order_messages.parquet",
        "--database": "from_the_command_line",
        "--stores": f"{sparse}/stores.parquet",
        "--products": f"{sparse}/products.parquet",
    }

    def run(command, *args):
        main(
            [
                command,
                *(arg for pair in location_options.items() for arg in pair),
                *map(str, args),
            ]
        )

    run("stream", "--backlog", "--start", "earliest", "--max-clock-lead", "300")
    run("daily-kpis", DAY)
    return run


def test_daily_pipeline_from_topic_to_extracts(tillflow, sparse, root, capsys):
    totals_sql = "SELECT count(*), sum(amount)::DOUBLE FROM {{decoded}}"
    [(order_count, revenue)] = query_rows(
        sparse, f"{totals_sql} WHERE event_date = '{DAY}'"
    )
    tillflow("daily-kpis", DAY)
    tillflow("publish", DAY)
    assert (
        f"{DAY},{order_count},{revenue}\n"
        in (root / "artifacts/daily_kpis.csv").read_text()
    )
    assert f"{DAY} " in (root / f"artifacts/minute_metrics_{DAY}.csv").read_text()
    assert "row_no" in capsys.readouterr().out
    tillflow(
        "sql", f"SELECT concat('n=', orders_count) FROM daily_kpis WHERE date = '{DAY}'"
    )
    assert f"n={order_count}" in capsys.readouterr().out


def test_reads_locations_from_environment(spark, sparse, tmp_path, monkeypatch):
    monkeypatch.setenv("DATA_ROOT", str(tmp_path))
    monkeypatch.setenv("KAFKA_BOOTSTRAP", f"folder:{tmp_path}/topics")
    monkeypatch.delenv("KAFKA_TOPIC", raising=False)
    main(["stream", "--backlog"])
    main(
        [
            "send",
            f"{sparse}/pending_orders.parquet",
            "--products",
            f"{sparse}/products.parquet",
        ]
    )
    main(["stream", "--backlog"])
    [(pending_count,)] = query_rows(sparse, "SELECT count(*) FROM pending_orders")
    assert (tmp_path / "topics/orders").is_dir()
    assert (
        spark.read.parquet(str(tmp_path / "data/bronze/orders")).count()
        == pending_count
    )


def test_new_data_root_recovers_from_lost_checkpoint(spark, topic, tmp_path):
    brokers_arg = f"--brokers=folder:{Path(topic.path).parent}"
    produce_messages(topic, order(total=1.0, order_id="before"))
    main(["run", "2025-09-02", brokers_arg, f"--data-root={tmp_path}/old"])
    produce_messages(topic, order(total=2.0, order_id="during"))

    bronze_arg = f"--adopted-bronze={tmp_path}/old/data/bronze/orders"
    (tmp_path / "options").write_text(
        "\n".join([brokers_arg, bronze_arg, f"--data-root={tmp_path}/new"])
    )
    options = f"@{tmp_path}/options"
    main(["stream", "--backlog", options])
    produce_messages(
        topic, make_message(order(total=4.0, order_id="after"), arrival="12:01:00")
    )
    main(["replay", "--as-of=2025-09-02T12:01", options])
    main(["run", "2025-09-02", options])
    main(["live-kpis", "--backlog", options])

    assert (
        "2025-09-02,3,7.0\n" in (tmp_path / "new/artifacts/daily_kpis.csv").read_text()
    )
    live_table = VersionedTable(
        spark, f"{tmp_path}/new/data/gold/live_daily_kpis", DAILY_KPIS
    )
    assert collect_sorted_rows(live_table.read(), "orders_count", "revenue_usd") == [
        (3, 7.0)
    ]


@pytest.mark.parametrize(
    ("words", "written"),
    [
        (
            ["backfill", "2025-09-02", DAY],
            "data/gold/daily_key_metrics_2025-09-02/*.csv",
        ),
        (["run", "2025-08-31"], "artifacts/minute_metrics_2025-08-31.csv"),
        (
            ["run", "2025-08-30", "--few-files"],
            "artifacts/minute_metrics_2025-08-30.csv",
        ),
        (["repair-gold"], "data/gold/daily_key_metrics_2025-09-04/*.csv"),
        (["refresh-gold", "--backlog"], "data/gold/daily_key_metrics_2025-09-01/*.csv"),
        (["live-kpis", "--backlog"], "data/gold/live_daily_kpis/*/*.parquet"),
        (["live-minutes", "--backlog"], "data/silver/live_minute_metrics/*.parquet"),
        (
            ["publish", DAY, "--incremental"],
            "artifacts/tables/orders/growing/*/*.parquet",
        ),
        (["publish-kpis"], "artifacts/tables/daily_kpis/*/*.parquet"),
        (["export-minutes", "2025-09-04"], "artifacts/minute_metrics_2025-09-04.csv"),
        (["minute-metrics"], "data/silver/batch_minute_metrics/*.parquet"),
        (["reconcile"], "artifacts/tables/minute_metrics/*/*.parquet"),
        (
            ["reconcile", "--only-days", DAY, DAY],
            "artifacts/tables/minute_metrics/*/*.parquet",
        ),
        (["validate"], "data/curated/validated_orders/verdict=valid/*.parquet"),
        (["deduplicate"], "data/curated/latest_orders/*.parquet"),
        (["compact"], f"data/curated/orders_by_day/*/event_date={DAY}/*.parquet"),
        (["replay"], "data/quarantine/unidentified_messages/*/*.parquet"),
        (["publish-sample", "--seed", "3"], "artifacts/tables/orders/*/*.parquet"),
    ],
)
def test_each_job_writes_its_output(tillflow, root, words, written):
    tillflow(*words)
    assert list(root.glob(written))


def test_merge_kpis_inserts_days_missing_from_gold(spark, tillflow):
    tillflow("daily-kpis", DAY)
    tillflow("merge-kpis")
    assert (
        spark.table("from_the_command_line.daily_kpis")
        .filter("date = '2025-09-04'")
        .count()
        == 1
    )


@pytest.mark.parametrize("name", REPORTS)
def test_each_report_writes_to_output_directory(spark, tillflow, tmp_path, name):
    period_args = ["--days", "2025-09-02", DAY, "--as-of", "2025-09-04T08:00"]
    tillflow("report", name, *period_args, "--output", tmp_path / "report")
    assert spark.read.parquet(str(tmp_path / "report")).columns


@pytest.mark.parametrize(
    ("name", "column", "day"),
    [
        ("store_daily_kpis", "orders_count", "event_date"),
        ("topic_partition_audit", "message_count", "broker_ts::DATE"),
    ],
)
def test_report_filters_by_day_range(
    spark, tillflow, sparse, tmp_path, name, column, day
):
    tillflow("report", name, "--only-days", DAY, DAY, "--output", tmp_path / "report")
    total_df = spark.read.parquet(str(tmp_path / "report")).groupBy().sum(column)
    count_sql = "SELECT count(*) FROM {{decoded}} " + f"WHERE {day} = '{DAY}'"
    assert collect_sorted_rows(total_df) == query_rows(sparse, count_sql)


@pytest.mark.parametrize("name", MONITORS)
def test_each_monitor_writes_its_rows(spark, tillflow, root, name):
    tillflow("monitor", name, "--backlog", "--start", "earliest")
    part_files = Path(root, "data/monitors", name).rglob("*.parquet")
    expect_empty_for_single_backlog = name == "late_order_capture"
    assert (
        spark.read.parquet(*map(str, part_files)).isEmpty()
        == expect_empty_for_single_backlog
    )


@pytest.mark.parametrize(
    ("name", "column", "values"),
    [
        ("city_minute_revenue", "orders_count", [2]),
        ("sliding_store_revenue", "orders_count", [2, 2, 2]),
        ("hourly_from_minutes", "orders_count", [2]),
        ("hourly_top_products", "units", [2]),
        ("approx_distinct_orders", "message_count", [2]),
        ("store_sessions", "orders_count", [2]),
        ("late_order_capture", "order_id", ["late"]),
    ],
)
def test_monitor_with_max_clock_lead_tolerates_future_dated_order(
    spark, sparse, lake, topic, name, column, values
):
    location_args = [
        f"--data-root={lake.root}",
        f"--brokers=folder:{Path(topic.path).parent}",
    ]
    options = [
        f"--stores={sparse}/stores.parquet",
        "--start=earliest",
        "--max-clock-lead=60",
    ]
    first_batch = [order("10:00:10"), order("2035-01-01 00:00")]
    second_batch = [
        order("10:00:20"),
        order("08:00:00", order_id="late"),
        order("12:00:00"),
    ]
    for batch in (first_batch, second_batch):
        produce_messages(topic, *batch)
        main(["monitor", name, "--backlog", *location_args, *options])
    output_df = spark.read.parquet(lake.data(f"monitors/{name}"))
    assert collect_sorted_rows(output_df, column) == [(value,) for value in values]


@pytest.mark.parametrize("command", ["query", "monitor"])
def test_help_describes_queries_and_monitors(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([command, "--help"])
    assert (
        "store_sessions\n    Each store's finished stretches" in capsys.readouterr().out
    )


def test_query_output_does_not_overwrite_existing_directory(tillflow, sparse, tmp_path):
    (tmp_path / "precious.txt").write_text("keep me")
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        tillflow("query", "daily_kpis_all_days", sparse, "--output", tmp_path)
    assert (tmp_path / "precious.txt").exists()


@pytest.mark.parametrize(
    ("words", "complaint"),
    [
        (["daily-kpis", "yesterday"], "YYYY-MM-DD"),
        (["backfill", "2025-09-03", "2025-09-02"], "after the last"),
        (["stream", "--interval", "soon"], "whole number of seconds"),
        (
            ["stream", "--silver-source", "bronze", "--max-clock-lead", "60"],
            "no arrival times",
        ),
        (["daily-kpis"], "no bronze layer"),
        (["monitor", "store_status", "--backlog"], "store list"),
    ],
)
def test_usage_errors_exit_with_clear_message(
    spark, tmp_path, capsys, words, complaint
):
    with pytest.raises(SystemExit, match="2"):
        main([*words, "--data-root", str(tmp_path), "--brokers", f"folder:{tmp_path}"])
    assert complaint in capsys.readouterr().err
