from datetime import UTC, date, datetime

import pytest

from tillflow import session
from tillflow.config import DayRange, Settings, parse_day


def test_settings_fall_back_to_environment_then_defaults(monkeypatch):
    for env_var in ("DATA_ROOT", "KAFKA_BOOTSTRAP", "KAFKA_TOPIC"):
        monkeypatch.delenv(env_var, raising=False)
    assert Settings() == Settings(".", "localhost:9092", "orders")

    monkeypatch.setenv("DATA_ROOT", "/lake")
    monkeypatch.setenv("KAFKA_BOOTSTRAP", "broker:1")
    monkeypatch.setenv("KAFKA_TOPIC", "sales")
    assert Settings() == Settings("/lake", "broker:1", "sales")
    assert Settings(topic="refunds").topic == "refunds"


def test_parse_day_defaults_to_today_in_utc():
    before = datetime.now(UTC).date()
    assert before <= parse_day(None) <= datetime.now(UTC).date()


@pytest.mark.parametrize(
    "text",
    [
        "",
        "yesterday",
        "2025-9-2",
        "20250902",
        "2025-02-30",
        "2025-09-02\n",
        "2025-W36-2",
    ],
)
def test_malformed_days_are_rejected(text):
    with pytest.raises(ValueError, match="YYYY-MM-DD"):
        parse_day(text)


def test_day_range_is_inclusive_and_rejects_reversed_bounds():
    assert DayRange.parse("2024-02-28", date(2024, 3, 1)).days() == [
        date(2024, 2, 28),
        date(2024, 2, 29),
        date(2024, 3, 1),
    ]
    with pytest.raises(ValueError, match="after the last"):
        DayRange.parse("2024-03-02", "2024-03-01")


def test_default_settings_are_temporary_and_do_not_override_session_conf(spark):
    unset_key = "spark.sql.parquet.outputTimestampType"
    configured_key = "spark.sql.shuffle.partitions"
    with session.default_settings(
        spark, {unset_key: "TIMESTAMP_MICROS", configured_key: "3"}
    ):
        assert (spark.conf.get(unset_key), spark.conf.get(configured_key)) == (
            "TIMESTAMP_MICROS",
            "8",
        )
    assert (spark.conf.get(unset_key, None), spark.conf.get(configured_key)) == (
        None,
        "8",
    )


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path, second_path = (
        session.new_scratch_path(spark, "work") for _ in range(2)
    )
    assert first_path != second_path
    assert first_path.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_scratch_path_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "spark://cluster:7077")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", lambda key, default: default)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.new_scratch_path(spark, "work")
