from datetime import date

from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, TimestampType

from tests.support import parse_utc, create_df, records
from tillflow.functions import money, times
from tillflow.schemas import build_schema


def evaluate_on_values(spark, column_func, values, data_type=StringType()):
    """Apply ``column_func`` to ``values`` and return a dict mapping each input to its result."""
    df = create_df(
        spark, [{"given": value} for value in values], build_schema(given=data_type)
    )
    return {
        row["given"]: row["got"]
        for row in records(df.withColumn("got", column_func("given")))
    }


def test_parse_event_time_accepts_iso_8601(spark):
    expected = {
        "2025-09-02T10:00:30.123456Z": parse_utc("10:00:30.123456"),
        "2025-09-02T10:00:30.1234569Z": parse_utc("10:00:30.123456"),
        "2025-09-02T10:00:30.5Z": parse_utc("10:00:30.500"),
        "2025-09-02T10:00:30Z": parse_utc("10:00:30"),
        "2025-09-02T13:00:30+03:00": parse_utc("10:00:30"),
        "2025-09-02T04:30:30-0530": parse_utc("10:00:30"),
        "2025-09-02 10:00:30.25": parse_utc("10:00:30.250"),
        "2025-09-02T10:00": parse_utc("10:00:00"),
        "2025-09-02T10:00Z": parse_utc("10:00:00"),
        "2025-09-02T13:00+03:00": parse_utc("10:00:00"),
        "2025-10-05 02:30:00": parse_utc("2025-10-05 02:30:00"),
        "1969-12-31T23:59:59.5Z": parse_utc("1969-12-31 23:59:59.500"),
    }
    assert evaluate_on_values(spark, times.parse_event_time, expected) == expected


def test_parse_event_time_returns_null_for_invalid_input(spark):
    invalid_times = [
        None,
        "",
        "now",
        "2025",
        "10:00:30",
        "T10:00:30",
        "31/08/2025 14:03",
    ]
    invalid_times += [
        "2025-02-30T08:15:00Z",
        "2025-09-02T24:00:00Z",
        "0000-01-01T00:00:00Z",
    ]
    invalid_times += ["2025-09-02T10:00:00 Europe/Berlin", "2025-09-02T10:00:00+25:00"]
    assert evaluate_on_values(
        spark, times.parse_event_time, invalid_times
    ) == dict.fromkeys(invalid_times)


def test_format_event_time_uses_zero_or_six_fractional_digits(spark):
    expected = {
        parse_utc("10:00:30"): "2025-09-02T10:00:30Z",
        parse_utc("10:00:30.120"): "2025-09-02T10:00:30.120000Z",
        parse_utc("10:00:30.000001"): "2025-09-02T10:00:30.000001Z",
        parse_utc("2025-10-05 02:30:00"): "2025-10-05T02:30:00Z",
        parse_utc("1969-12-31 23:59:59.250"): "1969-12-31T23:59:59.250000Z",
    }
    assert (
        evaluate_on_values(spark, times.format_event_time, expected, TimestampType())
        == expected
    )


def test_day_boundary_is_utc_midnight(spark):
    expected = {
        parse_utc("00:00:00"): date(2025, 9, 2),
        parse_utc("23:59:59.999999"): date(2025, 9, 2),
        parse_utc("1969-12-31 23:59:59.999999"): date(1969, 12, 31),
    }
    assert (
        evaluate_on_values(spark, times.utc_day, expected, TimestampType()) == expected
    )


def test_zone_or_utc_accepts_only_exact_iana_names(spark):
    valid_zones = [
        "Europe/Berlin",
        "Asia/Kolkata",
        "America/Argentina/Buenos_Aires",
        "Etc/GMT+5",
        "CET",
    ]
    invalid_zones = [
        None,
        "",
        "europe/berlin",
        " Europe/Berlin",
        "+05:00",
        "PST",
        "UTC+3",
        "Factory",
    ]
    expected = {name: name for name in valid_zones} | dict.fromkeys(
        invalid_zones, "UTC"
    )
    assert evaluate_on_values(spark, times.zone_or_utc, expected) == expected


def test_sum_dollars_is_exact_to_the_cent(spark):
    prices_df = spark.range(1_000_003).select(F.lit(0.1).alias("total_price"))
    assert prices_df.agg(money.sum_dollars()).first()[0] == 100_000.3


def test_line_total_avoids_floating_point_error_and_overflow(spark):
    expected = {1.1: 3.3, 4.35: 13.05, -0.07: -0.21, 2.0**100: 3 * 2.0**100, None: None}
    quantity = F.lit(3)
    actual = evaluate_on_values(
        spark, lambda price: money.line_total(price, quantity), expected, DoubleType()
    )
    assert actual == expected
