"""Helpers for building test data and comparing results."""

import json
import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from tillflow import schemas
from tillflow.plans.cross_checks import expand_subqueries
from tillflow.sinks.deliveries import DeliveryFolder

TABLE_SCHEMAS = {
    "bronze_orders": schemas.BRONZE,
    "order_messages": schemas.MESSAGE,
    "fast_clock_messages": schemas.MESSAGE,
    "pending_orders": schemas.PENDING_ORDER,
    "gold_files": schemas.FILE_LISTING,
    "stores": schemas.STORE,
    "products": schemas.PRODUCT,
}


def parametrize_tables(*fixture_names):
    """Parametrize a test's ``tables_dir`` over the named table fixtures."""
    return pytest.mark.parametrize("tables_dir", fixture_names, indirect=True)


def parse_utc(text):
    """Parse a UTC timestamp, defaulting the date to 2025-09-02 for time-only strings."""
    if text is None or isinstance(text, datetime):
        return text
    return datetime.fromisoformat(
        text if "-" in text else f"2025-09-02 {text}"
    ).replace(tzinfo=UTC)


def order(time="12:00:00", total=2.5, **changes):
    """Build a bronze row with valid defaults, overriding any fields given in ``changes``."""
    event_ts = parse_utc(time)
    return {
        "order_id": "order",
        "store_id": "north",
        "product_id": "tea",
        "unit_price": total,
        "quantity": 1,
        "total_price": total,
        "event_time": event_ts and event_ts.isoformat().replace("+00:00", "Z"),
        "event_ts": event_ts,
        **changes,
    }


def make_message(value, offset=0, arrival="12:00:00", partition=0, key=None):
    """Build a topic message row. ``value`` is an order dict or the raw payload bytes."""
    if isinstance(value, dict):
        value = json.dumps(
            {name: v for name, v in value.items() if name != "event_ts"}
        ).encode()
    return {
        "broker_ts": parse_utc(arrival),
        "msg_partition": partition,
        "msg_offset": offset,
        "msg_key": key,
        "msg_value": value,
    }


def _to_arrow_table(rows, schema):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def create_df(spark, rows, schema=schemas.BRONZE):
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def write_rows(path, rows, schema=schemas.BRONZE):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, schema), path)


def write_bronze(lake, rows, name="part-0"):
    write_rows(f"{lake.bronze}/{name}.parquet", rows)


def write_tables(tables_dir, **tables):
    """Write each input table as a directory of three Parquet files. Omitted tables are empty."""
    for name, schema in TABLE_SCHEMAS.items():
        for part in range(3):
            rows = tables.get(name, [])[part::3]
            write_rows(
                tables_dir / f"{name}.parquet" / f"part-{part}.parquet", rows, schema
            )
    return str(tables_dir)


def produce_messages(topic, *items):
    """Publish ``items`` as one delivery, wrapping orders and raw payloads in messages."""
    delivery_folder = DeliveryFolder(topic.spark, topic.path)
    first_offset = delivery_folder.next_number() * 1000
    rows = [
        (
            item
            if isinstance(item, dict) and "msg_value" in item
            else make_message(item, offset)
        )
        for offset, item in enumerate(items, first_offset)
    ]
    write_rows(f"{topic.path}/_incoming/part-0.parquet", rows, schemas.MESSAGE)
    delivery_folder.take_in(f"{topic.path}/_incoming")


def delete_last_commit(*log_dirs):
    """Delete the latest entry of each commit log to simulate a crash before the commit."""
    for log_dir in map(Path, log_dirs):
        latest_commit = max(log_dir.glob("[0-9]*"), key=lambda path: int(path.stem))
        latest_commit.unlink()
        latest_commit.with_name(f".{latest_commit.name}.crc").unlink(missing_ok=True)


def _localize_to_utc(row):
    return tuple(v.replace(tzinfo=UTC) if isinstance(v, datetime) else v for v in row)


def records(df):
    """Collect a DataFrame's rows as dicts, converting timestamps to UTC."""
    return [
        {
            k: v.astimezone(UTC) if isinstance(v, datetime) else v
            for k, v in row.asDict().items()
        }
        for row in df.collect()
    ]


def _sort_key(row):
    return [
        (0, 0) if v is None else (1, round(v, 6) if isinstance(v, float) else v)
        for v in row
    ]


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame's rows as sorted tuples, optionally selecting only ``columns``."""
    selected_df = df.select(*columns) if columns else df
    return sorted((tuple(row.values()) for row in records(selected_df)), key=_sort_key)


def run_sql(tables_dir, sql):
    """Run ``sql`` in DuckDB over the tables in ``tables_dir`` and return column names and rows."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(tables_dir, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).to_view(name)
        cursor = connection.execute(expand_subqueries(sql))
        return [column[0] for column in cursor.description], list(
            map(_localize_to_utc, cursor.fetchall())
        )


def query_rows(tables_dir, sql):
    return run_sql(tables_dir, sql)[1]


def assert_same_rows(df, expected, tolerance=1e-9):
    """Assert that ``df`` matches the expected tuples in any order, with a tolerance for floats."""
    actual = collect_sorted_rows(df)
    expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            (
                math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
                if isinstance(a, float) and b is not None
                else a == b
            )
            for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} is not {expected_row}"


def contents(directory):
    """Return the bytes of every file under ``directory``, keyed by path."""
    return {
        path: path.read_bytes() for path in Path(directory).rglob("*") if path.is_file()
    }
