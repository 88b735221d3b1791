from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from tests.support import create_df, collect_sorted_rows
from tillflow.schemas import build_schema
from tillflow.sinks.tables import get_published_table

SCHEMA = build_schema(key=LongType(), value=StringType())


@pytest.fixture
def table(spark, lake):
    return get_published_table(spark, lake, "pairs", SCHEMA)


def pairs(spark, *rows):
    return create_df(spark, [dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)


def test_unwritten_table_is_empty(table):
    assert table.read().schema == SCHEMA
    assert table.read().count() == 0


def test_upserts_replace_rows_by_key_even_with_nulls(spark, table):
    table.upsert(pairs(spark, (1, "z"), (2, "z"), (3, "z")), ["key"])
    for _ in range(2):
        table.upsert(pairs(spark, (2, "a"), (3, None), (4, "a")), ["key"])
        assert collect_sorted_rows(table.read()) == [
            (1, "z"),
            (2, "a"),
            (3, None),
            (4, "a"),
        ]
        assert collect_sorted_rows(
            spark.table("tillflow.pairs")
        ) == collect_sorted_rows(table.read())


def test_failed_write_preserves_previous_version(spark, table):
    for value in ("older", "old"):
        table.replace(pairs(spark, (1, value)))
    failing_df = spark.range(2).select(
        F.col("id").alias("key"), F.raise_error("lost").cast("string")
    )
    with pytest.raises(Exception, match="lost"):
        table.replace(failing_df.toDF(*SCHEMA.names))
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(spark.table("tillflow.pairs"))
        == [(1, "old")]
    )
    table.replace(pairs(spark, (1, "new")))
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(spark.table("tillflow.pairs"))
        == [(1, "new")]
    )


def test_rows_that_fail_validation_are_not_published(spark, table):
    def fail_validation(written_df):
        raise RuntimeError(f"{written_df.count()} rows are too few")

    table.replace(pairs(spark, (1, "old"), (2, "old")))
    with pytest.raises(RuntimeError, match="1 rows"):
        table.replace(pairs(spark, (1, "new")), verify=fail_validation)
    assert collect_sorted_rows(table.read()) == [(1, "old"), (2, "old")]


def test_managed_table_with_same_name_is_not_overwritten(spark, lake):
    conflicting_table = get_published_table(spark, lake, "someone_elses", SCHEMA)
    spark.range(3).write.saveAsTable(conflicting_table.catalog_name)
    with pytest.raises(ValueError, match="not an external table"):
        conflicting_table.replace(pairs(spark, (1, "new")))
    assert spark.table(conflicting_table.catalog_name).count() == 3


def test_versions_must_be_strictly_increasing(spark, table):
    table.replace(pairs(spark), version=5)
    with pytest.raises(ValueError, match="not after"):
        table.replace(pairs(spark), version=5)
    assert table.live().number == 5


def test_reader_keeps_its_snapshot_across_overwrites(spark, table):
    table.replace(pairs(spark, (1, "first")))
    snapshot_df = table.read()
    for i in range(3):
        table.replace(pairs(spark, (i, "later")))
    assert collect_sorted_rows(snapshot_df) == [(1, "first")]


def test_directories_are_reused_after_retention_expires(spark, table):
    no_retention_table = replace(table, retention=timedelta(seconds=-1))
    for i in range(5):
        no_retention_table.replace(pairs(spark, (i, "a")))
    assert sorted(path.name for path in Path(table.path).glob("copy*")) == [
        "copy_0",
        "copy_1",
    ]
    assert collect_sorted_rows(table.read()) == [(4, "a")]
