"""DataFrame helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.sinks.parquet import materialize

# Spark's hash table for this many integers takes about 64 MB.
MOST_BROADCAST_IDS = 1_000_000


def sanitize_text(name: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit("")))


def salted_hash_bucket(
    key: Column | str, num_buckets: Column | int, salt: str
) -> Column:
    """Hash ``key`` into ``[0, num_buckets)``. Different salts give independent assignments."""
    return F.pmod(F.xxhash64(F.lit(salt), key), F.lit(num_buckets))


def collect_bounded_sample(
    df: DataFrame, max_rows: int, salt: str, count: int | None = None
) -> pa.Table:
    """Collect up to ``max_rows`` of the ``count`` rows, sampled and ordered by id hash."""
    num_buckets = max(1, df.count() if count is None else count)
    sampled = df.filter(salted_hash_bucket("id", num_buckets, salt) < max_rows)
    return sampled.orderBy(F.xxhash64("id")).limit(max_rows).toArrow()


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row, for groups of any size.

    Unlike a window, this never needs a whole group in one task. The aggregates are materialized
    first, because adaptive query execution splits skewed join keys only if neither side ends in an
    aggregate.
    """
    aggregated = df.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return df.join(materialize(aggregated, "totals"), list(keys))


def broadcast_ids_if_small(ids: DataFrame) -> DataFrame:
    """Materialize integer ids for a join with wide rows, and broadcast them if within the limit."""
    materialized = materialize(ids, "ids")
    return (
        F.broadcast(materialized)
        if materialized.count() <= MOST_BROADCAST_IDS
        else materialized
    )


def deduplicate_by_id(df: DataFrame, id_column: str, content_column: str) -> DataFrame:
    """Drop rows with a null id, and keep the row with the greatest content for each id.

    Only the ids are shuffled to detect duplicates.
    """
    valid_rows = df.filter(F.col(id_column).isNotNull())
    id_counts = valid_rows.groupBy(F.col(id_column).alias("id")).count()
    duplicate_ids = id_counts.filter("count > 1").select(F.col("id").alias(id_column))
    if not duplicate_ids.count():
        return valid_rows
    duplicate_ids = broadcast_ids_if_small(duplicate_ids)
    max_row = F.max_by(F.struct("*"), F.struct(content_column)).alias("greatest")
    deduplicated = (
        valid_rows.join(duplicate_ids, id_column, "semi")
        .groupBy(id_column)
        .agg(max_row)
    )
    unique_rows = valid_rows.join(duplicate_ids, id_column, "anti")
    return (
        valid_rows.limit(0)
        .unionByName(unique_rows)
        .unionByName(deduplicated.select("greatest.*"))
    )


def select_texts_by_id(
    documents: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Return non-null ``id`` and ``text`` columns, deduplicated by id."""
    texts = documents.select(
        F.col(id_column).cast("long").alias("id"),
        sanitize_text(text_column).alias("text"),
    )
    return deduplicate_by_id(texts, "id", "text")
