"""Select rows per group without shuffling an entire group to one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _keep_one_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_fn: Callable[[Column], Column],
    count_as: str | None,
) -> DataFrame:
    other_cols = [name for name in df.columns if name not in {*keys, *order_by}]
    count_cols = [count_as] if count_as else []
    return (
        df.groupBy(*keys)
        .agg(
            agg_fn(F.struct(*order_by, *other_cols)).alias("kept"),
            *map(F.count("*").alias, count_cols),
        )
        .select(*keys, "kept.*", *count_cols)
        .select(*df.columns, *count_cols)
    )


def keep_greatest(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Return the last row per group by ``order_by``, sorting nulls first and strings by code point.

    The remaining columns break ties, so the result is deterministic. Partial aggregation means each
    task shuffles only one row per group, however large the group. If set, ``count_as`` names an
    extra column holding the group's row count.
    """
    return _keep_one_per_group(df, keys, order_by, F.max, count_as)


def keep_least(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per group, using the same ordering as ``keep_greatest``."""
    return _keep_one_per_group(df, keys, order_by, F.min, None)


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the top ``n`` rows per group, with their 1-based rank in ``place``.

    Spark applies the per-group limit before the shuffle.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", rank).filter(F.col("place") <= n)
