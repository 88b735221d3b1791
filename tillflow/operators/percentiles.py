"""Exact percentiles for groups that are too large to sort in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.operators.lookups import join_lookup
from tillflow.sinks.parquet import materialize

# Each power-of-two range of values is split into at least 2**6 buckets.
_PRECISION_BITS = 6


def _bucket_start(value_col: str, bucket_bits: int) -> Column:
    """Round ``value_col`` down to its bucket start by clearing at most ``bucket_bits`` low bits."""
    clamped = F.greatest(F.least(value_col, F.lit(1 << 62)), F.lit(-1 << 62)).cast(
        "long"
    )
    exponent = F.floor(F.log2(F.abs(clamped) + 0.5)).cast("int")
    shift = F.least(
        F.greatest(exponent - _PRECISION_BITS, F.lit(0)), F.lit(bucket_bits)
    )
    return clamped.bitwiseAND(
        F.call_function("shiftleft", F.lit(-1).cast("long"), shift)
    )


def exact_percentiles(
    df: DataFrame,
    key_col: str,
    value_col: str,
    percents: Sequence[int],
    bucket_bits: int = 20,
) -> DataFrame:
    """Return the value at rank ``ceil(percent * n / 100)`` for each key, as ``p<percent>``."""
    ranks = {
        f"p{percent}": F.expr(f"(n * {percent} + 99) div 100") for percent in percents
    }
    return get_values_at_ranks(df, key_col, value_col, ranks, F.lit(1), bucket_bits)


def get_values_at_ranks(
    df: DataFrame,
    key_col: str,
    value_col: str,
    ranks: Mapping[str, Column],
    weight: Column,
    bucket_bits: int = 20,
) -> DataFrame:
    """Return the values at the given 1-based ``ranks`` for each key, with one column per rank.

    Rank expressions may reference ``n``, the number of values in the group. ``value_col`` must hold
    non-null integer values, and each row counts as ``weight`` occurrences of its value.

    The first pass builds a histogram to locate the bucket containing each rank. Buckets are narrow
    near zero, where delays and amounts cluster, and at most ``2**bucket_bits`` wide. The second
    pass counts each distinct value in those buckets only. The data a task sorts is therefore
    bounded by the value range, regardless of the row count.
    """
    bucket = _bucket_start(value_col, bucket_bits).alias("cell")
    bucketed = df.select(key_col, value_col, bucket, weight.alias("copies"))
    key_window = Window.partitionBy(key_col)
    histogram = (
        bucketed.groupBy(key_col, "cell")
        .agg(F.sum("copies").alias("size"))
        .withColumns(
            {
                "below": F.sum("size").over(key_window.orderBy("cell")) - F.col("size"),
                "n": F.sum("size").over(key_window),
            }
        )
    )
    rank_structs = (
        F.struct(F.lit(name).alias("wanted"), (rank - F.col("below")).alias("place"))
        for name, rank in ranks.items()
    )
    target_buckets = histogram.select(
        key_col, "cell", "size", F.inline(F.array(*rank_structs))
    )
    target_buckets = target_buckets.filter(
        F.col("place").between(1, F.col("size"))
    ).drop("size")
    target_buckets = materialize(target_buckets, "percentile-cells")
    cumulative_count = F.sum("size").over(
        Window.partitionBy(key_col, "wanted").orderBy(value_col)
    )
    return (
        join_lookup(
            bucketed, target_buckets, key_col, "cell", how="inner", nulls_match=True
        )
        .groupBy(key_col, "wanted", "place", value_col)
        .agg(F.sum("copies").alias("size"))
        .withColumn("reached", cumulative_count)
        .filter(F.col("reached") >= F.col("place"))
        .groupBy(key_col)
        .agg(
            *(
                F.min(F.when(F.col("wanted") == name, F.col(value_col))).alias(name)
                for name in ranks
            )
        )
    )
