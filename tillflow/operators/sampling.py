"""Stratified random sampling with an exact sample size per store."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.config import BadParameter
from tillflow.functions import null_safe_hash
from tillflow.operators.lookups import join_lookup
from tillflow.sinks.parquet import materialize

_SAMPLE_HASH_BITS = 62


def with_row_keys(df: DataFrame, copies_per_task: int = 100_000) -> DataFrame:
    """Add a deterministic ``row_key`` that distinguishes even exact duplicates.

    The key hashes a row's values and its index among its duplicates, so it doesn't depend on file
    layout or order. Duplicates are counted and re-exploded, with large groups split across tasks.
    """
    counts = df.groupBy(*df.columns).agg(F.count("*").alias("copies"))
    is_skewed = F.col("copies") > copies_per_task
    chunk_starts = F.explode(F.sequence(F.lit(1), "copies", F.lit(copies_per_task)))
    skewed = counts.filter(is_skewed).withColumn("first", chunk_starts)
    skewed = skewed.repartition(
        df.sparkSession.sparkContext.defaultParallelism, *skewed.columns
    )
    chunks = counts.filter(~is_skewed).withColumn("first", F.lit(1)).union(skewed)
    chunk_end = F.least("copies", F.col("first") + (copies_per_task - 1))
    numbered = chunks.withColumn("copy", F.explode(F.sequence("first", chunk_end)))
    return numbered.select(
        *df.columns, null_safe_hash(*df.columns, "copy").alias("row_key")
    )


def sample_by_store(orders: DataFrame, seed: int, one_in: int = 20) -> DataFrame:
    """Sample ``ceil(n / one_in)`` of each store's ``n`` rows and add their ``sample_weight``.

    ``orders`` must have a unique ``row_key``. That key is hashed with the seed, and the rows with
    the lowest hashes in each store are selected.

    The cutoff hash lies close to ``1 / one_in`` of the hash range. Hashes are therefore counted in
    bands that double in width with their distance from that point. Bands below a store's cutoff
    band are selected in full, and only the cutoff band is ranked. It holds on the order of
    ``sqrt(n)`` rows, so no task has to sort all of a store's rows.
    """
    if one_in < 1:
        raise BadParameter(f"can't draw one row in {one_in}")
    sample_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed).cast("long"), "row_key"), 64 - _SAMPLE_HASH_BITS
    )
    distance = F.col("lot") - (1 << _SAMPLE_HASH_BITS) // one_in
    band = (F.signum(distance) * F.floor(F.log2(F.abs(distance) + 1))).cast("int")
    hashed_orders = orders.withColumn("lot", sample_hash).withColumn("band", band)

    cutoffs = materialize(_find_cutoff_bands(hashed_orders, one_in), "sample-quotas")
    is_below_cutoff = F.col("band") < F.col("last_band")
    rank_window = Window.partitionBy(
        "store_id", F.when(is_below_cutoff, F.col("lot"))
    ).orderBy("lot")
    return (
        join_lookup(hashed_orders, cutoffs, "store_id", how="inner", nulls_match=True)
        .filter(F.col("band") <= F.col("last_band"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(is_below_cutoff | (F.col("place") <= F.col("places_left")))
        .select(
            *(name for name in orders.columns if name != "row_key"), "sample_weight"
        )
    )


def _find_cutoff_bands(hashed_orders: DataFrame, one_in: int) -> DataFrame:
    """Find the band where each store reaches its sample size, and how many of its rows to take."""
    store_window = Window.partitionBy("store_id")
    band_size = F.col("size")
    store_size = F.sum("size").over(store_window)
    sample_size = F.call_function("div", store_size + (one_in - 1), F.lit(one_in))
    rows_below = F.sum(band_size).over(store_window.orderBy("band")) - band_size
    return (
        hashed_orders.groupBy("store_id", "band")
        .agg(F.count("*").alias("size"))
        .withColumns(
            {
                "places_left": sample_size - rows_below,
                "sample_weight": store_size / sample_size,
            }
        )
        .filter(F.col("places_left").between(1, band_size))
        .select(
            "store_id", F.col("band").alias("last_band"), "places_left", "sample_weight"
        )
    )
