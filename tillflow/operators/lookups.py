"""Join orders to the store and product lookup tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.times import to_local_time, zone_or_utc

_MAX_SALTS = 256
# Micro-batch sizes aren't known in advance, and every micro-batch replicates the lookup table.
_STREAM_SALTS = 16
# More branches would make the generated code too large for the JVM to compile.
_MAX_LITERAL_ZONES = 16


def _estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate: based on file sizes for scans, huge if unknown."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether ``rows`` are within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return _estimate_size_bytes(df) <= threshold


def _choose_salt_count(df: DataFrame, lookup: DataFrame) -> int:
    """Choose the largest salt count that keeps the replicated lookup no larger than ``df``."""
    if df.isStreaming:
        return _STREAM_SALTS
    return max(
        1,
        min(
            _MAX_SALTS, _estimate_size_bytes(df) // max(1, _estimate_size_bytes(lookup))
        ),
    )


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    *join_keys: str,
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``lookup`` to a batch or streaming DataFrame whose join keys may be skewed.

    The lookup table is broadcast if it fits within ``spark.sql.autoBroadcastJoinThreshold``.
    Otherwise it is replicated for a salted join, which spreads a hot key across multiple tasks.
    """
    if fits_broadcast(lookup):
        left, right, on = df, F.broadcast(lookup), join_keys
    else:
        num_salts = _choose_salt_count(df, lookup)
        # Salt by partition id, since a row hash would give all duplicates of an order the same salt.
        left = df.withColumn("salt", F.spark_partition_id() % num_salts)
        right = lookup.withColumn(
            "salt", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
        )
        on = (*join_keys, "salt")
    key_pairs = [(F.col(key), F.col(f"listed_{key}")) for key in on]
    conditions = [
        lhs.eqNullSafe(rhs) if nulls_match else lhs == rhs for lhs, rhs in key_pairs
    ]
    joined = left.join(
        right.withColumnsRenamed({key: f"listed_{key}" for key in on}), conditions, how
    )
    return joined.select(
        *df.columns, *(name for name in lookup.columns if name not in join_keys)
    )


def with_default_time_zone(stores: DataFrame) -> DataFrame:
    """Replace missing or unknown store time zones with UTC."""
    return stores.withColumn("time_zone", zone_or_utc("time_zone"))


def _get_most_common_zones(stores: DataFrame) -> list[str]:
    ranked = stores.groupBy("time_zone").count().orderBy(F.desc("count"), "time_zone")
    return [zone for zone, _ in ranked.take(_MAX_LITERAL_ZONES)]


def with_store_local_time(orders: DataFrame, stores: DataFrame, how: str) -> DataFrame:
    """Join timestamped orders to their stores and add ``local_ts``, the store-local event time.

    A ``left`` join keeps orders from unknown stores and uses UTC; an ``inner`` join drops them.

    Spark loads the rules for a literal time zone once, but parses a time zone column for every row.
    The most common zones are therefore inlined as literals, and the rest fall back to the column.
    """
    stores, zone = with_default_time_zone(stores), F.col("time_zone")
    common_zone_cases = (
        F.when(zone == name, to_local_time("event_ts", F.lit(name)))
        for name in _get_most_common_zones(stores)
    )
    local_ts = F.coalesce(
        *common_zone_cases, to_local_time("event_ts", zone), "event_ts"
    )
    timed_orders = orders.filter(F.col("event_ts").isNotNull())
    return join_lookup(timed_orders, stores, "store_id", how=how).withColumn(
        "local_ts", local_ts
    )
