"""Deduplicate and report on orders that tills sent more than once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions import null_safe_hash
from tillflow.functions.money import sum_dollars
from tillflow.operators.kpis import with_event_date
from tillflow.operators.ranking import keep_greatest, keep_least
from tillflow.schemas import ARRIVAL, BRONZE

# The row that sorts last by these columns is the latest version of an order.
VERSION_ORDER = (
    "event_ts",
    "total_price",
    "quantity",
    "unit_price",
    "store_id",
    "product_id",
    "event_time",
)


def filter_identified_orders(orders: DataFrame) -> DataFrame:
    """Keep rows with a non-null ``order_id``, the deduplication key."""
    return orders.filter(F.col("order_id").isNotNull())


def get_latest_versions(orders: DataFrame) -> DataFrame:
    """Return the latest version of each order, with its row count in ``copies``.

    Rows with a null ``order_id`` can't be deduplicated, so they are all kept and bypass the shuffle.
    """
    order_by = [name for name in VERSION_ORDER if name in orders.columns]
    latest = keep_greatest(
        filter_identified_orders(orders), ["order_id"], order_by, count_as="copies"
    )
    null_id_orders = orders.filter(F.isnull("order_id")).withColumn("copies", F.lit(1))
    return latest.unionByName(null_id_orders)


def compare_deduplicated_kpis(orders: DataFrame) -> DataFrame:
    """Compare daily KPIs before and after deduplicating orders to their latest version."""
    timed_orders = orders.filter(F.isnotnull("event_ts")).select(
        "order_id", "event_ts", "total_price"
    )
    latest = keep_greatest(
        filter_identified_orders(timed_orders),
        ["order_id"],
        ["event_ts", "total_price"],
    )
    # Rows with a null id count toward both sets of KPIs, so they need no separate scan.
    flagged = timed_orders.selectExpr(
        "*", "true AS is_reported", "order_id IS NULL AS is_net"
    ).union(latest.selectExpr("*", "false", "true"))

    def build_aggregates(flag_col: str, count_as: str, revenue_as: str) -> list[Column]:
        total = F.when(F.col(flag_col), F.col("total_price"))
        return [
            F.count_if(flag_col).alias(count_as),
            sum_dollars(total).alias(revenue_as),
        ]

    reported_aggs = build_aggregates("is_reported", "orders_count", "revenue_usd")
    net_aggs = build_aggregates("is_net", "net_orders", "net_revenue_usd")
    return with_event_date(flagged).groupBy("event_date").agg(*reported_aggs, *net_aggs)


def resends_by_store(orders: DataFrame) -> DataFrame:
    """Count resent orders per store, and how many of them changed between sends.

    Exact duplicates suggest till retries; a changed product, price, quantity, total or timestamp
    suggests corrections by staff. ``surplus_rows`` counts the rows beyond the first for each order.
    """
    version_hash = null_safe_hash(
        "product_id", "unit_price", "quantity", "total_price", "event_ts"
    )
    copies = F.col("copies")
    return (
        filter_identified_orders(orders)
        .groupBy("store_id", "order_id")
        .agg(
            F.count("*").alias("copies"),
            (F.min(version_hash) != F.max(version_hash)).alias("is_changed"),
        )
        .groupBy("store_id")
        .agg(
            F.count("*").alias("distinct_orders"),
            F.count_if(copies > 1).alias("resent_orders"),
            F.count_if("is_changed").alias("changed_orders"),
            F.sum(copies - 1).alias("surplus_rows"),
            F.max(copies).alias("most_copies"),
        )
    )


def find_missing_orders(bronze: DataFrame, decoded: DataFrame) -> DataFrame:
    """Return the first-arriving version of each decoded order that is missing from bronze."""
    arrivals = filter_identified_orders(decoded).select(*ARRIVAL.names, *BRONZE.names)
    # Deduplicating both sides on the join key avoids skew, and the join reuses their partitioning.
    first_arrivals = keep_least(arrivals, ["order_id"], ARRIVAL.names)
    bronze_ids = filter_identified_orders(bronze).select("order_id").distinct()
    return first_arrivals.join(bronze_ids, "order_id", "left_anti").select(
        *BRONZE.names
    )
