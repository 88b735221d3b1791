"""Data quality checks and repairs for bronze, which is ingested without validation."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.money import to_cents, to_dollars, line_total
from tillflow.functions.rules import has_low_quantity, has_wrong_total
from tillflow.operators.kpis import with_event_date
from tillflow.operators.lookups import join_lookup
from tillflow.schemas import BRONZE

# Null timestamps need no separate count: those rows are grouped under a null ``event_date``.
_NULL_CHECK_COLUMNS = [name for name in BRONZE.names if not name.startswith("event_")]


def quality_by_day(orders: DataFrame) -> DataFrame:
    """Count nulls per column, empty rows, and invalid quantities and totals for each day."""
    return (
        with_event_date(orders)
        .groupBy("event_date")
        .agg(
            F.count("*").alias("row_count"),
            *(
                F.count_if(F.isnull(name)).alias(f"null_{name}")
                for name in _NULL_CHECK_COLUMNS
            ),
            F.count_if(reduce(and_, map(F.isnull, BRONZE.names))).alias("empty_rows"),
            F.count_if(has_low_quantity()).alias("low_quantity"),
            F.count_if(has_wrong_total()).alias("wrong_total"),
        )
    )


def find_unmatched_ids(
    orders: DataFrame, stores: DataFrame, products: DataFrame
) -> DataFrame:
    """Find ``unlisted``, ``unused`` or ``missing`` store and product ids, with their order totals."""
    id_totals = (
        orders.groupBy(
            F.col("store_id").alias("store"), F.col("product_id").alias("product")
        )
        .agg(F.count("*").alias("orders"), F.sum(to_cents()).alias("revenue"))
        .unpivot(["orders", "revenue"], ["store", "product"], "id_kind", "id_value")
        .groupBy("id_kind", "id_value")
        .agg(F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"))
    )
    lookup_ids = (
        stores.select(F.lit("store"), "store_id", F.lit(True))
        .union(products.select(F.lit("product"), "product_id", F.lit(True)))
        .toDF("id_kind", "id_value", "is_listed")
    )
    finding = (
        F.when(F.isnull("id_value"), "missing")
        .when(F.isnull("is_listed"), "unlisted")
        .when(F.isnull("orders"), "unused")
    )
    return (
        id_totals.join(lookup_ids, ["id_kind", "id_value"], "full")
        .filter(finding.isNotNull())
        .select(
            "id_kind",
            "id_value",
            finding.alias("finding"),
            F.zeroifnull("orders").alias("orders_count"),
            to_dollars("revenue").alias("revenue_usd"),
        )
    )


def repair_missing_totals(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Impute each missing total from the order's unit price, falling back to the list price."""
    repaired_total = line_total(F.coalesce("unit_price", "price"), "quantity")
    price_source = (
        F.when(repaired_total.isNull(), "none")
        .when(F.isnull("unit_price"), "list_price")
        .otherwise("own_price")
    )
    return join_lookup(
        orders.filter(F.isnull("total_price")), products, "product_id"
    ).select(
        "order_id",
        "product_id",
        "quantity",
        "event_ts",
        repaired_total.alias("repaired_total"),
        price_source.alias("basis"),
    )


def layout_by_day(bronze: DataFrame) -> DataFrame:
    """Summarize row count, distinct orders, revenue, time range and file count per bronze day.

    ``bronze`` must come directly from a file scan and include ``event_date``.
    """
    file_stats = bronze.groupBy("event_date", "_metadata.file_name").agg(
        F.count("*").alias("rows"),
        F.sum(to_cents()).alias("revenue"),
        F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"),
    )
    id_counts = bronze.groupBy("event_date").agg(
        F.count_distinct("order_id").alias("order_ids")
    )
    return (
        file_stats.unionByName(id_counts, allowMissingColumns=True)
        .groupBy("event_date")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum("order_ids").alias("order_ids"),
            to_dollars(F.sum("revenue")).alias("revenue_usd"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.count("file_name").alias("file_count"),
        )
    )
