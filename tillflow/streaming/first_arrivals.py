"""Streaming deduplication that emits each order once, however often or late it is resent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillflow.operators.messages import decode_orders
from tillflow.operators.repeats import filter_identified_orders
from tillflow.schemas import ARRIVAL, BRONZE, POSITION, build_schema
from tillflow.streaming.outputs import ROCKSDB_STATE_CONFIG, Output

FIRST_ARRIVALS_SCHEMA = build_schema(BRONZE, POSITION)


def start_first_arrivals(messages: DataFrame, output: Output) -> StreamingQuery:
    """Append the first message for each order. Messages without an order id are dropped.

    The only state is a message count per id, stored on disk and never evicted. An order is new if
    its count in the batch equals its cumulative count. ``dropDuplicates`` would keep an arbitrary
    message and shuffle all its duplicates to one task; aggregation picks the earliest and combines
    duplicates map-side before the shuffle.
    """
    value_columns = [name for name in BRONZE.names if name != "order_id"]
    arrivals = filter_identified_orders(
        decode_orders(messages, keep=ARRIVAL.names)
    ).select("order_id", F.struct(*ARRIVAL.names, *value_columns).alias("message"))
    order_ids = filter_identified_orders(decode_orders(messages, ["order_id"]))
    cumulative_counts = order_ids.groupBy("order_id").agg(F.count("*").alias("ever"))

    def select_new_orders(batch_df: DataFrame) -> DataFrame:
        is_new = (F.count("message") == F.max("ever")).alias("is_new")
        orders = batch_df.groupBy("order_id").agg(
            F.min("message").alias("first"), is_new
        )
        return (
            orders.filter("is_new")
            .select("order_id", "first.*")
            .select(*FIRST_ARRIVALS_SCHEMA.names)
        )

    arrivals_and_counts = arrivals.unionByName(
        cumulative_counts, allowMissingColumns=True
    )
    return output.append_batches(
        arrivals_and_counts,
        select_new_orders,
        mode="update",
        settings=ROCKSDB_STATE_CONFIG,
    )
