"""Producer job for the order topic."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillflow.operators.messages import encode_orders, price_orders
from tillflow.sources.topics import Topic


def send_orders(pending_orders: DataFrame, products: DataFrame, topic: Topic) -> None:
    """Price pending orders from ``products`` and send them as JSON messages keyed by store."""
    topic.send(encode_orders(price_orders(pending_orders, products)))
