"""Predict which orders will reach the broker too late for the silver layer's watermark."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.config import WATERMARK_DELAY
from tillflow.functions.times import arrival_delay, timestamp_literal, to_micros
from tillflow.operators.lookups import join_lookup
from tillflow.operators.messages import decode_timed_orders
from tillflow.schemas import ARRIVAL, POSITION
from tillflow.sinks.parquet import materialize

# Prior weight, in messages, that shrinks each store's rate towards the chain-wide rate.
_PRIOR_MESSAGES = 15


@dataclass(frozen=True)
class LatenessModel:
    """Late-arrival rates per store, since lateness depends on a store's connection and clock.

    Stores with few messages are shrunk towards the chain-wide rate, and unseen stores default to it.
    """

    store_rates: DataFrame
    chain_rate: float

    @classmethod
    def fit(cls, training_df: DataFrame) -> LatenessModel:
        """Fit the model on rows with ``store_id`` and ``is_late``."""
        counts = materialize(
            training_df.groupBy("store_id").agg(
                F.count_if("is_late").alias("late"), F.count("*").alias("messages")
            ),
            "lateness-model",
        )
        late_count, message_count = counts.agg(F.sum("late"), F.sum("messages")).first()
        chain_rate = ((late_count or 0) + 0.5) / ((message_count or 0) + 1)
        prior_late = _PRIOR_MESSAGES * chain_rate
        rate = (F.col("late") + prior_late) / (F.col("messages") + _PRIOR_MESSAGES)
        return cls(
            counts.select("store_id", rate.alias("late_probability")), chain_rate
        )

    def score(self, orders: DataFrame) -> DataFrame:
        """Add ``late_probability`` to a batch or streaming DataFrame of orders."""
        scored = join_lookup(orders, self.store_rates, "store_id", nulls_match=True)
        return scored.fillna({"late_probability": self.chain_rate})


def label_lateness(messages: DataFrame) -> DataFrame:
    """Return the position, store and ``is_late`` label of each message with a parseable timestamp."""
    is_late = arrival_delay() > to_micros(WATERMARK_DELAY)
    decoded = decode_timed_orders(messages, ["store_id"], keep=ARRIVAL.names)
    return decoded.select(*POSITION.names, "store_id", is_late.alias("is_late"))


def backtest_lateness(messages: DataFrame, training_cutoff: datetime) -> DataFrame:
    """Train on messages that arrived before ``training_cutoff`` and score the rest."""
    is_training = F.col("broker_ts") < timestamp_literal(training_cutoff)
    model = LatenessModel.fit(label_lateness(messages.filter(is_training)))
    return model.score(label_lateness(messages.filter(~is_training))).drop("store_id")
