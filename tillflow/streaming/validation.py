"""Validated ingestion: accept valid orders and quarantine all other messages.

Both are partitions of one output, ``verdict=accepted`` and ``verdict=quarantined``. They share a
commit log, so each consumed message is decoded once and written to exactly one of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructType

from tillflow.functions.rules import reject_reason
from tillflow.functions.times import utc_day
from tillflow.operators.messages import decode_orders
from tillflow.schemas import BRONZE, MESSAGE, POSITION, build_schema
from tillflow.sources.parquet import read_parquet
from tillflow.streaming.outputs import Output

_ACCEPTED = "accepted"
_QUARANTINED = "quarantined"


def start_validated_ingest(messages: DataFrame, output: Output) -> StreamingQuery:
    """Validate messages against the order rules. Only quarantined rows keep the raw key and value."""
    reason = F.when(F.col("is_readable"), reject_reason()).otherwise("unreadable_value")
    is_valid = F.isnull("reason")
    validated_df = (
        decode_orders(messages, [*BRONZE.names, "is_readable"], keep=MESSAGE.names)
        .withColumn("reason", reason)
        .withColumns(
            {
                "msg_key": F.when(~is_valid, F.col("msg_key")),
                "msg_value": F.when(~is_valid, F.col("msg_value")),
                "verdict": F.when(is_valid, _ACCEPTED).otherwise(_QUARANTINED),
                "event_date": F.when(is_valid, utc_day("event_ts")),
            }
        )
        .drop("is_readable")
    )
    return output.append(validated_df, partition_by=["verdict", "event_date"])


def read_accepted(spark: SparkSession, path: str) -> DataFrame:
    """Read the valid orders, with the bronze columns and their position in the topic."""
    return _read_by_verdict(spark, path, _ACCEPTED, build_schema(BRONZE, POSITION))


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw quarantined messages, with any decoded fields and the rejection ``reason``."""
    return _read_by_verdict(
        spark, path, _QUARANTINED, build_schema(MESSAGE, BRONZE, reason=StringType())
    )


def _read_by_verdict(
    spark: SparkSession, path: str, verdict: str, schema: StructType
) -> DataFrame:
    df = read_parquet(spark, path, build_schema(schema, verdict=StringType()))
    return df.filter(F.col("verdict") == verdict).drop("verdict")
