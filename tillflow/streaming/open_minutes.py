"""Read the silver stream's open minute windows from its checkpointed state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow import files
from tillflow.functions.money import to_dollars
from tillflow.lake import Lake
from tillflow.operators.ranking import keep_greatest
from tillflow.schemas import MINUTE_METRICS
from tillflow.sources.layers import read_silver
from tillflow.sources.parquet import create_empty_df
from tillflow.streaming.ingest import SILVER_CHECKPOINT
from tillflow.streaming.outputs import check_state_format
from tillflow.streaming.windows import restore_window_bounds

# Types of silver's grouping key and aggregation buffer. Spark assigns their field names internally.
_STATE_TYPES = ["struct<start:timestamp,end:timestamp>", "double"]


def read_silver_with_open_minutes(spark: SparkSession, lake: Lake) -> DataFrame:
    """Return silver plus the partial revenue of its open minutes, distinguished by ``is_closed``.

    Reads no orders and is safe while the stream runs. The state is loaded before the output, so a
    minute that closes in between is duplicated rather than missed. Deduplication keeps the closed
    row. Raises ``FileNotFoundError`` if the lake has no checkpoint for the stream.
    """
    open_df = _read_open_minutes(spark, lake.checkpoint(SILVER_CHECKPOINT))
    closed_df = read_silver(spark, lake).withColumn("is_closed", F.lit(True))
    combined_df = closed_df.unionByName(open_df.withColumn("is_closed", F.lit(False)))
    return keep_greatest(combined_df, ["minute_start"], ["is_closed"])


def _read_open_minutes(spark: SparkSession, checkpoint: str) -> DataFrame:
    if not files.exists(spark, checkpoint):
        raise FileNotFoundError(f"there is no checkpoint of silver at {checkpoint}")
    batch_ids = [
        int(name) for name in files.list_names(spark, f"{checkpoint}/commits", "[0-9]")
    ]
    if not batch_ids:
        return create_empty_df(spark, MINUTE_METRICS)
    check_state_format(spark, checkpoint)
    state_df = (
        spark.read.format("statestore")
        .option("batchId", max(batch_ids))
        .load(checkpoint)
    )
    totals = state_df.select("key.*", "value.*")
    if [dtype for _, dtype in totals.dtypes] != _STATE_TYPES:
        raise RuntimeError(
            f"the state in {checkpoint} isn't revenue by minute: {totals.dtypes}"
        )
    totals = totals.toDF("minute", "cents")
    return totals.select(
        *restore_window_bounds("minute"), to_dollars("cents").alias("revenue")
    )
