"""Batch writers for Parquet datasets."""

from __future__ import annotations

import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillflow import files
from tillflow.session import PARQUET_DEFAULTS, default_settings, new_scratch_path
from tillflow.sources.parquet import read_parquet


def write_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "overwrite"
) -> None:
    """Write ``df`` to ``path`` as Parquet, overwriting the entire directory by default."""
    writer = df.write.option("partitionOverwriteMode", "static")
    with default_settings(df.sparkSession, PARQUET_DEFAULTS):
        writer.parquet(path, mode=mode, partitionBy=list(partition_by) or None)


def write_once(df: DataFrame, path: str) -> None:
    """Atomically write ``df`` to ``path``, unless an earlier attempt already committed it.

    ``df`` is evaluated either way, because a streaming query only commits state it has computed.
    """
    spark = df.sparkSession
    with files.staging_folder(spark, posixpath.dirname(path)) as staging_dir:
        write_parquet(df, f"{staging_dir}/rows")
        if not files.exists(spark, path):
            files.move_folder(spark, f"{staging_dir}/rows", path)


def write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and return a DataFrame backed by the written files."""
    write_parquet(df, path)
    return read_parquet(df.sparkSession, path, df.schema)


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize an intermediate result in scratch storage so Spark knows its actual size."""
    return write_and_read_back(df, new_scratch_path(df.sparkSession, prefix))
