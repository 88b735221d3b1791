"""Resolve the bronze and archive directories after rows have been removed from bronze.

Jobs that remove rows never modify files in place. They write the retained rows as the next bronze
generation and publish its directory with a single rename. That directory also holds the manifest
of archive parts, so bronze and the archive are updated atomically.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import SparkSession

from tillflow import files
from tillflow.config import BadParameter
from tillflow.lake import GENERATION_PREFIX, Lake

# Entries in a generation's directory: its initial rows and the manifest of archive parts.
KEPT_ORDERS = "kept_orders"
ARCHIVE_PARTS = "ARCHIVE_PARTS"

_GENERATION_MARKER_PREFIX = "follows_generation_"


def resolve_live_generation(spark: SparkSession, lake: Lake) -> Lake:
    """Return ``lake`` pointing at the latest bronze generation, which includes the adopted rows."""
    generations = files.list_numeric_suffixes(
        spark, lake.data("bronze"), GENERATION_PREFIX
    )
    if not generations:
        return lake
    live_lake = replace(lake, generation=generations[-1])
    return replace(
        live_lake, adopted_bronze=f"{live_lake.generation_folder}/{KEPT_ORDERS}"
    )


def list_archive_parts(spark: SparkSession, lake: Lake) -> list[str]:
    """List the committed archive subdirectories. Any others are orphans from interrupted runs."""
    live_lake = resolve_live_generation(spark, lake)
    if not live_lake.generation:
        return []
    manifest = files.read_small_file(
        spark, f"{live_lake.generation_folder}/{ARCHIVE_PARTS}"
    )
    return manifest.decode().split()


def resolve_stream_generation(spark: SparkSession, lake: Lake, checkpoint: str) -> Lake:
    """Resolve the live generation and verify that ``checkpoint`` was created against it.

    A stream tracks bronze files by path, so its checkpoint is only valid for one generation.
    """
    live_lake = resolve_live_generation(spark, lake)
    if (
        files.get_or_create_numbered_marker(
            spark, checkpoint, _GENERATION_MARKER_PREFIX, live_lake.generation
        )
        != live_lake.generation
    ):
        raise BadParameter(f"bronze has been rewritten since {checkpoint} began")
    return live_lake


def list_consumer_checkpoints(spark: SparkSession, lake: Lake) -> list[str]:
    """List the lake's checkpoints for streams that read bronze."""
    markers = files.get_modification_times(
        spark, f"{lake.checkpoint('*')}/{_GENERATION_MARKER_PREFIX}*"
    )
    return sorted(marker.rpartition("/")[0] for marker in markers)
