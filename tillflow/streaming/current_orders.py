"""A table of every order's current version, built from bronze and upserted from the topic."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillflow import files
from tillflow.operators.messages import decode_orders
from tillflow.operators.ranking import keep_greatest
from tillflow.operators.repeats import VERSION_ORDER, filter_identified_orders
from tillflow.schemas import ARRIVAL, BRONZE, build_schema
from tillflow.session import overridden_settings
from tillflow.sinks.buckets import read_buckets, write_buckets
from tillflow.sinks.parquet import write_once
from tillflow.sinks.tables import VersionedTable
from tillflow.streaming.outputs import BATCH_PREFIX, Output

_VERSION_SCHEMA = build_schema(BRONZE, ARRIVAL)
# Bronze rows have null arrival columns. Nulls sort lowest, so topic messages win event-time ties.
_DEDUP_ORDER_COLUMNS = (VERSION_ORDER[0], *ARRIVAL.names, *VERSION_ORDER[1:])
_ROWS_PER_BUCKET = 2_000_000
# Spark's limit on the number of buckets per table.
_MAX_BUCKETS = 100_000
_BYTES = "_BYTES_"


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    return keep_greatest(
        filter_identified_orders(versions), ["order_id"], _DEDUP_ORDER_COLUMNS
    )


def _merge_changes(base: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each order's latest version, shuffling only ``changes`` to match the base buckets."""

    def pack_version(versions: DataFrame, alias: str) -> DataFrame:
        return versions.select("order_id", F.struct(*_DEDUP_ORDER_COLUMNS).alias(alias))

    joined = pack_version(base, "old").join(
        pack_version(_get_latest_versions(changes), "new"), "order_id", "full"
    )
    latest_versions = joined.select(
        "order_id", F.greatest("old", "new").alias("newest")
    )
    return latest_versions.select("order_id", "newest.*").select(*_VERSION_SCHEMA.names)


@dataclass(frozen=True)
class CurrentOrdersTable:
    """A merge-on-read table made up of a compacted base and unmerged change batches.

    Order ids are random, so any batch touches every file. Each batch is therefore written alongside
    the base and merged at read time. Compaction is deferred until the changes reach ``merge_share``
    of the base's size or ``merge_batches`` batches, which keeps its cost proportional to the input
    volume. The base's version number is the id of the first batch it doesn't include.
    """

    spark: SparkSession
    path: str
    merge_share: float = 0.25
    merge_batches: int = 1000

    @property
    def _merged(self) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.path}/merged", _VERSION_SCHEMA)

    def _changes(self, batch_id: int) -> str:
        return f"{self.path}/changes/{BATCH_PREFIX}{batch_id}"

    def unmerged_batches(self) -> list[int]:
        first_unmerged_id = self._merged.live().number
        batch_ids = files.list_numeric_suffixes(
            self.spark, f"{self.path}/changes", BATCH_PREFIX
        )
        return [batch_id for batch_id in batch_ids if batch_id >= first_unmerged_id]

    def _unmerged(self) -> DataFrame:
        folders = map(self._changes, self.unmerged_batches())
        return self.spark.read.schema(_VERSION_SCHEMA).parquet(*folders)

    def _merged_rows(self) -> DataFrame:
        return read_buckets(
            self.spark, self._merged.live().folder, "order_id", _VERSION_SCHEMA
        )

    def _merge(self, versions: DataFrame, row_count: int, version: int) -> None:
        """Write each order's latest version as the new base, sizing buckets by ``row_count``."""
        num_buckets = max(
            self.spark.sparkContext.defaultParallelism, row_count // _ROWS_PER_BUCKET
        )
        num_buckets = min(num_buckets, _MAX_BUCKETS)
        folder = self._merged.spare_folder()
        # With one shuffle partition per bucket, the aggregate's output is already bucket-aligned.
        with overridden_settings(
            self.spark, {"spark.sql.shuffle.partitions": str(num_buckets)}
        ):
            write_buckets(
                _get_latest_versions(versions), folder, "order_id", num_buckets
            )
        self._merged.go_live(folder, version)

    def _bytes(self, folder: str, previous_bytes: int = 0) -> int:
        """Return the directory's size plus ``previous_bytes``, cached there in a marker file."""
        if cached_sizes := files.list_numeric_suffixes(self.spark, folder, _BYTES):
            return cached_sizes[0]
        size_bytes = files.get_size_in_bytes(self.spark, folder)
        return files.get_or_create_numbered_marker(
            self.spark, folder, _BYTES, previous_bytes + size_bytes
        )

    def build_from(self, bronze: DataFrame) -> None:
        """Initialize the table from the latest versions in bronze, unless it already exists."""
        if self._merged.live() is None:
            null_arrival_columns = {
                field.name: F.lit(None).cast(field.dataType) for field in ARRIVAL
            }
            self._merge(
                bronze.withColumns(null_arrival_columns), bronze.count(), version=0
            )

    def upsert(self, versions: DataFrame, batch_id: int) -> None:
        """Idempotently upsert a batch of decoded messages."""
        live_version = self._merged.live()
        if batch_id < live_version.number:
            return
        write_once(
            filter_identified_orders(versions).select(*_VERSION_SCHEMA.names),
            self._changes(batch_id),
        )
        previous_bytes = (
            self._bytes(self._changes(batch_id - 1))
            if batch_id > live_version.number
            else 0
        )
        unmerged_bytes = self._bytes(self._changes(batch_id), previous_bytes)
        size_threshold_reached = unmerged_bytes >= self.merge_share * self._bytes(
            live_version.folder
        )
        if (
            size_threshold_reached
            or batch_id + 1 - live_version.number >= self.merge_batches
        ):
            all_versions = self._merged_rows().unionByName(self._unmerged())
            self._merge(all_versions, all_versions.count(), version=batch_id + 1)

    def read(self) -> DataFrame:
        """Return each order's current version and its ``origin``: ``bronze`` or ``topic``."""
        origin = F.when(F.isnull("broker_ts"), "bronze").otherwise("topic")
        # List changes first, so a concurrent compaction can at worst cause them to be read twice.
        changes = self._unmerged()
        versions = self._merged_rows()
        if changes.inputFiles():
            versions = _merge_changes(versions, changes)
        return versions.select(*BRONZE.names, origin.alias("origin"))


def start_current_orders(
    messages: DataFrame, bronze: DataFrame, output: Output
) -> StreamingQuery:
    """Stream upserts into the table at ``output``. Latest event time wins, then latest arrival."""
    table = CurrentOrdersTable(messages.sparkSession, output.path)
    table.build_from(bronze)
    return output.for_each_batch(
        decode_orders(messages, keep=ARRIVAL.names), table.upsert
    )
