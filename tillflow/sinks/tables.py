"""Versioned Parquet tables that remain readable during an overwrite."""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillflow import files
from tillflow.lake import Lake
from tillflow.operators.ranking import keep_greatest
from tillflow.sinks import catalog
from tillflow.sinks.parquet import write_parquet
from tillflow.sources.parquet import create_empty_df, read_parquet

# File in the table root that names the live subdirectory, for readers not using this library.
POINTER_FILE = "CURRENT"

_COPY_PREFIX = "copy_"
# Earlier releases kept two copies, named blue and green.
_SUBFOLDER_GLOB = f"{{{_COPY_PREFIX}*,growing,blue,green}}"
_VERSION_MARKER_PREFIX = "_VERSION_"


class Version(NamedTuple):
    number: int
    folder: str
    live_since: float = 0


_NO_VERSION = Version(-1, "")


@dataclass(frozen=True)
class VersionedTable:
    """A table that serves its live version from one subdirectory while writing to another.

    A marker file written after the data commits the new version. Until then readers see the
    previous version, so a failed write loses no data and the new version can be derived from the
    old one. Concurrent writers are not supported.

    Attributes:
        catalog_name: Optional name of a catalog table to keep pointed at the live directory.
        partition_by: Partition columns, if any. Must be the last columns of ``schema``.
        retention: How long a superseded version remains readable before its directory can be
            reused. The directory count depends on write frequency, not on the total write count.
    """

    spark: SparkSession
    path: str
    schema: StructType
    catalog_name: str | None = None
    partition_by: Sequence[str] = ()
    retention: timedelta = timedelta(minutes=15)

    @property
    def growing_folder(self) -> str:
        """The directory for streaming appends. Use ``go_live`` to make it the live version."""
        return f"{self.path}/growing"

    def _versions(self) -> list[Version]:
        """Return the latest version in each subdirectory, sorted oldest first."""
        versions = []
        markers = files.get_modification_times(
            self.spark, f"{self.path}/{_SUBFOLDER_GLOB}/{_VERSION_MARKER_PREFIX}*"
        )
        for marker_path, modified_at in markers.items():
            *_, subdir, marker_name = marker_path.split("/")
            number = int(marker_name.removeprefix(_VERSION_MARKER_PREFIX))
            versions.append(Version(number, f"{self.path}/{subdir}", modified_at))
        return sorted(
            {version.folder: version for version in sorted(versions)}.values()
        )

    def live(self) -> Version | None:
        """Return the live version, or ``None`` before the first commit."""
        return max(self._versions(), default=None)

    def idle_folders(self) -> list[str]:
        """Return the subdirectories containing superseded or uncommitted versions."""
        version_dirs = (
            f"{self.path}/{name}"
            for name in files.list_names(self.spark, self.path, _SUBFOLDER_GLOB)
        )
        return sorted(set(version_dirs) - {(self.live() or _NO_VERSION).folder})

    def spare_folder(self) -> str:
        """Return the first subdirectory that is neither live nor within its retention period."""
        versions = self._versions()
        cutoff = time.time() - self.retention.total_seconds()
        retained_versions = [
            old for old, new in zip(versions, versions[1:]) if new.live_since > cutoff
        ]
        dirs_in_use = {version.folder for version in retained_versions + versions[-1:]}
        candidate_dirs = (
            f"{self.path}/{_COPY_PREFIX}{index}"
            for index in range(len(dirs_in_use) + 1)
        )
        return next(path for path in candidate_dirs if path not in dirs_in_use)

    def go_live(self, version_dir: str, version: int | None = None) -> None:
        """Commit ``version_dir`` as the live version, using the next version number by default."""
        if version is None:
            version = (self.live() or _NO_VERSION).number + 1
        files.create_marker_file(
            self.spark, f"{version_dir}/{_VERSION_MARKER_PREFIX}{version}"
        )
        subdir = version_dir.rpartition("/")[2]
        files.write_file_atomically(
            self.spark, f"{self.path}/{POINTER_FILE}", subdir.encode()
        )
        if self.catalog_name:
            catalog.register_external_table(
                self.spark,
                self.catalog_name,
                version_dir,
                self.schema,
                self.partition_by,
            )

    def read(self) -> DataFrame:
        """Read the live version. The result stays readable for ``retention`` once superseded."""
        live_version = self.live()
        if live_version is None:
            return create_empty_df(self.spark, self.schema)
        return read_parquet(self.spark, live_version.folder, self.schema)

    def replace(
        self,
        df: DataFrame,
        *,
        version: int | None = None,
        verify: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Overwrite the table by committing ``df`` as a new version.

        Args:
            version: New version number, greater than the live one. Defaults to the next number.
            verify: Callback that validates the written data before commit. If it raises, the
                previous version stays live.
        """
        live_version = self.live() or _NO_VERSION
        version = live_version.number + 1 if version is None else version
        if version <= live_version.number:
            raise ValueError(
                f"version {version} is not after the live version {live_version.number}"
            )
        target_dir = self.spare_folder()
        write_parquet(df.select(*self.schema.names), target_dir, self.partition_by)
        if verify:
            verify(read_parquet(self.spark, target_dir, self.schema))
        self.go_live(target_dir, version)

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``df`` on ``keys``, evaluating ``df`` only once.

        Rewrites the entire table, so it suits small tables with one row per day, hour or store.
        """
        updates_df = df.select(*self.schema.names, F.lit(True).alias("is_fresh"))
        merged_df = updates_df.unionByName(
            self.read().withColumn("is_fresh", F.lit(False))
        )
        self.replace(keep_greatest(merged_df, keys, ["is_fresh"]))


def get_published_table(
    spark: SparkSession, lake: Lake, name: str, schema: StructType
) -> VersionedTable:
    """Return a table in the lake's snapshot, exposed in SQL as ``<database>.<name>``.

    The table is partitioned by ``event_date`` if the schema has that column.
    """
    partition_by = [column for column in schema.names if column == "event_date"]
    catalog_name = catalog.qualify_table_name(spark, lake, name)
    return VersionedTable(spark, lake.table(name), schema, catalog_name, partition_by)
