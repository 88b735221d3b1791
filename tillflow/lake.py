"""Data lake layout: paths for each layer, checkpoint, table and extract."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

# Each daily gold folder is this prefix followed by the date, relative to the data root.
GOLD_PREFIX = "data/gold/daily_key_metrics_"
GENERATION_PREFIX = "generation_"


@dataclass(frozen=True)
class Lake:
    """A data root on any file system that Spark can access.

    Attributes:
        root: The folder containing ``data``, ``checkpoints`` and ``artifacts``.
        database: The catalog database in which published tables are registered.
        adopted_bronze: Parquet orders that predate this root, or another root's compacted
            bronze. They are read in place as part of bronze, so nothing is copied.
        gold_archive: A Parquet listing of historical gold files, one row per file, that is
            likewise read in place as part of gold.
        generation: The number of times bronze has been rewritten. Jobs resolve this automatically.
    """

    root: str
    database: str = "tillflow"
    adopted_bronze: str | None = None
    gold_archive: str | None = None
    generation: int = 0

    def data(self, name: str) -> str:
        return f"{self.root}/data/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"

    @property
    def generation_folder(self) -> str:
        base_folder = self.data("bronze")
        return (
            f"{base_folder}/{GENERATION_PREFIX}{self.generation}"
            if self.generation
            else base_folder
        )

    @property
    def bronze(self) -> str:
        return f"{self.generation_folder}/orders"

    @property
    def replayed_bronze(self) -> str:
        """Path to the orders that batch jobs add to bronze.

        They can't share the stream's folder: its readers see only files in the stream's commit log.
        """
        return f"{self.generation_folder}/replayed_orders"

    @property
    def archive(self) -> str:
        """Path to the orders that have aged out of bronze."""
        return self.data("archive/orders")

    @property
    def compacted_bronze(self) -> str:
        return self.data("curated/orders_by_day")

    @property
    def validated_orders(self) -> str:
        return self.data("curated/validated_orders")

    @property
    def silver(self) -> str:
        return self.data("silver/minute_metrics")

    @property
    def batch_minutes(self) -> str:
        """Path to batch-computed minute revenue, stored separately from the streaming output."""
        return self.data("silver/batch_minute_metrics")

    def gold(self, day: date | str) -> str:
        return f"{self.root}/{GOLD_PREFIX}{day}"

    @property
    def artifacts(self) -> str:
        """Path to the published snapshot."""
        return f"{self.root}/artifacts"

    @property
    def tables(self) -> str:
        return f"{self.artifacts}/tables"

    def table(self, name: str) -> str:
        return f"{self.tables}/{name}"

    @property
    def daily_extract(self) -> str:
        return f"{self.artifacts}/daily_kpis.csv"

    def minute_extract(self, day: date) -> str:
        return f"{self.artifacts}/minute_metrics_{day}.csv"
