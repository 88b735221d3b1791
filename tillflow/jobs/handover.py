"""Export a snapshot to a folder that other tools can read without this library or its catalog."""

from __future__ import annotations

from functools import partial

from tillflow import files
from tillflow.jobs.publish import TABLES, Snapshot
from tillflow.session import run_concurrently
from tillflow.sinks.tables import POINTER_FILE, VersionedTable

SNAPSHOT_README = f"""\
This folder is a complete snapshot. It can be copied anywhere, and refers to nothing outside itself.

tables/orders, tables/minute_metrics, tables/daily_kpis
    Parquet. In each, the text file {POINTER_FILE} names the subfolder that holds the table; other
    subfolders are earlier or unfinished versions. orders has a Hive partition event_date, its UTC
    day, which is __HIVE_DEFAULT_PARTITION__ for orders without a time.

daily_kpis.csv, minute_metrics_<day>.csv
    Comma-separated, with a header, in order of time. Times are in UTC.
"""


def hand_over(snapshot: Snapshot, output_dir: str) -> None:
    """Copy a published snapshot to ``output_dir``, along with a README.

    Spark tasks copy only the live, committed rows. An existing export is updated in place, and its
    tables remain readable during the update.
    """
    spark, lake = snapshot.spark, snapshot.lake

    def copy_table(name: str) -> None:
        table = getattr(snapshot, name)
        path = f"{output_dir}/tables/{name}"
        VersionedTable(spark, path, table.schema, None, table.partition_by).replace(
            table.read()
        )

    run_concurrently(spark, *(partial(copy_table, name) for name in TABLES))
    for extract in (lake.daily_extract, lake.minute_extract(snapshot.day)):
        target = output_dir + extract.removeprefix(lake.artifacts)
        files.write_file_atomically(
            spark, target, files.read_small_file(spark, extract)
        )
    files.write_file_atomically(
        spark, f"{output_dir}/README.txt", SNAPSHOT_README.encode()
    )
