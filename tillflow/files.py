"""File utilities built on the Hadoop FileSystem API, so they work wherever Spark can write."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


def _locate(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute path, including its file system scheme."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    fs, glob_path = _locate(spark, pattern)
    return bool(fs.globStatus(glob_path))


def get_size_in_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _locate(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_names(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    """List the names in ``folder`` that start with ``prefix``. A missing folder yields ``[]``."""
    fs, glob_path = _locate(spark, f"{folder}/{prefix}*")
    return [status.getPath().getName() for status in fs.globStatus(glob_path) or []]


def list_numeric_suffixes(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    """Return the sorted numeric suffixes of the ``<prefix><number>`` entries in ``folder``."""
    return sorted(
        int(name.removeprefix(prefix)) for name in list_names(spark, folder, prefix)
    )


def get_modification_times(spark: SparkSession, pattern: str) -> dict[str, float]:
    """Map each match's qualified path to its modification time in epoch seconds."""
    fs, glob_path = _locate(spark, pattern)
    statuses = fs.globStatus(glob_path) or []
    return {
        status.getPath().toString(): status.getModificationTime() / 1000
        for status in statuses
    }


def create_directory(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _locate(spark, path)
    fs.mkdirs(hadoop_path)


def create_marker_file(spark: SparkSession, path: str) -> None:
    """Atomically create an empty file. Fails if it already exists."""
    fs, hadoop_path = _locate(spark, path)
    fs.create(hadoop_path, False).close()


def write_new_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file. Fails if it already exists."""
    fs, hadoop_path = _locate(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def read_small_file(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = _locate(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def get_or_create_numbered_marker(
    spark: SparkSession, folder: str, prefix: str, number: int
) -> int:
    """Return the marker number in ``folder``, creating ``<prefix><number>`` if there is none."""
    if existing := list_numeric_suffixes(spark, folder, prefix):
        return existing[0]
    create_marker_file(spark, f"{folder}/{prefix}{number}")
    return number


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    fs, source_path = _locate(spark, source)
    _, target_path = _locate(spark, target)
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def rename_with_overwrite(spark: SparkSession, source: str, target: str) -> None:
    """Move the file ``source`` to ``target`` in a single rename, overwriting any existing file."""
    if not exists(spark, target):
        return move_folder(spark, source, target)
    hadoop = spark._jvm.org.apache.hadoop.fs
    source_path, target_path = (
        hadoop.Path(qualify_path(spark, path)) for path in (source, target)
    )
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    context = hadoop.FileContext.getFileContext(
        source_path.toUri(), spark._jsc.hadoopConfiguration()
    )
    context.rename(source_path, target_path, options)


def write_file_atomically(spark: SparkSession, path: str, content: bytes) -> None:
    """Write ``content`` to ``path`` atomically, so readers never see a partial write."""
    with staging_folder(spark, posixpath.dirname(path)) as staging:
        write_new_file(spark, f"{staging}/content", content)
        rename_with_overwrite(spark, f"{staging}/content", path)


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a temporary folder in ``parent`` that Spark readers ignore, and delete it on exit."""
    path = f"{parent}/_staging-{uuid.uuid4().hex}"
    fs, staging_path = _locate(spark, path)
    fs.mkdirs(staging_path)
    try:
        yield path
    finally:
        fs.delete(staging_path, True)
