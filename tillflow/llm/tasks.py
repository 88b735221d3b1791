"""Helpers for running NumPy and Arrow code on size-bounded slices inside Spark tasks."""

from __future__ import annotations

import io
import itertools
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillflow import files
from tillflow.llm.arrays import sizes_to_offsets, find_run_offsets
from tillflow.session import new_scratch_path

Batches = Iterator[pa.RecordBatch]
Columns = Mapping[str, Any]

# Processing a slice takes tens of times its size in memory. Texts are never split to fit.
SLICE_BYTES = 2 << 20
_ROW_BYTES = 32
_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
# Spark has a fixed overhead for each batch returned from Python.
_MIN_RESULT_BYTES = 1 << 16

_contexts_with_library: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def _prepare_session(spark: SparkSession) -> None:
    """Configure a session to run this library's code on its executors.

    Each batch is copied off-heap several times on its way to Python, so the batch size is capped
    unless the session already sets a limit. The setting is not restored, as evaluation is lazy.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, 2 * SLICE_BYTES)
    _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    """Distribute this library as a zip so executors can import it without installing it."""
    package = Path(__file__).resolve().parents[1]
    if spark.sparkContext in _contexts_with_library or not package.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source in package.rglob("*.py"):
            archive.write(source, source.relative_to(package.parent))
    path = f"{new_scratch_path(spark, 'library')}.zip"
    files.write_new_file(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(files.qualify_path(spark, path))
    _contexts_with_library.add(spark.sparkContext)


def column_to_numpy(rows: pa.RecordBatch | pa.Table, name: str) -> np.ndarray:
    return rows[name].to_numpy(zero_copy_only=False)


def column_to_matrix(
    rows: pa.RecordBatch | pa.Table, name: str, width: int
) -> np.ndarray:
    """Convert a column of arrays, each of length ``width``, to a 2-D NumPy array."""
    return pc.list_flatten(rows[name]).to_numpy().reshape(len(rows), width)


def to_bytes_list(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def slice_by_bytes(
    texts: pa.Array, target_bytes: int = SLICE_BYTES, least: int = _ROW_BYTES
) -> Iterator[slice]:
    """Return even slices of about ``target_bytes``; each text counts as ``least`` bytes or more."""
    offsets = sizes_to_offsets(np.maximum(pc.binary_length(texts).to_numpy(), least))
    split_points = np.linspace(
        0, offsets[-1], max(1, round(offsets[-1] / target_bytes)) + 1
    )
    bounds = np.unique(np.searchsorted(offsets, split_points)).tolist()
    return itertools.starmap(slice, itertools.pairwise(bounds))


def with_computed_columns(
    df: DataFrame,
    source: Column,
    func: Callable[[pa.Array], Columns],
    schema_ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the ``schema_ddl`` columns by applying ``func`` to slices of a text or binary ``source``.

    Only ``source`` is sent to Python, and it must not contain nulls. The new columns replace
    existing columns of the same name.
    """
    _prepare_session(df.sparkSession)
    spark_schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(spark_schema)

    @F.arrow_udf(spark_schema)
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        _release_memory()
        for values in batches:
            for row_slice in slice_by_bytes(values, slice_bytes):
                yield _to_record_batch(
                    func(values[row_slice]), arrow_schema
                ).to_struct_array()
        _release_memory()

    # Mark the UDF nondeterministic so Spark doesn't re-evaluate it for a filter on its result.
    temp_col = f"computed_{uuid.uuid4().hex}"
    result_df = df.withColumn(temp_col, compute.asNondeterministic()(source))
    return result_df.withColumns(
        {name: F.col(temp_col)[name] for name in spark_schema.names}
    ).drop(temp_col)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema_ddl: str
) -> DataFrame:
    """Apply ``func`` to the Arrow record batches of each partition."""
    _prepare_session(df.sparkSession)
    spark_schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Batches:
        _release_memory()
        results = (_to_record_batch(columns, arrow_schema) for columns in func(batches))
        yield from coalesce_batches(results, _MIN_RESULT_BYTES)
        _release_memory()

    return df.mapInArrow(process_partition, spark_schema)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema_ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to slices of ``df``, sized by the byte length of the ``text`` column."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"], slice_bytes):
                yield from func(batch[row_slice])

    return map_batches(df, process_partition, schema_ddl)


def stream_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[Batches, Batches], Iterable[Columns]],
    schema_ddl: str,
    is_late: Column | None = None,
    combine: Callable[[Iterator[Columns]], Iterable[Columns]] = iter,
) -> DataFrame:
    """Apply ``func(early, late)`` to each group, streaming its rows in batches.

    ``func`` must exhaust the early rows before reading those where ``is_late`` is true. Use
    :func:`explode_late_flag` to make two passes over all rows with a single shuffle. ``combine``
    can pre-aggregate the group results within each task.
    """
    is_late = F.lit(False) if is_late is None else is_late
    partitioned_df = df.repartition(*keys).withColumn("is_late", is_late)
    sort_keys = [*keys, "is_late"]

    def split_runs(batches: Batches) -> Iterator[tuple[list, bool, pa.RecordBatch]]:
        for batch in batches:
            key_columns = [column_to_numpy(batch, name) for name in sort_keys]
            for start, end in itertools.pairwise(
                find_run_offsets(*key_columns).tolist()
            ):
                *group_key, is_late_run = (column[start] for column in key_columns)
                yield group_key, is_late_run, batch[start:end]

    def iter_early_batches(
        group: Iterator[tuple], first_late: list[pa.RecordBatch]
    ) -> Batches:
        for _, is_late_run, batch in group:
            if is_late_run:
                first_late.append(batch)
                return
            yield batch

    def process_partition(batches: Batches) -> Iterator[Columns]:
        for _, group in itertools.groupby(split_runs(batches), lambda run: run[0]):
            first_late = []
            late_batches = itertools.chain(first_late, (batch for _, _, batch in group))
            yield from func(iter_early_batches(group, first_late), late_batches)

    sorted_df = partitioned_df.sortWithinPartitions(*sort_keys)
    return map_batches(
        sorted_df, lambda batches: combine(process_partition(batches)), schema_ddl
    )


def explode_late_flag() -> Column:
    return F.explode(F.lit([False, True]))


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch, Batches], Iterable[Columns]],
    schema_ddl: str,
    is_streamed: Column | None = None,
    combine: Callable[[Iterator[Columns]], Iterable[Columns]] = iter,
) -> DataFrame:
    """Apply ``func(buffered, streamed)`` to each group of ``df``.

    Rows where ``is_streamed`` is true are streamed in batches. The rest are buffered in memory,
    so the caller must keep their number small. Groups with no buffered rows produce no output.
    """

    def process_group(
        early_batches: Batches, late_batches: Batches
    ) -> Iterable[Columns]:
        buffered = list(early_batches)
        return func(pa.concat_batches(buffered), late_batches) if buffered else ()

    return stream_groups(df, keys, process_group, schema_ddl, is_streamed, combine)


def coalesce_batches(batches: Iterable[pa.RecordBatch], min_bytes: int) -> Batches:
    """Concatenate consecutive small batches until they reach ``min_bytes``."""
    pending, pending_bytes = [], 0
    for batch in filter(len, batches):
        pending.append(batch)
        pending_bytes += batch.nbytes
        if pending_bytes >= min_bytes:
            yield pending[0] if len(pending) == 1 else pa.concat_batches(pending)
            pending, pending_bytes = [], 0
    if pending:
        yield pa.concat_batches(pending)


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(dict(columns), schema=schema)


def _release_memory() -> None:
    """Release unused pool memory, since reused workers would otherwise retain their peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
