"""Incremental exact deduplication of a corpus ingested in batches.

Each batch is stored as an immutable snapshot with binary fuse filters over its digests. A later
batch is grouped by digest and probed against those filters. Only filter hits are joined with the
snapshot's digests, and only texts that share a digest are fetched and compared byte for byte. No
other text is shuffled, and a digest match alone never counts as a duplicate.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow import files
from tillflow.llm.frames import (
    salted_hash_bucket,
    broadcast_ids_if_small,
    deduplicate_by_id,
    select_texts_by_id,
    with_group_aggregates,
)
from tillflow.llm.fuse_filter import FuseFilter
from tillflow.llm.tasks import Columns, column_to_numpy, map_groups
from tillflow.session import new_scratch_path
from tillflow.sinks.parquet import materialize, write_and_read_back, write_parquet

_WHITE_SPACE = " \t\n\x0b\x0c\r"
_MEMBERS_SCHEMA = "id long, digest binary, n_chars int, text_id long, is_first boolean"
_FILTERS_SCHEMA = "shard long, seed long, segment_bits int, cells binary"
_COMMIT_MARKER_PREFIX = "_shards-"
_DIGESTS_PER_TASK = 1_000_000


def without_white_space(text: Column) -> Column:
    return reduce(
        lambda acc, char: F.replace(acc, F.lit(char)), reversed(_WHITE_SPACE), text
    )


def sha256(content: Column) -> Column:
    return F.unhex(F.sha2(content, 256))


@dataclass(frozen=True)
class MatchConfig:
    """Text normalisation and digest functions. Must be the same for all snapshots of a corpus."""

    normalise: Callable[[Column], Column] = without_white_space
    digest: Callable[[Column], Column] = sha256

    def contents(self, texts: DataFrame, ids: DataFrame) -> DataFrame:
        """Return the ``digest`` and normalised ``content`` of texts whose ``id`` is in ``ids``."""
        selected = texts.join(broadcast_ids_if_small(ids.select("id")), "id", "semi")
        contents = selected.select("id", self.normalise(F.col("text")).alias("content"))
        return contents.withColumn("digest", self.digest(F.col("content")))


@dataclass(frozen=True)
class DedupSnapshot:
    """The deduplication index for one batch. Its documents are referenced, not copied.

    ``members`` holds each document's ``id``, ``digest``, ``n_chars`` and ``text_id``. ``text_id``
    is the smallest id with a matching text in the earliest batch that contains one.
    """

    texts: DataFrame
    members: DataFrame
    filters: DataFrame
    shards: int

    @classmethod
    def open(
        cls,
        path: str,
        documents: DataFrame,
        *,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> DedupSnapshot:
        """Load the snapshot that :func:`add_batch` wrote to ``path`` for the same documents."""
        return _load_snapshot(
            path, select_texts_by_id(documents, id_column, text_column)
        )

    def screen(self, digests: DataFrame, num_digests: int) -> DataFrame:
        """Probe the filters with ``num_digests`` distinct digests and return the possible matches.

        Each shard's filter is replicated once per million digests probed against it.
        """
        replicas = max(1, -(-num_digests // (self.shards * _DIGESTS_PER_TASK)))
        filters = self.filters.withColumn(
            "copy", F.explode(F.sequence(F.lit(1), F.lit(replicas)))
        )
        probes = _with_key_and_shard(digests, self.shards).withColumn(
            "copy", salted_hash_bucket("key", replicas, "copy") + 1
        )
        combined = filters.unionByName(probes, allowMissingColumns=True)
        return map_groups(
            combined,
            ["shard", "copy"],
            _probe_filter,
            "digest binary",
            F.isnull("cells"),
        )


def add_batch(
    documents: DataFrame,
    path: str,
    prior_snapshots: Sequence[DedupSnapshot] = (),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    equality: MatchConfig = MatchConfig(),
    digests_per_filter: int = _DIGESTS_PER_TASK,
) -> DedupSnapshot:
    """Match a batch against itself and ``prior_snapshots``, and commit its snapshot to ``path``.

    Ids must be unique across batches. Raises ``FileExistsError`` if ``path`` holds a committed
    snapshot; an incomplete one is overwritten. Nulls and duplicate ids are handled as in
    :func:`find_exact_duplicates`.
    """
    texts = select_texts_by_id(documents, id_column, text_column)
    return _write_snapshot(
        texts,
        _compute_digests(texts, equality),
        path,
        prior_snapshots,
        equality,
        digests_per_filter,
    )


def select_canonical_documents(
    snapshots: Sequence[DedupSnapshot], *, id_column: str = "doc_id"
) -> DataFrame:
    """Return the :func:`find_exact_duplicates` result for all documents in the snapshots."""
    return _select_canonical([snapshot.members for snapshot in snapshots], id_column)


def find_exact_duplicates(
    documents: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    equality: MatchConfig = MatchConfig(),
    batches: int = 2,
) -> DataFrame:
    """Return ``keep_id``, ``group_size``, ``kept`` and ``digest`` for each document.

    The input is processed from scratch in ``batches`` batches; their number does not affect the
    result. Each duplicate group keeps the text with the most code points, breaking ties by smallest
    id. A null text is treated as empty, and texts are never truncated. Rows with a null id are
    dropped, duplicate ids keep the greatest text, and other columns are ignored. Empty input
    returns no rows.
    """
    texts = select_texts_by_id(documents, id_column, text_column)
    digests = _compute_digests(texts, equality)
    snapshots = []
    *snapshot_predicates, last_predicate = (
        salted_hash_bucket("id", batches, "batch") == i for i in range(batches)
    )
    for predicate in snapshot_predicates:
        path = new_scratch_path(documents.sparkSession, "snapshot")
        snapshots.append(
            _write_snapshot(texts, digests.filter(predicate), path, snapshots, equality)
        )
    last_members = materialize(
        _match_batch(texts, digests.filter(last_predicate), snapshots, equality),
        "members",
    )
    return _select_canonical(
        [*(snapshot.members for snapshot in snapshots), last_members], id_column
    )


def drop_exact_duplicates(
    documents: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    equality: MatchConfig = MatchConfig(),
) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` keeps, with all their columns."""
    rows = deduplicate_by_id(documents, id_column, text_column)
    texts = rows.select(
        F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")
    )
    duplicates = find_exact_duplicates(texts, equality=equality).filter("NOT kept")
    ids_to_drop = broadcast_ids_if_small(duplicates.select("doc_id"))
    return rows.join(ids_to_drop, rows[id_column] == ids_to_drop["doc_id"], "anti")


def _compute_digests(texts: DataFrame, equality: MatchConfig) -> DataFrame:
    digest = equality.digest(equality.normalise(F.col("text"))).alias("digest")
    return materialize(
        texts.select("id", digest, F.length("text").alias("n_chars")), "digests"
    )


def _match_batch(
    texts: DataFrame,
    digests: DataFrame,
    prior_snapshots: Sequence[DedupSnapshot],
    equality: MatchConfig,
) -> DataFrame:
    """Build the ``members`` table for the batch described by ``digests``."""
    digest_counts = materialize(digests.groupBy("digest").count(), "groups")
    candidate_digests = digest_counts.filter("count > 1").select("digest")
    prior_contents = []
    for snapshot in prior_snapshots:
        filter_hits = snapshot.screen(digest_counts, digest_counts.count())
        first_seen = snapshot.members.filter("is_first").select("id", "digest")
        digest_matches = materialize(
            first_seen.join(filter_hits, "digest", "semi"), "buckets"
        )
        candidate_digests = candidate_digests.union(digest_matches.select("digest"))
        prior_contents.append(
            equality.contents(snapshot.texts, digest_matches).withColumn(
                "is_new", F.lit(False)
            )
        )
    new_contents = equality.contents(
        texts, digests.join(candidate_digests, "digest", "semi")
    )
    candidates = reduce(
        DataFrame.union, prior_contents, new_contents.withColumn("is_new", F.lit(True))
    )
    earliest_id = F.coalesce(F.min(F.when(~F.col("is_new"), F.col("id"))), F.min("id"))
    verified = with_group_aggregates(
        materialize(candidates, "texts"), ["digest", "content"], oldest=earliest_id
    )
    matched = digests.join(
        verified.filter("is_new").select("id", "oldest"), "id", "left"
    )
    members = matched.select(
        "id", "digest", "n_chars", F.coalesce("oldest", "id").alias("text_id")
    )
    return members.withColumn("is_first", F.col("text_id") == F.col("id"))


def _write_snapshot(
    texts: DataFrame,
    digests: DataFrame,
    path: str,
    prior_snapshots: Sequence[DedupSnapshot],
    equality: MatchConfig,
    digests_per_filter: int = _DIGESTS_PER_TASK,
) -> DedupSnapshot:
    spark = texts.sparkSession
    if files.list_numeric_suffixes(spark, path, _COMMIT_MARKER_PREFIX):
        raise FileExistsError(f"{path} already holds a snapshot")
    first_seen = write_and_read_back(
        _match_batch(texts, digests, prior_snapshots, equality), f"{path}/members"
    ).filter("is_first")
    num_shards = max(1, -(-first_seen.count() // digests_per_filter))
    keys = _with_key_and_shard(first_seen, num_shards).drop("digest")
    write_parquet(
        map_groups(keys, ["shard"], _build_filter, _FILTERS_SCHEMA), f"{path}/filters"
    )
    files.create_marker_file(spark, f"{path}/{_COMMIT_MARKER_PREFIX}{num_shards}")
    return _load_snapshot(path, texts)


def _load_snapshot(path: str, texts: DataFrame) -> DedupSnapshot:
    spark = texts.sparkSession
    if not (
        shard_counts := files.list_numeric_suffixes(spark, path, _COMMIT_MARKER_PREFIX)
    ):
        raise FileNotFoundError(f"{path} holds no finished snapshot")
    members = spark.read.schema(_MEMBERS_SCHEMA).parquet(f"{path}/members")
    filters = spark.read.schema(_FILTERS_SCHEMA).parquet(f"{path}/filters")
    return DedupSnapshot(texts, members, filters, shard_counts[0])


def _with_key_and_shard(digests: DataFrame, num_shards: int) -> DataFrame:
    shard = salted_hash_bucket("digest", num_shards, "shard")
    return digests.select(
        "digest", F.xxhash64("digest").alias("key"), shard.alias("shard")
    )


def _build_filter(
    keys: pa.RecordBatch, _: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    fuse_filter = FuseFilter.build(column_to_numpy(keys, "key").view(np.uint64))
    yield {
        "shard": keys["shard"][:1],
        **{name: [value] for name, value in fuse_filter._asdict().items()},
    }


def _probe_filter(
    held: pa.RecordBatch, probes: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    fuse_filter = FuseFilter(**held.select(FuseFilter._fields).to_pylist()[0])
    for batch in probes:
        is_hit = fuse_filter.may_contain(column_to_numpy(batch, "key").view(np.uint64))
        yield {"digest": batch["digest"].filter(is_hit)}


def _select_canonical(members: Sequence[DataFrame], id_column: str) -> DataFrame:
    longest_first = F.struct(-F.col("n_chars"), "id")
    with_keep_id = with_group_aggregates(
        reduce(DataFrame.union, members),
        ["text_id"],
        keep_id=F.min_by("id", longest_first),
        group_size=F.count("*"),
    )
    is_canonical = (F.col("id") == F.col("keep_id")).alias("kept")
    return with_keep_id.select(
        F.col("id").alias(id_column), "keep_id", "group_size", is_canonical, "digest"
    )
