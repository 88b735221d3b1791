"""Plan the tiles of the Jaccard join's matrix product and assign rows to them.

A candidate is a row that may have a match. It has a ``node``, ``copies``, ``size`` and ``weight``
in bytes, a ``group`` of likely matches, and ``needed`` signatures, at least one of which any match
must share. ``may_be_smaller`` is false if it can only be the larger row of a pair, and rows with
the same ``root`` are known to be in the same connected component.

An assignment places a row in the tile keyed by ``host`` (the build-side group), ``block`` and
``shard``, either on the in-memory build side or on the streamed probe side (``is_guest``).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.llm.frames import (
    salted_hash_bucket,
    get_shuffle_partitions,
    with_group_aggregates,
)
from tillflow.llm.shingles import JaccardBounds
from tillflow.sinks.parquet import materialize

_PROBE_BLOCKS_PER_TILE = 2
_LARGE_GROUP_BLOCKS = 4
_MIN_BLOCK_BYTES = 1 << 17


def find_large_groups(candidates: DataFrame, block_bytes: int) -> DataFrame:
    """Return the groups that would have many ``blocks`` to multiply pairwise."""
    n_blocks = F.least(F.ceil(F.sum("weight") / block_bytes), F.count("*")).alias(
        "blocks"
    )
    groups = candidates.filter("may_be_smaller").groupBy("group").agg(n_blocks)
    return materialize(groups.filter(F.col("blocks") > _LARGE_GROUP_BLOCKS), "crowds")


def prune_candidates(
    candidates: DataFrame, shingles: DataFrame, bounds: JaccardBounds
) -> DataFrame:
    """Prune rows, bounding overlap by the number of ``shingles`` shared with any other candidate.

    This drops pages that share a long template but have enough unique text. Rows that can only be
    the larger of a pair move to separate groups, as they need not be compared with each other.
    """
    doc_freqs = shingles.groupBy("shingle").agg(
        F.count("*").alias("n"), F.min("node").alias("node")
    )
    unique_counts = (
        doc_freqs.filter("n = 1").groupBy("node").agg(F.count("*").alias("private"))
    )
    size = F.col("size")
    max_overlap = F.col("size") - F.zeroifnull("private")
    pruned_df = (
        candidates.join(unique_counts, "node", "left")
        .filter(bounds.sizes_allow(max_overlap, size))
        .withColumn(
            "may_be_smaller", bounds.sizes_allow(max_overlap, 2 * size - max_overlap)
        )
        .withColumn("group", F.expr("if(may_be_smaller, group, xxhash64(group))"))
    )
    return materialize(pruned_df.drop("private"), "candidates")


def assign_pilot_tiles(candidates: DataFrame, large_groups: DataFrame) -> DataFrame:
    """Assign rows to the tiles that compare each block of a large group with its first block."""
    row_block = salted_hash_bucket("node", F.col("blocks"), "block")
    shards = F.sequence(
        row_block, F.when(row_block == 0, F.col("blocks") - 1).otherwise(row_block)
    )
    return candidates.join(large_groups, "group").select(
        "node",
        "copies",
        F.col("group").alias("host"),
        F.lit(0).alias("block"),
        F.explode(shards).alias("shard"),
        (row_block > 0).alias("is_guest"),
    )


def group_connected_rows(candidates: DataFrame, components: DataFrame) -> DataFrame:
    """Move each known connected component into its own group and attach its ``root``."""
    roots = components.select(F.col("root").alias("node"), "root").distinct()
    joined_df = candidates.drop("root").join(components.union(roots), "node", "left")
    return joined_df.withColumn(
        "group", F.expr("if(root IS NULL, group, xxhash64(root))")
    )


def assign_all_tiles(
    candidates: DataFrame, bounds: JaccardBounds, block_bytes: int
) -> DataFrame:
    """Return all tile assignments for each row.

    A row is on the build side of every tile of its own block. It probes all blocks of the other
    groups that its group is routed to, and its own group's earlier blocks unless that group is
    already known to be connected.
    """

    def index_range(count: Column) -> Column:
        return F.slice(F.sequence(F.lit(0), count), 1, count.cast("int"))

    def make_assignment(block: Column, shard: Column, is_probe: bool) -> Column:
        probe_flag = F.lit(is_probe).alias("is_guest")
        return F.struct(block.alias("block"), shard.alias("shard"), probe_flag)

    is_self_route = F.col("group") == F.col("host")
    row_block = salted_hash_bucket("node", F.col("blocks"), "block")
    row_shard = salted_hash_bucket("node", F.col("shards"), "shard")
    build_shards = index_range(F.when(is_self_route, F.col("shards")).otherwise(0))
    n_probe_blocks = F.when(~is_self_route, F.col("blocks")).when(
        F.col("is_open"), row_block
    )
    probe_blocks = index_range(n_probe_blocks.otherwise(0))
    assignments = F.concat(
        F.transform(
            build_shards, lambda shard: make_assignment(row_block, shard, False)
        ),
        F.transform(
            probe_blocks, lambda block: make_assignment(block, row_shard, True)
        ),
    )
    routes = _plan_group_routes(candidates, bounds, block_bytes)
    return candidates.join(routes, "group").select(
        "node", "copies", "host", F.inline(assignments)
    )


def _plan_group_routes(
    candidates: DataFrame, bounds: JaccardBounds, block_bytes: int
) -> DataFrame:
    """Map each ``group`` to every ``host`` group whose tiles receive its rows, including itself.

    For each pair of groups to compare, the smaller in bytes probes the larger. The build side is
    split into ``blocks`` and the probe side into ``shards``, which bounds the size of each tile.
    The block size is reduced if a group with a quarter of all rows would otherwise have fewer
    tiles than there are tasks.
    """
    size_aggs = F.sum("weight").alias("weight"), F.count("*").alias("n_rows")
    is_connected = F.expr("count(root) = count(*) AND min(root) = max(root)")
    has_smaller = F.max("may_be_smaller").alias("has_smaller")
    needs_self_join = (has_smaller & ~is_connected).alias("is_open")
    groups = materialize(
        candidates.groupBy("group").agg(*size_aggs, needs_self_join), "groups"
    )
    total_bytes = groups.agg(F.zeroifnull(F.sum("weight"))).first()[0]
    parallel_block_bytes = total_bytes // (
        4 * math.isqrt(get_shuffle_partitions(groups))
    )
    block_bytes = min(block_bytes, max(parallel_block_bytes, _MIN_BLOCK_BYTES))
    postings = (
        candidates.withColumn("signature", F.explode("needed"))
        .groupBy("signature", "group")
        .agg(F.min("size").alias("least"), F.max("size").alias("most"), has_smaller)
    )
    group_stats = F.struct("weight", "n_rows", "group")
    group_pairs = (
        postings.alias("a")
        .join(postings.alias("b"), "signature")
        .filter("a.group < b.group AND (a.has_smaller OR b.has_smaller)")
        .filter(bounds.sizes_allow(F.col("a.most"), F.col("b.least")))
        .filter(bounds.sizes_allow(F.col("b.most"), F.col("a.least")))
        .select(F.col("a.group").alias("one"), F.col("b.group").alias("other"))
        .distinct()
        .join(groups.select("group", group_stats).toDF("one", "a"), "one")
        .join(groups.select("group", group_stats).toDF("other", "b"), "other")
        .selectExpr("least(a, b) AS guest", "greatest(a, b) AS host", "true AS is_open")
    )
    self_pairs = groups.select(
        group_stats.alias("guest"), group_stats.alias("host"), "is_open"
    )
    routes = group_pairs.union(self_pairs).select(
        "guest.*",
        "is_open",
        F.col("host.group").alias("host"),
        F.least(F.ceil(F.col("host.weight") / block_bytes), "host.n_rows").alias(
            "blocks"
        ),
    )
    probe_bytes, probe_rows = (
        F.expr(f"sum(if(is_open, {name}, 0))") for name in ("weight", "n_rows")
    )
    n_shards = F.least(
        F.ceil(probe_bytes / (_PROBE_BLOCKS_PER_TILE * block_bytes)), probe_rows
    )
    return with_group_aggregates(
        materialize(routes, "visits"), ["host"], shards=n_shards
    ).drop("weight")
