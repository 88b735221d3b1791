"""Local (per-task) and distributed connected components."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.frames import with_group_aggregates
from tillflow.sinks.parquet import materialize


def label_components(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each node in ``range(num_nodes)`` with the smallest node id in its component."""
    root = np.arange(num_nodes)
    while (roots_differ := root[left] != root[right]).any():
        left = root[left[roots_differ]]
        right = root[right[roots_differ]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root[root] != root).any():
            root = root[root]
    return root


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to its component's minimum, given edges from ``node`` to a smaller ``root``.

    The minimum node itself has no output row. Uses the alternating algorithm of Kiveris et al.
    (2014): the edge count never grows, and even long chains take a logarithmic number of rounds.
    """
    edges = materialize(
        edges.filter("node > root").select("node", "root").distinct(), "edges"
    )
    while not _is_star_forest(edges):
        # Large-star: connect each node's larger neighbours to the minimum of its neighbourhood.
        min_roots = materialize(
            edges.groupBy("node").agg(F.min("root").alias("lowest")), "lowest"
        )
        large_star = edges.join(
            min_roots.withColumnRenamed("node", "root"), "root", "left"
        )
        large_star = large_star.select(
            "node", F.coalesce("lowest", "root").alias("root")
        )
        # Small-star: connect each node and its smaller neighbours to their minimum.
        with_min_root = with_group_aggregates(
            materialize(large_star, "edges"), ["node"], lowest=F.min("root")
        )
        small_star = with_min_root.selectExpr(
            "if(root = lowest, node, root) AS node", "lowest AS root"
        )
        edges = materialize(small_star.distinct(), "edges")
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (node, is_higher)"
    )
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("edges"), F.max("is_higher").alias("hangs")
    )
    return not degrees.filter("hangs AND edges > 1").count()
