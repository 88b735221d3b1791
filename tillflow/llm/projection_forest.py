"""A forest of random-projection trees, searched with a shared priority queue."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tillflow.llm.arrays import sizes_to_offsets


@dataclass(frozen=True)
class Forest:
    """Complete binary trees of equal depth, where node ``n`` has children ``2n`` and ``2n+1``.

    A vector goes right if its projection on ``normals[tree, node]`` is above ``cuts[tree, node]``.
    Leaf ids are numbered consecutively across all trees.
    """

    normals: np.ndarray
    cuts: np.ndarray

    @classmethod
    def grow(cls, sample: np.ndarray, trees: int, depth: int, seed: int) -> Forest:
        """Build a forest, splitting each node at the median along a line through two samples."""
        rng = np.random.default_rng(seed)
        normals = np.zeros((trees, 1 << depth, sample.shape[1]), np.float32)
        cuts = np.zeros((trees, 1 << depth))
        for tree in range(trees):
            node = np.ones(len(sample), np.int64)
            for level in (slice(1 << d, 2 << d) for d in range(depth)):
                sizes = np.bincount(node, minlength=level.stop)[level]
                starts = sizes_to_offsets(sizes)[:-1]
                pivots = starts + rng.integers(
                    np.maximum(sizes, 1), size=(2, len(sizes))
                )
                node_order = np.argsort(node, kind="stable")
                direction = np.subtract(*sample[node_order.take(pivots, mode="clip")])
                is_degenerate = ~direction.any(axis=1)
                direction[is_degenerate] = rng.normal(
                    size=direction[is_degenerate].shape
                )
                normals[tree, level] = direction / np.linalg.norm(
                    direction, axis=1, keepdims=True
                )
                projections = np.einsum("ij,ij->i", sample, normals[tree, node])
                median_idx = starts + np.stack([(sizes - 1) // 2, sizes // 2])
                sorted_projections = projections[np.lexsort((projections, node))]
                cuts[tree, level] = sorted_projections.take(
                    median_idx, mode="clip"
                ).mean(axis=0)
                node = 2 * node + (projections > cuts[tree, node])
        return cls(normals, cuts)

    @property
    def leaves_per_tree(self) -> int:
        return self.cuts.shape[1]

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the leaf id of each vector in each tree."""
        n_leaves = self.leaves_per_tree
        leaves = np.empty((len(self.cuts), len(vectors)), np.int64)
        for tree, (normals, cuts) in enumerate(zip(self.normals, self.cuts)):
            node = np.ones(len(vectors), np.int64)
            for _ in range(n_leaves.bit_length() - 1):
                node = 2 * node + (
                    np.einsum("ij,ij->i", vectors, normals[node]) > cuts[node]
                )
            leaves[tree] = (tree - 1) * n_leaves + node
        return leaves

    def leaves_near(self, vector: np.ndarray) -> Iterator[int]:
        """Yield the leaf ids of all trees in best-first order.

        Unexplored branches share one priority queue, ordered by the sum of squared distances from
        the vector to the hyperplanes that must be crossed to reach them.
        """
        n_leaves = self.leaves_per_tree
        get_margin = (self.normals @ vector.astype(np.float32) - self.cuts).item
        queue = [(0.0, tree, 1) for tree in range(len(self.cuts))]
        while queue:
            cost, tree, node = heapq.heappop(queue)
            while node < n_leaves:
                margin = get_margin(tree, node)
                node = 2 * node + (margin > 0)
                heapq.heappush(queue, (cost + margin * margin, tree, node ^ 1))
            yield (tree - 1) * n_leaves + node
