"""A forest of random projection trees, searched with a single priority queue shared by all trees."""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_REFINEMENT_STEPS = 3


@dataclass(frozen=True)
class Forest:
    """Complete binary trees in heap order: node ``i`` has children ``2 * i`` and ``2 * i + 1``.

    A vector goes to the right child if its projection onto ``normals[tree, i]`` exceeds ``offsets[tree, i]``.
    Leaf ids are numbered consecutively across all trees.
    """

    normals: np.ndarray
    offsets: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, trees: int, leaf_size: int, seed: int) -> "Forest":
        """Split the sample at the median of random projections until leaves hold at most ``leaf_size`` vectors."""
        rng = np.random.default_rng(seed)
        num_leaves = 1 << ((len(sample) - 1) // leaf_size).bit_length()
        normals = np.zeros((trees, num_leaves, sample.shape[1]))
        offsets = np.zeros((trees, num_leaves))
        for tree in range(trees):
            node_vectors = {1: sample}
            for node in range(1, num_leaves):
                vectors = node_vectors.pop(node)
                if len(vectors) > 1:
                    normals[tree, node] = _random_direction(vectors, rng)
                    offsets[tree, node] = np.median(vectors @ normals[tree, node])
                is_right = vectors @ normals[tree, node] > offsets[tree, node]
                node_vectors[2 * node], node_vectors[2 * node + 1] = (
                    vectors[~is_right],
                    vectors[is_right],
                )
        return cls(normals, offsets)

    @property
    def leaves(self) -> int:
        return self.offsets.size

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's leaf id in every tree."""
        num_trees, num_leaves = self.offsets.shape
        leaf_ids = np.empty((len(vectors), num_trees), np.int64)
        for tree in range(num_trees):
            nodes = np.ones(len(vectors), np.int64)
            for _ in range(num_leaves.bit_length() - 1):
                projections = np.einsum("ij,ij->i", vectors, self.normals[tree, nodes])
                nodes = 2 * nodes + (projections > self.offsets[tree, nodes])
            leaf_ids[:, tree] = tree * num_leaves + nodes - num_leaves
        return leaf_ids

    def search(self, query: np.ndarray) -> Iterator[int]:
        """Yield the leaf ids of all trees in best-first order.

        A branch's cost in the queue is the sum of squared distances to the hyperplanes separating it from the query.
        """
        num_trees, num_leaves = self.offsets.shape
        margins = self.normals @ query - self.offsets
        queue = [(0.0, tree, 1) for tree in range(num_trees)]
        while queue:
            cost, tree, node = heapq.heappop(queue)
            while node < num_leaves:
                margin = margins.item(tree, node)
                node = 2 * node + (margin > 0)
                heapq.heappush(queue, (cost + margin * margin, tree, node ^ 1))
            yield tree * num_leaves + node - num_leaves

    def turns(self, query: np.ndarray) -> np.ndarray:
        """Return each leaf's 1-based rank in the search order for ``query``."""
        return (
            np.argsort(np.fromiter(self.search(query), np.int64)).astype(np.int32) + 1
        )


def _random_direction(vectors: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Return a unit direction between two random vectors, refined using the means of the halves it separates."""
    first, second = vectors[rng.choice(len(vectors), 2, replace=False)]
    centred = vectors - vectors.mean(axis=0)
    direction = first - second
    for _ in range(_REFINEMENT_STEPS):
        direction = np.sign(centred @ direction) @ centred
    return direction / (np.linalg.norm(direction) or 1)
