"""A hierarchical k-means tree over unit vectors, with best-bin-first search (Muja and Lowe 2009)."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np

_MAX_ITERATIONS = 25


@dataclass(frozen=True)
class KMeansTree:
    """A k-means tree stored as parallel arrays indexed by node id.

    `centres` holds each node's unit centroid, `children` its child count and `firsts` the id of its first child.
    Siblings have consecutive ids. For a leaf, `firsts` holds its leaf id instead, assigned in depth-first order.
    """

    centres: np.ndarray
    firsts: list[int]
    children: list[int]

    @classmethod
    def fit(cls, sample: np.ndarray, branching: int, leaf_size: int) -> KMeansTree:
        rng, num_leaves = np.random.default_rng(0), 0
        centroids = list(_l2_normalize(sample.sum(axis=0, keepdims=True)))
        links = {}
        stack = [(0, sample)]
        while stack:
            node, points = stack.pop()
            means, labels = _k_means(
                points, min(branching, math.ceil(len(points) / leaf_size)), rng
            )
            if len(means) < 2:
                links[node], num_leaves = (num_leaves, 0), num_leaves + 1
                continue
            links[node] = len(centroids), len(means)
            stack += [
                (len(centroids) + cluster, points[labels == cluster])
                for cluster in range(len(means))
            ]
            centroids.extend(means)
        return cls(
            np.array(centroids),
            *map(list, zip(*(links[node] for node in range(len(centroids))))),
        )

    @property
    def leaf_count(self) -> int:
        return self.children.count(0)

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by greedily descending to the nearest child."""
        leaves = np.zeros(len(vectors), np.int64)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, rows = stack.pop()
            first, count = self.firsts[node], self.children[node]
            if count:
                labels = (vectors[rows] @ self.centres[first : first + count].T).argmax(
                    axis=1
                )
                stack += [
                    (first + cluster, rows[labels == cluster])
                    for cluster in np.unique(labels)
                ]
            else:
                leaves[rows] = first
        return leaves

    def best_bins_first(self, query: np.ndarray) -> Iterator[tuple[int, float]]:
        """Yield every leaf with the distance (negative cosine similarity) from its centroid to `query`.

        Each descent pushes the unexplored branches onto a priority queue, and the search resumes at the nearest one.
        """
        queue = [(-float(self.centres[0] @ query), 0)]
        while queue:
            distance, node = heappop(queue)
            while count := self.children[node]:
                first = self.firsts[node]
                distances = -(self.centres[first : first + count] @ query)
                (distance, node), *siblings = sorted(
                    zip(distances.tolist(), range(first, first + count))
                )
                for branch in siblings:
                    heappush(queue, branch)
            yield self.firsts[node], distance


def _k_means(
    points: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Run spherical k-means and return the centroids of non-empty clusters and each point's cluster label."""
    centroids = points[rng.choice(len(points), k, replace=False)]
    labels = np.full(len(points), -1)
    for iteration in range(_MAX_ITERATIONS if k > 1 else 0):
        if iteration:
            centroids = _l2_normalize(
                (labels == np.arange(len(centroids))[:, None]) @ points
            )
        prev_labels, (non_empty, labels) = labels, np.unique(
            (points @ centroids.T).argmax(axis=1), return_inverse=True
        )
        centroids = centroids[non_empty]
        if np.array_equal(prev_labels, labels):
            break
    return centroids, labels


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(
        np.linalg.norm(vectors, axis=1, keepdims=True), np.finfo(float).tiny
    )
