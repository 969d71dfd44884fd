"""A hierarchical k-means tree with best-bin-first traversal (Muja and Lowe, 2014)."""

import heapq
import math
from collections.abc import Iterator

import numpy as np

_KMEANS_ITERATIONS = 12


class KMeansTree:
    """Recursively splits points into at most ``branching_factor`` clusters, down to a leaf size of ``leaf_points``.

    Nodes are numbered depth first with the root as 0, so leaves with nearby IDs are spatially close.
    """

    def __init__(self, points: np.ndarray, branching_factor: int, leaf_points: int):
        centroids, rng = [], np.random.default_rng(0)
        self.children: list[list[int]] = []
        stack = [(None, np.arange(len(points)))]
        while stack:
            parent, indices = stack.pop()
            node = len(centroids)
            centroids.append(points[indices].mean(axis=0))
            self.children.append([])
            if parent is not None:
                self.children[parent].append(node)
            labels = _kmeans(
                points[indices],
                min(branching_factor, math.ceil(len(indices) / leaf_points)),
                rng,
            )
            if labels.min() < labels.max():
                stack.extend(
                    (node, indices[labels == label]) for label in np.unique(labels)
                )
        self._centres = np.array(centroids)
        self._squared_norms = np.square(self._centres).sum(axis=1)

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """Assign each point to a leaf by greedily descending to the child with the nearest centroid."""
        leaves = np.zeros(len(points), np.int32)
        stack = [(0, np.arange(len(points)))]
        while stack:
            node, indices = stack.pop()
            leaves[indices] = node
            if children := self.children[node]:
                nearest = _find_nearest_centroids(
                    points[indices], self._centres[children]
                )
                stack.extend(
                    (children[branch], indices[nearest == branch])
                    for branch in np.unique(nearest)
                )
        return leaves

    def best_bins(self, point: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-bin-first order, always expanding the queued node nearest to ``point``."""
        distances = (self._squared_norms - 2 * (self._centres @ point)).tolist()
        queue = [(distances[0], 0)]
        while queue:
            node = heapq.heappop(queue)[1]
            if not self.children[node]:
                yield node
            for child in self.children[node]:
                heapq.heappush(queue, (distances[child], child))


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (np.square(centroids).sum(axis=1) - 2 * (points @ centroids.T)).argmin(
        axis=1
    )


def _kmeans(points: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """Return each point's cluster label. Uses k-means++ seeding so duplicates of one point cannot take every seed."""
    seeds = []
    sq_distances = np.full(len(points), np.inf)
    sq_norms = np.square(points).sum(axis=1)
    for _ in range(k):
        seeds.append(
            rng.choice(
                len(points), p=sq_distances / sq_distances.sum() if seeds else None
            )
        )
        sq_distances = np.minimum(
            sq_distances,
            (sq_norms + sq_norms[seeds[-1]] - 2 * (points @ points[seeds[-1]])).clip(
                min=0
            ),
        )
        if not sq_distances.any():
            break
    labels = _find_nearest_centroids(points, points[seeds])
    for _ in range(_KMEANS_ITERATIONS if len(seeds) > 1 else 0):
        membership = (labels == np.unique(labels)[:, None]).astype(points.dtype)
        labels, prev_labels = (
            _find_nearest_centroids(
                points, membership @ points / membership.sum(axis=1, keepdims=True)
            ),
            labels,
        )
        if np.array_equal(labels, prev_labels):
            break
    return labels
