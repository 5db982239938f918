"""A hierarchical k-means tree and its best-bin-first traversal (Muja and Lowe, 2009)."""

from __future__ import annotations

import heapq
import math
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_LLOYD_ITERATIONS = 12


@dataclass(frozen=True)
class KMeansTree:
    """A k-means tree whose root is node 0. Each node has a row in ``centers`` and a range in ``children``."""

    centers: np.ndarray
    children: tuple[range, ...]

    @classmethod
    def fit(
        cls, sample: np.ndarray, branching: int, leaf_size: float, seed: int = 0
    ) -> KMeansTree:
        """Split the sample with k-means until each leaf has at most ``leaf_size`` rows or only identical rows."""
        rng = np.random.default_rng(seed)
        centers = [np.zeros(sample.shape[1])]
        children = []
        queue = deque([sample])
        while queue:
            points = queue.popleft()
            clusters = _kmeans_split(
                points, min(branching, math.ceil(len(points) / leaf_size)), rng
            )
            children.append(range(len(centers), len(centers) + len(clusters)))
            centers += [cluster.mean(axis=0) for cluster in clusters]
            queue += clusters
        return cls(np.array(centers), tuple(children))

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by greedily descending to the nearest child."""
        leaves = np.zeros(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, rows = stack.pop()
            leaves[rows] = node
            if children := self.children[node]:
                nearest = _assign_to_nearest_center(
                    vectors[rows], self.centers[children]
                )
                stack += [
                    (children[child], rows[nearest == child])
                    for child in np.unique(nearest)
                ]
        return leaves

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-bin-first order: descend to a leaf, then resume at the nearest unexplored branch."""
        heap = [(0.0, 0)]
        while heap:
            _, node = heapq.heappop(heap)
            while children := self.children[node]:
                distances = np.square(
                    self.centers[children.start : children.stop] - query
                ).sum(axis=1)
                (_, node), *unexplored = sorted(zip(distances.tolist(), children))
                for branch in unexplored:
                    heapq.heappush(heap, branch)
            yield node


def _assign_to_nearest_center(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return (np.square(centers).sum(axis=1) - 2 * points @ centers.T).argmin(axis=1)


def _kmeans_split(
    points: np.ndarray, k: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Return up to ``k`` clusters using k-means++ and Lloyd's algorithm, or an empty list if there is only one."""
    if k < 2:
        return []
    initial_centers = [points[rng.integers(len(points))]]
    sq_distances = np.square(points - initial_centers[0]).sum(axis=1)
    while len(initial_centers) < k and 0 < sq_distances.sum() < np.inf:
        initial_centers.append(
            points[rng.choice(len(points), p=sq_distances / sq_distances.sum())]
        )
        sq_distances = np.minimum(
            sq_distances, np.square(points - initial_centers[-1]).sum(axis=1)
        )
    centers = np.array(initial_centers)
    for _ in range(_LLOYD_ITERATIONS):
        nearest = _assign_to_nearest_center(points, centers)
        clusters = [points[nearest == cluster_id] for cluster_id in np.unique(nearest)]
        centers = np.array([cluster.mean(axis=0) for cluster in clusters])
    return clusters if len(clusters) > 1 else []
