"""Balanced clustering of sampled vectors, and an in-memory graph for nearest-centroid search."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from holdfast.llm.arrays import run_start_mask, run_start_indices

_SPLIT_STEPS, _REFINEMENTS = 6, 4
_NUM_NEAREST_NEIGHBOURS = 16
_BLOCK_ROWS = 1_024


def fit_balanced_centroids(sample: np.ndarray, n_clusters: int) -> np.ndarray:
    """Recursively bisect the sample into equal-sized clusters, then refine them with k-means.

    Clusters that become oversized during refinement are split again, so up to `2 * n_clusters`
    centroids may be returned. The sample is deduplicated so that a repeated vector cannot produce
    multiple centroids.
    """
    sample, rng = np.unique(sample, axis=0), np.random.default_rng(0)
    n_clusters = min(n_clusters, len(sample))
    centroids = np.array(_split(sample, n_clusters, rng))
    for _ in range(_REFINEMENTS):
        nearest = np.concatenate(
            [
                squared_distances(block, centroids).argmin(axis=1)
                for block in _split_into_blocks(sample)
            ]
        )
        order = np.argsort(nearest, kind="stable")
        clusters = np.split(
            sample[order], np.flatnonzero(run_start_mask(nearest[order]))[1:]
        )
        centroids = np.array([cluster.mean(axis=0) for cluster in clusters])
    centroid_counts = [
        max(1, round(len(cluster) * n_clusters / len(sample))) for cluster in clusters
    ]
    return np.concatenate(
        [_split(*split_args, rng) for split_args in zip(clusters, centroid_counts)]
    )


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances with one matrix product; fast, but loses some precision."""
    return (left**2).sum(axis=1)[:, None] - 2 * left @ right.T + (right**2).sum(axis=1)


@dataclass(frozen=True)
class CentroidGraph:
    """A graph linking each centroid to its nearest neighbours and those at index offsets 1, 2, 4, ...

    Centroids are indexed in bisection tree order, so the skip links cover every distance scale
    and keep the graph connected.
    """

    centroids: np.ndarray
    links: np.ndarray

    @classmethod
    def build(cls, centroids: np.ndarray) -> CentroidGraph:
        n_nodes = len(centroids)
        k = min(_NUM_NEAREST_NEIGHBOURS, n_nodes - 1)
        neighbour_links = [
            np.argpartition(squared_distances(block, centroids), k)[:, : k + 1].copy()
            for block in _split_into_blocks(centroids)
        ]
        skip_links = (
            np.arange(n_nodes)[:, None] + (1 << np.arange(n_nodes.bit_length()))
        ) % n_nodes
        return cls(centroids, np.hstack([np.concatenate(neighbour_links), skip_links]))

    def search(
        self, vectors: np.ndarray, beam: int, ratio: float
    ) -> CentroidSearchResult:
        """Run a batched best-first search for all vectors.

        For each vector, expand the `beam` nearest centroids found so far, plus any within `ratio`
        times the nearest distance, until none of them has unvisited neighbours.
        """
        n_nodes = len(self.centroids)
        visited = np.zeros(len(vectors) * n_nodes, bool)
        entry_points = np.arange(0, n_nodes, math.isqrt(n_nodes))
        frontier = (np.arange(len(vectors))[:, None] * n_nodes + entry_points).ravel()
        candidates = np.empty(0, np.int64)
        distances = np.empty(0)
        while True:
            visited[frontier] = True
            n_previous = len(candidates)
            candidates = np.append(candidates, frontier)
            distances = np.append(distances, self._distances(vectors, frontier))
            order = np.lexsort([distances, candidates // n_nodes])
            run_starts = run_start_indices(run_start_mask(candidates[order] // n_nodes))
            ranks = np.arange(len(order)) - run_starts
            is_near = distances[order] / ratio <= distances[order][run_starts]
            keep_mask = is_near | (ranks < beam)
            candidates = candidates[order[keep_mask]]
            distances = distances[order[keep_mask]]

            rows, nodes = np.divmod(candidates[order[keep_mask] >= n_previous], n_nodes)
            frontier = (rows[:, None] * n_nodes + self.links[nodes]).ravel()
            frontier = np.sort(frontier[~visited[frontier]])
            if not len(frontier):
                return CentroidSearchResult(
                    *np.divmod(candidates, n_nodes),
                    ranks[keep_mask],
                    is_near[keep_mask],
                )
            frontier = frontier[run_start_mask(frontier)]

    def _distances(self, vectors: np.ndarray, pair_indices: np.ndarray) -> np.ndarray:
        squared_norms = []
        for block in _split_into_blocks(pair_indices):
            rows, nodes = np.divmod(block, len(self.centroids))
            differences = vectors[rows] - self.centroids[nodes]
            squared_norms.append(np.einsum("ij,ij->i", differences, differences))
        return np.sqrt(np.concatenate(squared_norms))


@dataclass(frozen=True)
class CentroidSearchResult:
    """Centroids sorted by query vector, then distance. `is_near` flags those within the search ratio."""

    rows: np.ndarray
    centroids: np.ndarray
    ranks: np.ndarray
    is_near: np.ndarray


def _split(
    vectors: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> list[np.ndarray]:
    if n_clusters == 1:
        return [vectors.mean(axis=0)]
    n_left = n_clusters // 2
    direction = np.subtract(*rng.choice(vectors, 2, replace=False))
    for _ in range(_SPLIT_STEPS):
        order = np.argsort(vectors @ direction)
        left, right = np.split(vectors[order], [len(vectors) * n_left // n_clusters])
        direction = right.mean(axis=0) - left.mean(axis=0)
    return _split(left, n_left, rng) + _split(right, n_clusters - n_left, rng)


def _split_into_blocks(rows: np.ndarray) -> list[np.ndarray]:
    return np.array_split(rows, len(rows) // _BLOCK_ROWS + 1)
