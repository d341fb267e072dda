"""The in-memory part of the index: balanced centroids, their neighbour graph, and posting list assignment."""

from dataclasses import dataclass

import numpy as np

_BRANCHES = 16
_KMEANS_ITERATIONS = 8
_GRAPH_DEGREE = 24
_ENTRY_POINTS = 32
_BEAM_WIDTH = 32
_DISTANCES_PER_BATCH = 2**21


@dataclass(frozen=True)
class CentroidGraph:
    """Centroids in the augmented space, with their adjacency lists in ``links``.

    Vectors are divided by the maximum norm, ``longest``, and mapped onto the unit sphere by one extra component,
    which is zero for queries. In that space the nearest neighbour has the largest inner product.
    """

    longest: float
    centroids: np.ndarray
    links: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, longest: float, list_count: int
    ) -> "CentroidGraph":
        """Cluster a sample of vectors into at most ``list_count`` clusters of about equal size."""
        clusters = _build_balanced_clusters(
            _augment_to_unit_sphere(sample, longest),
            list_count,
            np.random.default_rng(0),
        )
        centroids = np.array([cluster.mean(axis=0) for cluster in clusters]).reshape(
            -1, sample.shape[1] + 1
        )
        # Link each centroid to the next to keep the graph connected, however far apart the clusters are.
        next_ids = np.roll(np.arange(len(centroids)), -1)
        return cls(
            longest,
            centroids,
            np.column_stack(
                [
                    _find_nearest_centroids(centroids, centroids, _GRAPH_DEGREE)[0],
                    next_ids,
                ]
            ),
        )

    @property
    def dimensions(self) -> int:
        return self.centroids.shape[1] - 1

    def assign(
        self, vectors: np.ndarray, max_replicas: int, replica_ratio: float
    ) -> list[list[int]]:
        """Return each vector's posting list ids: its nearest centroid first, then those that are almost as close.

        A centroid gets no replica if its distance to an already selected centroid is at most half its distance to
        the vector. Queries would read those two lists together anyway.
        """
        nearest_ids, distances = _find_nearest_centroids(
            _augment_to_unit_sphere(vectors, self.longest), self.centroids, max_replicas
        )
        selected = distances <= replica_ratio * distances[:, :1]
        for rank in range(1, nearest_ids.shape[1]):
            for prior_rank in range(rank):
                centroid_distances = np.linalg.norm(
                    self.centroids[nearest_ids[:, rank]]
                    - self.centroids[nearest_ids[:, prior_rank]],
                    axis=1,
                )
                selected[:, rank] &= ~selected[:, prior_rank] | (
                    2 * centroid_distances > distances[:, rank]
                )
        return [
            list_ids[mask].tolist() for list_ids, mask in zip(nearest_ids, selected)
        ]

    def walk(self, query: np.ndarray, ratio: float) -> tuple[np.ndarray, np.ndarray]:
        """Run a best-first search and return the ids and distances of the visited centroids, nearest first.

        The search expands the nearest centroid, then those in the beam, then all within ``ratio`` times the
        minimum distance.
        """
        scaled = query / (np.abs(query).max(initial=0) or 1)
        query_point = np.append(scaled / (np.linalg.norm(scaled) or 1), 0)
        visited = np.zeros(len(self.centroids), bool)
        visited_ids = np.empty(0, np.int64)
        distances = np.empty(0)
        expanded = np.empty(0, bool)
        frontier = np.arange(0, len(visited), len(visited) // _ENTRY_POINTS + 1)
        while len(frontier):
            visited[frontier] = True
            visited_ids = np.concatenate([visited_ids, frontier])
            distances = np.concatenate(
                [
                    distances,
                    np.linalg.norm(self.centroids[frontier] - query_point, axis=1),
                ]
            )
            expanded = np.concatenate([expanded, np.zeros(len(frontier), bool)])
            beam_radius = (
                np.partition(distances, _BEAM_WIDTH)[_BEAM_WIDTH]
                if len(visited_ids) > _BEAM_WIDTH
                else np.inf
            )
            for radius in (
                distances.min(),
                beam_radius,
                ratio * max(distances.min(), 1e-12),
            ):
                to_expand = ~expanded & (distances <= radius)
                expanded |= to_expand
                neighbour_ids = self.links[visited_ids[to_expand]].ravel()
                if len(frontier := np.unique(neighbour_ids[~visited[neighbour_ids]])):
                    break
        order = np.lexsort((visited_ids, distances))
        return visited_ids[order], distances[order]


def _augment_to_unit_sphere(vectors: np.ndarray, longest: float) -> np.ndarray:
    scaled = vectors / longest
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - np.square(scaled).sum(axis=1), 0))]
    )


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (
        np.square(points).sum(axis=1)[:, None]
        - 2 * points @ centroids.T
        + np.square(centroids).sum(axis=1)
    )


def _find_nearest_centroids(
    points: np.ndarray, centroids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of each point's ``k`` nearest centroids, nearest first."""
    k = min(k, len(centroids))
    batch_size = _DISTANCES_PER_BATCH // (len(centroids) + 1) + 1
    indices = np.empty((len(points), k), np.int64)
    distances = np.empty((len(points), k))
    for start in range(0, len(points), batch_size):
        sq_distances = _squared_distances(points[start : start + batch_size], centroids)
        top_k = np.argpartition(sq_distances, k - 1, axis=1)[:, :k]
        sorted_top_k = np.take_along_axis(
            top_k, np.lexsort((top_k, np.take_along_axis(sq_distances, top_k, 1))), 1
        )
        indices[start : start + batch_size] = sorted_top_k
        distances[start : start + batch_size] = np.sqrt(
            np.maximum(np.take_along_axis(sq_distances, sorted_top_k, 1), 0)
        )
    return indices, distances


def _build_balanced_clusters(
    points: np.ndarray, cluster_count: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Recursively split the points into balanced clusters. Consecutive clusters in the result lie close together."""
    if min(cluster_count, len(points)) <= 1 or not np.ptp(points, axis=0).any():
        return [points] if len(points) else []
    branch_count = min(cluster_count, len(points), _BRANCHES)
    leaf_counts = np.diff(np.arange(branch_count + 1) * cluster_count // branch_count)
    labels = _balanced_kmeans(
        points, np.ceil(leaf_counts * len(points) / cluster_count).astype(int), rng
    )
    subtrees = (
        _build_balanced_clusters(points[labels == branch], leaf_counts[branch], rng)
        for branch in range(branch_count)
    )
    return [cluster for subtree in subtrees for cluster in subtree]


def _balanced_kmeans(
    points: np.ndarray, capacities: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Run capacity-constrained k-means. A full cluster's farthest candidates overflow to their next-nearest cluster."""
    centers = points[rng.choice(len(points), len(capacities), replace=False)]
    for _ in range(_KMEANS_ITERATIONS):
        sq_distances = _squared_distances(points, centers)
        free_capacity = capacities.copy()
        labels = np.full(len(points), -1)
        while len(unassigned := np.flatnonzero(labels < 0)):
            nearest_ids = np.where(
                free_capacity > 0, sq_distances[unassigned], np.inf
            ).argmin(axis=1)
            order = np.lexsort((sq_distances[unassigned, nearest_ids], nearest_ids))
            rank_in_cluster = np.arange(len(order)) - np.searchsorted(
                nearest_ids[order], nearest_ids[order]
            )
            accepted = order[rank_in_cluster < free_capacity[nearest_ids[order]]]
            labels[unassigned[accepted]] = nearest_ids[accepted]
            free_capacity -= np.bincount(
                nearest_ids[accepted], minlength=len(free_capacity)
            )
        for cluster in np.unique(labels):
            centers[cluster] = points[labels == cluster].mean(axis=0)
    return labels
