"""Product quantization with two subvectors, and nearest-first traversal of the resulting cells."""

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np

KMEANS_PASSES = 15
_CHUNK_ROWS = 2048


class Codebooks:
    """One codebook of ``size`` centroids per subvector, fitted to ``sample`` with k-means.

    A *cell* is a pair of centroids, one from each codebook, with ID ``first * size + second``.
    """

    def __init__(self, sample: np.ndarray, size: int, seed: int):
        self.size = size
        rng = np.random.default_rng(seed)
        self._centroids = [
            _fit_kmeans(points, size, rng) for points in _split_subvectors(sample)
        ]

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return the ID of the nearest cell for each vector."""
        first, second = map(
            _nearest_centroids, _split_subvectors(vectors), self._centroids
        )
        return first * self.size + second

    def half_distances(self, vector: np.ndarray) -> list[np.ndarray]:
        """Return the squared distances from each subvector to the centroids in its codebook."""
        pairs = zip(_split_subvectors(vector), self._centroids)
        return [
            np.square(centroids - subvector).sum(axis=1)
            for subvector, centroids in pairs
        ]

    def traverse(self, vector: np.ndarray) -> Iterator[int]:
        """Yield cell IDs by increasing total distance, using the multi-sequence algorithm.

        With both codebooks sorted by distance, the matrix of total distances is non-decreasing
        along every row and column, so the heap only needs the next cell of each active row.
        """
        distances = self.half_distances(vector)
        row_ids, column_ids = (
            np.argsort(dists, kind="stable").tolist() for dists in distances
        )
        row_dists, column_dists = (np.sort(dists).tolist() for dists in distances)
        heap = [(row_dists[0] + column_dists[0], 0, 0)]
        while heap:
            _, row, column = heappop(heap)
            yield row_ids[row] * self.size + column_ids[column]
            if column + 1 < self.size:
                heappush(
                    heap, (row_dists[row] + column_dists[column + 1], row, column + 1)
                )
            if column == 0 and row + 1 < self.size:
                heappush(heap, (row_dists[row + 1] + column_dists[0], row + 1, 0))


def _split_subvectors(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(vectors, 2, axis=-1)


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_norms = np.square(centroids).sum(axis=1) / 2
    chunks = np.split(points, range(_CHUNK_ROWS, len(points), _CHUNK_ROWS))
    return np.concatenate(
        [(half_norms - chunk @ centroids.T).argmin(axis=1) for chunk in chunks]
    )


def _fit_kmeans(points: np.ndarray, size: int, rng: np.random.Generator) -> np.ndarray:
    unique_points = np.unique(points, axis=0)
    centroids = rng.choice(unique_points, size, replace=len(unique_points) < size)
    for _ in range(KMEANS_PASSES):
        labels = _nearest_centroids(points, centroids)
        sums = np.zeros_like(centroids)
        counts = np.bincount(labels, minlength=size)[:, None]
        np.add.at(sums, labels, points)
        centroids = np.where(counts > 0, sums / np.maximum(counts, 1), centroids)
    return centroids
