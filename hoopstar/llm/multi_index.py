"""Inverted multi-index codebooks (Babenko and Lempitsky, 2012) for inner product search."""

import heapq
from collections.abc import Iterator

import numpy as np

_KMEANS_ITERATIONS = 12


class MultiIndex:
    """One codebook per half of the dimensions. A *cell* is a pair of centroids, one from each."""

    def __init__(self, sample: np.ndarray, centroids: int):
        self.dimensions = sample.shape[1]
        self.side = min(centroids, len(sample))
        self.codebooks = [_fit_kmeans(half, self.side) for half in self._halves(sample)]

    def _halves(self, vectors: np.ndarray) -> list[np.ndarray]:
        return np.split(vectors, [self.dimensions // 2], axis=-1)

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's cell id, determined by the nearest centroid for each half."""
        first_codes, second_codes = map(
            _find_nearest_centroids, self._halves(vectors), self.codebooks
        )
        return first_codes * self.side + second_codes

    def _distances(self, query: np.ndarray) -> list[np.ndarray]:
        """Return negated query-centroid inner products per half. A cell's distance sums the two."""
        return [
            -(codebook @ half)
            for half, codebook in zip(self._halves(query), self.codebooks)
        ]

    def traverse(self, query: np.ndarray) -> Iterator[int]:
        """Yield cells nearest first, using a heap as the frontier over two sorted distance lists."""
        distances = self._distances(query)
        row_order, column_order = (
            np.argsort(half, kind="stable").tolist() for half in distances
        )
        row_dists, column_dists = (np.sort(half).tolist() for half in distances)
        frontier = [(row_dists[0] + column_dists[0], 0, 0)]
        while frontier:
            _, row, column = heapq.heappop(frontier)
            yield row_order[row] * self.side + column_order[column]
            if column + 1 < self.side:
                heapq.heappush(
                    frontier,
                    (row_dists[row] + column_dists[column + 1], row, column + 1),
                )
            if column == 0 and row + 1 < self.side:
                heapq.heappush(
                    frontier, (row_dists[row + 1] + column_dists[0], row + 1, 0)
                )

    def probe(
        self, query: np.ndarray, cell_sizes: list[int], entries: int
    ) -> list[int]:
        """Select the nearest non-empty cells until they hold more than ``entries`` vectors."""
        selected_cells = []
        for cell in self.traverse(query):
            if cell_sizes[cell]:
                selected_cells.append(cell)
                entries -= cell_sizes[cell]
                if entries < 0:
                    break
        return selected_cells


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmin((centroids**2).sum(axis=1) - 2 * points @ centroids.T, axis=1)


def _fit_kmeans(points: np.ndarray, n_clusters: int) -> np.ndarray:
    """Run Lloyd's algorithm, initialised from the first points with distinct random projections."""
    direction = np.random.default_rng(0).normal(size=points.shape[1])
    _, unique_indices = np.unique((points * direction).sum(axis=1), return_index=True)
    centroids = points[np.resize(np.sort(unique_indices), n_clusters)]
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _find_nearest_centroids(points, centroids)
        for cluster_id in np.unique(assignments):
            centroids[cluster_id] = points[assignments == cluster_id].mean(axis=0)
    return centroids
