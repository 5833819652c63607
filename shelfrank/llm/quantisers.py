"""Coarse and residual codebooks for an IVF-PQ index (Jegou, Douze and Schmid, 2011)."""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np

CODES = 256
_DIMENSIONS_PER_CODE = 4
_MAX_SUBSPACES = 32
_LLOYD_STEPS = 8


@dataclass(frozen=True)
class ProductCodebook:
    """Product quantisation codebook. A vector is encoded as the index of its nearest centroid in each subspace."""

    centroids: tuple[np.ndarray, ...]

    @classmethod
    def fit(cls, sample: np.ndarray, n_subspaces: int, n_centroids: int) -> Self:
        """Run k-means with up to ``n_centroids`` centroids in each subspace."""
        return cls(
            tuple(
                _k_means(part, n_centroids)
                for part in np.array_split(sample, n_subspaces, axis=1)
            )
        )

    def tables(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Return one table per subspace with the squared distance from every vector to every centroid."""
        parts = np.array_split(vectors, len(self.centroids), axis=1)
        return [
            _squared_distances(part, centroids)
            for part, centroids in zip(parts, self.centroids, strict=True)
        ]

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Encode each vector as a row of centroid indices, one byte per subspace."""
        return np.stack(
            [table.argmin(axis=1) for table in self.tables(vectors)], axis=1
        ).astype(np.uint8)

    def decode(self, codes: np.ndarray) -> np.ndarray:
        """Reconstruct approximate vectors from their codes."""
        return np.hstack(
            [
                centroids[code]
                for centroids, code in zip(self.centroids, codes.T, strict=True)
            ]
        )

    def cells_near(
        self, vectors: np.ndarray, reach: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return row indices and cell codes for all vector-cell pairs that may be within distance ``reach``."""
        rows = np.arange(len(vectors))
        lower_bounds = np.zeros(len(vectors))
        codes = np.empty((len(vectors), 0), np.uint8)
        for table, centroids in zip(self.tables(vectors), self.centroids, strict=True):
            # Lower bound: a cell lies beyond the hyperplane midway between its centroid and the vector's nearest one.
            centroid_distances = _squared_distances(centroids, centroids)[
                table.argmin(axis=1)
            ]
            plane_distances = (
                table - table.min(axis=1, keepdims=True)
            ) ** 2 / np.maximum(4 * centroid_distances, 1e-12)
            prefix_idx, code = np.nonzero(
                lower_bounds[:, None] + plane_distances[rows] <= reach**2
            )
            rows = rows[prefix_idx]
            codes = np.column_stack([codes[prefix_idx], code.astype(np.uint8)])
            lower_bounds = lower_bounds[prefix_idx] + plane_distances[rows, code]
        return rows, codes


@dataclass(frozen=True)
class Quantiser:
    """IVF-PQ quantiser: a coarse codebook assigns cells, and a second encodes residuals from the cell centroids."""

    width: int
    coarse: ProductCodebook
    residual: ProductCodebook

    @classmethod
    def fit(cls, sample: np.ndarray, cells: int) -> Self:
        """Train both codebooks. The coarse one is also a product codebook, so a bounded sample supports any cell count."""
        sample, n_dims = sample.astype(np.float32), sample.shape[1]
        n_coarse_subspaces = min(n_dims, max(1, math.ceil(math.log(cells, CODES))))
        coarse = ProductCodebook.fit(
            sample,
            n_coarse_subspaces,
            min(CODES, math.ceil(cells ** (1 / n_coarse_subspaces))),
        )
        n_subspaces = min(_MAX_SUBSPACES, math.ceil(n_dims / _DIMENSIONS_PER_CODE))
        return cls(
            n_dims,
            coarse,
            ProductCodebook.fit(
                sample - coarse.decode(coarse.encode(sample)), n_subspaces, CODES
            ),
        )


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    distances = points @ (-2 * centroids.T)
    distances += (centroids**2).sum(axis=1)
    distances += (points**2).sum(axis=1, keepdims=True)
    return distances


def _k_means(points: np.ndarray, n_centroids: int) -> np.ndarray:
    centroids = np.random.default_rng(0).permutation(np.unique(points, axis=0))[
        :n_centroids
    ]
    for _ in range(_LLOYD_STEPS):
        assignments = _squared_distances(points, centroids).argmin(axis=1)
        sums = np.zeros_like(centroids)
        counts = np.bincount(assignments, minlength=len(centroids))[:, None]
        np.add.at(sums, assignments, points)
        centroids = np.where(
            counts > 0, sums / np.maximum(counts, 1), centroids
        ).astype(points.dtype)
    return centroids
