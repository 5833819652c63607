"""Dense clusters: large groups of vectors so close to one centre that every pair meets the similarity threshold."""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np

NO_CLUSTER = -1
# Minimum number of sampled vectors needed to detect a dense cluster. It also bounds the number of centres.
MIN_CLUSTER_SAMPLES = 8

# Exceeds the rounding error in the cosine similarity of single-precision vectors.
_ROUNDING_MARGIN = 1e-6


@dataclass(frozen=True)
class DenseClusters:
    """Unit-length ``centres`` and the maximum ``angle`` between matching vectors. Results are exact for any centres."""

    centres: np.ndarray
    angle: float

    @classmethod
    def find(cls, sample: np.ndarray, threshold: float, least: float) -> Self:
        """Find clusters of at least ``least`` sampled unit vectors whose similarity to a seed meets ``threshold``."""
        centres = []
        unassigned = np.ones(len(sample), bool)
        # The sample is in random order, so a few seeds are enough to find every large cluster.
        for seed in range(0, len(sample), MIN_CLUSTER_SAMPLES):
            neighbours = (
                np.flatnonzero(unassigned & (sample @ sample[seed] >= threshold))
                if unassigned[seed]
                else []
            )
            if (
                len(neighbours) >= max(least, MIN_CLUSTER_SAMPLES)
                and (total := sample[neighbours].sum(axis=0)).any()
            ):
                centres.append(total / np.linalg.norm(total))
                unassigned[neighbours] = False
        return cls(
            np.reshape(centres, (-1, sample.shape[1])),
            math.acos(np.clip(threshold, -1, 1)),
        )

    def __len__(self) -> int:
        return len(self.centres)

    def of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a cluster whose centre is within half of ``angle``, or to ``NO_CLUSTER``."""
        in_cluster = (
            vectors @ self.centres.T >= math.cos(self.angle / 2) + _ROUNDING_MARGIN
        )
        return np.where(in_cluster, np.arange(len(self)), NO_CLUSTER).max(
            axis=1, initial=NO_CLUSTER
        )

    def near(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return (row, cluster) indices for every cluster in which a vector may have a match, including its own."""
        return np.nonzero(
            vectors @ self.centres.T
            >= math.cos(min(1.5 * self.angle, math.pi)) - _ROUNDING_MARGIN
        )

    def thinned(self, sample: np.ndarray) -> np.ndarray:
        """Downsample each dense cluster to its centre, so that it does not attract too many centroids."""
        return np.vstack([sample[self.of(sample) == NO_CLUSTER], self.centres])
