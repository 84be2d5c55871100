"""The coarse quantiser shared by an index and its queries: a random rotation and list centroids."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

from geopanel.llm.matrices import as_matrix

_SEED = 7
_KMEANS_ITERATIONS = 10
# Limits the size of the vector-to-centroid similarity matrix.
ROW_BATCH_SIZE = 1_024


@dataclass(frozen=True)
class CoarseQuantiser:
    """A ``rotation`` matrix and unit-length ``centroids`` in the rotated space."""

    rotation: np.ndarray
    centroids: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_lists: int) -> Self:
        """Generate a random rotation and fit up to ``n_lists`` centroids with spherical k-means."""
        rng = np.random.default_rng(_SEED)
        rotation = np.linalg.qr(rng.standard_normal((sample.shape[1],) * 2)).Q
        directions = cls(rotation, rotation[:1]).directions(sample)
        # Deduplicate first so that a frequently repeated vector cannot seed multiple lists.
        initial_centroids = rng.permutation(np.unique(directions, axis=0))[:n_lists]
        quantiser = cls(
            rotation,
            (
                initial_centroids
                if len(initial_centroids)
                else rotation[:1].astype(np.float32)
            ),
        )
        for _ in range(_KMEANS_ITERATIONS):
            sums = np.zeros_like(quantiser.centroids)
            np.add.at(sums, quantiser.nearest_list(directions), directions)
            lengths = np.linalg.norm(sums, axis=1, keepdims=True)
            centroids = np.divide(
                sums, lengths, out=quantiser.centroids.copy(), where=lengths > 0
            )
            quantiser = cls(rotation, centroids)
        return quantiser

    @property
    def n_dimensions(self) -> int:
        """The dimensionality of the vectors."""
        return len(self.rotation)

    def directions(self, vectors: np.ndarray) -> np.ndarray:
        """Normalise the vectors to unit length, rotate them and cast to float32."""
        return (vectors / norms(vectors)[:, None] @ self.rotation).astype(np.float32)

    def nearest_list(self, directions: np.ndarray) -> np.ndarray:
        """Return the list id of the nearest centroid for each rotated unit vector."""
        batches = np.array_split(directions, len(directions) // ROW_BATCH_SIZE + 1)
        return np.concatenate(
            [(batch @ self.centroids.T).argmax(axis=1) for batch in batches]
        )

    def probe_order(self, vectors: np.ndarray) -> np.ndarray:
        """Return all list ids for each vector, ordered from nearest to farthest centroid."""
        return np.argsort(
            -self.directions(vectors) @ self.centroids.T, axis=1, stable=True
        )


def norms(vectors: np.ndarray) -> np.ndarray:
    """Compute row-wise L2 norms without overflow, clamped to a tiny positive minimum."""
    return np.maximum(np.hypot.reduce(vectors, axis=1, initial=0), np.finfo(float).tiny)


def as_doubles(vectors: pa.Array | pa.ChunkedArray, n_dimensions: int) -> np.ndarray:
    """Convert Arrow vectors to a float64 matrix with one row per vector."""
    return as_matrix(vectors, n_dimensions).astype(float, copy=False)
