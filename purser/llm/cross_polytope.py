"""Cross-polytope locality-sensitive hashing (LSH) for angular distance (Andoni et al., 2015).

Three rounds of random sign flips and Hadamard transforms approximate a random rotation. A unit
vector hashes to the nearest signed axis after the rotation, and a bucket id combines one or more
such hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_ROUNDS = 3


def hadamard(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal fast Walsh-Hadamard transform to columns of power-of-2 length."""
    length, n_columns = columns.shape
    for level in range(length.bit_length() - 1):
        pairs = columns.reshape(length >> level + 1, 2, n_columns << level)
        columns = np.empty_like(pairs)
        np.add(pairs[:, 0], pairs[:, 1], out=columns[:, 0])
        np.subtract(pairs[:, 0], pairs[:, 1], out=columns[:, 1])
    return columns.reshape(length, n_columns) / length**0.5


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each row's top ``k`` scores, descending; lower indices win ties."""
    if k == 1:
        return scores.argmax(axis=1, keepdims=True)
    return np.argsort(-scores, axis=1, kind="stable")[:, :k]


@dataclass(frozen=True)
class CrossPolytopeHash:
    """A family of ``n_tables`` independent hash functions, each with ``2 ** n_bits`` buckets.

    ``dimension`` must be a power of 2. A full polytope contributes ``log2(dimension) + 1`` bits,
    and the last polytope of a table uses only as many axes as needed to reach ``n_bits``.
    """

    dimension: int
    n_tables: int
    n_bits: int
    seed: int

    def _nearness(
        self, unit_vectors: np.ndarray, table_id: int
    ) -> Iterator[np.ndarray]:
        """Yield the inner products of all vectors and vertices for each polytope of a table."""
        rng = np.random.default_rng([self.seed, table_id])
        for remaining_bits in range(self.n_bits, 0, -self.dimension.bit_length()):
            rotated = unit_vectors
            for signs in rng.choice(np.float32([-1, 1]), (_ROUNDS, self.dimension, 1)):
                rotated = hadamard(signs * rotated)
            projections = rotated[: 2 ** (remaining_bits - 1)].T
            yield np.hstack([projections, -projections])

    def buckets(
        self, vectors: np.ndarray, table_id: int, n_probes: int = 1
    ) -> np.ndarray:
        """Return each vector's multi-probe buckets in a table, starting with its own bucket.

        Buckets are ranked by the sum of the vector's inner products with their vertices. A zero
        vector is equidistant from all vertices and is hashed as an all-ones vector.
        """
        max_abs = np.abs(vectors).max(axis=1, keepdims=True)
        scaled = np.divide(
            vectors, max_abs, out=np.ones_like(vectors), where=max_abs > 0
        )
        unit_vectors = np.ascontiguousarray(
            scaled.T / np.linalg.norm(scaled, axis=1), np.float32
        )
        buckets, scores = np.zeros((len(vectors), 1), np.int64), np.zeros(
            (len(vectors), 1)
        )
        for similarities in self._nearness(unit_vectors, table_id):
            vertices = _top_k_indices(similarities, n_probes)
            # Pairing the i-th best bucket with the j-th best vertex ranks no better than i * j.
            ranks = (np.arange(1, arr.shape[1] + 1) for arr in (buckets, vertices))
            bucket_idx, vertex_idx = np.nonzero(np.outer(*ranks) <= n_probes)
            scores = (
                scores[:, bucket_idx]
                + np.take_along_axis(similarities, vertices, axis=1)[:, vertex_idx]
            )
            buckets = (
                buckets[:, bucket_idx] * similarities.shape[1] + vertices[:, vertex_idx]
            )
            top_idx = _top_k_indices(scores, n_probes)
            buckets, scores = (
                np.take_along_axis(arr, top_idx, axis=1) for arr in (buckets, scores)
            )
        return buckets
