"""Cross-polytope locality-sensitive hashing (Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, NIPS 2015).

Each hash function applies a pseudo-random rotation to a vector and returns the nearest signed axis. The result depends
only on the direction from the centre, so it equals the hash of the corresponding unit vector. Each table concatenates
several such hashes into a bucket ID.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Three rounds of random sign flips and a Hadamard transform approximate a uniformly random rotation.
ROTATION_ROUNDS = 3


def hadamard(matrix: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each length-n column in O(n log n). n must be a power of 2."""
    num_rows, num_cols = matrix.shape
    for level in range(num_rows.bit_length() - 1):
        halves = matrix.reshape(num_rows >> (level + 1), 2, num_cols << level)
        matrix = np.stack(
            [halves[:, 0] + halves[:, 1], halves[:, 0] - halves[:, 1]], axis=1
        )
    return matrix.reshape(num_rows, num_cols) / np.sqrt(num_rows)


@dataclass(frozen=True)
class CrossPolytopeHash:
    """LSH with ``tables`` hash tables of ``2 ** bits`` buckets each. ``dimension`` must be a power of two.

    Bucket IDs are unique across tables, so an ID also identifies its table. ``centre`` is subtracted from
    each vector before hashing.
    """

    dimension: int
    tables: int
    bits: int
    seed: int = 0
    centre: tuple[float, ...] | float = 0.0

    def probes(self, vectors: np.ndarray, count: int) -> np.ndarray:
        """Return the ``count`` nearest buckets to probe per vector and table, starting with the vector's own bucket."""
        vectors = vectors - np.asarray(self.centre)
        probes_by_table = []
        for table_idx in range(self.tables):
            buckets = np.full((len(vectors), 1), table_idx)
            scores = np.zeros((len(vectors), 1))
            for projections in self._projections(vectors, table_idx):
                top_axes = _top_k_indices(projections, count)
                # Prune candidates: the i-th best bucket prefix combined with the j-th best axis ranks i * j at best.
                ranks = np.arange(1, buckets.shape[1] + 1), np.arange(
                    1, top_axes.shape[1] + 1
                )
                prefix_idx, axis_idx = np.nonzero(np.multiply.outer(*ranks) <= count)
                candidate_scores = (
                    scores[:, prefix_idx]
                    + np.take_along_axis(projections, top_axes, axis=1)[:, axis_idx]
                )
                top_candidates = _top_k_indices(candidate_scores, count)
                buckets = np.take_along_axis(
                    buckets[:, prefix_idx] * projections.shape[1]
                    + top_axes[:, axis_idx],
                    top_candidates,
                    axis=1,
                )
                scores = np.take_along_axis(candidate_scores, top_candidates, axis=1)
            probes_by_table.append(buckets)
        return np.stack(probes_by_table, axis=1)

    def _projections(self, vectors: np.ndarray, table_idx: int) -> Iterator[np.ndarray]:
        """Yield the projections onto the signed axes for each hash in the table. The last hash may use fewer axes."""
        rng = np.random.RandomState([self.seed, table_idx])
        bits_per_hash = self.dimension.bit_length()
        for bits_used in range(0, self.bits, bits_per_hash):
            rotated = vectors.T
            for signs in rng.choice([-1.0, 1.0], (ROTATION_ROUNDS, self.dimension, 1)):
                rotated = hadamard(rotated * signs)
            projections = rotated[
                : 2 ** (min(bits_per_hash, self.bits - bits_used) - 1)
            ].T
            yield np.hstack([projections, -projections])


def _top_k_indices(scores: np.ndarray, count: int) -> np.ndarray:
    """Return the indices of the top ``count`` scores in each row, highest score first."""
    if count == 1:
        return scores.argmax(axis=1, keepdims=True)
    return np.argsort(-scores, axis=1, kind="stable")[:, :count]
