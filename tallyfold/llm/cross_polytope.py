"""Cross-polytope LSH, based on Andoni et al., "Practical and Optimal LSH for Angular Distance" (2015).

Three rounds of random sign flips and a fast Hadamard transform approximate a random rotation. A vector hashes
to the nearest signed axis after rotation, and each table concatenates a few such hashes into a bucket id. Queries
use multi-probe lookup, also checking the buckets of their next-nearest axes.
"""

import numpy as np

_NUM_ROTATIONS = 3


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each column. The column length must be a power of two."""
    width, num_columns = columns.shape
    for stage in range(width.bit_length() - 1):
        halves = columns.reshape(1 << stage, 2, width >> stage + 1, num_columns)
        columns = np.stack(
            [halves[:, 0] + halves[:, 1], halves[:, 0] - halves[:, 1]], axis=1
        )
    return columns.reshape(width, num_columns) * width**-0.5


class CrossPolytopeHash:
    """Hashes vectors of length ``dimensions`` into ``tables`` hash tables, each with at least 2 ** ``bits`` buckets.

    Each table uses one or more full cross-polytopes, plus a partial one with just enough axes for any remaining bits.
    Bucket ids are unique across tables.
    """

    def __init__(self, dimensions: int, tables: int, bits: int, seed: int):
        self.dimensions, self.tables = dimensions, tables
        self.width = 1 << (dimensions - 1).bit_length()
        num_full_polytopes, remaining_bits = divmod(
            max(bits, self.width.bit_length()), self.width.bit_length()
        )
        self._axes = [self.width] * num_full_polytopes + (
            [1 << remaining_bits - 1] if remaining_bits else []
        )
        self.buckets = (
            1 << num_full_polytopes * self.width.bit_length() + remaining_bits
        )
        shape = (tables, len(self._axes), _NUM_ROTATIONS, self.width, 1)
        self._signs = np.random.default_rng(seed).choice(
            np.array([-1, 1], np.float32), shape
        )

    def _directions(self, vectors: np.ndarray) -> np.ndarray:
        # Scale by the largest component first to avoid overflow or underflow when computing the norm.
        scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        columns = np.zeros((self.width, len(vectors)), np.float32)
        columns[: self.dimensions] = scaled.T / np.linalg.norm(scaled, axis=1)
        return columns

    def _nearest_in_table(
        self, directions: np.ndarray, table: int, num_probes: int
    ) -> np.ndarray:
        num_vectors = directions.shape[1]
        buckets = np.full((num_vectors, 1), table)
        scores = np.zeros((num_vectors, 1))
        for num_axes, rotation in zip(self._axes, self._signs[table]):
            rotated = directions
            for signs in rotation:
                rotated = hadamard_transform(rotated * signs)
            axis_scores = np.vstack([rotated[:num_axes], -rotated[:num_axes]]).T
            # Scores are additive across hashes, so the top buckets always extend the top prefixes found so far.
            candidate_scores = (scores[:, :, None] + axis_scores[:, None]).reshape(
                num_vectors, -1
            )
            top_indices = (
                candidate_scores.argmax(axis=1)[:, None]
                if num_probes == 1
                else np.argsort(-candidate_scores, kind="stable")[:, :num_probes]
            )
            prefix_indices, axis_indices = np.divmod(top_indices, 2 * num_axes)
            buckets = (
                np.take_along_axis(buckets, prefix_indices, axis=1) * 2 * num_axes
                + axis_indices
            )
            scores = np.take_along_axis(candidate_scores, top_indices, axis=1)
        return buckets

    def nearest_buckets(self, vectors: np.ndarray, num_probes: int) -> np.ndarray:
        """Return the ``num_probes`` nearest buckets per vector and table in order, starting with the vector's own."""
        directions = self._directions(vectors)
        return np.stack(
            [
                self._nearest_in_table(directions, table, num_probes)
                for table in range(self.tables)
            ],
            axis=1,
        )
