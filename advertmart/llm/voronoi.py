"""Spherical Voronoi partitioning of vectors, and the inner product bounds used for pruning.

Vectors are compared by angular distance, which satisfies the triangle inequality: a vector at
angle a from a pivot is at least a - r from every vector in that pivot's cell of radius r.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from advertmart.llm import arrays

# Well above the floating-point error of an angle, so that bounds are always conservative.
_TOLERANCE = 1e-5


def to_padded_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert integer lists to a matrix, zero-padding the shorter rows."""
    lengths = np.asarray(pc.list_value_length(vectors))
    matrix = np.zeros((len(lengths), lengths.max(initial=0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = np.asarray(
        pc.list_flatten(vectors)
    )
    return matrix


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the inner product of each row of ``a`` with each row of ``b``."""
    dim = min(a.shape[1], b.shape[1])
    return a[:, :dim] @ b[:, :dim].T


def norms(vectors: np.ndarray) -> np.ndarray:
    return np.linalg.norm(vectors.astype(float), axis=1)


def normalise_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise integer rows. Zero rows stay zero; any other has a norm of at least 1."""
    return vectors / np.maximum(norms(vectors), 1)[:, None]


def angles(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the angle from each vector to each pivot. A zero vector is orthogonal to them all."""
    return np.arccos(np.clip(inner_products(normalise_rows(vectors), pivots), -1, 1))


def cosine_upper_bound(pivot_angles: np.ndarray, radii: np.ndarray) -> np.ndarray:
    """Return an upper bound on cosine similarity within each cell, given the angle to its pivot."""
    return np.cos(np.maximum(pivot_angles - radii, 0)) + _TOLERANCE


@dataclass(frozen=True)
class DataCells:
    """Per-cell statistics: radius, minimum and maximum norm, and a few samples (``witnesses``)."""

    radii: np.ndarray
    shortest: np.ndarray
    longest: np.ndarray
    witness_ids: np.ndarray
    witnesses: np.ndarray

    def floors(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> np.ndarray:
        """Return a lower bound on each normalised query's k-th best score, excluding itself."""
        scores = inner_products(
            normalise_rows(queries), self.witnesses
        ) - _TOLERANCE * norms(self.witnesses)
        scores[query_ids[:, None] == self.witness_ids] = -np.inf
        scores[norms(queries) == 0] = -np.inf
        padded = np.pad(scores, ((0, 0), (k, 0)), constant_values=-np.inf)
        return np.partition(padded, -k, axis=1)[:, -k]

    def ceilings(self, pivot_angles: np.ndarray) -> np.ndarray:
        """Return an upper bound on each normalised query's score within each cell."""
        max_cosine = cosine_upper_bound(pivot_angles, self.radii)
        return np.maximum(max_cosine * self.shortest, max_cosine * self.longest)


@dataclass(frozen=True)
class QueryGroups:
    """Queries ordered by cell, with nearby cells adjacent, and split into groups of ``size`` slots.

    Cell ``c`` occupies ``counts[c]`` slots from offset ``starts[c]``. Its queries lie within
    ``radii[c]`` of its pivot, and scores below ``floors[c]`` can be pruned for all of them.
    """

    counts: np.ndarray
    starts: np.ndarray
    radii: np.ndarray
    floors: np.ndarray
    size: int

    def group_of(self, cells: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        return (self.starts[cells] + hashes % self.counts[cells]) // self.size

    def needing(
        self, vectors: np.ndarray, pivot_angles: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (vector, group) indices where the vector is a top-k candidate for the group."""
        is_candidate = (
            cosine_upper_bound(pivot_angles, self.radii) * norms(vectors)[:, None]
            >= self.floors
        )
        group_mask = np.zeros((len(vectors), -(-self.counts.sum() // self.size)), bool)
        for cell in np.flatnonzero(self.counts):
            first = self.starts[cell]
            last = self.starts[cell] + self.counts[cell] - 1
            group_mask[:, first // self.size : last // self.size + 1] |= is_candidate[
                :, [cell]
            ]
        return np.nonzero(group_mask)


def compute_cell_offsets(pivots: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return each cell's start offset, with cells ordered by a greedy nearest-neighbour tour."""
    similarity = inner_products(pivots, pivots)
    tour = [0]
    while len(tour) < len(pivots):
        similarity[:, tour[-1]] = -np.inf
        tour.append(similarity[tour[-1]].argmax())
    return arrays.lengths_to_offsets(counts[tour])[np.argsort(tour)]


def choose_pivots(
    sample: np.ndarray, max_pivots: int, iterations: int = 5
) -> np.ndarray:
    """Choose up to ``max_pivots`` by farthest-point sampling and refine with spherical k-means."""
    points = normalise_rows(sample[sample.any(axis=1)])
    if not len(points):
        return np.ones((1, 1))
    seeds = []
    max_similarity = np.full(len(points), -1.0)
    while len(seeds) < max_pivots and max_similarity.min() < 1 - _TOLERANCE:
        seeds.append(points[max_similarity.argmin()])
        max_similarity = np.maximum(max_similarity, points @ seeds[-1])
    pivots = np.array(seeds)
    for _ in range(iterations):
        sums = _TOLERANCE * pivots
        np.add.at(sums, inner_products(points, pivots).argmax(axis=1), points)
        pivots = sums / norms(sums)[:, None]
    return pivots
