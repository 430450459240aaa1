"""LSH tables with Gaussian projections (Datar et al., 2004) and multi-probe ordering (Lv et al., 2007).

Each table quantizes several projections of a unit vector into fixed-width slots, and the tuple of slots is the bucket.
A neighbour outside the query's bucket most likely lies across the slot boundaries closest to the query.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass
from functools import cache, lru_cache

import numpy as np

PROBES_PER_TABLE = 128


@dataclass(frozen=True)
class HashTables:
    """A set of ``tables`` independent LSH tables, each with ``projections`` projections and the given slot ``width``."""

    tables: int
    projections: int
    width: float
    seed: int

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket key of each unit vector (row) in each table (column)."""
        return self._keys(np.floor(self._positions(vectors)))

    def probes(self, vectors: np.ndarray, num_probes: int) -> np.ndarray:
        """Return up to ``num_probes`` bucket keys per unit vector (row), most likely to contain a neighbour first.

        A bucket's score is the sum of squared distances to the slot boundaries crossed to reach it, which is
        proportional to its negative log-likelihood. Buckets are ranked across all tables.
        """
        positions = self._positions(vectors)
        slots = np.floor(positions)
        boundary_distances = np.concatenate(
            [positions - slots, slots + 1 - positions], axis=2
        )
        boundary_order = boundary_distances.argsort(axis=2)
        coefficients = _generate_key_coefficients(self)[:, 1:]
        perturbations = _generate_perturbations(self.projections)
        scores = (
            np.take_along_axis(boundary_distances, boundary_order, 2) ** 2
            @ perturbations
        )
        key_deltas = (
            np.take_along_axis(
                np.hstack([-coefficients, coefficients])[None], boundary_order, 2
            )
            @ perturbations
        )
        keys = (self._keys(slots)[:, :, None] + key_deltas.astype(np.int64)).reshape(
            len(vectors), -1
        )
        return np.take_along_axis(
            keys, scores.reshape(keys.shape).argsort(axis=1)[:, :num_probes], 1
        )

    def _positions(self, vectors: np.ndarray) -> np.ndarray:
        directions, offsets = _generate_projections(self, vectors.shape[1])
        return (vectors @ directions / self.width + offsets).reshape(
            len(vectors), self.tables, self.projections
        )

    def _keys(self, slots: np.ndarray) -> np.ndarray:
        """Compute bucket keys as a linear function of the slots, so crossing a boundary adds a constant."""
        coefficients = _generate_key_coefficients(self).astype(np.int64)
        return coefficients[:, 0] + np.einsum(
            "...tp,tp->...t", slots.astype(np.int64), coefficients[:, 1:]
        )


@lru_cache(maxsize=16)
def _generate_projections(
    tables: HashTables, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng([tables.seed, dimensions])
    total_projections = tables.tables * tables.projections
    return rng.standard_normal((dimensions, total_projections)), rng.random(
        total_projections
    )


@lru_cache(maxsize=16)
def _generate_key_coefficients(tables: HashTables) -> np.ndarray:
    """Generate each table's offset followed by one coefficient per projection, small enough to sum exactly as doubles."""
    shape = (tables.tables, 1 + tables.projections)
    return (
        np.random.default_rng(tables.seed).integers(1 << 46, size=shape).astype(float)
    )


@cache
def _generate_perturbations(projections: int) -> np.ndarray:
    """Return the perturbation sets with the lowest expected scores, as a boundary (nearest first) by probe matrix.

    Each set has two costlier successors (shift its last boundary, or expand by the next), so a heap yields them in order.
    A projection's two boundaries have mirrored positions in the list, and no probe crosses both.
    """
    num_boundaries = 2 * projections
    costs = (np.arange(1, num_boundaries + 1) / (num_boundaries + 1)) ** 2
    selected, heap = [()], [(costs[0], (0,))]
    while heap and len(selected) < PROBES_PER_TABLE:
        _, perturbation = heapq.heappop(heap)
        if not any(
            num_boundaries - 1 - boundary in perturbation for boundary in perturbation
        ):
            selected.append(perturbation)
        if perturbation[-1] + 1 < num_boundaries:
            for successor in (
                (*perturbation[:-1], perturbation[-1] + 1),
                (*perturbation, perturbation[-1] + 1),
            ):
                heapq.heappush(heap, (costs[list(successor)].sum(), successor))
    return np.array(
        [
            [boundary in perturbation for perturbation in selected]
            for boundary in range(num_boundaries)
        ],
        float,
    )
