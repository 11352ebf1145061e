"""Exact nearest-neighbour search in an integer codebook, using Orchard's algorithm (1991).

Each entry has a list of the other entries, sorted by distance. For each point, the search scans
the list of the best entry so far, and restarts on a candidate's list whenever that candidate is
better. An entry more than twice as far from the best entry as the point is cannot be nearer, so
the scan stops there. Visited entries are tracked so that no distance is computed twice. Each step
is vectorized across all points.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Points are batched so that the visited mask (one cell per point and entry) fits in the CPU cache.
_MAX_MASK_CELLS = 1 << 18


@dataclass(frozen=True)
class NearestEntries:
    """Each point's nearest entry, squared distance and distance evaluation count (``measured``)."""

    entries: np.ndarray
    distances: np.ndarray
    measured: np.ndarray


@dataclass(frozen=True)
class Codebook:
    """The ``entries``, their ``neighbours`` (nearest first) and squared distances (``gaps``)."""

    entries: np.ndarray
    neighbours: np.ndarray
    gaps: np.ndarray

    @classmethod
    def of(cls, entries: np.ndarray) -> Codebook:
        """Build a searchable codebook from one or more entries, given as rows."""
        exact_entries = entries.astype(select_exact_dtype(entries))
        distances = np.array(
            [_squared_norms(exact_entries - entry) for entry in exact_entries]
        )
        np.fill_diagonal(distances, -1)
        neighbours = np.argsort(distances, axis=1, kind="stable")[:, 1:]
        return cls(
            entries,
            neighbours.copy(),
            np.take_along_axis(distances, neighbours, axis=1),
        )

    def nearest(self, points: np.ndarray) -> NearestEntries:
        """Find the nearest entry for each row of ``points``, breaking ties by lowest index."""
        batch_size = max(_MAX_MASK_CELLS // len(self.entries), 1)
        batches = np.split(points, range(batch_size, len(points), batch_size))
        return NearestEntries(*map(np.concatenate, zip(*map(self._walk, batches))))

    def _walk(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        dtype = select_exact_dtype(points, self.entries)
        points = points.astype(dtype)
        entries = self.entries.astype(dtype)
        num_entries = len(entries)
        num_neighbours = len(entries) - 1
        best = self._first_guess(points)
        distances = _squared_norms(points - entries.take(best, axis=0))
        visited = np.zeros(len(points) * num_entries, bool)
        active = np.arange(len(points))
        visited[active * num_entries + best] = True

        # Each active point has a cursor into the flattened neighbour lists.
        active, cursors = (
            (active, best * num_neighbours)
            if num_neighbours
            else (active[:0], best[:0])
        )
        while len(active):
            within_bound = self.gaps.take(cursors) <= 4 * distances.take(active)
            active = active[within_bound]
            cursors = cursors[within_bound]
            candidates = self.neighbours.take(cursors)
            mask_indices = active * num_entries + candidates
            unvisited = np.flatnonzero(~visited.take(mask_indices))
            visited[mask_indices] = True

            queries = active.take(unvisited)
            candidates = candidates.take(unvisited)
            new_distances = _squared_norms(
                points.take(queries, axis=0) - entries.take(candidates, axis=0)
            )
            improved = np.flatnonzero(
                new_distances
                < distances.take(queries) + (candidates < best.take(queries))
            )
            best[queries[improved]], distances[queries[improved]] = (
                candidates[improved],
                new_distances[improved],
            )

            cursors += 1
            has_next = cursors % num_neighbours > 0
            cursors[unvisited[improved]], has_next[unvisited[improved]] = (
                candidates[improved] * num_neighbours,
                True,
            )
            active = active[has_next]
            cursors = cursors[has_next]
        return best, distances, visited.reshape(-1, num_entries).sum(axis=1)

    def _first_guess(self, points: np.ndarray) -> np.ndarray:
        """Return each point's closest entry along the codebook's highest-variance axis."""
        axis = self.entries.var(axis=0).argmax()
        order = np.argsort(self.entries[:, axis], kind="stable")
        coords = self.entries[order, axis].astype(float)
        return order[
            np.searchsorted(
                (coords[1:] + coords[:-1]) / 2, points[:, axis].astype(float)
            )
        ]


def select_exact_dtype(*matrices: np.ndarray) -> type:
    """Return int64 if four times any squared distance between rows fits, otherwise ``object``."""
    max_abs = max(
        max(int(matrix.max(initial=0)), -int(matrix.min(initial=0)))
        for matrix in matrices
    )
    return np.int64 if 16 * max_abs**2 * matrices[0].shape[-1] < 2**63 else object


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)
