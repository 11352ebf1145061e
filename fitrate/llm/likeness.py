"""Order vectors so that similar ones are adjacent, which tightens bounds on contiguous ranges.

A few of the vectors serve as *landmarks*. They are ordered by a greedy nearest-neighbour traversal,
and each vector's sort key is the index of its nearest landmark. The ordering affects only
performance, never results.
"""

from __future__ import annotations

import numpy as np

_BATCH_SIZE = 1024
# Vector components are clipped to this magnitude so that products cannot overflow.
_MAX_MAGNITUDE = 1e100


def order_landmarks(landmarks: np.ndarray) -> np.ndarray:
    """Return the distinct rows of ``landmarks`` in greedy nearest-neighbour order."""
    points = np.unique(landmarks.clip(-_MAX_MAGNITUDE, _MAX_MAGNITUDE), axis=0)
    distances = _relative_squared_distances(points, points)
    order = [0][: len(points)]
    while len(order) < len(points):
        distances[:, order[-1]] = np.inf
        order.append(distances[order[-1]].argmin())
    return points[order]


def nearest_landmark_indices(vectors: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    """Return the index in ``landmarks`` of each vector's nearest landmark."""
    batches = np.split(vectors, range(_BATCH_SIZE, len(vectors), _BATCH_SIZE))
    return np.concatenate(
        [
            _relative_squared_distances(
                batch.clip(-_MAX_MAGNITUDE, _MAX_MAGNITUDE), landmarks
            ).argmin(axis=1)
            for batch in batches
        ]
    )


def _relative_squared_distances(
    vectors: np.ndarray, landmarks: np.ndarray
) -> np.ndarray:
    """Return the squared distances to the landmarks, minus each vector's own squared norm."""
    shared_dims = min(vectors.shape[1], landmarks.shape[1])
    squared_norms = np.einsum("ij,ij->i", landmarks, landmarks)
    return squared_norms - 2 * vectors[:, :shared_dims] @ landmarks[:, :shared_dims].T
