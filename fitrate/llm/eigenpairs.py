"""Eigenpairs of a symmetric matrix, computed in single precision and refined in double precision.

The refinement follows Ogita and Aishima (2018, 2019). Each iteration costs four matrix products and
converges quadratically. The correction divides by the gaps between eigenvalues, so eigenvalues
closer together than the current error are grouped into a cluster. Within a cluster the correction
only restores orthogonality, and the vectors are then separated by solving a projected eigenproblem.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_MAX_ITERATIONS = 12
# A gap separates clusters only if it exceeds the error by this factor, keeping the correction small.
_CLUSTER_GAP_FACTOR = 100.0


@dataclass(frozen=True)
class Eigenpairs:
    """Descending ``values``, their unit ``vectors`` as columns, and the error before each iteration."""

    values: np.ndarray
    vectors: np.ndarray
    errors: tuple[float, ...]


def compute_eigenpairs(matrix: np.ndarray) -> Eigenpairs:
    """Compute all eigenpairs of a symmetric matrix.

    Each eigenvector's sign is chosen so that its largest-magnitude entry is positive.

    Raises:
        ArithmeticError: If the matrix is not finite, or the refinement does not converge.
    """
    size = len(matrix)
    scale = np.abs(matrix).max(initial=0.0)
    if not np.isfinite(scale):
        raise ArithmeticError("the matrix is too large for double precision")
    if not scale:
        return Eigenpairs(np.zeros(size), np.eye(size), ())
    # Scaling keeps the entries within the range of single precision.
    scaled = matrix / scale
    vectors = np.linalg.eigh(scaled.astype(np.float32)).eigenvectors.astype(np.float64)

    errors: list[float] = []
    while not errors or errors[-1] > 8 * size * np.finfo(float).eps:
        if len(errors) == _MAX_ITERATIONS:
            raise ArithmeticError(
                f"the eigenvectors did not settle; their errors were {errors}"
            )
        vectors, error = _refine_eigenvectors(scaled, vectors)
        errors.append(error)

    values = scale * np.einsum("ij,ij->j", vectors, scaled @ vectors)
    vectors *= np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(size)])
    descending = np.argsort(-values, kind="stable")
    return Eigenpairs(values[descending], vectors[:, descending], tuple(errors))


def _refine_eigenvectors(
    matrix: np.ndarray, vectors: np.ndarray
) -> tuple[np.ndarray, float]:
    """Run one refinement iteration.

    Returns the refined vectors and the input vectors' deviation from orthonormal eigenvectors.
    """
    gram_residual = np.eye(len(matrix)) - vectors.T @ vectors
    projected = vectors.T @ matrix @ vectors
    projected = (projected + projected.T) / 2
    values = np.diag(projected) / (1 - np.diag(gram_residual))
    norm = np.abs(values).max()
    error = (
        np.abs(projected - np.diag(values)).max() / norm + np.abs(gram_residual).max()
    )

    # Rounding error alone would corrupt the correction for relative gaps below sqrt(eps).
    min_gap = norm * max(_CLUSTER_GAP_FACTOR * error, np.sqrt(np.finfo(float).eps))
    labels = _cluster_eigenvalues(values, min_gap)
    is_separated = labels[:, None] != labels
    gaps = values - values[:, None]
    correction = np.divide(
        projected + values * gram_residual,
        gaps,
        out=gram_residual / 2,
        where=is_separated,
    )
    vectors = vectors + vectors @ correction

    for label in np.flatnonzero(np.bincount(labels) > 1):
        members = labels == label
        vectors[:, members] = _resolve_cluster(
            matrix, vectors[:, members], values[members].mean()
        )
    return vectors, float(error)


def _cluster_eigenvalues(values: np.ndarray, min_gap: float) -> np.ndarray:
    """Assign a cluster label to each value, starting a new cluster at each gap above ``min_gap``."""
    order = np.argsort(values)
    labels = np.zeros(len(values), np.int64)
    labels[order[1:]] = np.cumsum(np.diff(values[order]) > min_gap)
    return labels


def _resolve_cluster(
    matrix: np.ndarray, basis: np.ndarray, centre: float
) -> np.ndarray:
    """Compute the eigenvectors within a cluster's subspace.

    Shifting by the cluster's centre increases the relative gaps between its eigenvalues.
    """
    projected = basis.T @ (matrix @ basis - centre * basis)
    return basis @ np.linalg.eigh((projected + projected.T) / 2).eigenvectors
