"""PCA whitening: centre embeddings, project them onto principal axes and scale to unit variance.

Tasks compute partial sums for the mean and then for the centred covariance, and these are merged on
the executors. Only the final matrix, whose size depends on the dimension alone, is collected to the
driver. Its eigenvectors are computed by mixed-precision refinement; see ``eigenpairs``.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fitrate.llm.arrays import to_list_array, serialize_arrays, deserialize_arrays
from fitrate.llm.batches import Columns, sum_over_slices, with_computed_columns
from fitrate.llm.eigenpairs import compute_eigenpairs
from fitrate.llm.embeddings import get_count_and_dimension, has_finite_embedding
from fitrate.llm.vector_search import to_matrix, pad_columns
from fitrate.sources.filesystem import read_bytes, write_bytes
from fitrate.sources.scratch import materialize


@dataclass(frozen=True)
class Whitening:
    """A whitening model fitted on ``count`` vectors whose sum is ``total``.

    Attributes:
        axes: The retained unit eigenvectors of the covariance matrix, as columns.
        variances: The corresponding eigenvalues, in descending order.
        total_variance: The trace of the covariance matrix.
    """

    count: int
    total: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Whitening:
        """Load a model written by :meth:`save`. The round trip is bit-exact."""
        arrays = deserialize_arrays(read_bytes(spark, path))
        return cls(
            **{
                name: value if value.ndim else value.item()
                for name, value in arrays.items()
            }
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new file, so that later vectors can use the same axes."""
        write_bytes(spark, path, serialize_arrays(asdict(self)))

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def transform(self, vectors: DataFrame) -> DataFrame:
        """Add a ``whitened`` vector column, replacing any existing column of that name.

        Rows whose ``embedding`` is null or contains a null, NaN or infinity are dropped. All others
        are kept, including duplicates and rows without an id. Shorter vectors are zero-padded, and
        dimensions not seen during fitting are ignored.
        """

        def whiten(embeddings: pa.Array) -> Columns:
            return [
                _matrix_to_list_array(
                    self._whitened(_to_float_matrix(embeddings, len(self.total)))
                )
            ]

        valid_df = vectors.filter(has_finite_embedding())
        return with_computed_columns(
            valid_df, ["embedding"], whiten, "whitened array<double>"
        )

    def restore(self, vectors: DataFrame) -> DataFrame:
        """Reconstruct ``embedding`` from ``whitened``, replacing any existing ``embedding`` column.

        Information along the discarded axes is lost. A shorter vector is treated as the leading
        components, and extra components are ignored. Rows with a null vector are dropped.
        """

        def inverse_transform(whitened: pa.Array) -> Columns:
            rescaled = _to_float_matrix(whitened, len(self.variances)) * np.sqrt(
                self.variances
            )
            return [
                _matrix_to_list_array(
                    rescaled @ self.axes.T + self.total / max(self.count, 1)
                )
            ]

        non_null_df = vectors.filter(col("whitened").isNotNull())
        return with_computed_columns(
            non_null_df, ["whitened"], inverse_transform, "embedding array<double>"
        )

    def identity_error(self, vectors: DataFrame) -> float:
        """Return the maximum absolute difference between the whitened covariance and the identity.

        On the training vectors this is rounding error; on new vectors it measures drift.
        """
        width, components = self.axes.shape

        def compute_moments(matrix: np.ndarray) -> np.ndarray:
            augmented = np.column_stack([np.ones(len(matrix)), self._whitened(matrix)])
            return augmented.T @ augmented

        sums = _sum_over_vectors(
            vectors.filter(has_finite_embedding()), width, compute_moments
        )
        means = sums / max(sums[0, 0], 1)
        covariance = means[1:, 1:] - np.outer(means[0, 1:], means[0, 1:])
        return float(np.abs(covariance - np.eye(components)).max(initial=0.0))

    def _whitened(self, matrix: np.ndarray) -> np.ndarray:
        return (
            (matrix - self.total / max(self.count, 1))
            @ self.axes
            / np.sqrt(self.variances)
        )


def distinct_vectors(vectors: DataFrame) -> DataFrame:
    """Deduplicate and materialize finite embeddings, so that duplicates cannot bias the axes."""
    valid_df = vectors.filter(has_finite_embedding()).select("embedding")
    return materialize(valid_df.distinct(), "distinct-vectors")


def fit_whitening(vectors: DataFrame, components: int | None = None) -> Whitening:
    """Fit a whitening model on ``embedding``, keeping the top ``components`` (all by default).

    Vectors that are null or contain a null, NaN or infinity are excluded, and shorter ones are
    zero-padded. Duplicates count every time; see :func:`distinct_vectors`. The covariance is
    normalized by the row count. Zero-variance axes cannot be whitened and are dropped, so an input
    with fewer than two distinct vectors has no components. Repeated eigenvalues get an arbitrary
    orthonormal basis of their eigenspace.
    """
    if components is not None and components < 1:
        raise ValueError("at least one component must be kept")
    valid_df = vectors.filter(has_finite_embedding())
    count, width = get_count_and_dimension(valid_df)
    (total,) = _sum_over_vectors(
        valid_df, width, lambda matrix: matrix.sum(axis=0, keepdims=True)
    )
    mean = total / max(count, 1)

    def compute_scatter_matrix(matrix: np.ndarray) -> np.ndarray:
        centred = matrix - mean
        return centred.T @ centred

    covariance = _sum_over_vectors(valid_df, width, compute_scatter_matrix) / max(
        count, 1
    )
    eigenpairs = compute_eigenpairs(covariance)
    trace = float(np.trace(covariance))
    tolerance = 8 * width * np.finfo(float).eps
    noise_floor = tolerance * (trace + tolerance * (mean @ mean))
    top_indices = np.flatnonzero(eigenpairs.values > noise_floor)[:components]
    return Whitening(
        count,
        total,
        eigenpairs.vectors[:, top_indices],
        eigenpairs.values[top_indices],
        trace,
    )


def _sum_over_vectors(
    vectors: DataFrame, width: int, partial_sum: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Apply ``partial_sum`` to each slice of the vectors and sum the resulting matrices."""
    embeddings = vectors.select(col("embedding").cast("array<double>"))
    shape = partial_sum(np.zeros((0, width))).shape
    return sum_over_slices(
        embeddings, lambda batch: partial_sum(_to_float_matrix(batch[0], width)), shape
    )


def _to_float_matrix(embeddings: pa.Array, width: int) -> np.ndarray:
    return pad_columns(to_matrix(embeddings), width)[:, :width].astype(np.float64)


def _matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))
