"""Compress embeddings to one byte per subvector with product quantisation (Jegou et al., 2011).

Each vector is split into equal-length subvectors, and each subvector is replaced by the index of
the nearest centroid in its subspace's codebook, found with Orchard's algorithm. Codebooks are
trained on all rows with Lloyd's algorithm (k-means): each task computes partial sums per centroid,
and only those sums are shuffled and collected. All arithmetic is on integers, so the codes do not
depend on row order or partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col

from fitrate.llm.arrays import (
    to_list_array,
    serialize_arrays,
    find_sorted_indices,
    deserialize_arrays,
)
from fitrate.llm.batches import Batches, Columns, map_partitions, with_computed_columns
from fitrate.llm.embeddings import get_count_and_dimension, to_fixed_point
from fitrate.llm.orchard import Codebook, NearestEntries, select_exact_dtype
from fitrate.llm.vector_search import to_matrix, pad_columns
from fitrate.sources.filesystem import read_bytes, write_bytes
from fitrate.sources.scratch import materialize, scratch_scope


@dataclass(frozen=True)
class CodeSettings:
    """Product quantisation settings.

    ``parts`` is the number of subvectors, ``entries`` the number of centroids per codebook, and
    ``rounds`` the number of training iterations. Each component ``x`` is first converted to the
    fixed-point integer ``floor(scale * x)``.
    """

    parts: int = 8
    entries: int = 16
    rounds: int = 6
    scale: float = 4096.0

    def __post_init__(self) -> None:
        if self.parts < 1 or self.rounds < 0 or not self.scale > 0:
            raise ValueError(
                "parts and scale must be positive, and rounds not negative"
            )
        if not 1 <= self.entries <= 256:
            raise ValueError(
                "a codebook has 1 to 256 entries, so that an index fits a byte"
            )


@dataclass(frozen=True)
class ProductQuantiser:
    """The ``codebooks``, indexed by (subspace, centroid, dimension), and their ``scale``."""

    codebooks: np.ndarray
    scale: float

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ProductQuantiser:
        """Load a quantiser written by :meth:`save`."""
        arrays = deserialize_arrays(read_bytes(spark, path))
        return cls(arrays["codebooks"], float(arrays["scale"]))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the codebooks to a new file. Stored codes cannot be decoded without them."""
        write_bytes(
            spark,
            path,
            serialize_arrays(
                {"codebooks": self.codebooks, "scale": np.array(self.scale)}
            ),
        )

    def encode(self, vectors: DataFrame) -> DataFrame:
        """Replace ``embedding`` with its ``code`` (a byte per subvector) and quantisation ``error``.

        The error is the exact squared distance in scaled units, or null if it overflows 64 bits.
        Ties are broken by the lower centroid index. Rows whose vector is null or contains a null,
        NaN or infinity are dropped; all others are kept, including duplicates and rows without an
        id. Shorter vectors are zero-padded, and longer ones are truncated to the trained dimension.
        Other columns are preserved unless they are named ``code`` or ``error``.
        """

        def encode_batch(embeddings: pa.Array) -> Columns:
            matrix = self._as_rows(embeddings)
            assignments = self._search(matrix)
            codes = np.column_stack(
                [nearest.entries for nearest in assignments]
            ).astype(np.uint8)
            errors = sum(
                nearest.distances.astype(matrix.dtype) for nearest in assignments
            )
            if errors.dtype == object:
                errors = [error if error < 2**63 else None for error in errors]
            return [list(map(bytes, codes)), errors]

        fixed_point_df = to_fixed_point(vectors, self.scale)
        encoded_df = with_computed_columns(
            fixed_point_df, ["embedding"], encode_batch, "code binary, error long"
        )
        return encoded_df.drop("embedding")

    def decode(self, codes: DataFrame) -> DataFrame:
        """Add the ``embedding`` reconstructed from each ``code``, dropping rows with a null code.

        The embedding is null if the code is invalid for these codebooks, i.e. it has the wrong
        length or an out-of-range centroid index.
        """
        num_subvectors, num_centroids, subvector_dim = self.codebooks.shape

        def decode_batch(column: pa.Array) -> Columns:
            valid_length_rows = np.flatnonzero(
                pc.binary_length(column).to_numpy() == num_subvectors
            )
            code_bytes = b"".join(column.take(valid_length_rows).to_pylist())
            centroid_indices = np.frombuffer(code_bytes, np.uint8).reshape(
                -1, num_subvectors
            )
            in_range = (centroid_indices < num_centroids).all(axis=1)
            values = (
                self.codebooks[
                    np.arange(num_subvectors), centroid_indices[in_range]
                ].ravel()
                / self.scale
            )
            vectors = to_list_array(
                values, np.full(in_range.sum(), num_subvectors * subvector_dim)
            )
            vector_indices = find_sorted_indices(
                valid_length_rows[in_range], np.arange(len(column))
            )
            return [vectors.take(pa.array(vector_indices, mask=vector_indices < 0))]

        non_null_df = codes.filter(col("code").isNotNull())
        return with_computed_columns(
            non_null_df, ["code"], decode_batch, "embedding array<double>"
        )

    def _as_rows(self, embeddings: pa.Array) -> np.ndarray:
        num_subvectors, num_centroids, subvector_dim = self.codebooks.shape
        matrix = pad_columns(to_matrix(embeddings), num_subvectors * subvector_dim)[
            :, : num_subvectors * subvector_dim
        ]
        return matrix.astype(
            select_exact_dtype(matrix, self.codebooks.reshape(num_centroids, -1))
        )

    @cached_property
    def _with_neighbours(self) -> list[Codebook]:
        return [Codebook.of(centroids) for centroids in self.codebooks]

    def _search(self, matrix: np.ndarray) -> list[NearestEntries]:
        subspaces = np.hsplit(matrix, len(self.codebooks))
        return [
            codebook.nearest(subvectors)
            for codebook, subvectors in zip(self._with_neighbours, subspaces)
        ]

    def _improved(self, fixed_point_df: DataFrame) -> ProductQuantiser:
        """Run one Lloyd iteration, moving each non-empty cluster's centroid to its floored mean."""
        num_subvectors, num_centroids, subvector_dim = self.codebooks.shape
        # The last axis holds each centroid's per-dimension sums followed by its count.
        shape = num_subvectors, num_centroids, subvector_dim + 1

        def compute_partial_sums(batches: Batches) -> Iterator[Columns]:
            totals = np.zeros(shape, object)
            for batch in batches:
                matrix = self._as_rows(batch["embedding"])
                subspaces = zip(
                    totals, np.hsplit(matrix, num_subvectors), self._search(matrix)
                )
                for subspace_totals, subvectors, nearest in subspaces:
                    order = np.argsort(nearest.entries.astype(np.uint8), kind="stable")
                    counts = np.bincount(nearest.entries)
                    non_empty = np.flatnonzero(counts)
                    starts = (np.cumsum(counts) - counts)[non_empty]
                    subspace_totals[non_empty, :-1] += np.add.reduceat(
                        subvectors[order], starts
                    ).astype(object)
                    subspace_totals[non_empty, -1] += counts[non_empty].astype(object)
            yield [np.arange(totals.size), list(map(Decimal, totals.ravel()))]

        partial_sums = map_partitions(
            fixed_point_df.select("embedding"),
            compute_partial_sums,
            "cell int, total decimal(38, 0)",
        )
        totals = np.zeros(shape, object)
        for flat_index, total in partial_sums.groupBy("cell").sum("total").collect():
            totals.flat[flat_index] = int(total)
        sums, counts = totals[..., :-1], totals[..., -1:]
        updated_codebooks = np.where(
            counts > 0, sums // np.maximum(counts, 1), self.codebooks
        )
        return ProductQuantiser(updated_codebooks.astype(np.int64), self.scale)


def train_quantiser(
    vectors: DataFrame, settings: CodeSettings = CodeSettings()
) -> ProductQuantiser:
    """Train codebooks on every ``embedding``, initialized from the lowest ``vec_id`` rows.

    Vectors that are null or contain a null, NaN or infinity are excluded. Duplicate rows are
    counted each time. For initialization, null ids sort last and ties are broken by the vector.
    All vectors are zero-padded to the same multiple of ``parts``. With fewer rows than ``entries``
    the codebooks are smaller, and empty input gives a single all-zero centroid per codebook.
    """
    with scratch_scope(vectors.sparkSession):
        valid_df = to_fixed_point(vectors.select("vec_id", "embedding"), settings.scale)
        train_df = materialize(valid_df, "whole-vectors")
        num_vectors, dim = get_count_and_dimension(train_df)
        subvector_dim = max(math.ceil(dim / settings.parts), 1)
        if not num_vectors:
            return ProductQuantiser(
                np.zeros((settings.parts, 1, subvector_dim), np.int64), settings.scale
            )

        seed_df = train_df.orderBy(asc_nulls_last("vec_id"), "embedding").limit(
            settings.entries
        )
        initial_centroids = pad_columns(
            to_matrix(seed_df.toArrow()["embedding"]), settings.parts * subvector_dim
        )
        quantiser = ProductQuantiser(
            np.stack(np.hsplit(initial_centroids, settings.parts)), settings.scale
        )
        for _ in range(settings.rounds):
            quantiser = quantiser._improved(train_df)
        return quantiser
