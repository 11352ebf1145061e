"""Text quality classifier: kernel ridge regression on text statistics with isotonic calibration.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel over the standardised
statistics with a linear model. Each partition computes partial sums of the normal equations, whose
size is independent of the row count, so training uses every labelled row. The calibration is fitted
on leave-one-out scores, which have a closed form for ridge regression.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, stddev_pop

from fitrate.llm.arrays import to_list_array, from_list_array
from fitrate.llm.batches import (
    Batches,
    Columns,
    map_groups,
    map_partitions,
    map_slices,
    with_computed_columns,
)
from fitrate.llm.calibration import Calibration, fit_isotonic
from fitrate.llm.tables import (
    broadcast_if_small,
    select_id_and_text,
    mean_label_per_document,
    unique_column_name,
)
from fitrate.llm.text_statistics import STATISTICS, compute_text_statistics
from fitrate.sources.scratch import materialize, scratch_scope

_BATCH_SIZE = 2048
_EXAMPLES_PER_TASK = 16_384
# Prevents a statistic with near-zero training variance from dominating the kernel distance.
_MIN_STDDEV = 0.05


@dataclass(frozen=True)
class FourierFeatures:
    """A feature map whose inner products approximate a Gaussian kernel, plus a bias feature."""

    centre: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, centre: np.ndarray, widths: np.ndarray, count: int, seed: int
    ) -> FourierFeatures:
        """Sample ``count`` features for the kernel ``exp(-sum(((x - y) / widths) ** 2) / 2)``."""
        rng = np.random.default_rng(seed)
        frequencies = rng.standard_normal((len(centre), count)) / widths[:, None]
        return cls(centre, frequencies, rng.uniform(0, 2 * np.pi, count))

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        cosines = np.cos((statistics - self.centre) @ self.frequencies + self.phases)
        return np.column_stack(
            [cosines * math.sqrt(2 / len(self.phases)), np.ones(len(cosines))]
        )


@dataclass(frozen=True)
class QualityModel:
    """A trained quality classifier that uses only the ``text`` column."""

    features: FourierFeatures
    weights: np.ndarray
    calibration: Calibration

    def score(self, documents: DataFrame, column: str = "score") -> DataFrame:
        """Add or replace ``column`` with the probability that each row's text is high quality.

        Every row is scored regardless of its id, and null text is treated as empty. Texts are never
        truncated; scoring one needs about twenty times its size in memory within a single task.
        """

        def predict_probabilities(texts: pa.Array) -> Columns:
            chunks = _split_into_batches(compute_text_statistics(texts))
            raw_scores = np.concatenate(
                [self.features(chunk) @ self.weights for chunk in chunks]
            )
            return [self.calibration(raw_scores)]

        return with_computed_columns(
            documents, ["text"], predict_probabilities, f"{column} double"
        )

    def keep_good(self, documents: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Return the rows that score at least ``min_score``, preserving the input schema."""
        score_col = unique_column_name(documents, "score")
        return (
            self.score(documents, score_col)
            .filter(col(score_col) >= min_score)
            .drop(score_col)
        )


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    features: int = 512,
    bandwidth: float = 1.0,
    ridge: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Train on all documents whose ``doc_id`` has a 0/1 ``label_col`` value in ``labels``.

    ``bandwidth`` is the kernel width, in units of the typical distance from the mean statistics.
    Null labels and ids are ignored, and multiple labels for a document are averaged. If no document
    is labelled, every score is 0.5.
    """
    if features < 1 or bandwidth <= 0 or ridge <= 0:
        raise ValueError("features, bandwidth and ridge must be positive")
    with scratch_scope(documents.sparkSession):
        examples = _build_examples(
            documents, mean_label_per_document(labels, label_col)
        )
        num_examples, means, stddevs = _compute_moments(examples)
        widths = (
            bandwidth * math.sqrt(len(STATISTICS)) * np.maximum(stddevs, _MIN_STDDEV)
        )
        feature_map = FourierFeatures.draw(means, widths, features, seed)

        examples = examples.coalesce(num_examples // _EXAMPLES_PER_TASK + 1)
        gram, moments = _normal_equations(examples, feature_map)
        # Avoid LU factorisation: its threads can deadlock in a process that has forked Spark's JVM.
        eigenvalues, eigenvectors = np.linalg.eigh(gram)
        inverse = (eigenvectors / (eigenvalues.clip(min=0) + ridge)) @ eigenvectors.T
        weights = inverse @ moments

        def score_leave_one_out(batches: Batches) -> Iterator[Columns]:
            for design, targets in _iter_design_batches(batches, feature_map):
                leverage = np.einsum("ij,ij->i", design @ inverse, design)
                yield [
                    (design @ weights - leverage * targets) / (1 - leverage),
                    targets,
                ]

        held_out_df = map_partitions(
            examples, score_leave_one_out, "raw double, label double"
        )
        return QualityModel(
            feature_map, weights, fit_isotonic(held_out_df, default=0.5)
        )


def _build_examples(documents: DataFrame, labels: DataFrame) -> DataFrame:
    def featurize(batch: pa.RecordBatch) -> Columns:
        rows = np.column_stack([compute_text_statistics(batch["text"]), batch["label"]])
        return [to_list_array(rows.ravel(), np.full(len(rows), rows.shape[1]))]

    labels_df = broadcast_if_small(materialize(labels, "labels"))
    labelled_df = (
        select_id_and_text(documents).join(labels_df, "doc_id").select("text", "label")
    )
    return materialize(
        map_slices(labelled_df, featurize, "example array<double>"), "examples"
    )


def _compute_moments(examples: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the number of examples and the mean and standard deviation of each statistic."""
    columns = [col("example")[position] for position in range(len(STATISTICS))]
    means = array(*map(avg, columns))
    stddevs = array(*map(stddev_pop, columns))
    count, *moments = examples.agg(F.count("*"), means, stddevs).first()
    return count, *np.nan_to_num(np.array(moments, float))


def _split_into_batches(rows: np.ndarray) -> list[np.ndarray]:
    return np.split(rows, range(_BATCH_SIZE, len(rows), _BATCH_SIZE))


def _iter_design_batches(
    batches: Batches, feature_map: FourierFeatures
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the design matrix and labels for each mini-batch of a partition's examples."""
    for batch in batches:
        for chunk in _split_into_batches(
            from_list_array(batch["example"])[0].reshape(batch.num_rows, -1)
        ):
            yield feature_map(chunk[:, :-1]), chunk[:, -1]


def _normal_equations(
    examples: DataFrame, feature_map: FourierFeatures
) -> tuple[np.ndarray, ...]:
    """Compute Z'Z and Z'y, reducing partial sums by matrix row so only the total is collected."""
    size = len(feature_map.phases) + 1
    schema = "line int, sums array<double>"

    def sum_partition(batches: Batches) -> Iterator[Columns]:
        sums = np.zeros((size, size + 1))
        for design, targets in _iter_design_batches(batches, feature_map):
            sums += design.T @ np.column_stack([design, targets])
        yield [np.arange(size), list(sums)]

    def sum_matrix_row(key: tuple, batches: Batches) -> Iterator[Columns]:
        chunks = (
            from_list_array(batch["sums"])[0].reshape(-1, size + 1) for batch in batches
        )
        yield [list(key), [sum(chunk.sum(axis=0) for chunk in chunks)]]

    total = np.zeros((size, size + 1))
    partial_sums_df = map_partitions(examples, sum_partition, schema)
    for row_index, sums in map_groups(
        partial_sums_df, ["line"], sum_matrix_row, schema
    ).collect():
        total[row_index] = sums
    return total[:, :-1], total[:, -1]
