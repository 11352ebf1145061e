"""Tests for the quality model's kernel approximation, ridge fit, calibration and held-out accuracy."""

import numpy as np
import pyarrow as pa
import pytest

from fitrate.llm import queries
from fitrate.llm.calibration import pool_adjacent_violators
from fitrate.llm.quality import FourierFeatures, train_quality_model
from fitrate.llm.text_statistics import STATISTICS, compute_text_statistics
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    create_df,
    isotonic_knots,
    generate_text,
)

LABELS_SCHEMA = "doc_id long, quality int"


def generate_noisy_text(doc_id):
    """Generate synthetic text, degrading every third document with upper case and "!!" or repeated words."""
    text = generate_text(doc_id, 60 + doc_id)
    noisy_variants = text.upper().replace(" ", "!! "), " ".join(
        w for w in text.split()[:9] for _ in range(9)
    )
    return noisy_variants[doc_id % 2] if doc_id % 3 == 0 else text


ROWS = [(number, generate_noisy_text(number)) for number in range(150)]


def test_text_statistics_match_hand_computed_values():
    statistics = compute_text_statistics(pa.array(["go go go go GO\n12#", None, ""]))
    ratios = dict(zip(STATISTICS[2:], statistics[0, 2:] ** 2))
    assert np.expm1(statistics[0, :2]) == pytest.approx([6, 13 / 6])
    assert [19 * ratios[name] for name in ("upper_case", "symbols")] == pytest.approx(
        [2, 1]
    )
    repetition_features = (
        "echoed_words",
        "repeated_words",
        "commonest_word",
        "repeated_trigrams",
    )
    assert [6 * ratios[name] for name in repetition_features] == pytest.approx(
        [3, 3, 3, 1]
    )
    assert statistics[1].tolist() == statistics[2].tolist()


def test_fourier_features_approximate_the_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(20, 3))
    bandwidths = np.array([1.0, 2.0, 3.0])
    features = FourierFeatures.draw(np.zeros(3), bandwidths, 20_000, seed=1)(points)[
        :, :-1
    ]
    kernel = np.exp(-(((points[:, None] - points) / bandwidths) ** 2).sum(axis=2) / 2)
    np.testing.assert_allclose(features @ features.T, kernel, atol=0.03)


def test_calibration_pools_non_monotonic_bins():
    calibrator = pool_adjacent_violators(
        [(2, 0.0, 0), (1, 0.2, 1), (3, 1.8, 1), (1, 1.0, 1)]
    )
    assert calibrator(np.array([-1, 0.25, 0.5, 2])) == pytest.approx([0, 0.25, 0.5, 1])


def test_distributed_fit_matches_ridge_solution_and_drops_unseen_noisy_text(spark):
    training_labels = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(100)]
    labels_df = create_df(
        spark,
        [*training_labels, *training_labels[:9], (120, None), (None, 0), (777, 0)],
        LABELS_SCHEMA,
    )
    docs_df = documents(spark, ROWS + EDGE_CASE_ROWS)
    model = train_quality_model(docs_df.repartition(4), labels_df, features=64)

    design_matrix = model.features(
        compute_text_statistics(pa.array([text for _, text in ROWS[:100]]))
    )
    loss_gradient = design_matrix.T @ (
        design_matrix @ model.weights - [label for _, label in training_labels]
    )
    np.testing.assert_allclose(loss_gradient, -0.1 * model.weights, atol=1e-8)

    filtered_df = model.keep_good(docs_df)
    assert filtered_df.columns == docs_df.columns
    retained_unseen_ids = {
        row.doc_id for row in filtered_df.filter("doc_id BETWEEN 100 AND 149").collect()
    }
    assert retained_unseen_ids == {doc_id for doc_id in range(100, 150) if doc_id % 3}
    scores = [
        row.score for row in model.score(documents(spark, EDGE_CASE_ROWS)).collect()
    ]
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for score in scores
    )
    assert scores[0] == scores[1]


def test_scores_match_brute_force_leave_one_out_calibration(spark):
    labels = np.array(
        [int((doc_id % 3 > 0) != (doc_id % 7 == 0)) for doc_id in range(60)]
    )
    docs_df = documents(spark, ROWS)
    model = train_quality_model(
        docs_df, create_df(spark, enumerate(labels), LABELS_SCHEMA), features=16
    )

    statistics = compute_text_statistics(pa.array([text for _, text in ROWS]))
    bandwidths = np.sqrt(len(STATISTICS)) * np.maximum(
        statistics[:60].std(axis=0), 0.05
    )
    rng = np.random.default_rng(0)
    standardised = (statistics - statistics[:60].mean(axis=0)) / bandwidths
    projections = standardised @ rng.normal(size=(len(bandwidths), 16))
    design_matrix = np.c_[
        np.cos(projections + rng.uniform(0, 2 * np.pi, 16)) / np.sqrt(8), np.ones(150)
    ]

    def fit_predict(train_indices):
        augmented_matrix = np.r_[
            design_matrix[train_indices], np.sqrt(0.1) * np.eye(17)
        ]
        return (
            design_matrix
            @ np.linalg.lstsq(
                augmented_matrix, np.r_[labels[train_indices], np.zeros(17)]
            )[0]
        )

    loo_predictions = [
        fit_predict(np.delete(np.arange(60), row))[row] for row in range(60)
    ]
    expected = np.interp(
        fit_predict(np.arange(60)), *isotonic_knots(zip(loo_predictions, labels))
    )
    scores = [row.score for row in model.score(docs_df).collect()]
    assert scores == pytest.approx(expected) and len(set(scores)) > 20
    assert ROWS[0][0] in [
        row.doc_id for row in model.keep_good(docs_df, scores[0]).collect()
    ]


def test_scores_default_to_half_without_labelled_documents(spark):
    model = train_quality_model(
        documents(spark, []), create_df(spark, [], LABELS_SCHEMA), features=8
    )
    assert {row.score for row in model.score(documents(spark, ROWS[:3])).collect()} == {
        0.5
    }
    assert model.score(documents(spark, [])).isEmpty()


def test_query_is_accurate_on_held_out_labels(spark, data_dir):
    labels_df = queries.read_table(spark, data_dir, "labels")
    held_out_df = queries.quality_scores(spark, data_dir).filter("held_out")
    rows = held_out_df.join(labels_df, "doc_id").collect()
    for quality in (0, 1):
        assert (
            np.mean(
                [row.predicted == quality for row in rows if row.quality == quality]
            )
            > 0.93
        )
