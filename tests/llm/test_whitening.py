"""Test eigenpair refinement against known spectra, and whitening against a NumPy reference."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from fitrate.llm import queries
from fitrate.llm.eigenpairs import compute_eigenpairs
from fitrate.llm.whitening import Whitening, fit_whitening
from tests.builders import multiset, collect_multiset
from tests.llm.corpus import (
    INVALID_VECTORS,
    create_df,
    read_sample_embeddings,
    write_embeddings_folder,
)

RNG = np.random.default_rng(11)
VECTORS_SCHEMA = "vec_id long, embedding array<double>"

SPECTRA = {
    "apart": np.linspace(1, 2, 60),
    "closer than single precision": np.r_[
        1 + np.arange(5) * 1e-10, 3, 3 + 1e-8, 5 + np.arange(30)
    ],
    "clusters within clusters": np.r_[2 + 10.0 ** -np.arange(2, 16), 1, 4],
    "equal": np.r_[[7.0] * 10, [1.0] * 10, [0.0] * 10],
    "steep": 10.0 ** -np.arange(20),
    "beyond single precision": np.linspace(1, 2, 10) * 1e60,
    "of many dimensions": RNG.random(400),
}


def random_orthogonal_matrix(size):
    return np.linalg.qr(RNG.normal(size=(size, size))).Q


@pytest.mark.parametrize("values", SPECTRA.values(), ids=SPECTRA)
def test_eigenpairs_are_refined_from_single_to_double_precision(values):
    eigenvectors = random_orthogonal_matrix(len(values))
    matrix = eigenvectors * values @ eigenvectors.T
    pairs = compute_eigenpairs((matrix + matrix.T) / 2)
    assert pairs.errors[0] > 1e-9 and len(pairs.errors) <= 5
    assert np.abs(pairs.values - np.sort(values)[::-1]).max() < 1e-13 * values.max()
    assert np.abs(pairs.vectors.T @ pairs.vectors - np.eye(len(values))).max() < 1e-13
    residuals = matrix @ pairs.vectors - pairs.vectors * pairs.values
    assert np.abs(residuals).max() < 1e-14 * values.max()


def test_resolves_eigenvectors_with_eigengaps_below_single_precision():
    eigenvectors = random_orthogonal_matrix(8)
    pairs = compute_eigenpairs(
        eigenvectors * [1 + 2e-9, 1 + 1e-9, 1, 0.5, 0.4, 0.3, 0.2, 0.1] @ eigenvectors.T
    )
    assert np.abs(np.abs(pairs.vectors.T @ eigenvectors) - np.eye(8)).max() < 1e-5


def test_degenerate_matrices():
    assert compute_eigenpairs(np.zeros((3, 3))).values.tolist() == [0, 0, 0]
    assert compute_eigenpairs(np.zeros((0, 0))).vectors.shape == (0, 0)
    with pytest.raises(ArithmeticError):
        compute_eigenpairs(np.full((2, 2), math.inf))


def assert_equals_brute_force(result_df, rows):
    quantized = [(row[0], [math.floor(256 * x) for x in row[1]]) for row in rows]
    distinct_vectors = np.unique([vector for _, vector in quantized], axis=0)
    n = len(distinct_vectors)
    sums = distinct_vectors.sum(axis=0)
    eigenvalues, eigenvectors = np.linalg.eigh(np.cov(distinct_vectors.T, bias=True))
    ids, matrix = (np.array(column) for column in zip(*sorted(quantized)))
    expected = ((matrix - sums / n) @ eigenvectors / np.sqrt(eigenvalues))[:, :-5:-1]

    actual = result_df.orderBy("component", "vec_id").toPandas()
    whitened = actual.whitened.to_numpy().reshape(4, -1).T
    assert actual.vec_id.tolist() == ids.tolist() * 4 and set(actual.n) == {n}
    assert (
        actual.deviation.tolist() == ((n * matrix - sums) ** 2).sum(axis=1).tolist() * 4
    )
    np.testing.assert_allclose(
        whitened * np.sign(whitened[0] * expected[0]), expected, atol=1e-10
    )
    np.testing.assert_allclose(
        actual.explained.unique(), eigenvalues[:-5:-1] / eigenvalues.sum(), rtol=1e-12
    )
    assert actual.identity_error.nunique() == 1 and actual.identity_error[0] < 1e-12


def test_whitened_embeddings_matches_numpy_reference(spark, data_dir):
    result_df = queries.whitened_embeddings(spark, data_dir)
    assert_equals_brute_force(result_df, read_sample_embeddings(data_dir))


def test_duplicates_are_dropped_for_fitting_but_kept_in_output(spark, tmp_path):
    points = (
        (RNG.normal(size=(60, 6)) * [1, 2, 3, 4, 5, 6] + 5000)
        .astype(np.float32)
        .tolist()
    )
    rows = [
        (vec_id, vector, None)
        for vec_id, vector in enumerate(points + [points[0]] * 30)
    ]
    invalid_rows = [(100 + i, vector, 1) for i, vector in enumerate(INVALID_VECTORS)]
    folder = write_embeddings_folder(spark, tmp_path, rows + rows[:3] + invalid_rows)
    assert_equals_brute_force(
        queries.whitened_embeddings(spark, folder), rows + rows[:3]
    )


def test_deviation_is_null_on_int64_overflow(spark, tmp_path):
    folder = write_embeddings_folder(spark, tmp_path, [(1, [3e38], 0), (2, [0.0], 0)])
    actual = collect_multiset(
        queries.whitened_embeddings(spark, folder), "vec_id deviation whitened"
    )
    assert actual == multiset((1, None, 1.0), (2, None, -1.0))


def test_drops_zero_variance_components_and_preserves_other_columns(spark):
    rows = [
        (1, [1.0, 0.0, 0.1]),
        (None, [-1.0, 0.0, 0.1]),
        (3, [0, 1.0, 0.1]),
        (3, [0, -1.0, 0.1]),
    ]
    df = create_df(spark, rows, VECTORS_SCHEMA).withColumns(
        {"whitened": lit(0), "a`b.c": lit("extra")}
    )
    model = fit_whitening(df)
    assert model.variances.tolist() == pytest.approx([0.5, 0.5])
    assert model.identity_error(df) < 1e-14
    result_df = model.transform(df)
    assert result_df.columns == ["vec_id", "embedding", "a`b.c", "whitened"]
    assert [math.hypot(*row.whitened) for row in result_df.collect()] == pytest.approx(
        [2**0.5] * 4
    )

    drifted_df = create_df(
        spark, [(1, [3.0]), (2, [-3.0, 0.0, 0.0, 9.0]), (3, [])], VECTORS_SCHEMA
    )
    assert (
        model.transform(drifted_df).count() == 3
        and model.identity_error(drifted_df) > 1
    )


@pytest.mark.parametrize("components", [None, 2])
def test_saved_model_reconstruction_error_equals_discarded_variance(
    spark, tmp_path, components
):
    points = (
        RNG.normal(size=(80, 5)) * [9, 5, 3, 2, 1] @ random_orthogonal_matrix(5) + 40
    )
    df = create_df(spark, list(enumerate(points.tolist())), VECTORS_SCHEMA)
    path = str(tmp_path / "model")
    model = fit_whitening(df, components)
    model.save(spark, path)
    loaded = Whitening.load(spark, path)
    assert loaded.transform(df).collect() == model.transform(df).collect()
    assert (loaded.count, loaded.total_variance) == (80, model.total_variance)

    restored = loaded.restore(model.transform(df)).orderBy("vec_id").collect()
    reconstruction_error = (
        ((np.array([row.embedding for row in restored]) - points) ** 2)
        .sum(axis=1)
        .mean()
    )
    assert reconstruction_error == pytest.approx(
        model.total_variance - model.variances.sum(), abs=1e-9
    )
    edge_case_df = create_df(
        spark, [(1, None), (2, [])], "vec_id long, whitened array<double>"
    )
    assert collect_multiset(
        loaded.restore(edge_case_df), "vec_id embedding"
    ) == multiset((2, points.mean(0).tolist()))
    with pytest.raises(FileExistsError):
        model.save(spark, path)


@pytest.mark.parametrize("rows", [[], [(1, [0.1, 0.7], 0)] * 3, [(1, [], 0)]])
def test_zero_variance_input_has_no_components(spark, tmp_path, rows):
    assert queries.whitened_embeddings(
        spark, write_embeddings_folder(spark, tmp_path, rows)
    ).isEmpty()
