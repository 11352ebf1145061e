"""Tests for Orchard's nearest-neighbour search and product quantisation against brute force."""

import hashlib
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from fitrate.llm import queries
from fitrate.llm.orchard import Codebook
from fitrate.llm.vector_codes import CodeSettings, ProductQuantiser, train_quantiser
from tests.builders import multiset, collect_multiset
from tests.llm.corpus import (
    INVALID_VECTORS,
    create_df,
    read_sample_embeddings,
    write_embeddings_folder,
)

RNG = np.random.default_rng(12)
VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def pairwise_squared_distances(points, centroids):
    return ((points[:, None].astype(object) - centroids.astype(object)) ** 2).sum(
        axis=2
    )


@pytest.mark.parametrize(
    ("size", "width", "reach"),
    [(16, 8, 2000), (40, 2, 3), (1, 3, 9), (2, 1, 2), (16, 4, 2**62)],
)
def test_search_finds_nearest_centroid_and_breaks_ties_by_lowest_index(
    size, width, reach
):
    centroids, points = (
        RNG.integers(-reach, reach, (num_rows, width)) for num_rows in (size, 500)
    )
    result = Codebook.of(centroids).nearest(points)
    distances = pairwise_squared_distances(points, centroids)
    assert result.entries.tolist() == distances.argmin(axis=1).tolist()
    assert result.distances.tolist() == distances.min(axis=1).tolist()


def test_search_prunes_most_centroids_in_large_codebook():
    centroids, points = (
        RNG.integers(0, 10_000, (num_rows, 2)) for num_rows in (256, 3000)
    )
    result = Codebook.of(centroids).nearest(points)
    assert (
        result.entries.tolist()
        == pairwise_squared_distances(points, centroids).argmin(axis=1).tolist()
    )
    assert result.measured.mean() < 256 / 8


def brute_force(rows):
    rows = sorted(rows, key=lambda row: row[0])
    matrix = np.array(
        [[math.floor(4096 * x) for x in vector] for _, vector, _ in rows], object
    )
    codes, errors, codebook_values = [], 0, []
    for subvectors in np.hsplit(matrix, 8):
        codebook = subvectors[:16].copy()
        for _ in range(6):
            assignments = pairwise_squared_distances(subvectors, codebook).argmin(
                axis=1
            )
            for centroid_id in set(assignments):
                codebook[centroid_id] = subvectors[assignments == centroid_id].sum(
                    axis=0
                ) // int((assignments == centroid_id).sum())
        codes.append(
            pairwise_squared_distances(subvectors, codebook).argmin(axis=1).tolist()
        )
        errors += pairwise_squared_distances(subvectors, codebook).min(axis=1)
        codebook_values += codebook.ravel().tolist()

    digest = hashlib.sha256(",".join(map(str, codebook_values)).encode()).hexdigest()
    error_by_label = Counter()
    for (_, _, label), error in zip(rows, errors):
        error_by_label[label] += error
    for (vec_id, _, label), code, error in zip(rows, zip(*codes), errors):
        error_totals = (
            total if total < 2**63 else None for total in (error, error_by_label[label])
        )
        yield vec_id, bytes(code).hex(), *error_totals, digest


def test_query_matches_brute_force_kmeans(spark, data_dir):
    expected = multiset(*brute_force(read_sample_embeddings(data_dir)))
    assert collect_multiset(queries.vector_codes(spark, data_dir)) == expected


@pytest.mark.parametrize(("count", "step"), [(90, 2.0**-12), (5, 1.0), (40, 2.0**19)])
def test_query_handles_ties_duplicates_null_labels_few_rows_and_large_values(
    spark, tmp_path, count, step
):
    points = (RNG.integers(-4, 4, (count, 16)) * step).tolist()
    points[1 : count // 3] = [points[0]] * (count // 3 - 1)
    rows = [(-i, vector, (None, 1, 2)[i % 3]) for i, vector in enumerate(points)]
    invalid_rows = [(-999 - i, vector, 1) for i, vector in enumerate(INVALID_VECTORS)]
    input_dir = write_embeddings_folder(spark, tmp_path, rows + rows[:2] + invalid_rows)
    assert collect_multiset(queries.vector_codes(spark, input_dir)) == multiset(
        *brute_force(rows + rows[:2])
    )


def test_reported_error_matches_reconstruction_error_and_extra_columns_are_preserved(
    spark,
):
    rows = [
        *enumerate(RNG.integers(-50, 50, (80, 5)).tolist()),
        (None, [7, 7]),
        (81, []),
    ]
    extra_columns = {"code": lit(0), "a`b.c": col("embedding")}
    vectors_df = create_df(spark, rows, VECTORS_SCHEMA).withColumns(extra_columns)
    quantiser = train_quantiser(
        vectors_df, CodeSettings(parts=2, entries=8, rounds=2, scale=1)
    )
    encoded_df = quantiser.encode(vectors_df)
    assert encoded_df.columns == ["vec_id", "a`b.c", "code", "error"]
    decoded_rows = quantiser.decode(encoded_df).collect()
    assert len(decoded_rows) == len(rows) and {
        len(row.code) for row in decoded_rows
    } == {2}
    for _, original, _, error, reconstructed in decoded_rows:
        assert error == round(
            math.dist(original + [0] * (6 - len(original)), reconstructed) ** 2
        )


def test_save_load_round_trip_preserves_encoding_and_decoding(spark, tmp_path):
    vectors_df = create_df(
        spark, list(enumerate(RNG.normal(size=(300, 4)).tolist())), VECTORS_SCHEMA
    )
    quantiser = train_quantiser(
        vectors_df, CodeSettings(parts=2, entries=256, rounds=1)
    )
    quantiser.save(spark, str(tmp_path / "codebooks"))
    loaded_quantiser = ProductQuantiser.load(spark, str(tmp_path / "codebooks"))
    encoded_df = quantiser.encode(vectors_df)
    assert loaded_quantiser.encode(vectors_df).collect() == encoded_df.collect()
    assert (
        loaded_quantiser.decode(encoded_df).collect()
        == quantiser.decode(encoded_df).collect()
    )


@pytest.mark.parametrize("own", [[], [(4, b"\1\0", [2.0, 3.0])]])
def test_incompatible_codes_decode_to_null_without_misaligning_valid_rows(spark, own):
    quantiser = ProductQuantiser(np.array([[[1], [2]], [[3], [4]]]), 1.0)
    rows = [
        (0, b"\1", None),
        (1, b"\0\1\1", None),
        (2, b"", None),
        (3, b"\0\2", None),
        *own,
    ]
    codes_df = create_df(
        spark, [(5, None), *(row[:2] for row in rows)], "vec_id long, code binary"
    )
    assert collect_multiset(quantiser.decode(codes_df.coalesce(1))) == multiset(*rows)


def test_empty_input_returns_no_codes_and_oversized_codebook_raises(spark, tmp_path):
    assert queries.vector_codes(
        spark, write_embeddings_folder(spark, tmp_path, [])
    ).isEmpty()
    with pytest.raises(ValueError, match="fits a byte"):
        CodeSettings(entries=257)
