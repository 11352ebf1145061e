"""Test near-duplicate pairs, classes and deduplication against an all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest

from fitrate.llm import queries
from fitrate.llm.components import with_components
from fitrate.llm.jaccard_join import JaccardJoin, JoinSettings
from fitrate.llm.minhash import LshBanding
from fitrate.llm.tables import BROADCAST_BYTES_SETTING
from tests.builders import multiset, collect_multiset
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    create_df,
    generate_text,
    read_sample_documents,
    words_of,
)


def apply_random_edits(text, seed, num_edits):
    words, rng = text.split(), random.Random(seed)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def numbered_words(start, stop):
    return " ".join(f"w{number}" for number in range(start, stop))


CLUSTER = [
    (number, apply_random_edits(generate_text(1, 200), number, number % 4))
    for number in range(80)
]
CHAIN = [(199 - step, numbered_words(8 * step, 8 * step + 104)) for step in range(20)]
AT_THRESHOLD = [
    (200, numbered_words(500, 514)),
    (201, numbered_words(500, 512)),
    (202, numbered_words(503, 514)),
]
SHORT_ROWS = [
    (300, "Two words"),
    (301, "two\n WORDS"),
    (302, "two words more"),
    (None, "two words"),
]
ROWS = (
    CLUSTER
    + CHAIN
    + AT_THRESHOLD
    + SHORT_ROWS
    + EDGE_CASE_ROWS
    + [(908, apply_random_edits(EDGE_CASE_ROWS[5][1], 0, 50))]
)


def shingles(text):
    words = words_of(text)
    return frozenset(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )


def brute_force(rows):
    """Return the expected (doc_id, class_id, n_links) rows, similar pairs and deduplicated rows.

    Pairs include only the first row of each distinct shingle set.
    """
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0]))
    shingle_sets = [shingles(text) for _, text in rows]
    first_indices = [shingle_sets.index(shingle_set) for shingle_set in shingle_sets]
    classes, link_counts, pairs = list(range(len(rows))), Counter(), []
    for i, j in combinations(range(len(rows)), 2):
        if min(len(shingle_sets[i]), len(shingle_sets[j])) < 0.79 * max(
            len(shingle_sets[i]), len(shingle_sets[j])
        ):
            continue
        intersection_size = len(shingle_sets[i] & shingle_sets[j])
        union_size = len(shingle_sets[i]) + len(shingle_sets[j]) - intersection_size
        if 5 * intersection_size >= 4 * union_size:
            link_counts.update((i, j))
            min_root, max_root = sorted((classes[i], classes[j]))
            classes = [min_root if root == max_root else root for root in classes]
            if (first_indices[i], first_indices[j]) == (i, j):
                pairs.append((rows[i][0], rows[j][0], intersection_size / union_size))
    class_rows = [
        (row[0], rows[classes[n]][0], link_counts[n]) for n, row in enumerate(rows)
    ]
    return (
        multiset(*class_rows),
        multiset(*pairs),
        multiset(*(rows[root] for root in set(classes))),
    )


def test_lsh_banding_reaches_target_recall_analytically_and_empirically():
    banding = LshBanding.for_recall(0.8, 0.95, max_hashes=64)
    assert (
        banding.recall_at(0.8)
        >= 0.95
        > LshBanding(banding.bands - 1, banding.rows).recall_at(0.8)
    )
    elements = np.random.default_rng(0).integers(
        2**64, size=(3000, 100), dtype=np.uint64
    )
    left, right = (
        banding.band_hashes(list(sets)) for sets in (elements[:, :90], elements[:, 10:])
    )
    assert (left == right).any(axis=1).mean() == pytest.approx(
        banding.recall_at(0.8), abs=0.015
    )
    with pytest.raises(ValueError, match="cannot reach"):
        LshBanding.for_recall(0.1, 0.999, max_hashes=8)


@pytest.mark.parametrize(
    ("chunk", "limit"),
    [(1 << 20, 1 << 28), (12_000, 0)],
    ids=["whole buckets", "tiles, shuffled"],
)
def test_finds_each_similar_pair_exactly_once(spark, configure, chunk, limit):
    configure(BROADCAST_BYTES_SETTING, limit)
    docs = documents(spark, ROWS)
    join = JaccardJoin(docs, JoinSettings(ngrams_per_chunk=chunk))
    classes, pairs, expected_docs = brute_force(ROWS)
    assert (
        (200, 201, 0.8) in pairs
        and (180, 180, 1) in classes
        and (199, 180, 1) in classes
    )
    assert collect_multiset(join.classes(), "doc_id class_id n_links") == classes
    assert collect_multiset(join.pairs()) == pairs
    deduplicated = join.deduplicated()
    assert (
        deduplicated.columns == docs.columns
        and collect_multiset(deduplicated, "doc_id text") == expected_docs
    )


@pytest.fixture
def tile_rows(monkeypatch):
    """Record the number of tile rows passed to each ``JaccardJoin._verify`` call."""
    row_counts = []
    original_verify = JaccardJoin._verify

    def count_and_verify(join, tiles, *args):
        row_counts.append(tiles.count())
        return original_verify(join, tiles, *args)

    monkeypatch.setattr(JaccardJoin, "_verify", count_and_verify)
    return row_counts


def test_counts_links_in_tight_cluster_without_pairwise_comparison(spark, tile_rows):
    text = numbered_words(0, 300)
    cluster = [(number, apply_random_edits(text, number, 1)) for number in range(240)]
    rows = (
        cluster
        + cluster[:5]
        + [(300 + edits, apply_random_edits(text, 300, edits)) for edits in (5, 6)]
    )
    actual = JaccardJoin(
        documents(spark, rows), JoinSettings(ngrams_per_chunk=4096)
    ).classes()
    assert collect_multiset(actual, "doc_id class_id n_links") == brute_force(rows)[0]
    # The cluster fills 60 chunks, so pairwise comparison would replicate each row to 60+ tiles.
    assert tile_rows[0] < 15 * len(rows)


def test_deduplicates_loose_cluster_without_pairwise_comparison(spark, tile_rows):
    rows = [
        (number, apply_random_edits(numbered_words(0, 104), number, 1))
        for number in range(240)
    ]
    join = JaccardJoin(documents(spark, rows), JoinSettings(ngrams_per_chunk=4096))
    assert collect_multiset(join.deduplicated(), "doc_id text") == multiset(rows[0])
    # Only the few small buckets other than the cluster's main buckets still need a tile.
    assert tile_rows[0] < len(rows)


def test_tile_rows_grow_sublinearly_with_loose_cluster_size(spark, tile_rows):
    def classify_cluster(size):
        rows = [
            (number, apply_random_edits(numbered_words(0, 104), number, 1))
            for number in range(size)
        ]
        join = JaccardJoin(
            documents(spark, rows), JoinSettings(ngrams_per_chunk=16_384)
        )
        return rows, collect_multiset(join.classes(), "doc_id class_id n_links")

    rows, actual = classify_cluster(400)
    assert actual == brute_force(rows)[0]
    assert classify_cluster(1600)[1].total() == 1600 and tile_rows[1] < 2 * tile_rows[0]


def test_template_variants_below_threshold_share_a_class_only_transitively(spark):
    def fill_template(start, number):
        return numbered_words(start, start + 41).replace(
            f"w{start + 20}", f"name{start + number}"
        )

    rows = [
        (start + n, fill_template(start, n)) for start in (0, 100) for n in range(30)
    ]
    suffixes = [numbered_words(1000 + 5 * n, 1005 + 5 * n) for n in range(30)]
    rows += [
        (200 + n, f"{numbered_words(200, 230)} {suffix}")
        for n, suffix in enumerate(suffixes)
    ]
    rows += [(300, numbered_words(200, 230)), rows[0]]
    actual = JaccardJoin(
        documents(spark, rows), JoinSettings(ngrams_per_chunk=4096)
    ).classes()
    expected = brute_force(rows)[0]
    assert (101, 101, 0) in expected and (229, 200, 1) in expected
    assert collect_multiset(actual, "doc_id class_id n_links") == expected


def test_connected_components_handle_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(60), 60)
    edges = [sorted(pair) for pair in pairwise(path)] + [
        (leaf, 199) for leaf in range(100, 199)
    ]
    nodes = create_df(
        spark, [(node,) for node in [*path, 77, *range(100, 200)]], "node long"
    )
    actual = with_components(nodes, create_df(spark, edges, "low long, high long"))
    assert collect_multiset(actual, "component") == Counter(
        {(0,): 60, (77,): 1, (100,): 100}
    )


def test_empty_input_produces_empty_output(spark):
    join = JaccardJoin(documents(spark, []))
    assert (
        join.classes().isEmpty()
        and join.pairs().isEmpty()
        and join.deduplicated().isEmpty()
    )


def test_query_matches_brute_force(spark, data_dir):
    classes, pairs, _ = brute_force(read_sample_documents(data_dir))
    actual = queries.near_duplicate_classes(spark, data_dir)
    assert pairs and collect_multiset(actual, "doc_id class_id n_links") == classes
