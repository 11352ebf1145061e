"""Tests for the cuckoo filter and for incremental line index updates matching a full rebuild."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from fitrate.llm import queries, sql
from fitrate.llm.cuckoo import CuckooFilter
from fitrate.llm.line_dedup import LineIndex, deduplicate_lines
from fitrate.llm.tables import BROADCAST_BYTES_SETTING
from tests.builders import collect_multiset
from tests.comparison import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, lowered, run_sql

RNG = random.Random(6)
ROWS = [
    (
        number,
        "\n".join(f"shared line {RNG.randrange(150)}" for _ in range(6))
        + "\nOn every page",
    )
    for number in range(10, 70)
]
BOUNDARY_ROWS = [
    (1, "ten chars!\nnine char\nÉCOLE école\nééééééééé\ntwice in one\ntwice in one"),
    (
        2,
        " \tTEN Chars!\r\nnine char\nécole école\nééééééééé\n ten chars!\nten chars!\n",
    ),
    (3, "ten chars!"),
    (None, "ten chars!\nOne id with this text"),
]


def brute_force(rows):
    def normalise(line):
        return lowered(line.strip(" \t\n\v\f\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalise(line)].add(doc_id)
    results = Counter()
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        first_doc_ids = (
            min(doc_ids_by_line[normalise(line)], key=lambda i: (i is None, i))
            for line in lines
        )
        retained_lines = [
            candidate
            for candidate, first_doc_id in zip(lines, first_doc_ids)
            if len(normalise(candidate)) < 10 or first_doc_id == doc_id
        ]
        results[
            doc_id,
            "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
            "extra",
        ] += 1
    return results


def collect_dedup_result(result_df):
    return collect_multiset(result_df, "doc_id text n_lines n_dropped loss")


@pytest.mark.parametrize("keys_held", [1600, 2500], ids=["full", "overfull"])
def test_cuckoo_filter_counts_reflect_inserts_and_deletes(keys_held):
    keys = np.random.default_rng(0).integers(2**64, size=50_000, dtype=np.uint64)
    inserted_keys = keys[:keys_held]
    cuckoo = CuckooFilter.empty(1024)
    cuckoo.insert(np.repeat(inserted_keys, 2))
    assert (len(cuckoo.stash) > 0) == (2 * keys_held > 4096)
    assert (
        cuckoo.count(inserted_keys).min() == 2
        and (cuckoo.count(keys[keys_held:]) > 0).mean() < 0.001
    )
    cuckoo.delete(inserted_keys)
    assert cuckoo.count(inserted_keys).min() == 1
    cuckoo.delete(inserted_keys)
    assert not cuckoo.slots.any() and not len(cuckoo.stash)


@pytest.mark.parametrize(
    "limit", [1 << 28, 0], ids=["broadcast", "too large to broadcast"]
)
def test_keeps_duplicate_lines_only_in_first_document(spark, configure, limit):
    configure(BROADCAST_BYTES_SETTING, limit)
    rows = ROWS + BOUNDARY_ROWS + EDGE_CASE_ROWS
    docs_df = documents(spark, rows)
    index = LineIndex.empty(spark, buckets=64).insert(docs_df)
    assert index.filters.count() > 2
    assert collect_dedup_result(index.deduplicate(docs_df)) == brute_force(rows)


def test_filter_lookups_work_across_batches_without_broadcast(
    spark, configure, monkeypatch
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 1)
    monkeypatch.setattr(spark.sparkContext, "broadcast", None)
    # Document 5's line key is duplicated in one batch, bypassing the filter, but unique in the next.
    new_rows = [
        (5, "said once or twice\nsaid once or twice"),
        (5, "said once or twice"),
        *ROWS[9:20],
    ]
    initial_index = LineIndex.empty(spark, buckets=16).insert(
        documents(spark, ROWS[:9])
    )
    index = initial_index.insert(documents(spark, new_rows))
    assert index.references.filter("doc_id = 5").count() == 1
    rows = ROWS[:9] + new_rows
    assert collect_dedup_result(
        index.deduplicate(documents(spark, rows))
    ) == brute_force(rows)


def test_incremental_inserts_and_deletes_match_full_rebuild(spark, tmp_path):
    def assert_matches_brute_force(index, rows):
        assert collect_dedup_result(
            index.deduplicate(documents(spark, rows))
        ) == brute_force(rows)

    initial_index = LineIndex.empty(spark, buckets=16).insert(
        documents(spark, ROWS[50:])
    )
    index_after_insert = initial_index.insert(
        documents(spark, ROWS[:55] + BOUNDARY_ROWS)
    )
    assert index_after_insert.filters.count() > initial_index.filters.count()
    assert_matches_brute_force(index_after_insert, ROWS + BOUNDARY_ROWS)

    index_after_delete = index_after_insert.delete(
        documents(spark, [*ROWS[:50], *BOUNDARY_ROWS, (12345, "never inserted")])
    )
    assert_matches_brute_force(index_after_delete, ROWS[50:])
    assert index_after_delete.entries == initial_index.entries

    index_after_delete.save(str(tmp_path / "index"))
    restored_index = LineIndex.load(spark, str(tmp_path / "index")).insert(
        documents(spark, ROWS[5:20])
    )
    assert_matches_brute_force(restored_index, ROWS[5:20] + ROWS[50:])


def test_empty_input_returns_empty_result(spark):
    assert deduplicate_lines(documents(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, data_dir):
    actual = queries.deduplicated_lines(spark, data_dir).toArrow()
    assert_same_rows(actual, run_sql(sql.DEDUPLICATED_LINES, data_dir))
