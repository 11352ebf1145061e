"""Test the prefix-filtered join against a brute-force window search. All texts are synthetic."""

import hashlib
import random
import re

import pytest
from pyspark.sql.functions import lit

from fitrate.llm import decontamination, queries, sql
from fitrate.llm.decontamination import Decontamination, MatchSettings
from fitrate.operators.large_groups import SKEW_THRESHOLD_CONFIG_KEY
from fitrate.sources.scratch import materialize
from tests.builders import multiset, collect_multiset
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    create_df,
    lowered,
    generate_text,
    run_sql,
)

ITEMS_SCHEMA = "item_id long, text string"
QUESTION = (
    "Which of the 7 rivers runs through the old town of Élan before it meets the sea?"
)


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text or ""))


def ngrams(sequence, length):
    return [tuple(sequence[i : i + length]) for i in range(len(sequence) - length + 1)]


def brute_force(text, items, matching):
    """Return the word count, contaminated spans and matched item IDs for one document."""
    doc_words = words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, words(text)) for item_id, text in items if words(text)
    ):
        length = min(len(item_words), matching.window or len(item_words))
        shingle_size = min(length, matching.shingle)
        doc_windows = ngrams(doc_words, min(length, len(doc_words)))
        for item_window in set(ngrams(item_words, length)):
            shingles = set(ngrams(item_window, shingle_size))
            for start, doc_window in enumerate(doc_windows):
                if matching.verbatim and doc_window != item_window:
                    continue
                overlap = shingles & set(ngrams(doc_window, shingle_size))
                if len(overlap) / len(shingles) >= matching.containment:
                    hit_positions.update(range(start, start + len(doc_window)))
                    matched_ids.add(item_id)
    starts = sorted(pos for pos in hit_positions if pos - 1 not in hit_positions)
    ends = sorted(pos + 1 for pos in hit_positions if pos + 1 not in hit_positions)
    return len(doc_words), list(zip(starts, ends)), sorted(matched_ids - {None})


def assert_equals_brute_force(spark, rows, items, matching=MatchSettings()):
    search = Decontamination(
        documents(spark, rows), create_df(spark, items, ITEMS_SCHEMA), matching
    )
    expected = multiset(
        *((doc_id, *brute_force(text, items, matching)) for doc_id, text in rows)
    )
    assert collect_multiset(search.report()) == expected
    assert 0 < sum(bool(spans) for _, _, spans, _ in expected) < len(rows)
    return search


def test_handles_edge_case_texts_short_items_and_repetitive_windows(spark):
    items = [
        *[(10, QUESTION)] * 2,
        (9, QUESTION[:60]),
        (None, "one id with this"),
        (3, ""),
    ]
    items += [
        (4, None),
        (5, "TWICE"),
        (6, "stays 😀"),
        (7, "ha ho " * 6),
        (8, generate_text(905, 30)),
    ]
    rows = [
        (1, f"{generate_text(1, 20)} {QUESTION.upper()}"),
        (
            2,
            f"{QUESTION}\n\n{QUESTION} {generate_text(2, 9)} "
            + QUESTION.replace(" ", "_-\0"),
        ),
        (3, " ".join(QUESTION.split()[:9])),
        (4, "ho ha " * 5),
        (5, "ho ha " * 4 + "ho hum ho ha"),
    ]
    assert_equals_brute_force(spark, rows + EDGE_CASE_ROWS, items)


@pytest.mark.parametrize(
    "matching",
    [
        MatchSettings(window=5, shingle=2),
        MatchSettings(window=None, shingle=2, containment=0.7, verbatim=False),
        MatchSettings(window=6, shingle=3, containment=0.75, verbatim=False),
    ],
    ids=["verbatim", "whole items", "partial windows"],
)
def test_finds_all_matches_with_small_vocabulary(spark, matching):
    rng = random.Random(13)

    def generate_rows(count, min_words, max_words):
        lengths = (rng.randint(min_words, max_words) for _ in range(count))
        word_lists = (
            rng.choices("abcde", (8, 4, 2, 1, 1), k=length) for length in lengths
        )
        return list(enumerate(map(" ".join, word_lists)))

    assert_equals_brute_force(
        spark, generate_rows(150, 0, 25), generate_rows(12, 5, 12), matching
    )


def test_finds_frequent_passage_without_broadcast_joins(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure(SKEW_THRESHOLD_CONFIG_KEY, 10)
    rows = [
        (n, generate_text(n, 15) + (f" {QUESTION}" if n % 3 == 0 else ""))
        for n in range(90)
    ]
    assert_equals_brute_force(
        spark, rows + rows[:1] * 40, [(1, QUESTION), (2, generate_text(999, 20))]
    )


def test_common_phrase_adds_no_candidates_and_plans_have_no_python_udfs(
    spark, monkeypatch
):
    plans = []

    def record_plan_and_materialize(df, name):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df, name)

    monkeypatch.setattr(decontamination, "materialize", record_plan_and_materialize)
    phrase = "choose the best of the following answers to this"
    rows = [(number, f"{phrase} number{number}") for number in range(200)]
    search = assert_equals_brute_force(spark, rows, [(1, f"{phrase} number7")])
    assert search._candidates().count() == 1
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", "".join(plans))


def test_drops_contaminated_documents_or_removes_matched_passages(spark):
    rows = [
        (1, f"  Read: {QUESTION} Then GO.\n{QUESTION}"),
        (1, "Clean, TEXT"),
        (None, None),
    ]
    docs = documents(spark, rows).withColumns({"spans": lit(1), "document": lit(2)})
    search = Decontamination(
        docs,
        create_df(spark, [(5, QUESTION)], ITEMS_SCHEMA),
        MatchSettings(window=None),
    )
    assert collect_multiset(search.matches()) == multiset(
        (1, 1, 18, 5, 1.0), (1, 20, 37, 5, 1.0)
    )
    clean_docs = search.clean_documents()
    redacted_docs = search.without_passages()
    assert clean_docs.columns == redacted_docs.columns == docs.columns
    assert collect_multiset(clean_docs, "doc_id text") == multiset(*rows[1:])
    assert collect_multiset(redacted_docs, "doc_id text") == multiset(
        (1, "  Read: Then GO.\n"), *rows[1:]
    )


def test_handles_empty_tables_and_rejects_invalid_settings(spark):
    empty_items = create_df(spark, [], ITEMS_SCHEMA)
    assert collect_multiset(
        Decontamination(documents(spark, [(1, "a b")]), empty_items).report()
    ) == multiset((1, 2, [], []))
    assert (
        Decontamination(
            documents(spark, []), create_df(spark, [(1, "a")], ITEMS_SCHEMA)
        )
        .report()
        .isEmpty()
    )
    with pytest.raises(ValueError, match="verbatim"):
        MatchSettings(containment=0.8)


def test_query_matches_reference_sql(spark, data_dir):
    actual = queries.benchmark_contamination(spark, data_dir).toArrow()
    assert_same_rows(actual, run_sql(sql.BENCHMARK_CONTAMINATION, data_dir))
    clean_docs = actual.filter(actual["n_hit"].to_numpy() == 0)
    assert set(clean_docs["items_sha256"].to_pylist()) == {hashlib.sha256().hexdigest()}
    assert 0 < clean_docs.num_rows < actual.num_rows


def test_item_report_counts_leaked_windows_and_matching_documents(spark):
    items = [
        *[(1, QUESTION)] * 2,
        (2, generate_text(905, 30)),
        (3, "old town"),
        (4, None),
        (None, "sea"),
    ]
    rows = [(number, QUESTION) for number in range(5)] + [(5, QUESTION[:60]), (6, None)]
    rows += [(7, " ".join(words(generate_text(905, 30))[5:17]))] * 2

    def build_expected_row(item_id, text):
        length = min(len(words(text)), 10)
        windows = set(ngrams(words(text), length)) if length else set()
        leaked_per_doc = [
            windows & set(ngrams(words(doc_text), length)) for _, doc_text in set(rows)
        ]
        return (
            item_id,
            len(windows),
            len(set().union(*leaked_per_doc)),
            sum(map(bool, leaked_per_doc)),
        )

    search = Decontamination(
        documents(spark, rows), create_df(spark, items, ITEMS_SCHEMA)
    )
    actual = collect_multiset(search.item_report())
    assert actual == multiset(*(build_expected_row(*item) for item in set(items)))
    assert {(1, 8, 8, 6), (4, 0, 0, 0)} <= actual.keys()
