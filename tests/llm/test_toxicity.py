"""Tests for k-NN toxicity neighbours, votes and scores against brute force, using made-up insults."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
import regex

from fitrate.llm import queries
from fitrate.llm.inverted_index import InvertedIndex, SparseRows
from fitrate.llm.toxicity import (
    ToxicitySettings,
    is_calibration_example,
    train_toxicity_model,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    create_df,
    isotonic_knots,
    generate_text,
)

LABELS_SCHEMA = "doc_id long, toxic int"
INSULTS = ("blorp", "snarg", "würg", "zib")


def message(doc_id):
    rng = random.Random(doc_id)
    insults = rng.choices(INSULTS, k=rng.randint(1, 5)) if doc_id % 4 == 0 else []
    return generate_text(doc_id, 40) + "".join(
        f" “{insult.upper()}”!" for insult in insults
    )


ROWS = [(number, message(number)) for number in range(400)]


def to_sparse_rows(matrix):
    return SparseRows(*matrix.nonzero(), matrix[matrix > 0], len(matrix))


def test_index_top_k_matches_brute_force_and_prunes_dissimilar_blocks():
    rng = np.random.default_rng(3)
    topic_mask = rng.integers(4, size=(3000, 1)) == np.arange(60) % 4
    matrix = (
        rng.integers(1, 4, (3000, 60)) * (rng.random((3000, 60)) < 0.3) * topic_mask / 4
    )
    matrix[5] = 0
    index = InvertedIndex(to_sparse_rows(matrix), 60, block_rows=30, long_lists=40)
    result = index.top_rows(to_sparse_rows(matrix[:300]), k=7)
    for query_id, scores in enumerate(matrix[:300] @ matrix.T):
        expected_rows = [
            row for row in np.argsort(-scores, kind="stable")[:7] if scores[row]
        ]
        assert result.rows[result.queries == query_id].tolist() == expected_rows
        assert (
            result.scores[result.queries == query_id].tolist()
            == scores[expected_rows].tolist()
        )
    assert result.blocks_read < 300 * 100 / 3


def brute_force(rows, labels, example_ids, k):
    """Yield each text's nearest example IDs, cosine similarities and vote, weighting terms by ``labels``."""
    doc_term_counts = [
        Counter(regex.findall(r"[\pL\pM\pN]+", (text or "").lower()))
        for _, text in rows
    ]
    terms_by_id = {
        doc_id: term_counts for (doc_id, _), term_counts in zip(rows, doc_term_counts)
    }
    doc_freqs = Counter(term for term_counts in doc_term_counts for term in term_counts)
    labelled_doc_freqs = Counter(
        term for doc_id in labels for term in terms_by_id[doc_id]
    )
    toxic_doc_freqs = Counter(
        term for doc_id in labels if labels[doc_id] for term in terms_by_id[doc_id]
    )
    toxic_rate = np.mean(list(labels.values()))
    vocabulary = {t for doc_id in example_ids for t in terms_by_id[doc_id]}

    def compute_term_weight(term):
        lift = (
            (toxic_doc_freqs[term] + 1) / (labelled_doc_freqs[term] * toxic_rate + 1)
            if term in vocabulary
            else 1
        )
        doc_freq = doc_freqs[term] if term in vocabulary else 1
        return (1 + math.log((1 + len(rows)) / (1 + doc_freq))) * (1 + lift**2) / 2

    def vectorise(term_counts):
        weights = {
            term: (1 + math.log(count)) * compute_term_weight(term)
            for term, count in term_counts.items()
        }
        norm = math.hypot(*weights.values())
        return {term: weight / norm for term, weight in weights.items()}

    example_vectors = {doc_id: vectorise(terms_by_id[doc_id]) for doc_id in example_ids}
    for query_vector in map(vectorise, doc_term_counts):
        cosines = {
            n: sum(w * query_vector.get(t, 0) for t, w in example_vectors[n].items())
            for n in example_ids
        }
        neighbour_ids = sorted(
            filter(cosines.get, example_ids), key=lambda n: (-round(cosines[n], 12), n)
        )[:k]
        total_weight = 0.1 + sum(cosines[n] ** 2 for n in neighbour_ids)
        vote = sum(cosines[n] ** 2 * labels[n] for n in neighbour_ids) / total_weight
        yield neighbour_ids, [cosines[n] for n in neighbour_ids], vote


@pytest.mark.parametrize("max_voters", [1000, 60], ids=["all vote", "a sample votes"])
def test_neighbours_votes_and_scores_match_brute_force(spark, max_voters):
    labels_by_id = {doc_id: int(doc_id % 4 == 0) for doc_id in range(300)} | {
        906: 0,
        900: 0,
    }
    label_rows = [*labels_by_id.items(), (0, 1), (1, 0), (304, None), (None, 1)]
    rows = ROWS + EDGE_CASE_ROWS
    settings = ToxicitySettings(neighbours=5, max_voters=max_voters)
    docs_df = documents(spark, rows)
    labels_df = create_df(spark, label_rows, LABELS_SCHEMA)
    model = train_toxicity_model(docs_df, labels_df, settings=settings)
    scored_rows = model.score(docs_df).collect()
    assert {row.doc_id for row in scored_rows if row.score >= 0.5} == set(
        range(0, 400, 4)
    )

    calibration_ids = labels_by_id.keys() & {
        row.doc_id
        for row in labels_df.filter(is_calibration_example(settings)).collect()
    }
    training_labels = {
        doc_id: label
        for doc_id, label in labels_by_id.items()
        if doc_id not in calibration_ids
    }
    example_ids = sorted(training_labels)
    if max_voters < len(training_labels):
        example_ids = model.voters.value.ids.tolist()
        assert Counter(training_labels[doc_id] for doc_id in example_ids) == {
            0: 30,
            1: 30,
        }
    expected = list(brute_force(rows, training_labels, example_ids, 5))
    votes = {doc_id: vote for (doc_id, _), (*_, vote) in zip(rows, expected)}
    prior = [(step / 4, step / 4) for step in range(5)]
    knots = isotonic_knots(
        [(votes[doc_id], labels_by_id[doc_id]) for doc_id in calibration_ids] + prior
    )
    for row, (neighbour_ids, cosines, vote) in zip(scored_rows, expected, strict=True):
        assert [example.example_id for example in row.evidence] == neighbour_ids
        assert [example.cosine for example in row.evidence] == pytest.approx(cosines)
        assert row.vote == pytest.approx(vote)
        assert row.score == pytest.approx(0.99 * np.interp(vote, *knots) + 0.01 * vote)


def test_single_toxic_word_flags_short_text_but_not_long_text(spark):
    def build_text(doc_id):
        length, suffix = {0: (5, " blorp"), 1: (5, " blorp"), 2: (900, " blorp")}.get(
            doc_id % 10, (40, "")
        )
        return generate_text(doc_id, length) + suffix

    docs_df = documents(spark, [(doc_id, build_text(doc_id)) for doc_id in range(500)])
    labels_df = create_df(
        spark, [(doc_id, int(doc_id % 10 < 2)) for doc_id in range(400)], LABELS_SCHEMA
    )
    flagged_rows = (
        train_toxicity_model(docs_df, labels_df)
        .score(docs_df)
        .filter("score >= 0.5")
        .collect()
    )
    assert {row.doc_id for row in flagged_rows} == {
        doc_id for doc_id in range(500) if doc_id % 10 < 2
    }


def test_scores_are_zero_without_toxic_examples(spark):
    model = train_toxicity_model(
        documents(spark, []), create_df(spark, [(1, 1)], LABELS_SCHEMA)
    )
    scored_rows = model.score(documents(spark, ROWS[:4])).collect()
    assert [(row.score, row.evidence) for row in scored_rows] == [(0.0, [])] * 4
    assert model.score(documents(spark, [])).isEmpty()


def labelled_scores(spark, data_dir):
    tables = (
        queries.read_table(spark, data_dir, name) for name in ("labels", "documents")
    )
    labelled_df = next(tables).join(next(tables), "doc_id")
    return queries.toxicity_scores(spark, data_dir).join(labelled_df, "doc_id")


def test_query_is_accurate_on_held_out_labels(spark, data_dir):
    rows = (
        labelled_scores(spark, data_dir.replace("sf0.01", "sf0.1"))
        .filter("held_out")
        .collect()
    )
    assert np.mean([row.predicted for row in rows if row.toxic]) > 0.85
    assert np.mean([row.predicted for row in rows if not row.toxic]) < 0.02
    assert all(row.evidence for row in rows if re.search(r"\b(the|de|der)\b", row.text))


def test_ranks_toxic_text_above_clean_text_with_few_toxic_labels(spark, data_dir):
    rows = labelled_scores(spark, data_dir.replace("sf0.01", "sf0.001")).collect()
    toxic_scores, clean_scores = (
        np.array([r.score for r in rows if r.toxic == label]) for label in (1, 0)
    )
    assert (toxic_scores[:, None] > clean_scores).mean() > 0.9
    assert len({row.score for row in rows}) > len(rows) / 2
