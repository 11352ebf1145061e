"""Tests for Bloom filter error bounds and language model scores against an exact-count reference."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest

from fitrate.llm import queries
from fitrate.llm.bloom import LogFrequencyCode
from fitrate.llm.language_model import NgramSettings, train_language_model
from fitrate.llm.ngram_counts import ShardLookup, restore_full_keys
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_sample_documents,
    words_of,
)

TRAINING_ROWS = [
    (number, generate_text(number, 150)) for number in range(30)
] + EDGE_CASE_ROWS
SCORING_ROWS = TRAINING_ROWS + [
    (50, generate_text(50, 200)),
    (51, "Wholly unseen words"),
    (52, "A ROW THAT"),
]
END = None


def reference_scores(training_texts, texts, order, prior):
    """Yield (token count, known token count, base score, score) per text, using quantised exact counts."""
    counts = Counter()
    for text in training_texts:
        tokens = [END, *words_of(text), END]
        for last in range(1, len(tokens)):
            starts = range(max(last - order + 1, 0), last + 1)
            counts.update(tuple(tokens[start : last + 1]) for start in starts)
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]
    smoothed_total = sum(unigram_counts) + 0.1 * (len(unigram_counts) + 1)

    def get_quantised_count(ngram):
        level = counts[tuple(ngram)].bit_length()
        return math.sqrt(2 ** (level - 1) * (2**level - 1))

    for text in texts:
        tokens, score = [END, *words_of(text), END], 0.0
        for last in range(1, len(tokens)):
            probability = min(
                (get_quantised_count([tokens[last]]) + 0.1) / smoothed_total, 1
            )
            for start in reversed(range(max(last - order + 1, 0), last)):
                ngram_count = get_quantised_count(tokens[start : last + 1])
                context_count = get_quantised_count(tokens[start:last])
                probability = (ngram_count + prior * probability) / (
                    context_count + prior
                )
            score += math.log10(probability)
        token_counts = [counts[token,] for token in tokens[1:]]
        yield len(token_counts), sum(map(bool, token_counts)), sum(
            math.log10((c + 0.1) / smoothed_total) for c in token_counts
        ), score


def test_bloom_filter_never_underestimates_and_rarely_overestimates():
    rng = np.random.default_rng(1)
    code = LogFrequencyCode()
    keys = rng.integers(2**64, size=100_000, dtype=np.uint64)
    counts = rng.zipf(1.8, 50_000)
    levels = code.probe(code.build(keys[:50_000], counts), keys)
    errors = levels - np.append(code.quantise(counts), np.zeros(50_000, int))
    assert errors.min() == 0 and (errors > 0).mean() < 0.012
    assert code.quantise(np.array([0, 1, 2, 3, 4, 2**40])).tolist() == [
        0,
        1,
        2,
        2,
        3,
        41,
    ]


@pytest.mark.parametrize(("order", "frequent"), [(3, 1 << 20), (3, 50), (3, 0), (1, 2)])
def test_scores_match_reference_regardless_of_broadcast_size(spark, order, frequent):
    settings = NgramSettings(
        order, 20, code=LogFrequencyCode(bits_per_entry=64), frequent=frequent
    )
    model = train_language_model(
        documents(spark, TRAINING_ROWS), settings, 65_000 * order
    )
    assert model.shards.count() > 2
    actual = sorted(
        row[1:] for row in model.score(documents(spark, SCORING_ROWS)).collect()
    )
    expected = reference_scores(
        [t for _, t in TRAINING_ROWS], [t for _, t in SCORING_ROWS], order, 20
    )
    np.testing.assert_allclose(actual, sorted(expected), rtol=1e-5)


def test_shard_lookup_deduplicates_keys_and_restores_input_order():
    short_keys = np.random.default_rng(2).zipf(1.3, 5000).astype(np.uint32)
    keys = restore_full_keys(short_keys, short_keys % 300)
    lookup = ShardLookup.about(keys[:0], keys, shards=300)
    requested_keys = np.concatenate(
        [ShardLookup.read_request(request)[1] for request in lookup.requests.values()]
    )
    assert sorted(requested_keys) == sorted(set(short_keys))
    assert (
        ShardLookup.in_asked_order(requested_keys, lookup.memo, "ngrams").tolist()
        == short_keys.tolist()
    )


def test_empty_input_produces_empty_model_and_no_scores(spark):
    model = train_language_model(documents(spark, []))
    assert (model.tokens, model.vocabulary) == (0, 0)
    assert tuple(model.score(documents(spark, [(1, "a b")])).first()) == (
        1,
        3,
        0,
        0.0,
        0.0,
    )
    assert model.score(documents(spark, [])).isEmpty()


def test_query_outperforms_unigram_baseline_on_held_out_texts(spark, data_dir):
    texts = dict(read_sample_documents(data_dir))
    rows = queries.language_model_scores(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 10 == 0) for row in rows
    )

    training_texts = [texts[row.doc_id] for row in rows if not row.held_out]
    expected = np.array(
        list(
            reference_scores(
                training_texts, [texts[row.doc_id] for row in rows], 2, 2000
            )
        )
    )
    actual = np.array(
        [(row.n_tokens, row.n_known, row.base_score, row.score) for row in rows]
    )
    np.testing.assert_allclose(actual[:, :3], expected[:, :3], rtol=1e-9)
    assert actual[:, 3].sum() == pytest.approx(expected[:, 3].sum(), rel=0.002)
    assert {row.train_tokens for row in rows} == {
        sum(len(words_of(t)) + 1 for t in training_texts)
    }
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0
