"""Tests for secret pattern edge cases and Markov model accuracy on unseen strings.

All keys and passwords in this file are fake test data.
"""

import hashlib
import math
import random
import re
import string
from collections import Counter

import pytest

from fitrate.llm import queries
from fitrate.llm.secret_scan import generate_training_samples, train_secret_model
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    documents,
    create_df,
    generate_text,
    run_sql,
)

SAMPLES_SCHEMA = "value string, is_secret boolean"
BARE_KEY = "q7Zp3Kx9VbT2mWc8Ry5Ld1Hs"
CASES = {
    '😀é Api_Key\' : "abcdefghijkl"': [("assign", 15, 27)],
    "password=tooshort token=token=abcdefg": [("assign", 24, 37)],
    "token\t=abcdefghijklmnop ſecret=abcdefghijklmnop": [],
    "secret=0123456789abcdef": [("assign", 7, 23), ("hex", 7, 23)],
    "AKIAMADEUPFORTEST AKIAMADEUPFORTESTS": [("access", 18, 36)],
    "0123456789abcde x0123456789abcdef": [("hex", 17, 33)],
}


def collect_spans(model, spark, texts):
    scanned_df = model.scan(documents(spark, enumerate(texts))).orderBy("doc_id")
    return [[span[:3] for span in row.spans] for row in scanned_df.collect()]


@pytest.fixture(scope="module")
def model(spark, data_dir):
    corpus_df = queries.read_table(spark, data_dir, "documents")
    return train_secret_model(generate_training_samples(corpus_df, max_documents=300))


def test_untrained_model_reports_only_pattern_matches(spark):
    untrained_model = train_secret_model(
        create_df(spark, [(None, True), ("abc", None)], SAMPLES_SCHEMA)
    )
    assert collect_spans(untrained_model, spark, [*CASES, BARE_KEY]) == [
        *CASES.values(),
        [],
    ]
    assert generate_training_samples(documents(spark, [])).isEmpty()
    assert untrained_model.scan(documents(spark, [])).isEmpty()


def test_model_detects_bare_keys_at_any_offset_without_duplicates(spark, model):
    long_prefix = generate_text(1, 50_000) + " "
    assert collect_spans(
        model, spark, [long_prefix + BARE_KEY, f"token={BARE_KEY}"]
    ) == [
        [("random", len(long_prefix), len(long_prefix) + 24)],
        [("assign", 6, 30)],
    ]


def test_model_distinguishes_unseen_keys_from_identifiers(model):
    rng = random.Random(5)
    nouns = "account buffer client default handler index manager request service update".split()
    identifiers = [
        separator.join(rng.sample(nouns, 3))
        for separator in ("", "_", "-", "/")
        for _ in range(50)
    ]
    identifiers += [name.upper() for name in identifiers] + [
        name.title().replace("_", "") for name in identifiers
    ]
    keys = [
        "".join(rng.choices(string.ascii_letters + string.digits, k=24))
        for _ in range(500)
    ]
    assert (model.log_likelihood_ratios(keys) >= 8).mean() > 0.98
    assert (model.log_likelihood_ratios(identifiers) >= 8).mean() < 0.01


def test_edge_case_rows_have_no_spans_and_preserve_columns(spark, model):
    scanned_df = model.scan(
        documents(spark, EDGE_CASE_ROWS).withColumnRenamed("score", "spans")
    )
    assert scanned_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS[1:], "spans"]
    assert [row.spans for row in scanned_df.collect()] == [[]] * len(EDGE_CASE_ROWS)


def test_query_reports_all_pattern_matches_with_few_false_positives(spark, data_dir):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
    rules = [("assign", assignment_pattern, 2, 12), ("access", "AKIA[A-Z0-9]+", 0, 18)]
    rules += [("hex", "[0-9a-f]+", 0, 16)]
    findings = {
        row.doc_id: row for row in queries.secret_findings(spark, data_dir).collect()
    }
    for document in run_sql("FROM documents", data_dir).to_pylist():
        spans = [
            (kind, *match.span())
            for kind, pattern, group, min_length in rules
            for match in re.finditer(pattern, document["text"])
            if len(match[group]) >= min_length
        ]
        expected_spans = [
            ":".join(map(str, span)) for span in sorted(spans, key=lambda span: span[1])
        ]
        row = findings[document["doc_id"]]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert row[1:4] == tuple(
            sum(span[0] == kind for span in spans) for kind, *_ in rules
        )
        assert set(expected_spans) <= set(row.spans.split(","))
    assert sum(row.n_assign for row in findings.values()) > 0
    assert sum(row.n_random for row in findings.values()) <= len(findings) / 200


def test_query_assignment_spans_start_at_variable_name(spark, tmp_path):
    texts = [
        "😀 secret = '0123456789abcdef'",
        "0123456789abcdefapikey:abcdefghijkl",
        None,
    ]
    documents(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    findings = queries.secret_findings(spark, str(tmp_path)).orderBy("doc_id").collect()
    expected_spans = ["assign:2:28,hex:12:28", "hex:0:17,assign:16:35", ""]
    digests = [hashlib.sha256(spans.encode()).hexdigest() for spans in expected_spans]
    assert [row.base_sha256 for row in findings] == digests
    assert findings[0].spans == expected_spans[0]


def log_likelihood(value, samples):
    """Return the log-likelihood of ``value`` under a Markov model of exact trigram counts in ``samples``."""
    char_classes = (
        " ",
        string.ascii_lowercase,
        string.ascii_uppercase,
        string.digits,
        "+",
        "/_-",
    )
    class_by_char = {char: members for members in char_classes for char in members}
    trigram_counts = Counter(
        trigram
        for sample in samples
        for trigram in zip(f"  {sample}", f" {sample}", sample)
    )

    def count_where(predicate):
        return sum(
            count for trigram, count in trigram_counts.items() if predicate(*trigram)
        )

    def estimate_probability(first, second, third):
        uniform_prob = 1 / len(class_by_char[third])
        class_count = count_where(lambda a, b, c: c in class_by_char[third])
        emission_prob = (
            (count_where(lambda a, b, c: c == third) + uniform_prob) / (class_count + 1)
            + uniform_prob
        ) / 2
        class_transition_count = (
            count_where(
                lambda a, b, c: b in class_by_char[second] and c in class_by_char[third]
            )
            + 1 / 6
        )
        class_based_prob = (
            emission_prob
            * class_transition_count
            / (count_where(lambda a, b, c: b in class_by_char[second]) + 1)
        )
        bigram_count = count_where(lambda a, b, c: (b, c) == (second, third))
        bigram_prob = (bigram_count + class_based_prob) / (
            count_where(lambda a, b, c: b == second) + 1
        )
        context_count = count_where(lambda a, b, c: (a, b) == (first, second))
        trigram_prob = (trigram_counts[first, second, third] + bigram_prob) / (
            context_count + 1
        )
        return 0.3 * trigram_prob + 0.3 * bigram_prob + 0.4 * class_based_prob

    return sum(
        math.log(estimate_probability(*trigram))
        for trigram in zip(f"  {value}", f" {value}", value)
    )


def test_log_likelihood_ratios_match_reference(spark):
    secrets = [BARE_KEY, "Zx81+/Qp0aa7"]
    identifiers = ["read_table", "readTable2", "table-name", "a"]
    samples = [
        (value, value in secrets) for value in (*secrets, *identifiers, identifiers[0])
    ]
    model = train_secret_model(create_df(spark, samples, SAMPLES_SCHEMA).repartition(3))
    values = [BARE_KEY, "read_name", "Q9/z+", "x", ""]
    expected = [
        log_likelihood(v, secrets) - log_likelihood(v, [*identifiers, identifiers[0]])
        for v in values
    ]
    assert model.log_likelihood_ratios(values) == pytest.approx(expected, abs=1e-4)
