"""Tests for water-filling allocation against hand-computed values and sampling to target sizes."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, when

from fitrate.llm import queries
from fitrate.llm.mixing import assign_cyclic_weights, measure_documents, plan_mix
from tests.builders import multiset, collect_multiset
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    create_df,
    read_sample_documents,
    words_of,
)

SIZES = "doc_id long, source string, size long"
WEIGHTS = "source string, weight double"


def assert_near_targets(rows, max_epochs):
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[row.source].append(row)
    for source_rows in rows_by_source.values():
        copies = [row.copies for row in source_rows]
        sizes = [row.size for row in source_rows]
        assert source_rows[0].source_size == sum(sizes)
        assert max(copies) <= max_epochs and max(copies) - min(copies) <= 1
        assert (
            abs(
                sum(row.copies * row.size for row in source_rows)
                - source_rows[0].target
            )
            <= max(sizes) / 2
        )


@pytest.mark.parametrize(
    ("epochs", "targets"),
    [(0.1, [70, 28, 14, 0]), (1.0, [200, 600, 320, 0]), (9, [200, 600, 1200, 0])],
)
def test_redistributes_excess_budget_from_capped_sources(spark, epochs, targets):
    sources = ["a"] * 10 + ["b"] * 30 + [None] * 60 + ["unweighted"] * 12
    sizes_df = create_df(
        spark, [(n, source, 5 + n % 2 * 10) for n, source in enumerate(sources)], SIZES
    )
    weights_df = create_df(
        spark, [("a", 5), ("b", 1), ("b", 1), (None, 1), ("absent", 9)], WEIGHTS
    )
    rows = (
        plan_mix(sizes_df, weights_df, epochs, max_epochs=2)
        .with_copies(sizes_df)
        .collect()
    )
    actual_targets = {row.source: row.target for row in rows}
    assert [
        actual_targets[source] for source in dict.fromkeys(sources)
    ] == pytest.approx(targets)
    assert_near_targets(rows, 2)


def test_cyclic_weights_follow_code_point_order_with_nulls_last(spark):
    sources = ["b", None, "é", "B", "", "😀", "￿", "b"]
    weights_df = assign_cyclic_weights(
        create_df(spark, [(1, name, 1) for name in sources], SIZES), (5, 2, 1)
    )
    sorted_sources = ["", "B", "b", "é", "￿", "😀", None]
    assert collect_multiset(weights_df) == multiset(
        *zip(sorted_sources, [5.0, 2.0, 1.0] * 3)
    )


def test_sample_depends_on_seed_but_not_partitioning(spark):
    sizes_df = create_df(
        spark, [(doc_id, "hot", doc_id % 9) for doc_id in range(3000)], SIZES
    )
    weights_df = create_df(spark, [("hot", 1)], WEIGHTS)

    def collect_sample(df, seed):
        return sorted(plan_mix(df, weights_df, 1.3, 2, seed).with_copies(df).collect())

    baseline = collect_sample(sizes_df, seed=1)
    assert_near_targets(baseline, 2)
    assert (
        baseline
        == collect_sample(sizes_df.repartition(7), seed=1)
        != collect_sample(sizes_df, seed=2)
    )


def test_sampling_replicates_edge_case_rows_with_all_columns(spark):
    source_col = when(col("doc_id") < 903, "blank").when(col("doc_id") < 906, "long")
    docs_df = documents(spark, EDGE_CASE_ROWS).withColumn("source", source_col)
    sizes_df = measure_documents(docs_df)
    assert collect_multiset(sizes_df, "doc_id size") == multiset(
        *((i, len(words_of(t))) for i, t in EDGE_CASE_ROWS)
    )
    mix = queries.plan_standard_mix(sizes_df)
    copies = Counter()
    for row in mix.with_copies(docs_df).collect():
        copies[row[: len(docs_df.columns)]] += row.copies
    assert Counter(map(tuple, mix.sample(docs_df).collect())) == +copies
    assert queries.plan_standard_mix(sizes_df.limit(0)).sample(docs_df).isEmpty()


def test_query_allocates_one_and_a_half_epochs_by_weight(spark, data_dir):
    rows = queries.source_mix(spark, data_dir).collect()
    sizes = [
        (doc_id, len(words_of(text)))
        for doc_id, text in read_sample_documents(data_dir)
    ]
    assert collect_multiset(rows, "doc_id size") == multiset(*sizes)
    assert all(row.taken == row.copies * row.size for row in rows)
    assert_near_targets(rows, 2)

    sources = sorted({(row.source, row.source_size, row.target) for row in rows})
    for source, _, target in sources:
        sampled_size = sum(row.taken for row in rows if row.source == source)
        assert sampled_size == pytest.approx(target, rel=0.005)
    weights = [(5, 2, 1)[i % 3] for i in range(len(sources))]
    water_level = max(target / weight for (*_, target), weight in zip(sources, weights))
    expected_targets = [
        min(water_level * weight, 2 * size)
        for (_, size, _), weight in zip(sources, weights)
    ]
    assert [target for *_, target in sources] == pytest.approx(expected_targets)
    assert sum(expected_targets) == pytest.approx(1.5 * sum(row.size for row in rows))
