"""Test that ranks and medians stay exact when a group spans multiple partitions."""

import random
import statistics
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, floor

from fitrate.operators import hot_keys, large_groups
from fitrate.sources.schemas import DOUBLE, LONG, schema
from fitrate.sources.small_tables import collect_bounded, create_literal_table
from tests.builders import multiset, collect_multiset

RNG = random.Random(3)
KEYS = [None, 1, 2, 3]
VALUES = [
    (RNG.choice([None, 1, 1, 1, 2]), row_id, RNG.choice([None, 0.0, 0.0, RNG.random()]))
    for row_id in range(900)
] + [(3, 900, None)]


@pytest.fixture
def rows(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    return create_literal_table(spark, VALUES, schema(key=LONG, id=LONG, value=DOUBLE))


def test_running_totals_accumulate_across_range_partitions(rows):
    expected = []
    for key in KEYS:
        ids = [row_id for row_key, row_id, _ in VALUES if row_key == key]
        expected += [
            (row_id, running_total, sum(ids))
            for row_id, running_total in zip(ids, accumulate(ids))
        ]
    totals_df = large_groups.with_running_totals(
        rows, ["key"], ["id"], {"ids": col("id")}
    )
    assert collect_multiset(totals_df, "id running_ids total_ids") == multiset(
        *expected
    )


def test_medians_apply_frequency_weights_and_ignore_nulls(rows):
    expected = []
    for key in KEYS[:-1]:
        non_null_rows = [
            (row_id, v)
            for row_key, row_id, v in VALUES
            if row_key == key and v is not None
        ]
        values = [
            value for row_id, value in non_null_rows for _ in range(1 + int(value * 9))
        ]
        expected.append((key, statistics.median(values), len(values)))
    weight = 1 + floor(col("value") * 9)
    assert collect_multiset(
        large_groups.compute_medians(rows, ["key"], "value", weight)
    ) == multiset(*expected)


def test_only_groups_above_threshold_are_skewed(rows, configure):
    assert hot_keys.split_skewed_groups(rows, ["key"])[1] is None
    configure(large_groups.SKEW_THRESHOLD_CONFIG_KEY, 1)
    non_skewed_df, skewed_df = hot_keys.split_skewed_groups(rows, ["key"])
    assert collect_multiset(non_skewed_df) == multiset(VALUES[-1])
    assert collect_multiset(skewed_df) == multiset(*VALUES[:-1])


def test_collect_bounded_raises_instead_of_truncating(rows):
    with pytest.raises(ValueError, match="at most 900 values"):
        collect_bounded(rows, 900, "values")
