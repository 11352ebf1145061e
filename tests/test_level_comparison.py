"""Test that a multi-level rollup matches separate per-level rollups and uses a cheaper plan."""

import random
from collections import Counter

import pytest

from fitrate.operators.large_groups import SKEW_THRESHOLD_CONFIG_KEY
from fitrate.operators.lookups import attach_lookups
from fitrate.operators.rollup import COARSEST_LEVEL, THRESHOLD, roll_up_scenarios
from fitrate.operators.screening import exclude_quarantined
from fitrate.reports.tiers import count_rate_groups
from fitrate.sources.scratch import materialize
from fitrate.terms import ACCESSORY, CORRELATIONS, LEVEL, LEVELS
from fitrate.tuning.pooling import compare_levels
from tests.builders import NAN, inputs, row, collect_multiset

SCENARIOS = [(0.5, level) for level in LEVELS]


@pytest.fixture(scope="module")
def rules(spark):
    """Synthetic rules with missing keys and rates, duplicates, returns and invalid lookups."""
    choice = random.Random(0).choice
    dealers = range(60)
    rule_rows = [
        row(
            dealer=dealer,
            code=code,
            label=choice([0, 0, 1, 1, 2, None]),
            correlation=choice([*CORRELATIONS, None]),
            quartile=choice(["lowest", "low", "low", "high", None]),
            rate=choice([0.0, 0.1, 0.2, 0.35, 0.5, 0.9, NAN, None]),
        )
        for dealer in dealers
        for code in ("AA", "AA", "AA", "BB", None)
    ]
    sales = [
        row(dealer=d, sales=choice([0, 3, -3, 7, None]) if d % 2 else 0)
        for d in dealers[1:]
    ]
    geography = [row(dealer=d, district=d % 2 if d > 3 else None) for d in dealers[2:]]
    run_inputs = inputs(
        spark,
        dealer_rules=rule_rows + rule_rows[::7],
        sales_history=sales + sales[:10:5],
        dealer_geography=geography + geography[-1:],
    )
    tables = (
        run_inputs[name]
        for name in ("dealer_rules", "sales_history", "dealer_geography")
    )
    return materialize(attach_lookups(*tables), "rules")


@pytest.fixture(scope="module")
def one_by_one(rules):
    """Per-level rollups; a second threshold forces each scenario to aggregate its own copy."""
    rollup_df = roll_up_scenarios(rules, [*SCENARIOS, (0.1, LEVELS[0])])
    return materialize(rollup_df.filter(rollup_df[THRESHOLD] == 0.5), "one-by-one")


@pytest.mark.parametrize("crowded", [1000, 50])
def test_multi_level_rollup_matches_per_level_rollups(
    rules, one_by_one, configure, crowded
):
    configure(SKEW_THRESHOLD_CONFIG_KEY, crowded)
    multi_level_df = materialize(roll_up_scenarios(rules, SCENARIOS), "together")
    expected = one_by_one.collect()
    assert {rule[LEVEL] for rule in expected} == set(LEVELS)
    assert Counter(multi_level_df.select(*one_by_one.columns).collect()) == Counter(
        expected
    )

    def count_valid_groups(df):
        return collect_multiset(
            count_rate_groups(exclude_quarantined(df), [COARSEST_LEVEL, LEVEL], {})
        )

    assert count_valid_groups(multi_level_df) == count_valid_groups(one_by_one)


def test_empty_input_returns_empty_comparison(rules):
    assert compare_levels(rules.limit(0), 0.5, 0.05).collect() == []


def test_plan_explodes_after_window_and_aggregates_without_accessory_key(rules):
    plan = (
        compare_levels(rules, 0.5, 0.05)._jdf.queryExecution().executedPlan().toString()
    )
    downstream_plan, _, upstream_plan = plan.partition("Window ")
    assert "Generate " in downstream_plan and "Generate " not in upstream_plan
    assert not any(
        ACCESSORY in line for line in plan.splitlines() if "HashAggregate" in line
    )
