"""Tests for what-if analyses against hand-calculated results."""

import pytest

from fitrate import RunPlan
from fitrate.tuning.factors import solve_booster_for_lift
from fitrate.tuning.routes import compare_routes
from tests.builders import NAN, multiset, inputs, row, collect_multiset, settings


def test_booster_compensates_for_capped_rates_when_lift_is_reachable(spark):
    rates_by_label = {
        0: [0.2, 0.5, NAN, 0.0],
        1: [0.5, 1.5],
        2: [0.95, 1.0],
        3: [0.01, 1.0],
    }
    rules = [
        row(
            label=label,
            dealer=dealer,
            rate=rate,
            correlation="Positive",
            quartile="high",
        )
        for label in rates_by_label
        for dealer, rate in enumerate(rates_by_label[label])
    ]
    sales = [
        row(dealer=dealer, sales=quantity)
        for dealer in range(4)
        for quantity in (2, 1, None)
    ]
    run_inputs = inputs(spark, dealer_rules=rules, sales_history=sales)
    boosters_df = solve_booster_for_lift(
        run_inputs["dealer_rules"], run_inputs["sales_history"], 0.1, 5.0
    )
    assert collect_multiset(
        boosters_df, "label rule_rows base_installs q4_booster reachable"
    ) == multiset(
        (0, 2, 1.4, 0.1, True),
        (1, 2, 3.0, 0.3, True),
        (2, 2, 3.9, None, False),
        (3, 2, 2.02, None, False),
    )


def test_custom_routes_are_validated_and_can_change_rule_level(spark):
    top_dealers = [row(correlation="Positive", quartile="high", rate=0.4, sales=10)]
    run_inputs = inputs(
        spark,
        allocations=top_dealers,
        dealer_rules=top_dealers,
        sales_history=top_dealers,
    )
    plan = RunPlan(run_inputs, settings(booster=0.5))
    routes_df = run_inputs["rule_routes"]
    with pytest.raises(ValueError, match="is repeated"):
        compare_routes(plan, routes_df.union(routes_df))
    impact_df = compare_routes(plan, routes_df.replace("boost", "keep"))
    columns = "level standard_rows custom_rows standard_installs custom_installs"
    assert collect_multiset(impact_df, columns) == multiset(
        ("dealer-grain-segment-corr-quartile", 1, 0, 6.0, 0.0),
        ("district-grain", 0, 1, 0.0, 4.0),
    )
