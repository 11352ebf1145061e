"""Test routing, rate adjustments and fallbacks, with one series per scenario in a shared plan."""

import pytest
from pyspark.sql.functions import lit

from fitrate import Inputs, RunPlan
from fitrate.operators.routing import (
    filter_routes_by_mode,
    build_default_routes,
    validate_routes,
)
from fitrate.terms import CORRELATIONS, MODES, UNRANKED
from tests.builders import NAN, multiset, inputs, row, collect_multiset, settings

QUARTILE_BY_DEALER = {
    1: "lowest",
    2: "low",
    3: "medium",
    4: "high",
    5: UNRANKED,
    6: "medium",
}
# Each rule table has one accessory, so its code identifies the table a dealer was routed to.
PEER_CODES = {"lowest": "AA", "low": "BB", "medium": "CC", "high": "DD"}
DEALER_RULE_CODES = {4: "EE", 1: "FF", 5: "GG"}


def one_dealer_per_quartile(series, correlation, **overrides):
    base_row = row(series=series, correlation=correlation, **overrides)
    return (
        [
            base_row
            | row(dealer=dealer, quartile=quartile, new="Yes" if dealer == 6 else "No")
            for dealer, quartile in QUARTILE_BY_DEALER.items()
        ],
        [
            base_row | row(quartile=quartile, code=code)
            for quartile, code in PEER_CODES.items()
        ],
        [
            base_row | row(dealer=d, quartile=QUARTILE_BY_DEALER[d], code=code)
            for d, code in DEALER_RULE_CODES.items()
        ],
    )


def scenario(series, allocations, peer_rules=(), dealer_rules=()):
    return (
        [row(series=series) | overrides for overrides in allocations],
        [row(series=series, quartile="medium") | overrides for overrides in peer_rules],
        [row(series=series, quartile="high") | overrides for overrides in dealer_rules],
    )


TOP_DEALER = row(quartile="high", correlation="Positive")

SCENARIOS = [
    *(
        one_dealer_per_quartile(correlation, correlation)
        for correlation in CORRELATIONS
    ),
    *(
        one_dealer_per_quartile("two models", "Positive", model=model)
        for model in (10, 11)
    ),
    scenario(
        "other segment",
        [row(label=2)],
        [
            row(code=c, vehicles_sold=4, accessories_sold=n)
            for n, c in enumerate("ABCD")
        ],
    ),
    scenario(
        "other models",
        [row(model=3)],
        [
            row(model=1, vehicles_sold=10, accessories_sold=2),
            row(model=2, vehicles_sold=10, accessories_sold=4),
            row(model=3, vehicles_sold=99, accessories_sold=99, label=1),
        ],
    ),
    scenario("no quantities", [row(label=1)], [row()]),
    scenario("empty set", [row()], [row(quartile="high")]),
    scenario(
        "pooled own rules",
        [TOP_DEALER | row(label=1, dealer=8)],
        dealer_rules=[row(vehicles_sold=10, accessories_sold=5)],
    ),
    scenario(
        "own rules",
        [
            TOP_DEALER | row(business_month=202203),
            TOP_DEALER | row(dealer=7, business_month=202202),
        ],
        dealer_rules=[
            *(
                row(rate=rate, correlation="Negative", correl=-0.4)
                for rate in (0.99, 1.5, NAN)
            ),
            row(dealer=9),
        ],
    ),
    scenario(
        "two cells",
        [TOP_DEALER, TOP_DEALER, row(quartile="high")],
        dealer_rules=[row(rate=1.0), row(rate=1.0)],
    ),
    scenario(
        "ineligible",
        [
            row(model=1, dealer=1),
            row(model=None, dealer=2),
            row(model=1, dealer=3, label=None),
            row(model=1, dealer=4, quartile="low "),
            row(model=1, dealer=5, correlation=None),
        ],
        [row(model=1, rate=0.2), row(model=1, rate=0.2), row(model=1, rate=None)],
    ),
]


@pytest.fixture(scope="module")
def recommended(spark):
    allocations, peer_rules, dealer_rules = (
        sum(tables, []) for tables in zip(*SCENARIOS)
    )
    input_tables = inputs(
        spark, allocations=allocations, peer_rules=peer_rules, dealer_rules=dealer_rules
    )
    plan = RunPlan(input_tables, settings(booster=0.05, reducer=0.05))
    rows_by_mode = {
        mode: plan.rerouted(mode).dealer_recommendations().collect() for mode in MODES
    }

    def get_recommendations(series, columns, mode="lite"):
        return collect_multiset(
            [r for r in rows_by_mode[mode] if r.series_name == series], columns
        )

    return get_recommendations


@pytest.mark.parametrize(
    ("mode", "correlation", "codes", "adjusted"),
    [
        ("lite", "None", "BB CC DD EE GG DD", {}),
        ("lite", "Positive", "BB CC DD EE GG DD", {"EE": 0.105}),
        ("lite", "Negative", "FF AA BB CC GG BB", {"FF": 0.095}),
        ("maxi", "None", "DD DD DD EE GG DD", {}),
        ("maxi", "Positive", "DD DD DD EE GG DD", {"EE": 0.105}),
        ("maxi", "Negative", "FF AA AA AA GG AA", {"FF": 0.095}),
    ],
)
def test_routes_each_quartile_to_expected_rule_table(
    recommended, mode, correlation, codes, adjusted
):
    expected = [
        (d, c, adjusted.get(c, 0.1), "No") for d, c in enumerate(codes.split(), start=1)
    ]
    assert recommended(correlation, "dealer code rate fallback", mode) == multiset(
        *expected
    )


def test_only_peer_rates_preserve_new_product_flag(recommended):
    expected = multiset(
        (1, "No"), (2, "No"), (3, "No"), (4, None), (5, None), (6, "Yes")
    )
    assert recommended("None", "dealer new") == expected


def test_booster_applies_once_when_cells_share_a_rule_table(recommended):
    rates = recommended("two models", "code model rate")
    assert {r for r in rates if r[0] == "EE"} == {("EE", 10, 0.105), ("EE", 11, 0.105)}


def test_segment_without_rules_falls_back_to_pooled_segments(recommended):
    expected = [(code, n / 4, 2, "Yes") for n, code in enumerate("ABCD")]
    assert recommended("other segment", "code rate label fallback") == multiset(
        *expected
    )


def test_fallback_pools_models_with_equal_sales_and_excludes_other_segments(
    recommended,
):
    assert recommended("other models", "model rate tier") == multiset((3, 0.3, 1))


def test_pooled_rate_is_zero_without_quantities(recommended):
    assert recommended("no quantities", "rate") == multiset((0.0,))


def test_empty_rule_set_produces_no_recommendations(recommended):
    assert not recommended("empty set", "dealer")


def test_pooled_dealer_rules_apply_to_any_dealer_without_boost(recommended):
    assert recommended("pooled own rules", "dealer rate adjustment") == multiset(
        (8, 0.5, "keep")
    )


def test_dealer_rules_preserve_correlation_and_use_earliest_month_in_cell(recommended):
    result = recommended("own rules", "dealer rate correlation correl business_month")
    assert result == multiset((1, 1.0, "Negative", -0.4, 202202))


def test_deduplicates_within_but_not_across_cells(recommended):
    assert recommended("two cells", "dealer rate correlation") == multiset(
        *[(1, 1.0, "None")] * 2
    )


def test_ineligible_rows_are_excluded_and_conflicting_rules_both_apply(recommended):
    assert recommended("ineligible", "dealer rate") == multiset((1, 0.2), (1, None))


def test_default_routes_match_configured_routes(spark, data_dir):
    validate_routes(build_default_routes(spark))
    configured_df = Inputs.from_folder(spark, data_dir)["rule_routes"]
    assert collect_multiset(build_default_routes(spark)) == collect_multiset(
        configured_df
    )


@pytest.mark.parametrize(
    ("spoil", "message"),
    [
        (lambda routes: routes.union(routes.limit(1)), "is repeated"),
        (
            lambda routes: routes.withColumn("rule_kind", lit("dealer")),
            "unknown rule set",
        ),
        (lambda routes: routes.replace("boost", None), "unknown adjustment"),
    ],
)
def test_rejects_invalid_routes(spark, spoil, message):
    with pytest.raises(ValueError, match=message):
        validate_routes(spoil(build_default_routes(spark)))


def test_rejects_unknown_mode(spark):
    with pytest.raises(ValueError, match="unknown mode"):
        filter_routes_by_mode(build_default_routes(spark), "midi")
