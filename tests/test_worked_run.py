"""Tests for reports and what-if analyses on one small run with hand-calculated results.

In January, dealers 1 and 2 use peer rules and dealer 3 uses boosted dealer-specific rules. Dealer
4, the only dealer in its region, falls back to pooled rules from another segment. Dealer 2 is
allocated in two business months, so it has double weight. Both groups of accessory BB are below
the threshold and are pooled to (70 * 0.05 + 30 * 0.168) / 100 = 0.0854.
In December only dealer 1 is allocated, with no sales. Series F fails due to missing geography.
"""

import pytest

from fitrate.reports import changes, demand
from fitrate.reports import queries as reports
from fitrate.terms import (
    DEALER_LEVEL,
    DISTRICT_LEVEL,
    FALLBACK_CATEGORY,
    WHOLE_DISTRICT_LEVEL,
)
from fitrate.tuning import queries as tuning
from tests.builders import (
    MONTH,
    NAN,
    multiset,
    write_input_folder,
    report,
    row,
    collect_multiset,
    table,
)

DECEMBER = 202112
NOW = ("A", MONTH)
BEFORE = ("A", DECEMBER)
FAILED = ("F", MONTH)
POOLED_LEVEL = WHOLE_DISTRICT_LEVEL
DEALER_WITH_OWN_RULES = row(dealer=3, quartile="high", correlation="Positive")
NO_RULES_AUDIT_ENTRY = row(
    dealer=4, category=FALLBACK_CATEGORY, business_month=DECEMBER, rules_created="No"
)

TABLES = {
    "allocations": [
        *(row(dealer=dealer) for dealer in (1, 2, 2)),
        row(dealer=2, business_month=MONTH + 1),
        DEALER_WITH_OWN_RULES,
        row(dealer=4, quartile="lowest"),
        row(month=DECEMBER),
        row(series="F", dealer=9),
    ],
    "peer_rules": [
        *(
            row(quartile="medium", code=c, rate=r)
            for c, r in (("AA", 0.5), ("BB", 0.05))
        ),
        *(row(quartile="high", code=c, rate=r) for c, r in (("AA", 0.5), ("BB", 0.01))),
        row(quartile="high", code="DD", rate=NAN),
        row(label=1, vehicles_sold=10, accessories_sold=1),
        *(
            row(month=DECEMBER, quartile="medium", code=code, rate=rate)
            for code, rate in (("AA", 0.45), ("BB", 0.14), ("CC", 0.3))
        ),
        row(series="F", quartile="medium", rate=0.5),
    ],
    "dealer_rules": [
        DEALER_WITH_OWN_RULES | row(rate=0.4),
        DEALER_WITH_OWN_RULES | row(code="BB", rate=0.16),
    ],
    "sales_history": [
        row(dealer=d, sales=sales) for d, sales in ((1, 10), (2, 30), (3, 30))
    ],
    "dealer_geography": [
        *(row(dealer=d) for d in (1, 2, 3)),
        row(dealer=4, region=200),
    ],
    "retail_reports": [
        *[report(1, 1, ["AA", "AA"])] * 2,
        report(2, 2, ["BB"]),
        report(3, 2, []),
        report(4, 3, None),
        report(5, 4, ["aa"], dealer_number=3),
        report(6, 5, ["AA", "AA"], dealer_number=50, business_month=DECEMBER),
        report(7, 6, [], dealer_number=2, business_month=DECEMBER),
        report(8, 7, None, dealer_number=3, business_month=DECEMBER),
        report(9, 8, [], business_month=DECEMBER, model=7)
        | {
            "accessories": [
                {"accessory_code": "AA", "msrp_cents": c} for c in (400, None)
            ]
        },
    ],
    "dealer_renumbering": [row(old_dealer_number=50, new_dealer_number=2)],
    "audit_log": [
        NO_RULES_AUDIT_ENTRY,
        NO_RULES_AUDIT_ENTRY,
        row(dealer=5, series="B", category=FALLBACK_CATEGORY, rules_created="no"),
        row(dealer=None, category=FALLBACK_CATEGORY),
        row(category=FALLBACK_CATEGORY.lower()),
    ],
}


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: query(
        spark, write_input_folder(spark, tmp_path, **(tables or TABLES))
    )


def test_counts_rows_by_tier(run):
    assert collect_multiset(run(reports.tier_counts)) == multiset(
        (*NOW, DEALER_LEVEL, 1, 1, 1, 0, 1 / 9),
        (*NOW, DISTRICT_LEVEL, 3, 2, 1, 0, 3 / 9),
        (*NOW, POOLED_LEVEL, 5, 4, 2, 1, 5 / 9),
        (*BEFORE, DISTRICT_LEVEL, 2, 1, 2, 2, 2 / 3),
        (*BEFORE, POOLED_LEVEL, 1, 1, 1, 1, 1 / 3),
    )


def test_each_rate_is_traced_to_its_source(run):
    lineage_df = run(reports.explain_recommendations).filter(
        f"target_month_min = {MONTH}"
    )
    peer_keys = [
        (*NOW, None, 1, MONTH),
        (*NOW, None, 2, MONTH),
        (*NOW, None, 2, MONTH + 1),
    ]
    assert collect_multiset(lineage_df) == multiset(
        *(
            (*key, "AA", "peer", "medium", 0, "keep", 0.5, 0.5, DISTRICT_LEVEL)
            for key in peer_keys
        ),
        *(
            (*key, "BB", "peer", "medium", 0, "keep", 0.05, 0.0854, POOLED_LEVEL)
            for key in peer_keys
        ),
        (
            *NOW,
            None,
            3,
            MONTH,
            "AA",
            "dealer",
            "high",
            0,
            "boost",
            0.42,
            0.42,
            DEALER_LEVEL,
        ),
        (
            *NOW,
            None,
            3,
            MONTH,
            "BB",
            "dealer",
            "high",
            0,
            "boost",
            0.168,
            0.0854,
            POOLED_LEVEL,
        ),
        (*NOW, None, 4, MONTH, "AA", "peer", "low", 2, "keep", 0.1, 0.1, POOLED_LEVEL),
    )


def test_demand_rolls_up_from_district_to_national_level(run):
    totals_df = run(reports.accessory_demand_totals).filter(
        f"target_month_min = {MONTH}"
    )
    areas = [("district", 100, 1), ("region", 100, None)]
    assert collect_multiset(totals_df) == multiset(
        *((MONTH, "AA", *area, 3, 70, 32.6, 32.6 / 70) for area in areas),
        (MONTH, "AA", "district", 200, 1, 1, 0, 0.0, None),
        (MONTH, "AA", "region", 200, None, 1, 0, 0.0, None),
        (MONTH, "AA", "national", None, None, 4, 70, 32.6, 32.6 / 70),
        *(
            (MONTH, "BB", *a, 3, 70, 5.978, 0.0854)
            for a in (*areas, ("national", None, None))
        ),
    )


def test_top_five_accessories_deduplicate_and_break_ties_by_code_point(spark, run):
    assert collect_multiset(run(reports.top_accessories_per_dealer)) == multiset(
        *(
            (MONTH, d, 1, "AA", installs, 1)
            for d, installs in ((1, 5.0), (2, 15.0), (3, 12.6))
        ),
        *(
            (MONTH, d, 2, "BB", installs, 1)
            for d, installs in ((1, 0.854), (2, 2.562), (3, 2.562))
        ),
    )
    tied_rows = [
        row(code=code, model=model, sales=5) for code in "éaZB70" for model in (None, 1)
    ]
    top_df = demand.get_top_accessories(
        table(spark, "recommendations", tied_rows), count=5
    )
    assert collect_multiset(top_df) == multiset(
        *((MONTH, 1, n, code, 1.0, 2) for n, code in enumerate("07BZa", 1))
    )


def test_rate_change_requires_five_point_difference_and_consecutive_months(spark, run):
    assert collect_multiset(run(reports.recommendation_changes)) == multiset(
        (*NOW, None, 1, "AA", "raised", 45, 50),
        (*NOW, None, 1, "BB", "lowered", 14, 9),
        (*NOW, None, 1, "CC", "dropped", 30, None),
        *(
            (*NOW, None, d, "AA", "added", None, new)
            for d, new in ((2, 50), (3, 42), (4, 10))
        ),
        *((*NOW, None, d, "BB", "added", None, 9) for d in (2, 3)),
    )
    rates = [
        row(month=DECEMBER, rate=0.095),
        row(rate=0.1449),
        row(month=MONTH + 2, rate=0.9),
    ]
    assert changes.find_rate_changes(
        table(spark, "recommendations", rates), min_points=5
    ).isEmpty()


def test_backtest_uses_latest_reports_with_non_null_accessories(run):
    assert collect_multiset(run(reports.backtest_recommendations)) == multiset(
        (*NOW, "AA", 2, 3, 1.42, 1, 0.25 + 0.25 + 0.42**2, 1),
        (*NOW, "BB", 2, 3, 0.2562, 0, 3 * 0.0854**2, 0),
    )


def test_shortfalls_rank_top_three_dealers_per_district(run):
    assert collect_multiset(run(reports.dealer_shortfalls)) == multiset(
        (MONTH, 100, 1, 1, 3, 0.505, 0), (MONTH, 100, 1, 2, 1, 0.171, 1)
    )
    tied_df = run(
        reports.dealer_shortfalls,
        allocations=[row(dealer=d) for d in range(5)],
        peer_rules=[row(quartile="medium", rate=0.5)],
        retail_reports=[
            report(d, d, [] if d else ["AA"], dealer_number=d) for d in range(5)
        ],
    )
    assert collect_multiset(tied_df, "place dealer shortfall") == multiset(
        (1, 1, 0.5), (2, 2, 0.5), (3, 3, 0.5)
    )


def test_audit_summary_counts_distinct_dealers_per_scope(run):
    assert collect_multiset(run(reports.audit_summary)) == multiset(
        ("month", "A", DECEMBER, 2, 1, 1),
        ("month", "A", MONTH, 1, 1, 0),
        ("month", "B", MONTH, 1, 1, 0),
        ("series", "A", None, 3, 1, 1),
        ("series", "B", None, 1, 1, 0),
        ("all", None, None, 4, 2, 1),
    )


def test_quartile_migration_counts_transitions_and_absent_dealers(run):
    prior_quartiles = [
        (1, "low"),
        (1, "low"),
        (2, "low"),
        (3, "low"),
        (3, "high"),
        (4, "High"),
        (5, "low"),
    ]
    allocations = [
        *(
            row(month=DECEMBER, dealer=dealer, quartile=quartile)
            for dealer, quartile in prior_quartiles
        ),
        *(
            row(dealer=d, quartile=q)
            for d, q in ((1, "high"), (2, None), (3, "low"), (5, "high"))
        ),
        row(series="B", month=DECEMBER),
    ]
    assert collect_multiset(
        run(reports.quartile_migration, allocations=allocations)
    ) == multiset(
        (*BEFORE, "low", "high", 2, 2 / 3),
        (*BEFORE, "low", "absent", 1, 1 / 3),
        (*BEFORE, "mixed", "low", 1, 1.0),
    )


def test_coarser_rollup_levels_yield_fewer_rates_and_quarantine_individual_rows(run):
    coarse_levels = ("district_segment_corr", "district_segment", "district_grain")
    assert collect_multiset(run(tuning.rollup_level_comparison)) == multiset(
        (*NOW, "dealer", 9, 0, 9, 0),
        (*NOW, "district", 9, 0, 5, 0),
        *((*NOW, level, 9, 0, 4, 1) for level in coarse_levels),
        *(
            (*BEFORE, level, 3, 0, 3, 0)
            for level in ("dealer", "district", *coarse_levels)
        ),
        (*FAILED, "dealer", 1, 0, 1, 0),
        *((*FAILED, level, 0, 1, 0, 0) for level in ("district", *coarse_levels)),
    )


def test_modes_are_compared_per_dealer(run):
    assert collect_multiset(run(tuning.mode_comparison)) == multiset(
        (*NOW, "AA", 0, 0, 1, 0, 3, 0.38, 0.48),
        (*NOW, "BB", 0, 1, 0, 2, 1, 0.268 / 3, 0.0495),
        (*BEFORE, "AA", 1, 0, 0, 0, 0, 0.45, None),
        (*BEFORE, "BB", 1, 0, 0, 0, 0, 0.14, None),
        (*BEFORE, "CC", 1, 0, 0, 0, 0, 0.3, None),
        (*FAILED, "AA", 1, 0, 0, 0, 0, 0.5, None),
    )


def test_higher_threshold_pools_more_rules(run):
    sweep_df = run(
        tuning.threshold_sweep,
        dealer_rules=[
            *[row(quartile="high", rate=0.2)] * 2,
            row(dealer=2),
            row(dealer=9),
        ],
        sales_history=[row(sales=10), row(dealer=2, sales=20)],
        dealer_geography=[row(), row(dealer=2)],
    )
    assert collect_multiset(sweep_df) == multiset(
        (1, 0.051717, "A", DEALER_LEVEL, 2, 20, 0.2),
        (1, 0.051717, "A", DISTRICT_LEVEL, 1, 20, 0.1),
        (2, 0.111717, "A", DEALER_LEVEL, 2, 20, 0.2),
        (2, 0.111717, "A", POOLED_LEVEL, 1, 20, 0.1),
        (3, 0.171717, "A", DEALER_LEVEL, 2, 20, 0.2),
        (3, 0.171717, "A", POOLED_LEVEL, 1, 20, 0.1),
        (4, 0.311717, "A", POOLED_LEVEL, 3, 40, 0.15),
        (5, 0.511717, "A", POOLED_LEVEL, 3, 40, 0.15),
    )


def test_fallback_accuracy_compares_each_model_with_leave_one_out_pool(run):
    rules = [
        *[row(model=1, rate=0.3, vehicles_sold=10, accessories_sold=3)] * 2,
        row(model=1, code="CC", rate=0.2, vehicles_sold=10, accessories_sold=2),
        row(model=2, rate=0.1, vehicles_sold=10, accessories_sold=1),
        row(model=2, code="BB", rate=NAN, vehicles_sold=10),
        row(model=None, rate=0.9, vehicles_sold=20, accessories_sold=5),
        row(model=1, label=1),
    ]
    assert collect_multiset(
        run(tuning.fallback_accuracy, peer_rules=rules)
    ) == multiset(
        (*NOW, "low", 0, 1, 3, 1, 0.8 / 3, 0.4 / 3, 0.4 / 3),
        (*NOW, "low", 0, 2, 1, 0, 0.1, 11 / 30, 8 / 30),
    )


def test_factor_sweep_applies_each_factor_once_and_clamps_rates(run):
    lowest_quartile_dealer = row(quartile="lowest", correlation="Negative")
    rules = [
        DEALER_WITH_OWN_RULES | row(rate=0.8),
        DEALER_WITH_OWN_RULES | row(rate=None),
        row(quartile="high"),
    ]
    rules += [
        lowest_quartile_dealer | row(rate=0.5),
        lowest_quartile_dealer | row(rate=NAN),
    ]
    expected_boosted = [(1, 0.9), (1, 0.92), (1, 0.94), (2, 1.0), (2, 1.0), (2, 1.0)]
    expected_reduced = [
        (1, 0.25),
        (1, 0.2375),
        (1, 0.225),
        (1, 0.1875),
        (1, 0.125),
        (2, 0.0),
    ]
    assert collect_multiset(run(tuning.factor_sweep, dealer_rules=rules)) == multiset(
        *(
            (*NOW, adjustment, percent, 2, 1, *outcome)
            for adjustment, outcomes in (
                ("boost", expected_boosted),
                ("reduce", expected_reduced),
            )
            for percent, outcome in zip((0, 5, 10, 25, 50, 120), outcomes)
        )
    )
