"""Tests for data quality checks and pooled fallbacks, on tables small enough to verify by hand."""

import pytest

from fitrate.operators import queries as operators
from fitrate.operators.large_groups import SKEW_THRESHOLD_CONFIG_KEY
from fitrate.quality import queries
from fitrate.terms import NEW_MODEL_CATEGORY, UNRANKED
from tests.builders import (
    MONTH,
    NAN,
    multiset,
    write_input_folder,
    row,
    collect_multiset,
)

A = ("A", MONTH)


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: query(
        spark, write_input_folder(spark, tmp_path, **tables)
    )


def test_unit_status_uses_first_matching_condition(run):
    result = run(
        queries.check_run_inputs,
        run_manifest=[row(series=name) for name in ("A", "A", "idle", "odd", "bare")],
        series_settings=[
            row(),
            row(series="idle", grain="grade"),
            row(series="odd", grain="Model"),
        ],
        allocations=[row(), row(), row(series="a")],
        peer_rules=[row(), row(), row(quartile="unrouted"), row(series="ruled only")],
        dealer_rules=[row(quartile="high")],
        sales_history=[row(), row(), row(series="idle")],
    )
    assert collect_multiset(result) == multiset(
        (*A, 2, "series", 2, 3, 1, 2, 5, "ready"),
        ("a", MONTH, 0, None, 1, 0, 0, 0, 7, "not listed"),
        ("bare", MONTH, 1, None, 0, 0, 0, 0, 7, "no grain"),
        ("odd", MONTH, 1, "Model", 0, 0, 0, 0, 7, "unknown grain"),
        ("idle", MONTH, 1, "grade", 0, 0, 0, 1, 7, "nothing allocated"),
    )


def test_allocations_are_eligible_or_skipped_with_first_matching_reason(run):
    allocations = [
        row(dealer=1, model=1, correl=None, new=None),
        row(dealer=2, month=MONTH + 1, label=None),
        *[row(dealer=3, label=None, correl=NAN)] * 2,
        row(dealer=4, correlation=None),
        row(dealer=5, model=1, correlation=None, quartile="High"),
        row(dealer=6, model=1, correlation="NONE"),
        row(dealer=7, model=1, quartile="low "),
        row(dealer=8, model=1, quartile=None),
    ]
    tables = {"allocations": allocations, "run_manifest": [row(), row()]}
    assert collect_multiset(
        run(queries.check_allocations, **tables), "dealer correl reason"
    ) == multiset(
        (2, 0.1, "unit not run"),
        *[(3, None, "no segment")] * 2,
        (4, 0.1, "no model"),
        (5, 0.1, "unknown correlation"),
        (6, 0.1, "unknown correlation"),
        (7, 0.1, "unknown quartile"),
        (8, 0.1, "unknown quartile"),
    )
    assert collect_multiset(
        run(operators.eligible_allocations, **tables), "dealer"
    ) == multiset((1,))


def test_allocated_dealers_require_unique_and_complete_geography(run):
    result = run(
        queries.check_geography,
        allocations=[row(dealer=d, label=None) for d in (1, 2, 2, 3, 4, 5)],
        dealer_geography=[
            *(row(dealer=d) for d in (1, 3, 3, 4, 9, 9)),
            *(row(dealer=4, region=region) for region in (200, None)),
            row(dealer=5, district=None),
        ],
    )
    assert collect_multiset(result) == multiset(
        (*A, 2, "missing", 0, 0, 2),
        (*A, 3, "repeated", 2, 1, 1),
        (*A, 4, "repeated", 3, 2, 1),
        (*A, 5, "incomplete", 1, 0, 1),
    )


def test_row_counts_report_fan_out_from_sales_then_geography_joins(run):
    dealer_row = row(dealer=4, quartile="high")
    result = run(
        queries.check_row_conservation,
        allocations=[
            *(row(dealer=d) for d in (1, 1, 2, 3)),
            dealer_row,
            *(row(series=s) for s in "BC"),
        ],
        peer_rules=[
            row(series=s, quartile="medium", code=code) for s in "AB" for code in "XYY"
        ],
        dealer_rules=[dealer_row, dealer_row],
        sales_history=[
            row(dealer=2),
            row(dealer=2),
            row(dealer=1, model=7),
            row(series="B"),
        ],
        dealer_geography=[
            *(row(dealer=d) for d in (1, 2, 2, 4)),
            row(dealer=2, region=None),
        ],
    )
    assert collect_multiset(result) == multiset(
        (*A, 7, 9, 17, 6, False),
        ("B", MONTH, 2, 2, 2, 0, True),
        ("C", MONTH, 0, 0, 0, 0, True),
    )


def test_rule_set_check_counts_duplicates_conflicts_and_missing_values(run):
    sales = row(vehicles_sold=5, accessories_sold=1)
    peer_rules = [
        *(sales | row(rate=rate) for rate in (None, NAN, 1.0)),
        *(sales | row(code="aa", rate=rate) for rate in (1.5, 1.5)),
        row(label=1, rate=-0.1, vehicles_sold=0, accessories_sold=0),
        row(label=2, rate=0.0, accessories_sold=1),
    ]
    dealer_rules = [
        sales | row(dealer=d, rate=rate) for d, rate in ((1, 0.1), (2, 0.2), (2, 0.3))
    ]
    assert collect_multiset(
        run(queries.check_rule_sets, peer_rules=peer_rules, dealer_rules=dealer_rules)
    ) == multiset(
        ("peer", *A, "low", 7, 2, 1, 2, 3, 1, 2),
        ("dealer", *A, "low", 3, 0, 1, 0, 0, 0, 0),
    )


def test_stale_rules_report_columns_that_differ_from_allocation(run):
    result = run(
        queries.check_stale_dealer_rules,
        allocations=[
            row(),
            row(),
            row(dealer=2, correlation=None),
            row(dealer=3, label=None),
        ],
        dealer_rules=[
            row(),
            *[row(label=1, quartile="high", correlation=None)] * 2,
            row(model=1, label=5),
            row(dealer=2, correlation=None),
            row(dealer=3),
        ],
    )
    assert collect_multiset(result) == multiset(
        (
            *A,
            None,
            1,
            0,
            "low",
            "None",
            1,
            "high",
            None,
            "label,quartile,correlation",
            2,
        ),
        (*A, None, 3, None, "low", "None", 0, "low", "None", "label", 1),
    )


def test_history_gaps_report_models_only_allocated_or_only_sold(run):
    allocated = [(1, 1), (2, 1), (2, 1), (2, 2), (3, 1), (None, 1)]
    sold = [
        (1, 1, 4),
        (2, 1, 0),
        (3, 1, None),
        (4, 1, 1),
        (4, 1, 1),
        (4, 2, 0),
        (None, 2, 5),
    ]
    result = run(
        queries.model_history_gaps,
        allocations=[row(model=model, dealer=dealer) for model, dealer in allocated],
        sales_history=[
            row(model=m, dealer=dealer, sales=sales) for m, dealer, sales in sold
        ],
        audit_log=[
            *[row(series="B", model=2, category=NEW_MODEL_CATEGORY)] * 2,
            row(model=3, category=NEW_MODEL_CATEGORY.lower()),
        ],
    )
    assert collect_multiset(result) == multiset(
        (*A, 2, "new model", 2, True),
        (*A, 3, "new model", 1, False),
        (*A, 4, "not allocated", 1, False),
    )


def test_cell_coverage_selects_best_available_tier_in_both_modes(run):
    result = run(
        queries.cell_coverage,
        allocations=[
            *[row(model=1)] * 2,
            row(model=1, dealer=2, business_month=202112),
            row(model=2),
            row(model=1, label=1),
            row(model=1, quartile="high", correlation="Positive"),
            row(model=1, quartile="High"),
        ],
        peer_rules=[row(model=1, quartile="medium", rate=None)] * 2,
        dealer_rules=[row(model=1, quartile="high", dealer=9)],
    )
    columns = (
        "rule_mode model label source_quartile adjustment tier allocation_rows dealers"
    )
    assert collect_multiset(result, f"{columns} first_month") == multiset(
        ("lite", 1, 0, "medium", "keep", 0, 3, 2, 202112),
        ("lite", 2, 0, "medium", "keep", 1, 1, 1, MONTH),
        ("lite", 1, 1, "medium", "keep", 2, 1, 1, MONTH),
        ("lite", 1, 0, "high", "boost", 0, 1, 1, MONTH),
        ("maxi", 1, 0, "high", "keep", 3, 3, 2, 202112),
        ("maxi", 2, 0, "high", "keep", 3, 1, 1, MONTH),
        ("maxi", 1, 1, "high", "keep", 3, 1, 1, MONTH),
        ("maxi", 1, 0, "high", "boost", 0, 1, 1, MONTH),
    )


def test_reports_dealers_with_empty_rule_set_or_missing_dealer_rule(run):
    result = run(
        queries.dealers_without_rules,
        allocations=[
            row(dealer=1, quartile="high"),
            *[row(dealer=2, quartile="high", new=None)] * 2,
            row(dealer=2, quartile="high", new="Yes", business_month=202112),
            row(dealer=3, quartile="high", label=1),
            row(dealer=4, quartile=UNRANKED, new=None),
        ],
        dealer_rules=[row(dealer=1, quartile="high", rate=None)],
    )
    assert collect_multiset(
        result, "dealer reason allocation_rows first_month new_grain"
    ) == multiset(
        (2, "no own rule", 3, 202112, True), (4, "empty rule set", 1, MONTH, False)
    )


@pytest.mark.parametrize(
    "crowded_beyond", [1_000, 3], ids=["small groups", "crowded groups"]
)
def test_outliers_must_exceed_absolute_and_dispersion_thresholds(
    run, configure, crowded_beyond
):
    configure(SKEW_THRESHOLD_CONFIG_KEY, crowded_beyond)
    rates = {
        "even count": [0.1, 0.2, 0.3, 0.9],
        "three spreads": [0.2, 0.3, 0.3, 0.4, 0.6],
        "ten points": [0.3, 0.3, 0.3, 0.4],
        "two dealers": [0.1, 0.9, NAN, None, None, 0.1],
    }
    rules = [
        row(code=c, dealer=d, rate=r)
        for c in rates
        for d, r in enumerate(rates[c], start=1)
    ]
    result = run(
        queries.district_rate_outliers,
        dealer_rules=[*rules, rules[3], rules[3] | row(rate=0.25)],
        dealer_geography=[row(dealer=d) for d in (1, 2, 3, 4, 5, 6, 6)],
    )
    assert collect_multiset(result) == multiset(
        (*A, None, 4, "even count", 100, 1, 0.9, 0.25, 0.1, 4)
    )


def test_flags_inversion_when_any_higher_quartile_has_lower_rate(run):
    rules = [
        *(
            row(quartile=q, rate=r)
            for q, r in (("lowest", 0.1), ("lowest", 0.4), ("high", 0.3))
        ),
        *(
            row(code="aa", quartile=q, rate=r)
            for q, r in (("low", 0.2), ("medium", 0.2))
        ),
        row(code="aa", quartile="high", rate=NAN),
        row(model=1, rate=None),
    ]
    assert collect_multiset(
        run(queries.peer_quartile_gaps, peer_rules=rules * 2)
    ) == multiset(
        (*A, 0, None, "AA", 0.4, None, None, 0.3, 2, True),
        (*A, 0, None, "aa", None, 0.2, 0.2, None, 2, False),
        (*A, 0, 1, "AA", None, None, None, None, 0, False),
    )


POOLED_RULE_ROWS = [
    *[row(model=1, vehicles_sold=10, accessories_sold=4)] * 2,
    row(model=1, code="aa", vehicles_sold=10, accessories_sold=None),
    row(model=2, vehicles_sold=10, accessories_sold=22),
    row(model=None, code="aa", vehicles_sold=5, accessories_sold=5),
    row(model=1, label=1, vehicles_sold=15, accessories_sold=6),
]
DEALER_RULE_ROWS = [
    row(dealer=d, quartile="high", vehicles_sold=None, accessories_sold=d)
    for d in (1, 2)
]


def test_same_segment_fallback_deduplicates_vehicles_per_model_and_sums_accessories(
    run,
):
    result = run(
        operators.fallback_same_segment,
        peer_rules=POOLED_RULE_ROWS,
        dealer_rules=DEALER_RULE_ROWS,
    )
    assert collect_multiset(result) == multiset(
        ("peer", *A, "low", 0, "AA", 30, 25, 1.2),
        ("peer", *A, "low", 0, "aa", 5, 25, 0.2),
        ("peer", *A, "low", 1, "AA", 6, 15, 0.4),
        ("dealer", *A, "high", 0, "AA", 3, 0, 0.0),
    )


def test_cross_segment_fallback_fills_missing_segments_with_pooled_rule_set_rates(run):
    allocations = [
        row(label=label, quartile="unrouted") for label in (1, 7, 7, 8, None)
    ]
    tables = {
        "allocations": allocations,
        "peer_rules": POOLED_RULE_ROWS,
        "dealer_rules": DEALER_RULE_ROWS,
    }
    assert collect_multiset(
        run(operators.fallback_cross_segment, **tables, run_manifest=[])
    ) == multiset(
        *(("peer", *A, "low", label, "AA", 36, 40, 0.9) for label in (7, 8)),
        *(("peer", *A, "low", label, "aa", 5, 40, 0.125) for label in (7, 8)),
        *(("dealer", *A, "high", label, "AA", 3, 0, 0.0) for label in (1, 7, 8)),
    )
