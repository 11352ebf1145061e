"""Validate approximate and sampled reports against brute-force results or stated error bounds."""

import math
import statistics
from collections import Counter

import numpy as np
import pytest

from fitrate.plans.sql import LITE_DEALER_RATES
from fitrate.reports import queries
from fitrate.reports.demand import allocate_supply
from fitrate.reports.estimates import estimate_dealer_reach, build_reach_sketches
from fitrate.reports.tiers import stratified_sample
from fitrate.sources.schemas import DOUBLE, INT, LONG, TEXT, schema
from fitrate.sources.small_tables import create_literal_table
from fitrate.sources.sql import DEALER_RULES
from fitrate.terms import DEALER, RATE
from tests.builders import MONTH, multiset, row, collect_multiset, table
from tests.comparison import run_sql


def test_approx_quantile_rank_error_is_within_half_percent(spark, data_dir):
    query = f"""
        SELECT series_name, accessory_code, list({RATE} ORDER BY {RATE}) AS rates
        FROM ({DEALER_RULES}) WHERE {RATE} IS NOT NULL
        GROUP BY series_name, ROLLUP (accessory_code)"""
    groups = run_sql(query, data_dir).to_pylist()
    exact = {
        (group["series_name"], group["accessory_code"]): group["rates"]
        for group in groups
    }
    for estimate in queries.approx_rate_quantiles(spark, data_dir).collect():
        rates = exact.pop((estimate.series_name, estimate.accessory_code))
        assert estimate.rule_rows == len(rates)
        for percent in (10, 50, 90, 99):
            min_rank = max(1, math.floor((percent - 0.5) / 100 * len(rates)))
            max_rank = min(
                len(rates), math.ceil((percent + 0.5) / 100 * len(rates)) + 1
            )
            assert rates[min_rank - 1] <= estimate[f"p{percent}"] <= rates[max_rank - 1]
    assert not exact


def test_approx_reach_is_within_tolerance_at_every_rollup_level(spark, data_dir):
    query = f"""
        SELECT accessory_code, series_name, target_month_min, count(DISTINCT {DEALER})
        FROM ({LITE_DEALER_RATES}) WHERE {RATE} >= 0.171717
        GROUP BY accessory_code, ROLLUP (target_month_min, series_name)"""
    count_rows = (group.values() for group in run_sql(query, data_dir).to_pylist())
    exact = {tuple(key): num_dealers for *key, num_dealers in count_rows}
    for code, _, series, month, num_dealers in queries.approx_dealer_reach(
        spark, data_dir
    ).collect():
        assert num_dealers == pytest.approx(
            exact.pop((code, series, month)), rel=0.05, abs=2
        )
    assert not exact


def test_sketches_have_bounded_size_and_deduplicate_dealers_across_units(spark):
    recommendations = spark.range(300_000).selectExpr(
        f"id % 100000 AS {DEALER}",
        "string(id DIV 100000) AS series_name",
        f"{MONTH} AS target_month_min",
        "'AA' AS accessory_code",
        f"0.5D AS {RATE}",
    )
    sketches = build_reach_sketches(recommendations, 0.5)
    assert all(len(record.sketch) < 9_000 for record in sketches.collect())
    estimates = [record.dealers for record in estimate_dealer_reach(sketches).collect()]
    assert estimates == pytest.approx([100_000] * 5, rel=0.05)


def test_stratified_sample_is_unbiased_covers_small_strata_and_ignores_row_order(spark):
    large = [
        row(series=f"S{s}", dealer=d, level="x") for s in range(60) for d in range(100)
    ]
    small = [
        row(dealer=d, level="y", rate=rate) for d in (1, 2) for rate in (0.1, 0.3, None)
    ]
    sample = stratified_sample(
        table(spark, "recommendations", large + small), 20
    ).collect()
    reversed_input_sample = stratified_sample(
        table(spark, "recommendations", (large + small)[::-1]), 20
    )
    assert collect_multiset(reversed_input_sample) == collect_multiset(sample)

    small_stratum_sample = [r for r in sample if r.rule_agg_level == "y"]
    assert collect_multiset(small_stratum_sample, "dealer rate candidates") == multiset(
        (1, 0.3, 2), (2, 0.3, 2)
    )
    large_strata_sample = [r for r in sample if r.candidates == 100]
    assert (
        list(Counter(r.series_name for r in set(large_strata_sample)).values())
        == [20] * 60
    )
    assert statistics.mean(r[DEALER] for r in large_strata_sample) == pytest.approx(
        49.5, abs=3
    )
    assert len({r[DEALER] for r in large_strata_sample}) == 100


def test_supply_allocation_matches_dense_iterative_proportional_fitting(spark):
    requested = np.random.default_rng(2).choice([0.0, 0.5, 3.0, 40.0], size=(12, 4))
    requested[:, 3] += 1
    limits = np.array([5.0, 1e6, 20.0, np.inf])
    granted = requested.copy()
    for _ in range(3):
        granted *= (requested.sum(axis=1) / granted.sum(axis=1))[:, None]
        granted *= np.minimum(1, limits / granted.sum(axis=0))

    key_schema = schema(target_month_min=INT, accessory_code=TEXT)
    demand = create_literal_table(
        spark,
        [
            (MONTH, str(code), dealer, value)
            for (dealer, code), value in np.ndenumerate(requested)
        ],
        schema(*key_schema, dealer_number_latest=LONG, demand=DOUBLE),
    )
    supply_rows = [(MONTH, str(code), limit) for code, limit in enumerate(limits[:3])]
    supply = create_literal_table(
        spark, supply_rows, schema(*key_schema, supply=DOUBLE)
    )
    expected = [
        (d, str(code), value) for (d, code), value in np.ndenumerate(granted) if value
    ]
    assert collect_multiset(
        allocate_supply(demand, supply, 3), "dealer code granted"
    ) == multiset(*expected)
    with pytest.raises(ValueError, match="supply must be positive"):
        allocate_supply(demand, supply.replace(5.0, 0.0, "supply"))
