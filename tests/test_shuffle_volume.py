"""Tests for total shuffle volume and rows per task in the run and its reports."""

from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, least, lit, spark_partition_id

from fitrate import RunPlan
from fitrate.operators.large_groups import SKEW_THRESHOLD_CONFIG_KEY
from fitrate.operators.lookups import attach_lookups
from fitrate.operators.rollup import roll_up
from fitrate.publishing.fitments import compute_lot_quotas
from fitrate.publishing.history import PERIODS_SCHEMA, merge_periods
from fitrate.publishing.orders import compute_order_quantities
from fitrate.publishing.rate_sheets import rate_sheets
from fitrate.reports import backtest
from fitrate.reports.changes import find_rate_changes
from fitrate.reports.demand import compute_dealer_demand
from fitrate.reports.tiers import stratified_sample
from fitrate.sources.schemas import DEALER_RECOMMENDATIONS, RECOMMENDATIONS
from fitrate.sources.scratch import materialize
from fitrate.streaming.district_rates import DistrictRateStream
from fitrate.terms import CELL_KEY, DEALER, RATE, WHOLE_DISTRICT_LEVEL
from fitrate.tuning import pooling
from fitrate.tuning.routes import compare_routes
from tests import builders
from tests.builders import MONTH, SETTINGS, multiset, row, collect_multiset

DEALERS = range(60)
CODES = range(50)
MONTHS = (MONTH, MONTH + 1)
NUM_RATES = len(DEALERS) * len(CODES) * len(MONTHS)
TASK_ROWS = 2000


@pytest.fixture(autouse=True)
def small_tasks(configure):
    """Default to one shuffle partition, so any parallelism must come from the code under test."""
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.shuffle.partitions", 1)
    configure(SKEW_THRESHOLD_CONFIG_KEY, TASK_ROWS // 2)


@pytest.fixture(scope="module")
def plan(spark):
    """Build a plan where dealer 0 uses dealer-specific rules and all others use peer rules."""
    dealers = [
        row(
            month=month,
            dealer=dealer,
            quartile="low" if dealer else "high",
            sales=dealer % 7,
        )
        for month in MONTHS
        for dealer in DEALERS
    ]
    rules = [
        row(month=month, code=str(code), rate=(code + 1) / (60 + 10 * month_index))
        for month_index, month in enumerate(MONTHS)
        for code in CODES
    ]
    run_inputs = builders.inputs(
        spark,
        allocations=dealers,
        sales_history=dealers,
        peer_rules=[rule | row(quartile="medium") for rule in rules],
        dealer_rules=[rule | row(quartile="high", dealer=0) for rule in rules],
        dealer_geography=[
            row(dealer=dealer, district=dealer % 10) for dealer in DEALERS
        ],
        retail_reports=[builders.report(n, n, "12", dealer_number=n) for n in DEALERS],
    )
    return RunPlan(run_inputs, SETTINGS)


@pytest.fixture
def gathered(plan):
    return plan.gathered_recommendations(RECOMMENDATIONS.names)


@pytest.fixture(scope="module")
def stored(plan):
    """Materialize baseline recommendations, expanding rates per dealer before the roll-up."""
    rollup_df = roll_up(
        plan.located_recommendations, SETTINGS.threshold, WHOLE_DISTRICT_LEVEL
    )
    return materialize(rollup_df.select(*RECOMMENDATIONS.names), "stored")


@pytest.fixture
def writes(monkeypatch):
    """Record :func:`collect_shuffle_metrics` for every table written, keyed by output path."""
    metrics_by_path = {}
    for method in ("parquet", "save"):
        write = getattr(DataFrameWriter, method)

        def record_and_write(writer, path, *args, write=write, **kwargs):
            metrics_by_path[path] = collect_shuffle_metrics(writer._df)
            write(writer, path, *args, **kwargs)

        monkeypatch.setattr(DataFrameWriter, method, record_and_write)
    return metrics_by_path


def collect_shuffle_metrics(df):
    """Execute a DataFrame and return (records written, partition count) for each shuffle."""
    df = df.select("*")
    df.collect()
    metrics = []
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        nodes += [node.children().apply(n) for n in range(node.children().size())]
        if node.nodeName() == "Exchange":
            num_rows = node.metrics().apply("shuffleRecordsWritten").value()
            metrics.append((num_rows, node.numPartitions()))
    return metrics


def count_shuffled_rows(df):
    return sum(num_rows for num_rows, _ in collect_shuffle_metrics(df))


def max_rows_per_task(df):
    return max(
        num_rows / num_tasks for num_rows, num_tasks in collect_shuffle_metrics(df)
    )


def test_dealers_are_shuffled_before_joining_shared_rates(plan):
    assert count_shuffled_rows(plan.recommendations()) == len(MONTHS) * (
        len(DEALERS) - 1 + len(CODES)
    )


@pytest.mark.parametrize("crowded", [1000, 100, 3])
def test_skew_handling_does_not_change_rates(plan, stored, configure, crowded):
    configure(SKEW_THRESHOLD_CONFIG_KEY, crowded)
    assert stored.count() == NUM_RATES
    assert collect_multiset(plan.recommendations()) == collect_multiset(stored)


def test_large_area_is_split_across_partitions(plan):
    one_district_df = plan.inputs["dealer_geography"].withColumn(
        "district_code", lit(1)
    )
    skewed_plan = RunPlan(
        plan.inputs.replacing(dealer_geography=one_district_df), SETTINGS
    )
    partition_sizes = Counter(
        skewed_plan.recommendations().select(spark_partition_id()).collect()
    )
    assert (
        partition_sizes.total() == NUM_RATES
        and max(partition_sizes.values()) <= TASK_ROWS
    )


def test_level_comparison_reuses_rollup_partitioning(plan):
    rules_df, layout = plan.roll_up_input()
    comparison_df = pooling.compare_levels(rules_df, 0.5, 0.05, layout)
    assert count_shuffled_rows(comparison_df) < NUM_RATES / 10
    expected_df = pooling.compare_levels(plan.located_recommendations, 0.5, 0.05)
    assert collect_multiset(comparison_df) == collect_multiset(expected_df)


def test_route_comparison_does_not_shuffle_shared_rates(plan):
    impact_df = compare_routes(plan, plan.inputs["rule_routes"])
    assert count_shuffled_rows(impact_df) < NUM_RATES / 10
    assert tuple(impact_df.groupBy().sum("standard_rows", "custom_rows").first()) == (
        NUM_RATES,
        NUM_RATES,
    )


def test_sweep_partition_size_accounts_for_threshold_count(plan):
    thresholds = [0.1, 0.2, 0.3, 0.4, 0.5]
    sweep_df = pooling.sweep_thresholds(
        plan.located_recommendations, thresholds, WHOLE_DISTRICT_LEVEL
    )
    # The rule count is estimated from a sample, so a task may somewhat exceed the target size.
    assert max_rows_per_task(sweep_df) * len(thresholds) < 1.5 * TASK_ROWS


def test_rates_are_aggregated_into_sheets_before_shuffle(plan, gathered, stored):
    geography_df = plan.inputs["dealer_geography"]
    sheets_df = rate_sheets(gathered, geography_df)
    assert count_shuffled_rows(sheets_df) < NUM_RATES / 10
    assert collect_multiset(sheets_df) == collect_multiset(
        rate_sheets(stored, geography_df)
    )


def test_rates_are_joined_to_lots_as_arrays(plan, gathered, stored, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    vehicles_df = plan.inputs["allocations"]
    quotas_df = compute_lot_quotas(gathered, vehicles_df)
    assert count_shuffled_rows(quotas_df) < NUM_RATES / 4
    assert collect_multiset(quotas_df) == collect_multiset(
        compute_lot_quotas(stored, vehicles_df)
    )


def test_change_detection_bounds_partition_size(stored):
    assert max_rows_per_task(find_rate_changes(stored, min_points=5)) <= TASK_ROWS


def test_batch_merges_with_stored_totals_in_one_shuffle(plan, stored, tmp_path, writes):
    job = DistrictRateStream(plan.inputs, 2.0, str(tmp_path))
    for batch_id in range(2):
        job.store(job.changes(stored), batch_id)
    assert [
        len(metrics) for path, metrics in writes.items() if "group-totals" in path
    ] == [1, 1]
    assert job.read().groupBy().sum("rule_rows").first()[0] == 2 * NUM_RATES


def test_merge_periods_shuffles_each_input_once(spark, stored):
    current_df = merge_periods(
        spark.createDataFrame([], PERIODS_SCHEMA), stored, MONTHS[0]
    )
    periods_df = merge_periods(materialize(current_df, "current"), stored, MONTHS[1])
    assert (
        count_shuffled_rows(periods_df) == NUM_RATES
        and max_rows_per_task(periods_df) <= TASK_ROWS
    )


def test_shortfall_aggregation_does_not_shuffle_individual_rates(
    plan, gathered, stored, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    reports_df = plan.inputs["retail_reports"]
    shortfalls_df = backtest.find_top_shortfalls(gathered, reports_df, 3)
    assert count_shuffled_rows(shortfalls_df) < NUM_RATES / 4
    assert collect_multiset(shortfalls_df) == collect_multiset(
        backtest.find_top_shortfalls(stored, reports_df, 3)
    )


def test_stratified_sample_shuffles_only_locally_sampled_candidates(
    gathered, stored, writes
):
    sample_df = stratified_sample(gathered, size=5)
    assert not writes and count_shuffled_rows(sample_df) < NUM_RATES / 10
    assert collect_multiset(sample_df) == collect_multiset(
        stratified_sample(stored, size=5)
    )
    assert (
        sum(size for *_, size in collect_multiset(sample_df, "month level candidates"))
        == NUM_RATES
    )


def test_only_skewed_orders_are_split_into_ranges(gathered, stored, configure, writes):
    quantities = collect_multiset(compute_order_quantities(gathered))
    assert not any("ranges" in path for path in writes)
    configure(SKEW_THRESHOLD_CONFIG_KEY, 5)
    assert collect_multiset(compute_order_quantities(stored)) == quantities
    assert any("ranges" in path for path in writes)


def test_backtest_does_not_shuffle_individual_rates(plan, gathered, stored, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    reports_df = plan.inputs["retail_reports"]
    accuracy_df = backtest.compute_accuracy_by_accessory(gathered, reports_df)
    assert count_shuffled_rows(accuracy_df) < NUM_RATES / 4
    assert collect_multiset(accuracy_df) == collect_multiset(
        backtest.compute_accuracy_by_accessory(stored, reports_df)
    )


def test_demand_shuffles_rates_once_with_bounded_partition_size(gathered, stored):
    demand_df = compute_dealer_demand(gathered)
    assert (
        count_shuffled_rows(demand_df) < 1.1 * NUM_RATES
        and max_rows_per_task(demand_df) <= TASK_ROWS
    )
    assert collect_multiset(demand_df) == collect_multiset(
        compute_dealer_demand(stored)
    )


def test_missing_group_rate_check_skips_unaffected_dealers(plan, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    null_rates_df = plan.inputs["dealer_rules"].withColumn(
        RATE, lit(None).cast("double")
    )
    findings_df = RunPlan(
        plan.inputs.replacing(dealer_rules=null_rates_df), SETTINGS
    ).findings()
    assert count_shuffled_rows(findings_df) < NUM_RATES / 10
    expected_per_month = [
        (None, (len(DEALERS) - 1) * len(CODES)),
        ("no group rate", len(CODES)),
    ]
    assert collect_multiset(findings_df, "quarantine_reason count") == multiset(
        *expected_per_month * len(MONTHS)
    )


def test_counting_shared_rates_does_not_shuffle_dealers(plan, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    findings_df = plan.findings()
    assert count_shuffled_rows(findings_df) < len(DEALERS)
    assert findings_df.groupBy().sum("count").first()[0] == NUM_RATES


def test_lookup_joins_shuffle_once_with_bounded_partition_size(plan, stored, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    lookups = plan.inputs["sales_history"], plan.inputs["dealer_geography"]
    enriched_df = attach_lookups(stored.select(*DEALER_RECOMMENDATIONS.names), *lookups)
    assert count_shuffled_rows(enriched_df) == NUM_RATES + sum(
        df.count() for df in lookups
    )
    assert max_rows_per_task(enriched_df) <= TASK_ROWS
    columns = "month dealer code sales region district"
    assert collect_multiset(enriched_df, columns) == collect_multiset(stored, columns)


def test_lookup_joins_split_skewed_dealer_across_partitions(plan, stored, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.shuffle.partitions", 10)
    rules_df = stored.select(*DEALER_RECOMMENDATIONS.names, col(DEALER).alias("outlet"))
    rules_df = rules_df.withColumn(DEALER, least(DEALER, lit(1)))
    enriched_df = attach_lookups(
        rules_df, plan.inputs["sales_history"], plan.inputs["dealer_geography"]
    )
    with_partition_id_df = enriched_df.withColumn("task", spark_partition_id())
    partition_sizes = Counter(rule.task for rule in with_partition_id_df.collect())
    assert (
        partition_sizes.total() == NUM_RATES
        and max(partition_sizes.values()) <= TASK_ROWS
    )


def test_route_comparison_materializes_dealer_lookups_once(plan, writes):
    impact_df = compare_routes(
        RunPlan(plan.inputs, SETTINGS), plan.inputs["rule_routes"]
    )
    assert sum("fitrate-members" in path for path in writes) == 1
    assert tuple(impact_df.groupBy().sum("standard_rows", "custom_rows").first()) == (
        NUM_RATES,
        NUM_RATES,
    )


def test_dealer_rates_are_written_sorted_by_dealer_without_cell_key(spark, writes):
    top_dealers = [row(dealer=dealer, quartile="high") for dealer in (3, 1, 2)]
    run_inputs = builders.inputs(
        spark,
        allocations=[
            base | row(correlation=corr)
            for base in top_dealers
            for corr in ("None", "Positive")
        ],
        dealer_rules=[
            base | row(rate=rate) for rate in (0.7, 0.8, 0.8) for base in top_dealers
        ],
    )
    boosted_plan = RunPlan(run_inputs, builders.settings(booster=0.5))
    rates_df = boosted_plan.located_recommendations
    # Two cells use the same rules; in the boosted cell both rates are capped to the same value.
    expected = [(dealer, rate) for dealer in (1, 2, 3) for rate in (0.7, 0.8, 1.0)]
    assert collect_multiset(rates_df, "dealer rate") == multiset(*expected)
    unmaterialized_df = boosted_plan.dealer_recommendations()
    assert collect_multiset(
        rates_df.select(*unmaterialized_df.columns)
    ) == collect_multiset(unmaterialized_df)
    (written_df,) = (
        spark.read.parquet(path) for path in writes if "fitrate-own-rates" in path
    )
    assert not set(CELL_KEY) & set(written_df.columns)
    assert [record[DEALER] for record in written_df.collect()] == [
        dealer for dealer, _ in expected
    ]
