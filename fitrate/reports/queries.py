"""Report queries for the standard run, using the input tables in a data directory.

Each query recomputes the run. To report on a stored run, pass its recommendations to the
underlying report function instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitrate.operators.best_rates import RATE_COLUMNS
from fitrate.presets import LITE, build_standard_plan
from fitrate.reports import audit, backtest, changes, demand, estimates, tiers, value
from fitrate.sources.inputs import Inputs
from fitrate.sources.scratch import keeps_only_result, create_scratch_folder
from fitrate.sources.small_tables import collect_distinct_months
from fitrate.terms import (
    ACCESSORY,
    BUSINESS_MONTH,
    DEALER,
    DISTRICT_KEY,
    LEVEL,
    PRODUCT_KEY,
    RATE,
    TARGET_MONTH,
)


@keeps_only_result
def tier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count recommendations per unit and final roll-up level."""
    return tiers.count_rows_by_tier(
        build_standard_plan(spark, data_dir).recommendations(tiers.TIER_INPUT_COLUMNS)
    )


@keeps_only_result
def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 20 recommendations per unit and level for manual review."""
    recommendations = build_standard_plan(spark, data_dir).gathered_recommendations(
        tiers.SAMPLE_INPUT_COLUMNS
    )
    return tiers.stratified_sample(recommendations, size=20)


def explain_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each final rate with its rule set, fallback tier, adjustment and pre-pooling rate."""
    key_columns = (*PRODUCT_KEY, DEALER, BUSINESS_MONTH, ACCESSORY)
    provenance_columns = (
        "rule_kind",
        "source_quartile",
        "tier",
        "adjustment",
        "dealer_rate",
    )
    return build_standard_plan(spark, data_dir).recommendations(
        [*key_columns, *provenance_columns, RATE, LEVEL]
    )


@keeps_only_result
def accessory_demand_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate expected installs at district, region and national level for supply planning."""
    columns = (*demand.DEMAND_INPUT_COLUMNS, *DISTRICT_KEY)
    return demand.aggregate_demand_by_area(
        build_standard_plan(spark, data_dir).gathered_recommendations(columns)
    )


@keeps_only_result
def top_accessories_per_dealer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five accessories by expected installs per dealer and month."""
    recommendations = build_standard_plan(spark, data_dir).gathered_recommendations(
        demand.DEMAND_INPUT_COLUMNS
    )
    return demand.get_top_accessories(recommendations, count=5)


@keeps_only_result
def recommendation_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find recommendations added, dropped or changed by at least five points month over month."""
    recommendations = build_standard_plan(spark, data_dir).recommendations(RATE_COLUMNS)
    return changes.find_rate_changes(recommendations, min_points=5)


def quartile_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dealer quartile transitions between consecutive target months."""
    return changes.count_quartile_transitions(
        Inputs.from_folder(spark, data_dir)["allocations"]
    )


def audit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dealers with a fallback or no rules in the updated audit log, by series and month."""
    return audit.summarize_fallbacks(build_standard_plan(spark, data_dir).audit_log())


def audit_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dealers that needed a fallback for a product in three or more consecutive months."""
    return audit.find_fallback_streaks(
        build_standard_plan(spark, data_dir).audit_log(), min_months=3
    )


@keeps_only_result
def backtest_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare recommended and actual installs per unit and accessory."""
    plan = build_standard_plan(spark, data_dir)
    reports = plan.inputs["retail_reports"]
    return backtest.compute_accuracy_by_accessory(
        plan.gathered_recommendations(RATE_COLUMNS), reports
    )


@keeps_only_result
def dealer_shortfalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three dealers furthest below their recommended installs per district and month."""
    plan = build_standard_plan(spark, data_dir)
    recommendations = plan.gathered_recommendations([*RATE_COLUMNS, *DISTRICT_KEY])
    return backtest.find_top_shortfalls(
        recommendations, plan.inputs["retail_reports"], count=3
    )


def approx_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of dealer rates, to help choose the roll-up threshold."""
    return estimates.estimate_rate_quantiles(
        Inputs.from_folder(spark, data_dir)["dealer_rules"]
    )


def approx_dealer_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate from stored sketches how many dealers each accessory is recommended to."""
    recommendations = build_standard_plan(spark, data_dir).dealer_recommendations()
    sketch_table = estimates.get_reach_table(
        spark, create_scratch_folder(spark, "reach")
    )
    sketch_table.add(estimates.build_reach_sketches(recommendations, LITE.threshold))
    return estimates.estimate_dealer_reach(sketch_table.read())
