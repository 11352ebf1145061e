"""Entry points that run the data quality checks on the input tables in a directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fitrate.operators.fallback import union_rule_sets
from fitrate.operators.units import filter_to_units
from fitrate.presets import build_standard_plan
from fitrate.quality import coverage, readiness, rules
from fitrate.sources.inputs import Inputs

# Rates within this distance of the district median are never outliers, even if the spread is zero.
MIN_OUTLIER_DISTANCE = 0.101717


def check_run_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each unit is listed in the run manifest, is configured and has input data."""
    return readiness.check_unit_readiness(Inputs.from_folder(spark, data_dir))


def check_allocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allocation rows that a run would skip, each with its skip reason."""
    plan = build_standard_plan(spark, data_dir)
    return readiness.find_skipped_allocations(plan.inputs["allocations"], plan.units)


def check_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return allocated dealers whose invalid geography would cause their unit's roll-up to fail."""
    plan = build_standard_plan(spark, data_dir)
    allocations = filter_to_units(plan.inputs["allocations"], plan.units)
    return readiness.find_invalid_geography(
        allocations, plan.inputs["dealer_geography"]
    )


def check_row_conservation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each unit's sales and geography joins for fan-out and rows without a district."""
    plan = build_standard_plan(spark, data_dir)
    lookups = plan.inputs["sales_history"], plan.inputs["dealer_geography"]
    return readiness.check_join_row_counts(
        plan.recommendation_counts(), plan.units, *lookups
    )


def model_history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new models without sales history, and models with history but no allocation."""
    plan = build_standard_plan(spark, data_dir)
    inputs = plan.inputs
    return readiness.find_model_gaps(
        inputs["allocations"], inputs["sales_history"], plan.units, inputs["audit_log"]
    )


def cell_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cell's rule set and fallback tier for both rule modes."""
    plan = build_standard_plan(spark, data_dir)
    tagged_rules = union_rule_sets(
        plan.inputs["peer_rules"], plan.inputs["dealer_rules"]
    )
    return coverage.compute_cell_coverage(
        plan.allocations, plan.inputs["rule_routes"], tagged_rules
    )


def dealers_without_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return allocated dealers with no recommendation, including those not in the audit log."""
    plan = build_standard_plan(spark, data_dir)
    return coverage.find_unserved_dealers(
        plan.allocations, plan.cells, plan.inputs["dealer_rules"]
    )


def check_rule_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates, conflicts, invalid rates and null quantities in each rule set."""
    inputs = Inputs.from_folder(spark, data_dir)
    return rules.profile_rule_sets(
        union_rule_sets(inputs["peer_rules"], inputs["dealer_rules"])
    )


def check_stale_dealer_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dealers whose own rules have another segment, quartile or correlation than allocated."""
    inputs = Inputs.from_folder(spark, data_dir)
    return rules.find_stale_dealer_rules(inputs["allocations"], inputs["dealer_rules"])


def district_rate_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dealer-level rates that are outliers within their district."""
    inputs = Inputs.from_folder(spark, data_dir)
    geography = inputs["dealer_geography"]
    return rules.find_rate_outliers(
        inputs["dealer_rules"], geography, MIN_OUTLIER_DISTANCE
    )


def peer_quartile_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot peer rates by quartile and flag rows where a higher quartile has a lower rate."""
    return rules.compare_quartile_rates(
        Inputs.from_folder(spark, data_dir)["peer_rules"]
    )
