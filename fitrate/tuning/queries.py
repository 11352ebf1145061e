"""What-if analyses that vary the standard settings, using the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fitrate.operators.lookups import attach_lookups, estimate_pool_sizes
from fitrate.presets import LITE, build_standard_plan
from fitrate.sources.inputs import Inputs
from fitrate.terms import WHOLE_DISTRICT_LEVEL
from fitrate.tuning import factors, pooling, routes

THRESHOLDS = (0.051717, 0.111717, 0.171717, 0.311717, 0.511717)
FACTOR_PERCENTS = (0, 5, 10, 25, 50, 120)
MIN_RATE_CHANGE = 0.051717


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of dealer rules across roll-up levels for five thresholds."""
    inputs = Inputs.from_folder(spark, data_dir)
    rules = inputs["dealer_rules"]
    geography = inputs["dealer_geography"]
    enriched_rules = attach_lookups(rules, inputs["sales_history"], geography)
    sizes = estimate_pool_sizes(rules, geography)
    return pooling.sweep_thresholds(
        enriched_rules, THRESHOLDS, WHOLE_DISTRICT_LEVEL, sizes
    )


def rollup_level_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rate groups and rate changes above ``MIN_RATE_CHANGE`` for each roll-up level."""
    rules, sizes = build_standard_plan(spark, data_dir).roll_up_input()
    return pooling.compare_levels(rules, LITE.threshold, MIN_RATE_CHANGE, sizes)


def fallback_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well the same-segment fallback reproduces each model's known peer rates."""
    return pooling.leave_one_model_out(
        Inputs.from_folder(spark, data_dir)["peer_rules"]
    )


def factor_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply six booster and reducer factors to dealer rates and count the rates at a limit."""
    rules = Inputs.from_folder(spark, data_dir)["dealer_rules"]
    return factors.sweep_factors(rules, FACTOR_PERCENTS)


def calibrate_booster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the booster that lifts top dealers' expected installs by 10%, with rates capped at 1."""
    inputs = Inputs.from_folder(spark, data_dir)
    rules = inputs["dealer_rules"]
    sales = inputs["sales_history"]
    return factors.solve_booster_for_lift(rules, sales, lift=0.1, max_booster=5.0)


def mode_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare lite and maxi recommendations per unit and accessory."""
    return routes.compare_modes(build_standard_plan(spark, data_dir))
