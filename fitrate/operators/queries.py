"""Queries for inspecting individual steps of the standard pipeline against a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fitrate.functions import classes, rates
from fitrate.operators import (
    assignment,
    audit,
    districts,
    fallback,
    lookups,
    rollup,
    routing,
    screening,
)
from fitrate.plans.rollup_job import compute_district_groups, enrich_and_screen_rules
from fitrate.presets import LITE, MAXI, build_standard_plan
from fitrate.settings import RunSettings
from fitrate.sources import schemas
from fitrate.sources.inputs import Inputs
from fitrate.terms import (
    ACCESSORY,
    BUSINESS_MONTH,
    CELL_KEY,
    CORRELATION,
    CORRELATION_SIDE,
    DEALER,
    DISTRICT_KEY,
    GROUP_WEIGHT,
    LEVEL,
    PRODUCT_KEY,
    PROVENANCE_COLUMNS,
    QUARTILE,
    RATE,
    SEGMENT_CORRELATION_LEVEL,
    SEGMENT_LEVEL,
    WEIGHT,
    WHOLE_DISTRICT_LEVEL,
)

_RULE_COLUMNS = (*CELL_KEY, DEALER, ACCESSORY, RATE)


def eligible_allocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allocation rows that map to a cell."""
    return route_lite(spark, data_dir).select(*schemas.ALLOCATIONS.names)


def _routed(spark: SparkSession, data_dir: str, settings: RunSettings) -> DataFrame:
    plan = build_standard_plan(spark, data_dir, settings)
    return routing.apply_routes(plan.allocations, plan.routes).drop("grain")


def route_lite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each allocation row to the rule set one quartile closer to the best."""
    return _routed(spark, data_dir, LITE)


def route_maxi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each allocation row to the rule set of the best quartile."""
    return _routed(spark, data_dir, MAXI)


def cell_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cell with its earliest business month."""
    return routing.cell_months(route_lite(spark, data_dir))


def uncovered_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells that have no exact-match rules, with their fallback tier."""
    cells = routing.filter_uncovered_cells(build_standard_plan(spark, data_dir).cells)
    return cells.select(*CELL_KEY, *PROVENANCE_COLUMNS)


def match_exact_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each covered cell's deduplicated, adjusted rules; the dealer is null for peer rules."""
    plan = build_standard_plan(spark, data_dir)
    peer_matches = assignment.match_peer_rules(
        plan.cells, plan.inputs["peer_rules"], LITE
    )
    dealer_matches = assignment.match_dealer_rules(
        plan.cells, plan.inputs["dealer_rules"], LITE
    )
    matched = peer_matches.unionByName(dealer_matches, allowMissingColumns=True)
    return matched.select(*_RULE_COLUMNS, "rule_correlation", "correl")


def fan_out_peer_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact-match peer rates for each distinct allocation row."""
    plan = build_standard_plan(spark, data_dir)
    matched = assignment.match_peer_rules(plan.cells, plan.inputs["peer_rules"], LITE)
    allocation_rates = assignment.fan_out_shared_rates(
        plan.allocations.distinct(), matched
    )
    return allocation_rates.select(*schemas.ALLOCATIONS.names, ACCESSORY, RATE)


def assign_dealer_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the adjusted rates for allocated dealers that are routed to their own rules."""
    plan = build_standard_plan(spark, data_dir)
    return plan.own_rates(plan.allocations).select(
        *_RULE_COLUMNS, "correl", BUSINESS_MONTH
    )


def retarget_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pooled rates for each cell that needs a fallback, keyed by the cell's model and segment."""
    plan = build_standard_plan(spark, data_dir)
    fallback_rates = fallback.assign_fallback_rates(plan.cells, plan.rule_totals)
    return fallback_rates.select(*CELL_KEY, "tier", ACCESSORY, RATE)


def resolve_cell_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dealer recommendations with their provenance: rule set, tier and adjustment."""
    recommendations = build_standard_plan(spark, data_dir).dealer_recommendations()
    return recommendations.select(*_RULE_COLUMNS, BUSINESS_MONTH, *PROVENANCE_COLUMNS)


def _load_dealer_rules(
    spark: SparkSession, data_dir: str, correlation: str, quartile: str
) -> DataFrame:
    rules = Inputs.from_folder(spark, data_dir)["dealer_rules"].select(*_RULE_COLUMNS)
    return rules.filter((col(CORRELATION) == correlation) & (col(QUARTILE) == quartile))


def boost_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return original and boosted rates for top-quartile dealer rules with positive correlation."""
    rules = _load_dealer_rules(spark, data_dir, "Positive", "high")
    return rules.withColumn("adjusted_rate", rates.boost_rate(col(RATE), LITE.booster))


def reduce_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return original and reduced rates for bottom-quartile dealer rules with negative correlation."""
    rules = _load_dealer_rules(spark, data_dir, "Negative", "lowest")
    return rules.withColumn("adjusted_rate", rates.reduce_rate(col(RATE), LITE.reducer))


def _union_input_rules(inputs: Inputs) -> DataFrame:
    return fallback.union_rule_sets(inputs["peer_rules"], inputs["dealer_rules"])


def fallback_denominator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of vehicles sold per rule set and segment."""
    rules = _union_input_rules(Inputs.from_folder(spark, data_dir))
    return fallback.fallback_denominator(rules, fallback.SEGMENT_POOL_KEY)


def fallback_numerator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of accessories sold per rule set, segment and accessory."""
    rules = _union_input_rules(Inputs.from_folder(spark, data_dir))
    return fallback.fallback_numerator(rules, fallback.SEGMENT_POOL_KEY)


def fallback_same_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fallback rates for models without history, pooling a series' models within each segment."""
    rules = _union_input_rules(Inputs.from_folder(spark, data_dir))
    return fallback.compute_same_segment_rates(fallback.aggregate_over_dealers(rules))


def fallback_cross_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fallback rates for segments without history, pooling the entire rule set."""
    inputs = Inputs.from_folder(spark, data_dir)
    totals = fallback.aggregate_over_dealers(_union_input_rules(inputs))
    return fallback.compute_cross_segment_rates(totals, inputs["allocations"])


def collapse_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dealer rule with the correlation side used for pooling."""
    rules = Inputs.from_folder(spark, data_dir)["dealer_rules"].select(*_RULE_COLUMNS)
    return rules.withColumn(
        CORRELATION_SIDE, classes.collapse_correlation(col(CORRELATION))
    )


def attach_sales_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dealer rule with the dealer's past sales and the number of matching history rows."""
    inputs = Inputs.from_folder(spark, data_dir)
    rules = inputs["dealer_rules"].select(*_RULE_COLUMNS)
    return lookups.attach_sales_weight(rules, inputs["sales_history"])


def attach_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dealer rule with the dealer's district and the number of matching geography rows."""
    inputs = Inputs.from_folder(spark, data_dir)
    rules = inputs["dealer_rules"].select(*_RULE_COLUMNS)
    return lookups.attach_geography(rules, inputs["dealer_geography"])


def _load_screened_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs.from_folder(spark, data_dir)
    return enrich_and_screen_rules(inputs["dealer_rules"], inputs, LITE.threshold)


def keep_dealer_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dealer rules that meet the threshold and skip pooling, tagged with their level."""
    rules = rollup.tag_dealer_level(
        screening.filter_dealer_level_rules(_load_screened_rules(spark, data_dir))
    )
    return rules.select(*_RULE_COLUMNS, GROUP_WEIGHT, LEVEL)


def rules_to_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dealer rules to aggregate into district groups, with their district and weight."""
    return screening.filter_rules_to_pool(_load_screened_rules(spark, data_dir)).select(
        *_RULE_COLUMNS, *DISTRICT_KEY, WEIGHT
    )


def _load_district_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs.from_folder(spark, data_dir)
    return compute_district_groups(inputs["dealer_rules"], inputs, LITE.threshold)


def district_group_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one sales-weighted rate per district group, flagging groups that need further pooling."""
    return districts.flag_below_threshold(
        _load_district_groups(spark, data_dir), LITE.threshold
    )


def pool_district_segment_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rates for below-threshold district groups, pooled across quartiles."""
    groups = _load_district_groups(spark, data_dir)
    return rollup.pool_groups_below_threshold(
        groups, LITE.threshold, SEGMENT_CORRELATION_LEVEL
    )


def pool_district_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rates for below-threshold district groups, pooled across quartiles and correlations."""
    return rollup.pool_groups_below_threshold(
        _load_district_groups(spark, data_dir), LITE.threshold, SEGMENT_LEVEL
    )


def pool_district_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rates for below-threshold district groups, pooled across the whole district."""
    groups = _load_district_groups(spark, data_dir)
    return rollup.pool_groups_below_threshold(
        groups, LITE.threshold, WHOLE_DISTRICT_LEVEL
    )


def audit_no_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new audit entries for dealers whose target quartile had no sales of their product."""
    return audit.build_fallback_entries(
        build_standard_plan(spark, data_dir).audit_events()
    )


def except_new_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products with an uncovered cell, excluding models marked as new in the audit log."""
    plan = build_standard_plan(spark, data_dir)
    products = (
        routing.filter_uncovered_cells(plan.cells).select(*PRODUCT_KEY).distinct()
    )
    return audit.exclude_new_models(
        audit.flag_new_models(products, plan.inputs["audit_log"])
    )


def append_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit log with this run's entries appended, before marking and branding."""
    plan = build_standard_plan(spark, data_dir)
    return audit.append_audit(plan.inputs["audit_log"], plan.audit_events())
