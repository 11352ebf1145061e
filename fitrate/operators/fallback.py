"""Pooled rates for cells whose rule set has no history of their model or segment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit, when

from fitrate.functions.rates import safe_rate
from fitrate.functions.totals import total
from fitrate.operators.joins import join_on
from fitrate.sources.scratch import materialize
from fitrate.terms import (
    ACCESSORIES_SOLD,
    ACCESSORY,
    CROSS_SEGMENT_TIER,
    MODEL,
    QUARTILE,
    RATE,
    RULE_SET_KEY,
    SEGMENT,
    SEGMENT_TIER,
    UNIT_KEY,
    VEHICLES_SOLD,
)

SEGMENT_POOL_KEY = (*RULE_SET_KEY, SEGMENT)
POOLED_COLUMNS = (*SEGMENT_POOL_KEY, ACCESSORY, ACCESSORIES_SOLD, VEHICLES_SOLD, RATE)


def tag_rules(rules: DataFrame, kind: str) -> DataFrame:
    """Tag each rule with its rule set, using ``rule_kind`` and ``source_quartile``."""
    return rules.withColumnRenamed(QUARTILE, "source_quartile").withColumn(
        "rule_kind", lit(kind)
    )


def union_rule_sets(peer_rules: DataFrame, dealer_rules: DataFrame) -> DataFrame:
    """Union the seven rule sets of every unit into one table; peer rules have a null dealer."""
    tagged_peer = tag_rules(peer_rules, "peer")
    tagged_dealer = tag_rules(dealer_rules, "dealer")
    return tagged_peer.unionByName(tagged_dealer, allowMissingColumns=True)


def aggregate_over_dealers(rules: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Pre-aggregate tagged rules for tiers and pools, computing ``extra_aggs`` in the same scan."""
    keys = (*SEGMENT_POOL_KEY, MODEL, VEHICLES_SOLD, ACCESSORY)
    totals = rules.groupBy(*keys).agg(
        total(ACCESSORIES_SOLD).alias(ACCESSORIES_SOLD), *extra_aggs
    )
    return materialize(totals, "rule-totals")


def fallback_denominator(rules: DataFrame, pool_keys: Sequence[str]) -> DataFrame:
    """Sum vehicles sold per pool.

    A model's total is repeated on each of its rules, so it is deduplicated first. Different
    models with equal totals are still counted separately.
    """
    model_totals = rules.select(
        *dict.fromkeys([*pool_keys, SEGMENT, MODEL, VEHICLES_SOLD])
    ).distinct()
    return model_totals.groupBy(*pool_keys).agg(
        total(VEHICLES_SOLD).alias(VEHICLES_SOLD)
    )


def fallback_numerator(rules: DataFrame, pool_keys: Sequence[str]) -> DataFrame:
    """Sum accessories sold per pool and accessory, including duplicate rules."""
    return rules.groupBy(*pool_keys, ACCESSORY).agg(
        total(ACCESSORIES_SOLD).alias(ACCESSORIES_SOLD)
    )


def join_fallback_totals(rules: DataFrame, pool_keys: Sequence[str]) -> DataFrame:
    """Join each accessory's pooled sales to the total vehicle sales of its pool."""
    return join_on(
        fallback_numerator(rules, pool_keys),
        fallback_denominator(rules, pool_keys),
        pool_keys,
    )


def compute_pooled_rates(rules: DataFrame, pool_keys: Sequence[str]) -> DataFrame:
    """Recompute rates from each pool's quantities, ignoring the stored rates."""
    rate = safe_rate(col(ACCESSORIES_SOLD), col(VEHICLES_SOLD))
    return join_fallback_totals(rules, pool_keys).withColumn(RATE, rate)


def compute_same_segment_rates(rules: DataFrame) -> DataFrame:
    """Compute rates pooled across all models of each rule set and segment."""
    return compute_pooled_rates(rules, SEGMENT_POOL_KEY).select(*POOLED_COLUMNS)


def compute_cross_segment_rates(rules: DataFrame, allocations: DataFrame) -> DataFrame:
    """Compute rates pooled over a whole rule set for each of its unit's allocated segments it lacks."""
    segments = allocations.select(*UNIT_KEY, SEGMENT).dropna(subset=SEGMENT).distinct()
    covered = rules.select(*SEGMENT_POOL_KEY).distinct()
    required = join_on(covered.select(*RULE_SET_KEY).distinct(), segments, UNIT_KEY)
    missing = join_on(required, covered, SEGMENT_POOL_KEY, "left_anti")
    return join_on(
        missing, compute_pooled_rates(rules, RULE_SET_KEY), RULE_SET_KEY
    ).select(*POOLED_COLUMNS)


def assign_fallback_rates(cells: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each cell that needs a fallback to the accessories and rates of its pool.

    Each rule is exploded to one row per tier, so a single aggregation computes both the
    same-segment and cross-segment pools.
    """
    pool_keys = (*RULE_SET_KEY, "tier", "pool_segment")
    pool_segment = when(col("tier") == SEGMENT_TIER, col(SEGMENT)).otherwise(0)
    rules_per_tier = rules.withColumn(
        "tier", explode(lit([SEGMENT_TIER, CROSS_SEGMENT_TIER]))
    )
    rates = compute_pooled_rates(
        rules_per_tier.withColumn("pool_segment", pool_segment), pool_keys
    )
    matched = join_on(cells.withColumn("pool_segment", pool_segment), rates, pool_keys)
    unadjusted = matched.withColumn("adjustment", lit("keep"))
    return unadjusted.drop("pool_segment", ACCESSORIES_SOLD, VEHICLES_SOLD)
