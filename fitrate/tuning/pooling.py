"""Sensitivity analysis of the roll-up threshold and level, and accuracy of pooled fallbacks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, when

from fitrate.functions.classes import translate
from fitrate.functions.rates import safe_rate
from fitrate.operators.fallback import fallback_denominator, fallback_numerator
from fitrate.operators.joins import join_on
from fitrate.operators.rollup import (
    COARSEST_LEVEL,
    THRESHOLD,
    PoolSizes,
    roll_up_scenarios,
)
from fitrate.operators.screening import exclude_quarantined
from fitrate.reports.tiers import count_rate_groups
from fitrate.terms import (
    ACCESSORIES_SOLD,
    ACCESSORY,
    DEALER_LEVEL,
    DISTRICT_LEVEL,
    LEVEL,
    MODEL,
    QUARANTINE_REASON,
    QUARTILE,
    RATE,
    SEGMENT,
    SEGMENT_CORRELATION_LEVEL,
    SEGMENT_LEVEL,
    SERIES,
    UNIT_KEY,
    VEHICLES_SOLD,
    WEIGHT,
    WHOLE_DISTRICT_LEVEL,
)

SETTING_NAMES = {
    DEALER_LEVEL: "dealer",
    DISTRICT_LEVEL: "district",
    SEGMENT_CORRELATION_LEVEL: "district_segment_corr",
    SEGMENT_LEVEL: "district_segment",
    WHOLE_DISTRICT_LEVEL: "district_grain",
}


def sweep_thresholds(
    rules: DataFrame,
    thresholds: Sequence[float],
    level: str,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Return the rule count, total sales and mean rate per threshold, series and roll-up level.

    ``rules`` and ``sizes`` are passed to the roll-up unchanged. Scenarios are numbered from 1.
    """
    rolled_up = roll_up_scenarios(
        rules, [(threshold, level) for threshold in thresholds], sizes
    )
    totals = (
        exclude_quarantined(rolled_up)
        .groupBy(THRESHOLD, SERIES, LEVEL)
        .agg(
            count("*").alias("rule_rows"),
            F.sum(WEIGHT).alias("quantity"),
            avg(RATE).alias("mean_rate"),
        )
    )
    scenario_ids = {
        threshold: number for number, threshold in enumerate(thresholds, start=1)
    }
    return totals.select(translate(col(THRESHOLD), scenario_ids).alias("scenario"), "*")


def compare_levels(
    rules: DataFrame, threshold: float, min_change: float, sizes: PoolSizes = None
) -> DataFrame:
    """Count the rate groups and changed rules per unit and roll-up level.

    A rule counts towards ``moved_rows`` if its rate changed by more than ``min_change``.
    ``rules`` and ``sizes`` are passed to the roll-up unchanged.
    """
    rolled_up = roll_up_scenarios(
        rules, [(threshold, level) for level in SETTING_NAMES], sizes
    )
    is_valid = col(QUARANTINE_REASON).isNull()
    count_conditions = {
        "rule_rows": is_valid,
        "quarantined_rows": ~is_valid,
        "moved_rows": is_valid & (F.abs(col(RATE) - col("dealer_rate")) > min_change),
    }
    masked_rules = rolled_up.withColumn(LEVEL, when(is_valid, col(LEVEL)))
    setting = translate(col(COARSEST_LEVEL), SETTING_NAMES).alias("setting")
    return count_rate_groups(
        masked_rules, [*UNIT_KEY, COARSEST_LEVEL], count_conditions
    ).select(
        *UNIT_KEY, setting, "rule_rows", "quarantined_rows", "rate_groups", "moved_rows"
    )


def leave_one_model_out(peer_rules: DataFrame) -> DataFrame:
    """Compare each model's known rates with the fallback it would get without history.

    Totals for the other models are computed by subtracting the model's own from the segment's,
    which avoids a pairwise self-join of models.
    """
    pool_key = (*UNIT_KEY, QUARTILE, SEGMENT)
    model_key = (*pool_key, MODEL)
    pool_window = Window.partitionBy(*pool_key)
    vehicles = fallback_denominator(peer_rules, model_key).select(
        *model_key,
        (F.sum(VEHICLES_SOLD).over(pool_window) - col(VEHICLES_SOLD)).alias(
            VEHICLES_SOLD
        ),
        (count("*").over(pool_window) > 1).alias("has_others"),
    )
    accessory_window = Window.partitionBy(*pool_key, ACCESSORY)
    accessories = fallback_numerator(peer_rules, model_key).select(
        *model_key,
        ACCESSORY,
        (F.sum(ACCESSORIES_SOLD).over(accessory_window) - col(ACCESSORIES_SOLD)).alias(
            ACCESSORIES_SOLD
        ),
        (count("*").over(accessory_window) == 1).alias("unseen"),
    )
    estimates = join_on(accessories, vehicles.filter("has_others"), model_key)
    estimated_rate = safe_rate(col(ACCESSORIES_SOLD), col(VEHICLES_SOLD))
    return (
        join_on(
            peer_rules.select(*model_key, ACCESSORY, RATE).dropna(),
            estimates,
            [*model_key, ACCESSORY],
        )
        .groupBy(*model_key)
        .agg(
            count("*").alias("rules_compared"),
            count_if("unseen").alias("unseen_rules"),
            avg(RATE).alias("mean_rate"),
            avg(estimated_rate).alias("mean_estimate"),
            avg(F.abs(col(RATE) - estimated_rate)).alias("mean_abs_error"),
        )
    )
