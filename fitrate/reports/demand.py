"""Estimate accessory demand from recommended rates and allocate limited supply."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    desc,
    grouping,
    inline,
    least,
    lit,
    map_from_entries,
    struct,
    try_divide,
)

from fitrate.functions.classes import translate
from fitrate.functions.rates import stable_round
from fitrate.operators.best_rates import RATE_COLUMNS, get_max_rates
from fitrate.operators.large_groups import top_n_per_group
from fitrate.operators.tasks import repartition_by_keys
from fitrate.sources.scratch import LoopState, materialize
from fitrate.terms import ACCESSORY, DEALER, DISTRICT_KEY, RATE, TARGET_MONTH, WEIGHT

DEMAND_INPUT_COLUMNS = (*RATE_COLUMNS, WEIGHT)

_SUPPLY_KEY = [TARGET_MONTH, ACCESSORY]


def compute_dealer_demand(recommendations: DataFrame, *extra_columns: str) -> DataFrame:
    """Sum expected installs (``demand``) across products by target month, dealer and accessory.

    Assumes that each dealer's sales volume for a product equals its historical volume.
    """
    rates = repartition_by_keys(
        get_max_rates(recommendations, WEIGHT, *extra_columns), [DEALER, TARGET_MONTH]
    )
    return rates.groupBy(TARGET_MONTH, DEALER, ACCESSORY).agg(
        F.sum(col(RATE) * col(WEIGHT)).alias("demand"),
        F.sum(WEIGHT).alias("vehicles"),
        F.count("*").alias("products"),
        *(F.max(name).alias(name) for name in extra_columns),
    )


def aggregate_demand_by_area(recommendations: DataFrame) -> DataFrame:
    """Roll up expected installs per accessory and month to district, region and national level."""
    grouping_sets = [
        [*_SUPPLY_KEY, *DISTRICT_KEY],
        [*_SUPPLY_KEY, "region_code"],
        _SUPPLY_KEY,
    ]
    rollup_level = grouping("region_code") + grouping("district_code")
    totals = (
        compute_dealer_demand(recommendations, *DISTRICT_KEY)
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(
            translate(rollup_level, {0: "district", 1: "region", 2: "national"}).alias(
                "scope"
            ),
            F.count("*").alias("dealers"),
            F.sum("vehicles").alias("vehicles"),
            F.sum("demand").alias("expected_installs"),
        )
    )
    mean_rate = try_divide("expected_installs", "vehicles").alias("mean_rate")
    return totals.select(
        *_SUPPLY_KEY,
        "scope",
        *DISTRICT_KEY,
        "dealers",
        "vehicles",
        "expected_installs",
        mean_rate,
    )


def get_top_accessories(recommendations: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` accessories by expected installs for each dealer and month."""
    installs = stable_round(col("demand"), 3)
    demand = compute_dealer_demand(recommendations).withColumn(
        "expected_installs", installs
    )
    order_by = [desc("expected_installs"), ACCESSORY]
    ranked = top_n_per_group(
        demand.filter(installs > 0), [DEALER, TARGET_MONTH], order_by, count
    )
    return ranked.select(
        TARGET_MONTH, DEALER, "place", ACCESSORY, "expected_installs", "products"
    )


def _distribute_demand(baskets: DataFrame, factors: DataFrame) -> DataFrame:
    """Distribute each dealer's total demand across its accessories, weighted by ``factor``."""
    factor_map = map_from_entries(collect_list(struct(ACCESSORY, "factor")))
    monthly_factors = factors.groupBy(TARGET_MONTH).agg(factor_map.alias("factors"))
    weighted_total = aggregate(
        "basket",
        lit(0.0),
        lambda acc, item: acc + item["demand"] * col("factors")[item[ACCESSORY]],
    )
    scaled = baskets.join(monthly_factors, TARGET_MONTH).withColumn(
        "scale", col("total") / weighted_total
    )
    items = scaled.select(TARGET_MONTH, DEALER, "scale", inline("basket"))
    adjusted_demand = col("demand") * col("scale") * col("factor")
    return items.join(factors, _SUPPLY_KEY).withColumn("asked", adjusted_demand)


def allocate_supply(
    demand: DataFrame, supply: DataFrame, iterations: int = 10
) -> DataFrame:
    """Allocate supply, shifting each dealer's unmet demand to its other accessories.

    Uses iterative proportional fitting: each dealer's values are scaled to its total demand,
    then each accessory's values are scaled down to its supply. The loop state holds only one
    factor per month and accessory, so each iteration scans the demand once and does not shuffle
    dealer-level rows.

    Args:
        demand: ``demand`` per target month, dealer and accessory. Only positive values are used.
        supply: A positive ``supply`` per target month and accessory. Accessories without a row
            are unconstrained.
        iterations: Number of fitting iterations.
    """
    if iterations < 1:
        raise ValueError("iterations must be at least 1")
    if not supply.filter(col("supply") <= 0).isEmpty():
        raise ValueError(
            "supply must be positive; leave unavailable accessories out of demand"
        )
    baskets = (
        demand.filter(col("demand") > 0)
        .groupBy(DEALER, TARGET_MONTH)
        .agg(
            collect_list(struct(ACCESSORY, "demand")).alias("basket"),
            F.sum("demand").alias("total"),
        )
    )
    baskets = materialize(baskets, "baskets")
    accessories = (
        baskets.select(TARGET_MONTH, inline("basket")).select(*_SUPPLY_KEY).distinct()
    )
    with_supply = accessories.join(supply, _SUPPLY_KEY, "left")
    state = LoopState(
        with_supply.withColumns({"factor": lit(1.0), "cut": lit(1.0)}), "factors"
    )

    for _ in range(iterations):
        factors = state.rows.withColumn("factor", col("factor") * col("cut"))
        fill_rate = least(lit(1.0), col("supply") / F.sum("asked"))
        grouped_demand = _distribute_demand(baskets, factors).groupBy(
            *_SUPPLY_KEY, "supply", "factor"
        )
        state.advance(grouped_demand.agg(fill_rate.alias("cut")))

    granted = (col("asked") * col("cut")).alias("granted")
    distributed = _distribute_demand(baskets, state.rows)
    return distributed.select(TARGET_MONTH, DEALER, ACCESSORY, "demand", granted)
