"""Convert published rates into a list of accessories to fit to each vehicle.

A *lot* is a dealer's vehicles for one product and month. Accessories are assigned to the lot's
vehicles round-robin, each starting at the position where the previous one ended. As a result, every
accessory meets its quota exactly, no vehicle gets the same accessory twice, and list lengths differ
by at most one.

Each vehicle's list depends only on its position in the lot and the lot's small array of quotas, so
even a large lot, such as a fleet account's, can be processed by many tasks in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    greatest,
    least,
    lit,
    pmod,
    sort_array,
    struct,
    transform,
)

from fitrate.functions.months import floor_divide
from fitrate.operators.best_rates import get_max_rate_percents, join_on_dealer_product
from fitrate.operators.hot_keys import join_with_skew_handling
from fitrate.operators.large_groups import with_running_totals
from fitrate.sources.scratch import materialize
from fitrate.terms import ACCESSORY, DEALER, DEALER_PRODUCT_KEY, PRODUCT_KEY

LOT_KEY = DEALER_PRODUCT_KEY


def compute_lot_quotas(recommendations: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Compute each lot's ``lot_size`` and its ``quota`` of vehicles per recommended accessory.

    The quota is the lot size times the dealer's maximum rate (a whole percentage clamped to 0-100),
    rounded half up. A null rate is treated as 0.
    """
    lot_sizes = vehicles.groupBy(*LOT_KEY).agg(count("*").alias("lot_size"))
    percent = least(greatest("rate_percent", lit(0)), lit(100))
    quota = floor_divide(col("lot_size") * percent + 50, 100).alias("quota")
    lot_rates = join_on_dealer_product(
        get_max_rate_percents(recommendations), lot_sizes
    )
    return lot_rates.select(*LOT_KEY, "lot_size", ACCESSORY, quota)


def _quotas_with_offsets(quotas: Column) -> Column:
    """Add a ``start`` offset to each of a lot's sorted quotas: the sum of the preceding quotas."""

    def add_start_offset(item: Column, index: Column) -> Column:
        preceding_quotas = F.slice(quotas["quota"], 1, index)
        start = aggregate(
            preceding_quotas, lit(0).cast("long"), lambda acc, quota: acc + quota
        )
        return item.withField("start", start)

    return transform(quotas, add_start_offset)


def plan_fitments(recommendations: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Return the sorted ``accessories`` to fit to each vehicle whose lot has recommendations.

    ``vehicles`` has one row per ``vehicle_id``, with its unit, model and dealer. Vehicles are ordered
    by that ID within each lot, so the assignment is deterministic.
    """
    vehicles = materialize(vehicles.select("vehicle_id", *LOT_KEY), "vehicles")
    by_lot = compute_lot_quotas(recommendations, vehicles).groupBy(*LOT_KEY, "lot_size")
    quotas = by_lot.agg(
        sort_array(collect_list(struct(ACCESSORY, "quota"))).alias("turns")
    )
    quota_ranges = materialize(
        quotas.withColumn("turns", _quotas_with_offsets(col("turns"))), "deals"
    )

    def includes_vehicle(quota_range: Column) -> Column:
        return (
            pmod(col("running_vehicles") - 1 - quota_range.start, col("lot_size"))
            < quota_range.quota
        )

    numbered_vehicles = with_running_totals(
        vehicles, LOT_KEY, ["vehicle_id"], {"vehicles": lit(1)}
    )
    accessories = F.filter("turns", includes_vehicle)[ACCESSORY].alias("accessories")
    joined = join_with_skew_handling(
        numbered_vehicles, quota_ranges, LOT_KEY, sized_like=vehicles
    )
    return joined.select("vehicle_id", *PRODUCT_KEY, DEALER, "lot_size", accessories)
