"""Backtest recommended rates against actual dealer installs in the target month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    greatest,
    lit,
    try_element_at,
)

from fitrate.functions.rates import stable_round
from fitrate.operators.best_rates import get_max_rates, join_on_dealer_product
from fitrate.operators.large_groups import top_n_per_group
from fitrate.retail.vehicles import equipped_vehicles, fitting_profiles
from fitrate.terms import (
    ACCESSORY,
    BUSINESS_MONTH,
    DEALER,
    DEALER_PRODUCT_KEY,
    DISTRICT_KEY,
    RATE,
    TARGET_MONTH,
    UNIT_KEY,
)


def join_rates_to_sales(
    recommendations: DataFrame, reports: DataFrame, *extra_columns: str
) -> DataFrame:
    """Join rates to sales, adding the ``vehicles`` count and ``expected`` and ``actual`` installs.

    Rates are dropped if the dealer reported no matching vehicle with known accessories.
    """
    column_mapping = {"dealer_number": DEALER, BUSINESS_MONTH: TARGET_MONTH}
    vehicles = equipped_vehicles(reports).withColumnsRenamed(column_mapping)
    sales = fitting_profiles(vehicles, DEALER_PRODUCT_KEY)
    joined = join_on_dealer_product(
        get_max_rates(recommendations, *extra_columns), sales
    )
    return joined.withColumns(
        {
            "expected": col(RATE) * col("vehicles"),
            "actual": coalesce(try_element_at("fitted", col(ACCESSORY)), lit(0)),
        }
    )


def compute_accuracy_by_accessory(
    recommendations: DataFrame, reports: DataFrame
) -> DataFrame:
    """Sum expected installs, actual installs and per-vehicle squared error by unit and accessory."""
    rate = col(RATE)
    actual = col("actual")
    vehicles = col("vehicles")
    squared_error = actual * (1 - rate) ** 2 + (vehicles - actual) * rate**2
    return (
        join_rates_to_sales(recommendations, reports)
        .groupBy(*UNIT_KEY, ACCESSORY)
        .agg(
            F.count("*").alias("comparisons"),
            F.sum(vehicles).alias("vehicles"),
            F.sum("expected").alias("expected_installs"),
            F.sum(actual).alias("actual_installs"),
            F.sum(squared_error).alias("squared_error"),
            count_if(actual >= col("expected") - 1e-6).alias("met"),
        )
    )


def find_top_shortfalls(
    recommendations: DataFrame, reports: DataFrame, count: int
) -> DataFrame:
    """Return the ``count`` dealers with the largest install shortfall per month and district."""
    group_key = (TARGET_MONTH, *DISTRICT_KEY)
    shortfall = greatest(lit(0.0), col("expected") - col("actual"))
    dealer_shortfalls = (
        join_rates_to_sales(recommendations, reports, *DISTRICT_KEY)
        .groupBy(*group_key, DEALER)
        .agg(
            stable_round(F.sum(shortfall), 3).alias("shortfall"),
            F.sum("actual").alias("actual_installs"),
        )
        .filter(col("shortfall") > 0)
    )
    ranked = top_n_per_group(
        dealer_shortfalls, group_key, [desc("shortfall"), DEALER], count
    )
    return ranked.select(*group_key, "place", DEALER, "shortfall", "actual_installs")
