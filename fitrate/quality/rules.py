"""Checks for data quality issues in the rule tables that would distort recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    greatest,
    lit,
    median,
    when,
)

from fitrate.functions.totals import sum_if
from fitrate.operators.best_rates import get_max_rates
from fitrate.operators.districts import (
    POOL_PARTITION_COLUMNS,
    COARSEST_POOL_KEY,
    repartition_by_pool,
)
from fitrate.operators.hot_keys import join_with_skew_handling, split_skewed_groups
from fitrate.operators.joins import join_on
from fitrate.operators.large_groups import compute_medians
from fitrate.operators.lookups import attach_geography, has_district
from fitrate.sources.scratch import materialize
from fitrate.terms import (
    ACCESSORIES_SOLD,
    ACCESSORY,
    CORRELATION,
    DEALER,
    DEALER_PRODUCT_KEY,
    DISTRICT_KEY,
    MODEL,
    PRODUCT_KEY,
    QUARTILE,
    RANKED_QUARTILES,
    RATE,
    RULE_SET_KEY,
    SEGMENT,
    UNIT_KEY,
    VEHICLES_SOLD,
)


def profile_rule_sets(rules: DataFrame) -> DataFrame:
    """Count duplicates, conflicts, invalid rates and null quantities per tagged rule set."""
    rate = col(RATE)
    is_missing_quantity = col(VEHICLES_SOLD).isNull() | col(ACCESSORIES_SOLD).isNull()
    is_partially_null = count(rate).between(1, count("*") - 1)
    has_conflict = is_partially_null | ~F.min(rate).eqNullSafe(F.max(rate))
    metrics = {
        "rule_rows": F.sum("count"),
        "repeated_rows": F.sum(col("count") - 1),
        "conflicting_keys": has_conflict.cast("long"),
        "missing_rates": sum_if(rate.isNull(), "count"),
        "rates_out_of_range": sum_if(~rate.between(0, 1), "count"),
        "missing_quantities": sum_if(is_missing_quantity, "count"),
    }
    metric_sums = [F.sum(name).alias(name) for name in metrics]
    max_vehicles = F.max(VEHICLES_SOLD).alias(VEHICLES_SOLD)
    is_unusable = coalesce(VEHICLES_SOLD, lit(0)) <= 0
    return (
        rules.groupBy(*rules.columns)
        .count()
        .groupBy(*RULE_SET_KEY, SEGMENT, MODEL, ACCESSORY, DEALER)
        .agg(max_vehicles, *(metric.alias(name) for name, metric in metrics.items()))
        .groupBy(*RULE_SET_KEY, SEGMENT)
        .agg(max_vehicles, *metric_sums)
        .groupBy(*RULE_SET_KEY)
        .agg(*metric_sums, count_if(is_unusable).alias("unusable_pools"))
    )


def find_stale_dealer_rules(
    allocations: DataFrame, dealer_rules: DataFrame
) -> DataFrame:
    """Return dealers whose rules and allocations differ in segment, quartile or correlation."""
    column_labels = {SEGMENT: "label", QUARTILE: "quartile", CORRELATION: "correlation"}
    rule_aliases = {name: f"rule_{name}" for name in column_labels}
    allocated = allocations.select(*PRODUCT_KEY, DEALER, *column_labels).distinct()
    rule_counts = dealer_rules.groupBy(*DEALER_PRODUCT_KEY, *column_labels).agg(
        count("*").alias("rule_rows")
    )
    mismatches = (
        when(~col(name).eqNullSafe(col(rule_aliases[name])), label)
        for name, label in column_labels.items()
    )
    return (
        join_on(
            allocated, rule_counts.withColumnsRenamed(rule_aliases), DEALER_PRODUCT_KEY
        )
        .withColumn("differences", concat_ws(",", *mismatches))
        .filter(col("differences") != "")
        .select(*allocated.columns, *rule_aliases.values(), "differences", "rule_rows")
    )


def _compute_mad_with_windows(rates: DataFrame) -> DataFrame:
    window = Window.partitionBy(*POOL_PARTITION_COLUMNS, *COARSEST_POOL_KEY)
    group_stats = {
        "median_rate": median(RATE).over(window),
        "dealers": count("*").over(window),
    }
    with_median = repartition_by_pool(rates).withColumns(group_stats)
    deviations = with_median.withColumn(
        "distance", F.abs(col(RATE) - col("median_rate"))
    )
    return deviations.withColumn("spread", median("distance").over(window)).drop(
        *POOL_PARTITION_COLUMNS
    )


def _compute_mad_by_ranges(rates: DataFrame) -> DataFrame:
    medians = compute_medians(rates, COARSEST_POOL_KEY, RATE).toDF(
        *COARSEST_POOL_KEY, "median_rate", "dealers"
    )
    with_median = join_with_skew_handling(
        rates, materialize(medians, "centres"), COARSEST_POOL_KEY
    )
    deviations = with_median.withColumn(
        "distance", F.abs(col(RATE) - col("median_rate"))
    )
    mads = compute_medians(deviations, COARSEST_POOL_KEY, "distance").withColumnRenamed(
        "median", "spread"
    )
    return join_with_skew_handling(
        deviations, materialize(mads.drop("size"), "spreads"), COARSEST_POOL_KEY
    )


def find_rate_outliers(
    dealer_rules: DataFrame,
    geography: DataFrame,
    min_distance: float,
    mad_multiplier: float = 3.0,
    min_dealers: int = 3,
) -> DataFrame:
    """Return dealer rates that are outliers within their district, product and accessory.

    A rate is an outlier if its distance from the median exceeds both ``min_distance`` and
    ``mad_multiplier`` times the median absolute deviation (MAD).
    """
    max_rates = get_max_rates(dealer_rules.filter(col(RATE).isNotNull()))
    rates = materialize(
        attach_geography(max_rates, geography).filter(has_district()), "dealer-rates"
    )
    non_skewed, skewed = split_skewed_groups(rates, COARSEST_POOL_KEY)
    with_mad = _compute_mad_with_windows(non_skewed)
    if skewed is not None:
        with_mad = with_mad.unionByName(_compute_mad_by_ranges(skewed))

    threshold = greatest(lit(min_distance), mad_multiplier * col("spread") + 1e-6)
    outliers = with_mad.filter(
        (col("dealers") >= min_dealers) & (col("distance") > threshold)
    )
    return outliers.select(
        *PRODUCT_KEY,
        DEALER,
        ACCESSORY,
        *DISTRICT_KEY,
        RATE,
        "median_rate",
        "spread",
        "dealers",
    )


def compare_quartile_rates(peer_rules: DataFrame) -> DataFrame:
    """Pivot peer rates by quartile and flag rows where a higher quartile has a lower rate."""
    rate_columns = [f"rate_{quartile}" for quartile in RANKED_QUARTILES]
    rates = peer_rules.groupBy(*UNIT_KEY, SEGMENT, MODEL, ACCESSORY).agg(
        *(
            F.max(when(col(QUARTILE) == quartile, col(RATE))).alias(name)
            for quartile, name in zip(RANKED_QUARTILES, rate_columns)
        )
    )
    inversions = [
        col(rate_columns[i]) < greatest(*rate_columns[: i + 1])
        for i in range(1, len(rate_columns))
    ]
    return rates.withColumns(
        {
            "known_quartiles": sum(
                col(name).isNotNull().cast("int") for name in rate_columns
            ),
            "inverted": greatest(lit(False), *inversions),
        }
    )
