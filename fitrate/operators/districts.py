"""Aggregate a district's rules into groups and pools, and compute each group's rate.

A *district group* is the rules of one product, district and accessory that share segment,
correlation side and quartile. A *pool* merges groups across quartiles and, at coarser levels,
also across correlation sides and segments.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    shiftleft,
    shiftrightunsigned,
    when,
    xxhash64,
)
from pyspark.sql.types import DecimalType

from fitrate.functions.rates import (
    install_parts,
    round_to_pooled_precision,
    weighted_rate,
)
from fitrate.operators.hot_keys import filter_to_groups
from fitrate.operators.joins import join_on
from fitrate.operators.large_groups import compute_medians
from fitrate.operators.tasks import PARTITION_ID
from fitrate.sources import schemas
from fitrate.sources.scratch import materialize
from fitrate.terms import (
    ACCESSORY,
    CORRELATION_SIDE,
    DISTRICT_KEY,
    DISTRICT_LEVEL,
    GROUP_WEIGHT,
    PRODUCT_KEY,
    QUARTILE,
    RATE,
    SEGMENT,
    SEGMENT_CORRELATION_LEVEL,
    SEGMENT_LEVEL,
    WEIGHT,
)

COARSEST_POOL_KEY = (*PRODUCT_KEY, *DISTRICT_KEY, ACCESSORY)
DISTRICT_GROUP_KEY = (*COARSEST_POOL_KEY, SEGMENT, CORRELATION_SIDE, QUARTILE)
POOL_HASH = "_pool_hash"
POOL_PARTITION_COLUMNS = (POOL_HASH, PARTITION_ID)

# Aggregates sufficient to compute a group's rate, unless it needs a median. See ``install_parts``.
TOTALS_SCHEMA = schemas.schema(
    rule_rows=schemas.LONG,
    quantity_retail_group=schemas.LONG,
    exact=DecimalType(38, 0),
    excess=schemas.DOUBLE,
    heaviest=schemas.LONG,
    lowest_rate=schemas.DOUBLE,
    highest_rate=schemas.DOUBLE,
)

# The pooling levels at which each column is still part of the grouping key.
_LEVELS_BY_GROUPING_COLUMN = {
    SEGMENT: (DISTRICT_LEVEL, SEGMENT_CORRELATION_LEVEL, SEGMENT_LEVEL),
    CORRELATION_SIDE: (DISTRICT_LEVEL, SEGMENT_CORRELATION_LEVEL),
    QUARTILE: (DISTRICT_LEVEL,),
}


def get_pool_keys(level: str) -> list[str]:
    """Return the grouping columns that identify a pool at ``level``."""
    return [
        *COARSEST_POOL_KEY,
        *(
            name
            for name, levels in _LEVELS_BY_GROUPING_COLUMN.items()
            if level in levels
        ),
    ]


def key_at_level(column_name: str, level: Column) -> Column:
    """Return a rule's segment, correlation side or quartile, or null if ``level`` rolls it up."""
    return when(level.isin(*_LEVELS_BY_GROUPING_COLUMN[column_name]), col(column_name))


def with_pool_hash(rules: DataFrame) -> DataFrame:
    """Add a hash of the pool key. Sorting on it first avoids most comparisons of the full key.

    The high 32 bits exclude the accessory, so a dealer's rates for a product stay close together
    and compress well downstream.
    """
    high_bits = shiftleft(xxhash64(*PRODUCT_KEY, *DISTRICT_KEY), 32)
    low_bits = shiftrightunsigned(xxhash64(ACCESSORY), 32)
    return rules.withColumn(POOL_HASH, high_bits.bitwiseOR(low_bits))


def repartition_by_pool(rules: DataFrame) -> DataFrame:
    """Co-locate each pool's rules, for windows whose keys start with ``POOL_PARTITION_COLUMNS``."""
    return (
        with_pool_hash(rules)
        .withColumn(PARTITION_ID, col(POOL_HASH))
        .repartition(PARTITION_ID)
    )


def compute_group_rates(
    rules: DataFrame,
    keys: Sequence[str] = DISTRICT_GROUP_KEY,
    frequency: Column | None = None,
) -> DataFrame:
    """Return one row per group, however large, with its ``rule_rows``, total sales and rate.

    A row may represent ``frequency`` occurrences of a rate; its weight is then their total. Only
    groups with zero sales and differing rates need a second pass, to compute their median.
    """
    totals = materialize(
        merge_totals(to_partial_totals(rules, keys, frequency), keys), "group-totals"
    )
    group_rates = with_group_rates(totals, keys, lambda _: rules, frequency)
    return group_rates.select(*keys, "rule_rows", GROUP_WEIGHT, RATE)


def to_partial_totals(
    rules: DataFrame, keys: Sequence[str], frequency: Column | None = None
) -> DataFrame:
    """Convert each rule to a single-rule partial aggregate with the ``TOTALS_SCHEMA`` columns."""
    rate, weight = col(RATE), col(WEIGHT)
    values = (
        lit(1 if frequency is None else frequency),
        weight,
        *install_parts(rate, weight),
    )
    return rules.select(*keys, *values, weight, rate, rate).toDF(
        *keys, *TOTALS_SCHEMA.names
    )


def merge_totals(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge partial totals into one row per group. The merge is associative and commutative."""
    agg_overrides = {"heaviest": F.max, "lowest_rate": F.min, "highest_rate": F.max}
    return totals.groupBy(*keys).agg(
        *(agg_overrides.get(n, F.sum)(n).alias(n) for n in TOTALS_SCHEMA.names)
    )


def with_group_rates(
    totals: DataFrame,
    keys: Sequence[str],
    get_rules: Callable[[int], DataFrame],
    frequency: Column | None = None,
) -> DataFrame:
    """Add each group's rate to its materialized ``totals``.

    ``get_rules`` is called only if some groups need a median. It receives the maximum rule weight
    across those groups and must return all of their rules.
    """
    has_single_rate = col("lowest_rate").eqNullSafe(col("highest_rate"))
    needs_median = (col(GROUP_WEIGHT) == 0) & ~has_single_rate
    median_groups = totals.filter(needs_median)
    resolved = totals.filter(~needs_median).withColumn("median", col("lowest_rate"))
    max_weight, max_group_size = median_groups.agg(
        F.max("heaviest"), F.max("rule_rows")
    ).first()
    if max_weight is not None:
        # Unless returns offset sales, this filter keeps only the rules of dealers with no sales.
        candidate_rules = get_rules(max_weight).filter(col(WEIGHT) <= max_weight)
        group_rules = filter_to_groups(
            candidate_rules, median_groups, keys, "rule_rows"
        )
        medians = compute_medians(group_rules, keys, RATE, frequency, max_group_size)
        resolved = resolved.unionByName(
            join_on(median_groups, medians.drop("size"), keys)
        )
    rate = weighted_rate(*map(col, ("exact", "excess", GROUP_WEIGHT, "median")))
    return resolved.withColumn(RATE, rate).drop("median")


def flag_below_threshold(groups: DataFrame, threshold: float) -> DataFrame:
    """Add a ``below_threshold`` flag to each group, which is null if the rate is null."""
    return groups.withColumn(
        "below_threshold", col(RATE) < round_to_pooled_precision(lit(threshold))
    )
