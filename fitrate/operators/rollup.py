"""Smooth dealer rates into sales-weighted district rates.

A valid rule gets its final rate from one of three tiers:

* A dealer in the best quartile whose rate reaches the threshold keeps it.
* Other rules take the rate of their district group.
* At a coarse level, groups that are still below the threshold take the rate of their pool.

Pools are independent and nearly all are small, so their rates are computed with window functions,
using one shuffle and one sort. A skewed pool is first pre-aggregated to one row per group, and the
result is joined back, so no task holds all of its dealers. Sums and medians are exact, so both
paths produce the same rows, regardless of input order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_if,
    inline,
    lit,
    percentile,
    row_number,
    stack,
    struct,
    when,
    xxhash64,
)

from fitrate.functions.rates import (
    combine_install_parts,
    round_to_pooled_precision,
    split_install_parts,
    weighted_rate,
)
from fitrate.operators.districts import (
    DISTRICT_GROUP_KEY,
    POOL_PARTITION_COLUMNS,
    POOL_HASH,
    COARSEST_POOL_KEY,
    repartition_by_pool,
    compute_group_rates,
    key_at_level,
    get_pool_keys,
)
from fitrate.operators.gathering import PoolLayout
from fitrate.operators.hot_keys import join_with_skew_handling
from fitrate.operators.joins import join_on
from fitrate.operators.large_groups import sample_for_size_estimates
from fitrate.operators.screening import (
    is_pooled,
    filter_rules_to_pool,
    sales_error_reason,
    screen_rules,
)
from fitrate.operators.tasks import SCATTERED_PARTITION_ID, PARTITION_ID
from fitrate.settings import require_one_of
from fitrate.sources.scratch import materialize
from fitrate.sources.small_tables import is_broadcastable
from fitrate.terms import (
    COARSE_LEVELS,
    CORRELATION_SIDE,
    DEALER_LEVEL,
    DISTRICT_KEY,
    DISTRICT_LEVEL,
    GROUP_WEIGHT,
    LEVEL,
    LEVELS,
    PRODUCT_KEY,
    QUARANTINE_REASON,
    QUARTILE,
    RATE,
    SEGMENT,
    SEGMENT_LEVEL,
    RULES_SHARING_RATE,
    WEIGHT,
    WHOLE_DISTRICT_LEVEL,
)

# The two roll-up parameters are stored as columns, so they can differ between rules.
THRESHOLD = "threshold"
COARSEST_LEVEL = "coarsest_level"
NO_GROUP_RATE = "no group rate"
_SCENARIO_COLUMNS = (THRESHOLD, COARSEST_LEVEL)
_OUTCOME_COLUMNS = ("pooled_rate", "pooled_sales", "pooled_level")
_LEVEL_OUTCOME_COLUMNS = (*_OUTCOME_COLUMNS, RULES_SHARING_RATE)

PoolSizes = DataFrame | PoolLayout | None


def roll_up(
    rules: DataFrame,
    threshold: float,
    level: str | Column,
    pool_sizes: PoolSizes = None,
) -> DataFrame:
    """Roll up rules enriched with sales and geography, returning one row per input rule.

    The result has the final rate, its sales weight, the level it was pooled at, the original
    rate as ``dealer_rate``, and a ``quarantine_reason`` that is null for valid rules.

    Args:
        rules: Dealer-level rules. Without ``pool_sizes`` they are read twice, first for sampling.
        threshold: The rate that a dealer or group must reach to avoid further pooling.
        level: The coarsest level to pool at; a column if it differs between units.
        pool_sizes: Approximate rule ``count`` per pool, if cheaper to obtain than a sample. If it
            is a ``PoolLayout``, the result also has the ``PARTITION_ID`` of each rule's pool.
    """
    return _roll_up(rules, _scenario_literals(threshold, level), pool_sizes).drop(
        *_SCENARIO_COLUMNS
    )


def roll_up_scenarios(
    rules: DataFrame,
    scenarios: Sequence[tuple[float, str]],
    pool_sizes: PoolSizes = None,
) -> DataFrame:
    """Roll up rules once per ``(threshold, coarsest_level)``, adding both as output columns.

    Rules are replicated per scenario after the shuffle, so they are shuffled only once. Scenarios
    that differ only in level share their district groups. In that case rules are replicated after
    pooling, and ``rules_sharing_rate`` counts the rules in each rule's final group or pool.
    """
    scenarios = list(dict.fromkeys(scenarios))
    scenario_structs = [
        struct(*_scenario_literals(*scenario)) for scenario in scenarios
    ]
    thresholds = {threshold for threshold, _ in scenarios}
    if len(scenarios) > 1 and len(thresholds) == 1:
        coarsest_scenario = [
            *_scenario_literals(*thresholds, WHOLE_DISTRICT_LEVEL),
            lit(1).alias(RULES_SHARING_RATE),
        ]
        return _roll_up(
            rules,
            coarsest_scenario,
            pool_sizes,
            levels=[level for _, level in scenarios],
        )
    return _roll_up(
        rules,
        [inline(array(*scenario_structs))],
        pool_sizes,
        copies=len(scenario_structs),
    )


def tag_dealer_level(rules: DataFrame) -> DataFrame:
    """Mark rules as unpooled, using each dealer's own sales as the group weight."""
    return rules.withColumns({GROUP_WEIGHT: col(WEIGHT), LEVEL: lit(DEALER_LEVEL)})


def finalize_at_dealer_level(rules: DataFrame) -> DataFrame:
    """Add the roll-up output columns to rules with sales, without a geography join or shuffle."""
    null_columns = {name: lit(None).cast("long") for name in DISTRICT_KEY}
    null_columns[CORRELATION_SIDE] = lit(None).cast("string")
    return tag_dealer_level(rules).withColumns(
        {**null_columns, QUARANTINE_REASON: sales_error_reason()}
    )


def pool_groups_below_threshold(
    groups: DataFrame, threshold: float, level: str
) -> DataFrame:
    """Aggregate district groups below ``threshold`` to one row per pool at a coarse ``level``."""
    require_one_of(level, COARSE_LEVELS, "coarse roll-up level")
    outcomes = _compute_group_outcomes(
        groups.select("*", *_scenario_literals(threshold, level))
    )
    keys = get_pool_keys(level)
    pools = outcomes.filter(col("pooled_level") == level).dropDuplicates(
        [*POOL_PARTITION_COLUMNS, *keys]
    )
    return pools.select(*keys, "pooled_sales", "pooled_rate").toDF(
        *keys, GROUP_WEIGHT, RATE
    )


def suspect_groups(screened_rules: DataFrame, level: Column) -> DataFrame:
    """Return district groups whose null-rate rules have zero sales, with those rules' ``count``."""
    # Apply this long condition inside the aggregation, where it only sees the few null-rate rules.
    # As a filter, it would be evaluated on every rule.
    needs_rate = _needs_group_rate(level)
    null_rate_groups = screened_rules.filter(col(RATE).isNull()).groupBy(
        *DISTRICT_GROUP_KEY
    )
    rule_count = when(
        F.sum(when(needs_rate, col(WEIGHT))) == 0, count_if(needs_rate)
    ).alias("count")
    return materialize(
        null_rate_groups.agg(rule_count).dropna(subset="count"), "suspect-groups"
    )


def prefilter_by_groups(df: DataFrame, groups: DataFrame) -> DataFrame:
    """Keep the rules or dealers that may belong to any of the materialized district ``groups``.

    ``df`` must have geography attached. The join key excludes the accessory, so dealers can be
    filtered before the join to their rates fans them out.
    """
    key_hash = xxhash64(*PRODUCT_KEY, *DISTRICT_KEY, SEGMENT, QUARTILE).alias("_place")
    hashed = df.select("*", key_hash)
    group_hashes = groups.select(key_hash).distinct()
    if is_broadcastable(groups):
        return join_on(hashed, broadcast(group_hashes), ["_place"], "left_semi").drop(
            "_place"
        )
    return join_with_skew_handling(hashed, group_hashes, ["_place"], "left_semi").drop(
        "_place"
    )


def find_groups_without_rate(
    screened_rules: DataFrame, level: Column, candidate_groups: DataFrame
) -> DataFrame:
    """Return district groups a roll-up would quarantine for having no rate, with their ``count``.

    These are the :func:`suspect_groups` to which none of ``screened_rules`` contributes a rate.
    It is enough to pass the rules returned by :func:`prefilter_by_groups`.
    """
    rated_rules = join_with_skew_handling(
        screened_rules.dropna(subset=RATE),
        candidate_groups,
        DISTRICT_GROUP_KEY,
        "left_semi",
    )
    contributor_flags = rated_rules.select(
        *DISTRICT_GROUP_KEY, _needs_group_rate(level).alias("feeds")
    )
    combined = candidate_groups.unionByName(contributor_flags, allowMissingColumns=True)
    unrated_count = when(count_if("feeds") == 0, F.max("count")).alias("count")
    return (
        combined.groupBy(*DISTRICT_GROUP_KEY).agg(unrated_count).dropna(subset="count")
    )


def _needs_group_rate(level: Column) -> Column:
    return is_pooled() & level.isin(*COARSE_LEVELS)


def _scenario_literals(threshold: float, level: str | Column) -> list[Column]:
    if isinstance(level, str):
        require_one_of(level, LEVELS, "roll-up level")
    return [lit(float(threshold)).alias(THRESHOLD), lit(level).alias(COARSEST_LEVEL)]


def _roll_up(
    rules: DataFrame,
    scenario_columns: Sequence[Column],
    pool_sizes: PoolSizes,
    copies: int = 1,
    levels: Sequence[str] = (),
) -> DataFrame:
    """Screen and pool rules, then apply the outcomes.

    If ``levels`` is given, the scenario must use the whole-district level, and the result has one
    row per rule and level.
    """
    if not isinstance(pool_sizes, PoolLayout):
        layout = PoolLayout.of(
            sample_for_size_estimates(rules) if pool_sizes is None else pool_sizes
        )
        return _roll_up(rules, scenario_columns, layout, copies, levels).drop(
            PARTITION_ID
        )

    def screen(df: DataFrame) -> DataFrame:
        return screen_rules(
            df.select("*", *scenario_columns), col(THRESHOLD), col(COARSEST_LEVEL)
        )

    small_pool_rules, skewed_rules = pool_sizes.split(rules)
    pooled = _pool_with_windows(
        screen(pool_sizes.gather(small_pool_rules, copies)), levels
    ).drop(POOL_HASH)
    if skewed_rules is not None:
        skewed_pooled = _pool_preaggregated(
            screen(pool_sizes.on_arrival(skewed_rules)), levels
        )
        pooled = pooled.unionByName(
            skewed_pooled.withColumn(PARTITION_ID, lit(SCATTERED_PARTITION_ID))
        )
    return _apply_outcomes(_explode_by_level(pooled, levels) if levels else pooled)


def _window_totals(
    window: WindowSpec, rate: Column, weight: Column
) -> dict[str, Column]:
    high, low, remainder, excess = split_install_parts(rate, weight)
    return {
        "_high": F.sum(high).over(window),
        "_low": F.sum(low).over(window),
        "_rest": F.sum(remainder).over(window),
        "_excess": F.sum(excess).over(window),
        "_sales": F.sum(weight).over(window),
        "_median": percentile(rate, 0.5).over(window),
    }


def _rate_and_sales(suffix: str = "") -> tuple[Column, Column]:
    """Derive rate and sales from the :func:`_window_totals` columns named with ``suffix``."""
    names = ("_high", "_low", "_rest", "_excess", "_sales", "_median")
    high, low, remainder, excess, sales, median = (col(name + suffix) for name in names)
    return (
        weighted_rate(
            combine_install_parts(high, low, remainder), excess, sales, median
        ),
        sales,
    )


def _pool_with_windows(rules: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Add the pooling outcome, or one per level, to screened rules partitioned by pool."""
    level = col(COARSEST_LEVEL)
    level_keys = {
        "_pool_segment": key_at_level(SEGMENT, level),
        "_pool_side": key_at_level(CORRELATION_SIDE, level),
    }
    # Pack the keys into structs: sorts and windows copy and compare rows column by column, but
    # handle a struct as a single value.
    struct_fields = {
        "_pool": [
            "kept",
            QUARANTINE_REASON,
            COARSEST_LEVEL,
            *level_keys,
            *COARSEST_POOL_KEY,
        ],
        "_group": [SEGMENT, CORRELATION_SIDE, QUARTILE],
    }
    packed = {
        struct_name: struct(*fields) for struct_name, fields in struct_fields.items()
    }
    unpacked = {
        field: col(struct_name)[field]
        for struct_name, fields in struct_fields.items()
        for field in fields
    }
    pooled = _pool_by_composite_keys(
        rules.withColumns(level_keys).withColumns(packed), levels
    )
    return pooled.withColumns(unpacked).drop(*level_keys, *struct_fields)


def _pool_by_composite_keys(rules: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Pool rules by the ``_pool`` struct, which includes the level, and by ``_group`` within it."""
    level = col("_pool")[COARSEST_LEVEL]
    # The pool keys are a prefix of the group keys, so one sort serves both windows.
    keys = (*POOL_PARTITION_COLUMNS, THRESHOLD, "_pool")
    pool_window = Window.partitionBy(*keys)
    if levels:
        rules = rules.withColumn("_segment", col("_group")[SEGMENT])
        keys = (*keys, "_segment")
    group_window = Window.partitionBy(*keys, "_group").orderBy(RATE)
    full_group_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rate, sales = _rate_and_sales()

    group_totals = _window_totals(full_group_window, col(RATE), col(WEIGHT))
    group_totals["_place"] = row_number().over(group_window)
    if levels:
        group_totals["_rules"] = F.sum(RULES_SHARING_RATE).over(full_group_window)
    group_columns = {"_group_rate": rate, "_group_sales": sales}
    grouped = rules.withColumns(group_totals).withColumns(group_columns)

    group_rate = col("_group_rate")
    group_sales = col("_group_sales")
    below_threshold = level.isin(*COARSE_LEVELS) & (
        group_rate < round_to_pooled_precision(col(THRESHOLD))
    )
    # Use only the first row of each below-threshold group, so the pool counts the group once.
    contributes = below_threshold & (col("_place") == 1)
    pool_inputs = {
        "_entry_rate": when(contributes, group_rate),
        "_entry_sales": when(contributes, group_sales),
    }
    if levels:
        pool_inputs["_entry_rules"] = when(contributes, col("_rules"))
        pool_totals, outcome = _outcomes_by_level(
            pool_window.orderBy("_segment"), below_threshold, levels
        )
    else:
        pool_totals = _window_totals(pool_window, *map(col, pool_inputs))
        outcome = {
            "pooled_rate": when(below_threshold, rate).otherwise(group_rate),
            "pooled_sales": when(below_threshold, sales).otherwise(group_sales),
            "pooled_level": when(below_threshold, level).otherwise(DISTRICT_LEVEL),
        }
    pooled = (
        grouped.withColumns(pool_inputs).withColumns(pool_totals).withColumns(outcome)
    )
    return pooled.drop(
        *group_totals, *group_columns, *pool_inputs, *pool_totals, "_segment"
    )


def _outcome_column_names(*levels: str) -> list[str]:
    return [f"{name}_{level}" for level in levels for name in _LEVEL_OUTCOME_COLUMNS]


def _outcomes_by_level(
    pool_window: WindowSpec, below_threshold: Column, levels: Sequence[str]
) -> tuple[dict[str, Column], dict[str, Column]]:
    """Build the pool total columns for ``levels`` and the outcome columns derived from them."""
    group_outcome = (
        col("_group_rate"),
        col("_group_sales"),
        lit(DISTRICT_LEVEL),
        col("_rules"),
    )
    totals, outcomes = {}, {}
    for level in levels:
        outcome, suffix = group_outcome, f"_{level}"
        if level in COARSE_LEVELS:
            totals |= {
                name + suffix: total
                for name, total in _pool_totals(pool_window, level).items()
            }
            pool_outcome = *_rate_and_sales(suffix), lit(level), col("_rules" + suffix)
            outcome = [
                when(below_threshold, pool_col).otherwise(group_col)
                for pool_col, group_col in zip(pool_outcome, group_outcome)
            ]
        outcomes.update(zip(_outcome_column_names(level), outcome))
    return totals, outcomes


def _pool_totals(pool_window: WindowSpec, level: str) -> dict[str, Column]:
    """Total the below-threshold groups by district, segment, or segment and correlation side.

    ``pool_window`` must be ordered by segment.
    """

    def aggregate_over(frame: WindowSpec, condition: Column) -> dict[str, Column]:
        input_names = ("_entry_rate", "_entry_sales", "_entry_rules")
        rate, sales, rule_count = (when(condition, col(name)) for name in input_names)
        return _window_totals(frame, rate, sales) | {
            "_rules": F.sum(rule_count).over(frame)
        }

    district_frame = pool_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    segment_frame = pool_window.rangeBetween(Window.currentRow, Window.currentRow)
    if level == WHOLE_DISTRICT_LEVEL:
        return aggregate_over(district_frame, lit(True))
    if level == SEGMENT_LEVEL:
        return aggregate_over(segment_frame, lit(True))
    is_negative = col("_group")[CORRELATION_SIDE] == "Negative"
    negative_totals = aggregate_over(segment_frame, is_negative)
    other_totals = aggregate_over(segment_frame, ~is_negative)
    return {
        name: when(is_negative, negative_totals[name]).otherwise(other_totals[name])
        for name in other_totals
    }


def _explode_by_level(rules: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Unpivot the per-level outcome columns into one row per rule and level."""
    values = [
        value
        for level in levels
        for value in (lit(level), *_outcome_column_names(level))
    ]
    stacked = stack(lit(len(levels)), *values).alias(
        COARSEST_LEVEL, *_LEVEL_OUTCOME_COLUMNS
    )
    exploded = (
        rules.drop(COARSEST_LEVEL, RULES_SHARING_RATE)
        .select("*", stacked)
        .drop(*_outcome_column_names(*levels))
    )
    # The rules were screened for pooling, but at the dealer level only their sales must be valid.
    is_dealer_level = col(COARSEST_LEVEL) == DEALER_LEVEL
    reason = when(is_dealer_level, sales_error_reason()).otherwise(
        col(QUARANTINE_REASON)
    )
    screened = exploded.withColumns(
        {"kept": is_dealer_level | col("kept"), QUARANTINE_REASON: reason}
    )
    return screened.withColumn(
        RULES_SHARING_RATE, when(is_pooled(), col(RULES_SHARING_RATE)).otherwise(1)
    )


def _compute_group_outcomes(groups: DataFrame, levels: Sequence[str] = ()) -> DataFrame:
    """Run window pooling with each group as a single rule, which preserves its group rate."""
    null_reason = lit(None).cast("string")
    rule_columns = {
        WEIGHT: col(GROUP_WEIGHT),
        "kept": lit(False),
        QUARANTINE_REASON: null_reason,
    }
    return _pool_with_windows(
        repartition_by_pool(groups.withColumns(rule_columns)), levels
    )


def _pool_preaggregated(rules: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Add the pooling outcome to screened rules whose groups may not fit in one partition."""
    keys = (*DISTRICT_GROUP_KEY, *_SCENARIO_COLUMNS)
    groups = compute_group_rates(filter_rules_to_pool(rules), keys).withColumnRenamed(
        "rule_rows", RULES_SHARING_RATE
    )
    outcomes = _compute_group_outcomes(groups, levels).select(
        *keys, *(_outcome_column_names(*levels) or _OUTCOME_COLUMNS)
    )
    return join_with_skew_handling(
        rules, materialize(outcomes, "group-outcomes"), keys, "left"
    )


def _apply_outcomes(rules: DataFrame) -> DataFrame:
    """Apply the outcome to pooled rules; all other rules keep their own rate and sales."""
    level, pooled = col(COARSEST_LEVEL), is_pooled()
    missing_group_rate = (
        pooled & col("pooled_rate").isNull() & level.isin(*COARSE_LEVELS)
    )
    output_columns = {
        "dealer_rate": col(RATE),
        RATE: when(pooled, col("pooled_rate")).otherwise(col(RATE)),
        GROUP_WEIGHT: when(pooled, col("pooled_sales")).otherwise(col(WEIGHT)),
        LEVEL: when(pooled, col("pooled_level")).otherwise(DEALER_LEVEL),
        QUARANTINE_REASON: when(missing_group_rate, NO_GROUP_RATE).otherwise(
            col(QUARANTINE_REASON)
        ),
    }
    for name in (CORRELATION_SIDE, *DISTRICT_KEY):
        output_columns[name] = when(level != DEALER_LEVEL, col(name))
    return rules.withColumns(output_columns).drop(
        "kept", "sales_rows", "geography_rows", *_OUTCOME_COLUMNS
    )
