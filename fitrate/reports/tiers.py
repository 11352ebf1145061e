"""Recommendation counts by roll-up level, and stratified sampling for manual review."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    pmod,
    row_number,
    when,
    xxhash64,
)

from fitrate.operators.districts import (
    DISTRICT_GROUP_KEY,
    COARSEST_POOL_KEY,
    key_at_level,
)
from fitrate.operators.large_groups import top_n_per_group
from fitrate.operators.tasks import (
    SCATTERED_PARTITION_ID,
    PARTITION_ID,
    get_copartition_keys,
)
from fitrate.sources.scratch import materialize
from fitrate.terms import (
    ACCESSORY,
    CORRELATION_SIDE,
    DEALER,
    DEALER_LEVEL,
    GROUP_WEIGHT,
    LEVEL,
    MODEL,
    QUARTILE,
    RATE,
    SEGMENT,
    RULES_SHARING_RATE,
    UNIT_KEY,
)

STRATUM_KEY = (*UNIT_KEY, LEVEL)
CANDIDATE_KEY = (MODEL, DEALER, ACCESSORY)

TIER_INPUT_COLUMNS = (*DISTRICT_GROUP_KEY, DEALER, GROUP_WEIGHT, LEVEL)
SAMPLE_INPUT_COLUMNS = (*STRATUM_KEY, *CANDIDATE_KEY, RATE)

_BUCKETS_PER_STRATUM = 256


def count_rate_groups(
    rules: DataFrame, keys: Sequence[str], conditions: Mapping[str, Column]
) -> DataFrame:
    """Count rates to maintain (``rate_groups``) and rows matching each condition, per ``keys``.

    Each dealer-level rule and each pooled group counts as one rate. Rules with a null level count
    as zero. If ``RULES_SHARING_RATE`` is present, groups of equal size are aggregated together.
    """
    level = col(LEVEL)
    level_keys = {
        name: key_at_level(name, level)
        for name in (SEGMENT, CORRELATION_SIDE, QUARTILE)
    }
    if RULES_SHARING_RATE in rules.columns:
        pool_keys = [RULES_SHARING_RATE]
        pool_count = expr(f"size DIV {RULES_SHARING_RATE}")
    else:
        pool_keys = [*COARSEST_POOL_KEY, *level_keys]
        pool_count = lit(1)
    groups = (
        rules.withColumns(level_keys)
        .groupBy(
            *dict.fromkeys([*keys, LEVEL, *pool_keys, *get_copartition_keys(rules)])
        )
        .agg(
            count("*").alias("size"),
            *(count_if(cond).alias(name) for name, cond in conditions.items()),
        )
    )
    rate_count = (
        when(level == DEALER_LEVEL, col("size"))
        .when(level.isNull(), 0)
        .otherwise(pool_count)
    )
    totals = (F.sum(name).alias(name) for name in conditions)
    return groups.groupBy(*keys).agg(F.sum(rate_count).alias("rate_groups"), *totals)


def count_rows_by_tier(recommendations: DataFrame) -> DataFrame:
    """Count rows, dealers and rate groups per unit and roll-up level, with each level's share."""
    recommendations = materialize(recommendations.select(*TIER_INPUT_COLUMNS), "tiers")
    conditions = {"rule_rows": lit(True), "zero_weight_rows": col(GROUP_WEIGHT) == 0}
    tier_counts = count_rate_groups(recommendations, STRATUM_KEY, conditions)
    dealer_counts = recommendations.groupBy(*STRATUM_KEY).agg(
        count_distinct(DEALER).alias("dealers")
    )
    row_share = col("rule_rows") / F.sum("rule_rows").over(
        Window.partitionBy(*UNIT_KEY)
    )
    return tier_counts.join(dealer_counts, list(STRATUM_KEY)).select(
        *STRATUM_KEY,
        "rule_rows",
        "dealers",
        "rate_groups",
        "zero_weight_rows",
        row_share.alias("row_share"),
    )


def stratified_sample(
    recommendations: DataFrame, size: int, seed: int = 0
) -> DataFrame:
    """Uniformly sample ``size`` recommendations from each unit and roll-up level.

    Candidates are ordered by a hash of their key, so the same input and ``seed`` give the same
    sample regardless of row order or task retries. Each task counts and samples its own bucket
    of a stratum, so only its local top ``size`` rows are shuffled for the final selection.
    """
    bucket = when(
        col(PARTITION_ID) == SCATTERED_PARTITION_ID,
        pmod(xxhash64(*CANDIDATE_KEY), _BUCKETS_PER_STRATUM),
    )
    if get_copartition_keys(recommendations):
        df = recommendations.withColumn("part", bucket)
    else:
        df = recommendations.withColumn(
            PARTITION_ID, lit(SCATTERED_PARTITION_ID)
        ).withColumn("part", bucket)
        df = df.repartition(*STRATUM_KEY, "part")
    candidates = df.groupBy(*STRATUM_KEY, *CANDIDATE_KEY, PARTITION_ID, "part").agg(
        F.max(RATE).alias(RATE)
    )
    hashed = candidates.withColumn(
        "lot", xxhash64(lit(seed), *STRATUM_KEY, *CANDIDATE_KEY)
    )

    bucket_window = Window.partitionBy(*STRATUM_KEY, PARTITION_ID, "part").orderBy(
        "lot", *CANDIDATE_KEY
    )
    unbounded_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_columns = {
        "turn": row_number().over(bucket_window),
        "candidates": count("*").over(unbounded_window),
    }
    local_top_n = hashed.withColumns(window_columns).filter(col("turn") <= size)

    bucket_size_on_first_row = when(col("turn") == 1, col("candidates"))
    stratum_size = F.sum(bucket_size_on_first_row).over(
        Window.partitionBy(*STRATUM_KEY)
    )
    with_stratum_size = local_top_n.withColumn("candidates", stratum_size)
    sample = top_n_per_group(
        with_stratum_size, STRATUM_KEY, ["lot", *CANDIDATE_KEY], size
    )
    return sample.select(*SAMPLE_INPUT_COLUMNS, "candidates")
