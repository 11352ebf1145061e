"""Approximate aggregates from mergeable sketches, whose size is independent of the data volume."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
)
from pyspark.sql.types import BinaryType

from fitrate.functions.classes import translate
from fitrate.sources import schemas
from fitrate.sources.versioned import VersionedTable
from fitrate.terms import ACCESSORY, DEALER, RATE, SERIES, TARGET_MONTH, UNIT_KEY

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000
# 2**13 registers: each sketch takes at most 8 KiB and has a standard error of about 1.2%.
SKETCH_BITS = 13

REACH_SKETCHES_SCHEMA = schemas.schema(
    *schemas.RUN_MANIFEST, accessory_code=schemas.TEXT, sketch=BinaryType()
)


def estimate_rate_quantiles(
    rules: DataFrame, percentiles: Sequence[int] = (10, 50, 90, 99)
) -> DataFrame:
    """Estimate quantiles of non-null rates per series and accessory, and per series.

    Series-level rows have a null accessory.
    """
    fractions = [percentile / 100 for percentile in percentiles]
    summaries = (
        rules.filter(col(RATE).isNotNull())
        .groupingSets([[SERIES, ACCESSORY], [SERIES]], SERIES, ACCESSORY)
        .agg(
            count("*").alias("rule_rows"),
            percentile_approx(RATE, fractions, QUANTILE_ACCURACY).alias("quantiles"),
        )
    )
    quantile_columns = (
        col("quantiles")[i].alias(f"p{percentile}")
        for i, percentile in enumerate(percentiles)
    )
    return summaries.select(SERIES, ACCESSORY, "rule_rows", *quantile_columns)


def get_reach_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the versioned table of reach sketches, which each monthly run adds to."""
    return VersionedTable(
        spark, path, REACH_SKETCHES_SCHEMA, key=(*UNIT_KEY, ACCESSORY)
    )


def build_reach_sketches(recommendations: DataFrame, min_rate: float) -> DataFrame:
    """Build a HyperLogLog sketch per unit and accessory of dealers at or above ``min_rate``."""
    grouped = recommendations.filter(col(RATE) >= min_rate).groupBy(
        ACCESSORY, *UNIT_KEY
    )
    return grouped.agg(hll_sketch_agg(DEALER, SKETCH_BITS).alias("sketch"))


def estimate_dealer_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct dealers for each accessory per unit, per month and overall."""
    grouping_sets = [[ACCESSORY, *UNIT_KEY], [ACCESSORY, TARGET_MONTH], [ACCESSORY]]
    grouping_level = grouping(SERIES) + grouping(TARGET_MONTH)
    reach = sketches.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        translate(grouping_level, {0: "unit", 1: "month", 2: "all"}).alias("scope"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("dealers"),
    )
    return reach.select(ACCESSORY, "scope", *UNIT_KEY, "dealers")
