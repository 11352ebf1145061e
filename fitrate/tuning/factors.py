"""Analyze how the booster and reducer factors affect dealer rule rates in the best quartile."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, greatest, least, lit, when

from fitrate.functions.rates import adjust_rate, boost_rate
from fitrate.functions.totals import sum_if
from fitrate.operators.large_groups import with_running_totals
from fitrate.operators.lookups import attach_sales_weight
from fitrate.terms import CORRELATION, QUARTILE, RATE, SEGMENT, UNIT_KEY, WEIGHT


def _dealer_rule_adjustment() -> Column:
    correlation = col(CORRELATION)
    quartile = col(QUARTILE)
    is_boosted = (correlation == "Positive") & (quartile == "high")
    is_reduced = (correlation == "Negative") & (quartile == "lowest")
    return when(is_boosted, "boost").when(is_reduced, "reduce")


def sweep_factors(dealer_rules: DataFrame, percents: Sequence[int]) -> DataFrame:
    """Compute the mean adjusted rate and count at the limit per unit, adjustment and factor."""
    tagged_rules = dealer_rules.withColumn("adjustment", _dealer_rule_adjustment())
    rate_counts = (
        tagged_rules.dropna(subset="adjustment")
        .groupBy(*UNIT_KEY, "adjustment", RATE)
        .count()
    )
    factor = col("factor_percent") / 100
    adjusted_rate = adjust_rate(col(RATE), col("adjustment"), factor, factor)
    limit = when(col("adjustment") == "boost", 1.0).otherwise(0.0)
    return (
        rate_counts.withColumn("factor_percent", explode(lit(list(percents))))
        .groupBy(*UNIT_KEY, "adjustment", "factor_percent")
        .agg(
            F.sum("count").alias("rule_rows"),
            sum_if(col(RATE).isNull(), "count").alias("missing_rates"),
            sum_if(F.abs(adjusted_rate - limit) <= 1e-9, "count").alias("at_limit"),
            (F.sum(adjusted_rate * col("count")) / F.sum("count")).alias("mean_rate"),
        )
    )


def solve_booster_for_lift(
    dealer_rules: DataFrame, sales_history: DataFrame, lift: float, max_booster: float
) -> DataFrame:
    """Find the smallest booster that raises expected installs by ``lift``, per unit and segment.

    Capping rates at 1 makes installs a concave, piecewise linear function of the booster. Each
    distinct rate defines one linear piece, in which lower rates still grow and higher ones are
    capped. Each piece, when extended, is an upper bound on the function, so the solution is the
    maximum booster required by any piece. Running totals give all pieces at once, so the result
    is exact and needs no iterative search.
    """
    group_key = (*UNIT_KEY, SEGMENT)
    rate, weight = col(RATE), col(WEIGHT)
    boosted_rules = dealer_rules.filter(
        (_dealer_rule_adjustment() == "boost") & (rate > 0)
    )
    rates = (
        attach_sales_weight(boosted_rules, sales_history)
        .filter(weight > 0)
        .groupBy(*group_key, least(rate, lit(1.0)).alias(RATE))
        .agg(count("*").alias("rule_rows"), F.sum(weight).alias(WEIGHT))
    )
    running_totals = with_running_totals(
        rates, group_key, [RATE], {"sales": weight, "base": rate * weight}
    )

    capped_sales = col("total_sales") - col("running_sales")
    required_booster = ((1.0 + lift) * col("total_base") - capped_sales) / col(
        "running_base"
    ) - 1
    totals = running_totals.groupBy(*group_key).agg(
        F.sum("rule_rows").alias("rule_rows"),
        F.sum(rate * weight).alias("base_installs"),
        F.sum(boost_rate(rate, max_booster) * weight).alias("most_installs"),
        greatest(lit(lift), F.max(when(capped_sales > 0, required_booster))).alias(
            "needed"
        ),
    )
    is_reachable = col("most_installs") >= (1.0 + lift) * col("base_installs")
    return totals.select(
        *group_key,
        "rule_rows",
        "base_installs",
        when(is_reachable, least("needed", lit(max_booster))).alias("q4_booster"),
        is_reachable.alias("reachable"),
    )
