"""Compare recommendations between the two modes, or between standard and custom routes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if

from fitrate.operators.best_rates import RATE_KEY
from fitrate.operators.routing import validate_routes
from fitrate.plans.recommend import RunPlan
from fitrate.terms import ACCESSORY, LEVEL, MODES, RATE, UNIT_KEY, WEIGHT

_RATE_TOLERANCE = 1e-9


def compare_modes(plan: RunPlan) -> DataFrame:
    """Compare dealers' ``maxi`` and ``lite`` rates per unit and accessory."""

    def get_mode_rates(mode: str) -> DataFrame:
        rates = plan.rerouted(mode=mode).dealer_recommendations()
        return rates.filter(col(RATE).isNotNull()).select(
            *RATE_KEY, col(RATE).alias(mode)
        )

    all_rates = get_mode_rates("lite").unionByName(
        get_mode_rates("maxi"), allowMissingColumns=True
    )
    paired_rates = all_rates.groupBy(*RATE_KEY).agg(
        *(F.max(mode).alias(mode) for mode in MODES)
    )
    rate_diff = col("maxi") - col("lite")
    return paired_rates.groupBy(*UNIT_KEY, ACCESSORY).agg(
        count_if(col("maxi").isNull()).alias("only_lite"),
        count_if(col("lite").isNull()).alias("only_maxi"),
        count_if(rate_diff > _RATE_TOLERANCE).alias("maxi_higher"),
        count_if(rate_diff < -_RATE_TOLERANCE).alias("maxi_lower"),
        count_if(F.abs(rate_diff) <= _RATE_TOLERANCE).alias("unchanged"),
        *(avg(mode).alias(f"mean_{mode}") for mode in MODES),
    )


def compare_routes(plan: RunPlan, custom_routes: DataFrame) -> DataFrame:
    """Compare row counts and expected installs under the plan's routes and ``custom_routes``.

    Results are aggregated per unit and roll-up level.

    Raises:
        ValueError: If ``custom_routes`` contains a duplicate route or an unknown target.
    """
    validate_routes(custom_routes)

    def aggregate_totals(run_plan: RunPlan, prefix: str) -> DataFrame:
        return (
            run_plan.recommendations([*UNIT_KEY, LEVEL, RATE, WEIGHT])
            .groupBy(*UNIT_KEY, LEVEL)
            .agg(
                count("*").alias(f"{prefix}_rows"),
                F.sum(col(RATE) * col(WEIGHT)).alias(f"{prefix}_installs"),
            )
        )

    standard_totals = aggregate_totals(plan, "standard")
    custom_totals = aggregate_totals(plan.rerouted(routes=custom_routes), "custom")
    comparison = standard_totals.join(custom_totals, [*UNIT_KEY, LEVEL], "full").fillna(
        0
    )
    return comparison.select(
        *UNIT_KEY,
        LEVEL,
        "standard_rows",
        "custom_rows",
        "standard_installs",
        "custom_installs",
    )
