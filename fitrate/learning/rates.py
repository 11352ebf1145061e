"""Predict a dealer's rate as a baseline multiplied by fitted factors.

Each factor measures a group's installs relative to expectation, for example per segment and
accessory, per dealer, or per dealer and accessory. It is the ratio of actual to expected installs,
shrunk towards 1 for groups with little history (the gamma-Poisson posterior mean). Fitting an
effect takes a single aggregation, regardless of the number of dealers.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    try_divide,
)

from fitrate.functions.classes import quartile_rank
from fitrate.operators.joins import join_on
from fitrate.retail.vehicles import fitting_profiles
from fitrate.sources.scratch import materialize
from fitrate.terms import (
    ACCESSORY,
    BUSINESS_MONTH,
    DEALER,
    MODEL,
    PRODUCT_KEY,
    QUARTILE,
    RATE,
    SEGMENT,
    SERIES,
    TARGET_MONTH,
)


@dataclass(frozen=True)
class Effect:
    """One factor per ``keys`` group, shrunk towards 1 by a pseudo-count of ``prior`` installs."""

    keys: tuple[str, ...]
    prior: float


RULE_EFFECTS = (
    Effect((SERIES, MODEL, ACCESSORY), prior=2.0),
    Effect((SEGMENT, "rank", ACCESSORY), prior=1.0),
    Effect((DEALER, ACCESSORY), prior=2.0),
)
SALES_EFFECTS = (
    Effect(("dealer_number",), prior=10.0),
    Effect(("dealer_number", ACCESSORY), prior=5.0),
    Effect(("dealer_number", SERIES), prior=30.0),
)


def _apply_factors(
    df: DataFrame, factors_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    scaled = col("predicted_rate") * coalesce("factor", lit(1.0))
    return (
        join_on(df, factors_df, keys, "left")
        .withColumn("predicted_rate", scaled)
        .drop("factor")
    )


def predict_with_effects(
    train_df: DataFrame, target_df: DataFrame, effects: Sequence[Effect], weight: Column
) -> DataFrame:
    """Add ``predicted_rate`` to ``target_df``, fitting each effect to the residual of earlier ones.

    Both DataFrames need a ``baseline_rate``. ``actual_rate`` is read only from ``train_df``.
    """
    initial_cols = {"predicted_rate": col("baseline_rate")}
    train_df = train_df.withColumns(initial_cols)
    target_df = target_df.withColumns(initial_cols)
    actual = F.sum(weight * col("actual_rate"))
    expected = F.sum(weight * col("predicted_rate"))
    for effect in effects:
        factor = try_divide(actual + effect.prior, expected + effect.prior).alias(
            "factor"
        )
        factors_df = materialize(train_df.groupBy(*effect.keys).agg(factor), "factors")
        train_df = _apply_factors(train_df, factors_df, effect.keys)
        target_df = _apply_factors(target_df, factors_df, effect.keys)
    clipped = least(lit(1.0), greatest(lit(0.0), "predicted_rate"))
    return target_df.withColumn("predicted_rate", clipped)


def _hold_out_latest(df: DataFrame, month_col: str) -> tuple[DataFrame, DataFrame]:
    latest_month = lit(df.agg(F.max(month_col)).first()[0])
    return df.filter(col(month_col) < latest_month), df.filter(
        col(month_col) == latest_month
    )


def predict_new_product_rates(dealer_rules_df: DataFrame) -> DataFrame:
    """Predict the latest month's rates for products where a dealer has no prior rule.

    Trains on earlier months only. Each prediction includes the actual and baseline rates.
    """
    non_null_df = dealer_rules_df.filter(col(RATE).isNotNull())
    observations_df = non_null_df.groupBy(*PRODUCT_KEY, DEALER, ACCESSORY).agg(
        avg(RATE).alias("actual_rate"),
        F.min(SEGMENT).alias(SEGMENT),
        coalesce(F.min(quartile_rank(col(QUARTILE))), lit(-1)).alias("rank"),
    )
    history_df, latest_df = _hold_out_latest(
        materialize(observations_df, "observations"), TARGET_MONTH
    )
    unseen_df = join_on(
        latest_df, history_df, [DEALER, SERIES, MODEL, ACCESSORY], "left_anti"
    )

    mean_rate = avg("actual_rate").alias("baseline_rate")
    baselines_df = materialize(
        history_df.groupBy(SERIES, ACCESSORY).agg(mean_rate), "baselines"
    )
    global_mean = history_df.agg(mean_rate).first()[0] or 0.0
    train_df = history_df.join(baselines_df, [SERIES, ACCESSORY])
    target_df = unseen_df.join(baselines_df, [SERIES, ACCESSORY], "left").fillna(
        global_mean, "baseline_rate"
    )
    return predict_with_effects(train_df, target_df, RULE_EFFECTS, lit(1)).select(
        *PRODUCT_KEY,
        DEALER,
        ACCESSORY,
        "actual_rate",
        "baseline_rate",
        "predicted_rate",
    )


def forecast_install_rates(vehicles_df: DataFrame) -> DataFrame:
    """Forecast each dealer's install rates for the latest month from its earlier vehicle sales.

    Each forecast includes the actual rate and the series' historical rate as a baseline.
    """
    sales_df = fitting_profiles(vehicles_df, ["dealer_number", SERIES, BUSINESS_MONTH])
    history_df, latest_df = _hold_out_latest(
        materialize(sales_df, "monthly-sales"), BUSINESS_MONTH
    )

    sold_df = history_df.groupBy(SERIES).agg(F.sum("vehicles").alias("sold"))
    exploded_df = history_df.select(
        SERIES, explode("fitted").alias(ACCESSORY, "installs")
    )
    installs_df = exploded_df.groupBy(SERIES, ACCESSORY).agg(
        F.sum("installs").alias("installs")
    )
    rate = (col("installs") / col("sold")).alias("baseline_rate")
    baselines_df = materialize(
        installs_df.join(sold_df, SERIES).select(SERIES, ACCESSORY, rate), "shares"
    )

    def expand_by_accessory(df: DataFrame) -> DataFrame:
        installs = coalesce(col("fitted")[col(ACCESSORY)], lit(0))
        return df.join(baselines_df, SERIES).withColumn(
            "actual_rate", installs / col("vehicles")
        )

    train_df = expand_by_accessory(history_df)
    target_df = expand_by_accessory(latest_df)
    return predict_with_effects(
        train_df, target_df, SALES_EFFECTS, col("vehicles")
    ).select(
        "dealer_number",
        SERIES,
        ACCESSORY,
        "vehicles",
        "actual_rate",
        "baseline_rate",
        "predicted_rate",
    )
