"""Month-over-month changes in dealer rates and quartiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lead, when

from fitrate.functions.classes import translate
from fitrate.functions.months import shift_month
from fitrate.functions.rates import rate_percent
from fitrate.operators.best_rates import RATE_KEY
from fitrate.operators.tasks import get_partition_count
from fitrate.operators.units import filter_to_units
from fitrate.sources.scratch import materialize
from fitrate.terms import (
    ACCESSORY,
    DEALER,
    DEALER_PRODUCT_KEY,
    MODEL,
    PRODUCT_KEY,
    QUARTILE,
    QUARTILES,
    RATE,
    SERIES,
    TARGET_MONTH,
    UNIT_KEY,
)


def _shift_target_month(df: DataFrame, months: int) -> DataFrame:
    return df.withColumn(TARGET_MONTH, shift_month(col(TARGET_MONTH), months))


def find_rate_changes(recommendations: DataFrame, min_points: int) -> DataFrame:
    """Return recommendations that were added, dropped or changed since the previous month.

    A rate change must be at least ``min_points`` percentage points. Units are compared only if
    both months have recommendations, so a failed unit's rates are not reported as dropped.
    """
    percents = recommendations.select(
        *RATE_KEY, rate_percent(col(RATE)).alias("percent")
    )
    percents = materialize(percents, "percents")
    units = materialize(percents.select(*UNIT_KEY).distinct(), "units")
    current = percents.withColumnRenamed("percent", "new_percent")
    previous = _shift_target_month(percents, 1).withColumnRenamed(
        "percent", "old_percent"
    )
    combined = current.unionByName(previous, allowMissingColumns=True)
    rate_pairs = (
        filter_to_units(combined, filter_to_units(units, _shift_target_month(units, 1)))
        .repartition(
            get_partition_count(percents, percents.count()), *DEALER_PRODUCT_KEY
        )
        .groupBy(*RATE_KEY)
        .agg(*(F.max(name).alias(name) for name in ("old_percent", "new_percent")))
    )
    old_percent = col("old_percent")
    new_percent = col("new_percent")
    change_type = (
        when(old_percent.isNull() & new_percent.isNotNull(), "added")
        .when(old_percent.isNotNull() & new_percent.isNull(), "dropped")
        .when(new_percent - old_percent >= min_points, "raised")
        .when(old_percent - new_percent >= min_points, "lowered")
    )
    changed = rate_pairs.filter(change_type.isNotNull())
    return changed.select(
        *PRODUCT_KEY,
        DEALER,
        ACCESSORY,
        change_type.alias("change_type"),
        old_percent,
        new_percent,
    )


def count_quartile_transitions(allocations: DataFrame) -> DataFrame:
    """Count each unit's dealer transitions between quartiles from one month to the next."""
    quartile_index = translate(
        col(QUARTILE), {name: i for i, name in enumerate(QUARTILES)}
    )
    indexed = allocations.withColumn("number", quartile_index).dropna(subset="number")
    quartile_name = translate(F.min("number"), dict(enumerate(QUARTILES)))
    state = when(F.min("number") == F.max("number"), quartile_name).otherwise("mixed")
    states = indexed.groupBy(*DEALER_PRODUCT_KEY).agg(state.alias("from_state"))

    window = Window.partitionBy(DEALER, SERIES, MODEL).orderBy(TARGET_MONTH)
    has_next_month = lead(TARGET_MONTH).over(window) == shift_month(
        col(TARGET_MONTH), 1
    )
    to_state = when(has_next_month, lead("from_state").over(window)).otherwise("absent")
    transitions = (
        states.withColumn("to_state", to_state)
        .groupBy(*UNIT_KEY, "from_state", "to_state")
        .agg(count("*").alias("moves"))
    )
    valid_transitions = filter_to_units(
        transitions, _shift_target_month(indexed.select(*UNIT_KEY).distinct(), -1)
    )
    from_state_total = F.sum("moves").over(Window.partitionBy(*UNIT_KEY, "from_state"))
    return valid_transitions.withColumn("move_share", col("moves") / from_state_total)
