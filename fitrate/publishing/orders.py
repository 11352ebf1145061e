"""Convert published rates into integer order quantities."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from fitrate.functions.months import floor_divide
from fitrate.operators.best_rates import RATE_COLUMNS, get_max_rate_percents
from fitrate.operators.hot_keys import split_skewed_groups
from fitrate.operators.large_groups import with_running_totals
from fitrate.operators.tasks import repartition_by_keys, get_partition_count
from fitrate.sources.scratch import materialize
from fitrate.terms import ACCESSORY, DEALER, DISTRICT_KEY, TARGET_MONTH, WEIGHT

ORDER_INPUT_COLUMNS = (*RATE_COLUMNS, WEIGHT, *DISTRICT_KEY)

_ORDER_KEY = (TARGET_MONTH, ACCESSORY, *DISTRICT_KEY)
_PRIORITY_COLUMNS = ("claim", DEALER)


def compute_order_quantities(recommendations: DataFrame) -> DataFrame:
    """Compute demand (in hundredths) and allocated ``pieces`` per dealer, accessory and month.

    Uses the largest remainder method. A district orders its total demand, rounded up. Each dealer
    gets its own demand, rounded down, and the leftover pieces go to the largest remainders, with ties
    broken by the lower dealer number. Rounding errors therefore do not accumulate with district size.
    """
    demand = col("need_hundredths")
    demand_df = (
        repartition_by_keys(
            get_max_rate_percents(recommendations, WEIGHT, *DISTRICT_KEY),
            [DEALER, TARGET_MONTH],
        )
        .groupBy(DEALER, *_ORDER_KEY)
        .agg(F.sum(col("rate_percent") * col(WEIGHT)).alias("need_hundredths"))
        .filter(demand > 0)
        .withColumn("claim", -(demand % 100))
    )
    measures = {"dealers": lit(1), "remainder": demand % 100}
    ranked = _ranked(materialize(demand_df, "needs"), measures)
    gets_extra_piece = 100 * (col("running_dealers") - 1) < col("total_remainder")
    pieces = (floor_divide(demand, 100) + gets_extra_piece.cast("long")).alias("pieces")
    return ranked.select(TARGET_MONTH, DEALER, ACCESSORY, *DISTRICT_KEY, demand, pieces)


def _ranked(demand_df: DataFrame, measures: Mapping[str, Column]) -> DataFrame:
    """Add running and overall totals per order. Only skewed orders incur the cost of splitting."""
    regular_df, skewed_df = split_skewed_groups(demand_df, _ORDER_KEY)
    priority_window = Window.partitionBy(*_ORDER_KEY).orderBy(*_PRIORITY_COLUMNS)
    frame_ends = {"running": Window.currentRow, "total": Window.unboundedFollowing}
    window_sums = {
        f"{prefix}_{name}": F.sum(measure).over(
            priority_window.rowsBetween(Window.unboundedPreceding, end)
        )
        for prefix, end in frame_ends.items()
        for name, measure in measures.items()
    }
    ranked = regular_df.repartition(
        get_partition_count(demand_df, demand_df.count()), *_ORDER_KEY
    ).withColumns(window_sums)
    if skewed_df is None:
        return ranked
    return ranked.unionByName(
        with_running_totals(skewed_df, _ORDER_KEY, _PRIORITY_COLUMNS, measures)
    )
