"""Exact ranks, running totals and medians for groups that may be too large for one partition."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    desc_nulls_last,
    lit,
    percentile,
    spark_partition_id,
)

from fitrate.sources.scratch import materialize

SKEW_THRESHOLD_CONFIG_KEY = "spark.fitrate.crowdedRows"
DEFAULT_SKEW_THRESHOLD_ROWS = 200_000

# Sampling this many rows from a group at the skew threshold estimates its size to within about 5%.
_SAMPLE_ROWS_AT_THRESHOLD = 400


def get_skew_threshold(df: DataFrame) -> int:
    """Return the row count above which a group is considered skewed and split across partitions."""
    return int(
        df.sparkSession.conf.get(
            SKEW_THRESHOLD_CONFIG_KEY, str(DEFAULT_SKEW_THRESHOLD_ROWS)
        )
    )


def sample_for_size_estimates(df: DataFrame) -> DataFrame:
    """Return a small sample of ``df`` with each row's sampling weight in ``count``."""
    fraction = min(_SAMPLE_ROWS_AT_THRESHOLD / max(get_skew_threshold(df), 1), 1.0)
    return df.sample(fraction, seed=0).withColumn("count", lit(1 / fraction))


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add ``running_<name>`` (including the current row) and ``total_<name>`` per group.

    ``order_by`` must be unique within each group. Rows are range-partitioned, so a large group
    spans many partitions and only its per-range subtotals are combined in a single task. The
    ranges are materialized because Spark picks their boundaries by random sampling.
    """
    partitioned = df.repartitionByRange(*keys, *order_by).withColumn(
        "_range", spark_partition_id()
    )
    range_keys = [*keys, "_range"]
    running_to_total = {f"running_{name}": f"total_{name}" for name in amounts}
    increments = materialize(partitioned, "ranges").withColumns(
        dict(zip(running_to_total, amounts.values()))
    )

    # Prepend an offset row to each range of a group, holding the sum of all preceding ranges.
    group_window = Window.partitionBy(*keys)
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    subtotals = increments.groupBy(*range_keys).agg(
        *(F.sum(name).alias(name) for name in running_to_total)
    )
    offsets = subtotals.select(
        *range_keys,
        lit(True).alias("_opening"),
        *(F.sum(name).over(preceding_window).alias(name) for name in running_to_total),
        *(
            F.sum(name).over(group_window).alias(total_col)
            for name, total_col in running_to_total.items()
        ),
    )

    range_window = Window.partitionBy(*range_keys).orderBy(
        desc_nulls_last("_opening"), *order_by
    )
    running_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    sums = {
        name: F.sum(name).over(running_window)
        for name in (*running_to_total, *running_to_total.values())
    }
    with_totals = increments.unionByName(offsets, allowMissingColumns=True).withColumns(
        sums
    )
    return with_totals.filter(col("_opening").isNull()).drop("_range", "_opening")


def compute_medians(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    frequency: Column | None = None,
    max_group_size: int | None = None,
) -> DataFrame:
    """Compute the exact, interpolated ``median`` and the ``size`` of each group's non-null values.

    Each row is weighted by ``frequency``, which defaults to 1. Large groups are split across
    partitions unless ``max_group_size`` is given and is within the skew threshold.
    """
    frequency = lit(1) if frequency is None else frequency
    non_null = df.filter(col(value_col).isNotNull())
    if max_group_size is not None and max_group_size <= get_skew_threshold(df):
        median = percentile(value_col, 0.5, frequency).alias("median")
        return non_null.groupBy(*keys).agg(median, F.sum(frequency).alias("size"))
    value_counts = non_null.groupBy(*keys, value_col).agg(
        F.sum(frequency).alias("copies")
    )
    cumulative = with_running_totals(
        value_counts, keys, [value_col], {"copies": col("copies")}
    )
    running_count = col("running_copies")
    size = col("total_copies")
    middle_rows = cumulative.filter(
        (2 * running_count >= size) & (2 * (running_count - col("copies")) <= size)
    )
    return middle_rows.groupBy(*keys).agg(
        avg(value_col).alias("median"), F.max(size).alias("size")
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``place``.

    Spark applies the limit within each partition before the shuffle, so a skewed group shuffles
    at most ``n`` rows per input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n)
