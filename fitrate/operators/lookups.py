"""Enrich rows with dealer sales and geography without join fan-out.

Both lookup tables are aggregated to one row per join key. Ambiguous or missing entries are
flagged on the row, and the roll-up quarantines them. Skewed dealers are salted across
partitions; see ``hot_keys`` for details and for the ``sized_like`` parameter.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from fitrate.operators.hot_keys import join_with_skew_handling
from fitrate.operators.joins import join_on
from fitrate.operators.large_groups import get_skew_threshold, sample_for_size_estimates
from fitrate.operators.tasks import (
    hash_partition,
    get_partition_count,
    get_copartition_keys,
)
from fitrate.session import is_bucketed_join_enabled
from fitrate.terms import DEALER, DEALER_PRODUCT_KEY, DISTRICT_KEY, WEIGHT


def has_district() -> Column:
    """Return whether both the region and district codes are non-null."""
    return col("region_code").isNotNull() & col("district_code").isNotNull()


def join_dealer_aggregate(
    rows: DataFrame, dealer_aggregate: DataFrame, how: str = "left"
) -> DataFrame:
    """Join a DataFrame that was just aggregated by dealer.

    The null-safe join key forces a separate shuffle after the aggregation. Without it, Spark cannot
    split a skewed dealer's rows once the aggregate is too large to broadcast.
    """
    return join_on(rows, dealer_aggregate, [DEALER], how, null_safe=[DEALER])


def attach_sales_weight(
    rows: DataFrame, sales_history: DataFrame, sized_like: DataFrame | None = None
) -> DataFrame:
    """Add the dealer's past sales of the product (0 if unknown) and the match count, ``sales_rows``.

    If multiple history rows match, the maximum quantity is used.
    """
    keys = (*DEALER_PRODUCT_KEY, *get_copartition_keys(rows, sales_history))
    sales = sales_history.groupBy(*keys).agg(
        F.max(WEIGHT).alias(WEIGHT), count("*").alias("sales_rows")
    )
    with_sales = join_with_skew_handling(
        rows, sales, keys, "left", sized_like=sized_like
    )
    return with_sales.fillna(0, [WEIGHT, "sales_rows"])


def attach_geography(
    rows: DataFrame, geography: DataFrame, sized_like: DataFrame | None = None
) -> DataFrame:
    """Add the dealer's region and district and the match count, ``geography_rows``.

    Both codes are null unless the dealer has exactly one geography row.
    """
    keys = (DEALER, *get_copartition_keys(rows, geography))
    is_unique = count("*") == 1
    lookup = geography.groupBy(*keys).agg(
        *(
            when(is_unique, F.max(code_col)).alias(code_col)
            for code_col in DISTRICT_KEY
        ),
        count("*").alias("geography_rows"),
    )
    # The join key is null-safe for the same reason as in ``join_dealer_aggregate``.
    joined = join_with_skew_handling(
        rows, lookup, keys, "left", null_safe=[DEALER], sized_like=sized_like
    )
    return joined.fillna(0, "geography_rows")


def attach_lookups(
    rows: DataFrame,
    sales: DataFrame,
    geography: DataFrame,
    sized_like: DataFrame | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Add dealer sales and geography for the roll-up, deduplicating rows first if ``distinct`` is set.

    Each table is shuffled once, by dealer, regardless of lookup size. With a skewed dealer or
    bucketed joins, each join is planned separately instead. Sales are joined first to take
    advantage of any bucketing they share with ``rows``.
    """
    sized_like = rows if sized_like is None else sized_like
    if num_partitions := _get_dealer_partition_count(sized_like, sales, geography):
        rows, sales, geography = (
            hash_partition(df, [DEALER], num_partitions)
            for df in (rows, sales, geography)
        )
    with_sales = attach_sales_weight(
        rows.distinct() if distinct else rows, sales, sized_like
    )
    return attach_geography(with_sales, geography, sized_like).drop(
        *get_copartition_keys(rows, sales)
    )


def estimate_pool_sizes(rules: DataFrame, geography: DataFrame) -> DataFrame:
    """Return a sample of the rules with their districts and a sampling weight in ``count``."""
    return attach_geography(sample_for_size_estimates(rules), geography)


def geography_error_reason() -> Column:
    """Return the reason a row's joined geography is invalid, or null if it is valid."""
    return (
        when(col("geography_rows") == 0, "missing")
        .when(col("geography_rows") > 1, "repeated")
        .when(~has_district(), "incomplete")
    )


def _get_dealer_partition_count(rows: DataFrame, *lookups: DataFrame) -> int | None:
    """Return the partition count for co-partitioning by dealer, or ``None`` to skip co-partitioning."""
    if rows.isStreaming or is_bucketed_join_enabled(rows.sparkSession):
        return None
    dealer_dfs = [df.select(DEALER) for df in (rows, *lookups)]
    # Dealer IDs of different types hash differently, so matching rows would not be co-located.
    if len({df.schema[0].dataType for df in dealer_dfs}) > 1:
        return None
    sampled = sample_for_size_estimates(reduce(DataFrame.union, dealer_dfs))
    dealer_sizes = sampled.groupBy(DEALER).agg(F.sum("count").alias("count"))
    total_rows, max_dealer_rows = (
        dealer_sizes.agg(F.sum("count"), F.max("count")).fillna(0).first()
    )
    return (
        None
        if max_dealer_rows > get_skew_threshold(rows)
        else get_partition_count(rows, total_rows)
    )
