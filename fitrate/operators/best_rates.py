"""Deduplicate recommendations to one rate per dealer, product and accessory.

A dealer can have several rates if it is allocated twice, belongs to two cells or has conflicting
rules. Every step that counts or publishes recommendations uses the maximum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, inline, struct

from fitrate.functions.rates import rate_percent
from fitrate.operators.joins import join_on
from fitrate.operators.tasks import PARTITION_ID, get_copartition_keys
from fitrate.terms import ACCESSORY, DEALER_PRODUCT_KEY, RATE

RATE_KEY = (*DEALER_PRODUCT_KEY, ACCESSORY)
RATE_COLUMNS = (*RATE_KEY, RATE)


def get_max_rates(recommendations: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the maximum of the rate and of each of the ``extra_columns`` per key.

    If the input still has its ``PARTITION_ID`` column, it is preserved and no shuffle is needed.
    """
    max_exprs = (F.max(name).alias(name) for name in (RATE, *extra_columns))
    return recommendations.groupBy(
        *RATE_KEY, *get_copartition_keys(recommendations)
    ).agg(*max_exprs)


def get_max_rate_percents(recommendations: DataFrame, *extra_columns: str) -> DataFrame:
    """Like :func:`get_max_rates`, but return the rate as a whole-number ``rate_percent``."""
    rates = get_max_rates(recommendations, *extra_columns)
    return rates.withColumn("rate_percent", rate_percent(col(RATE))).drop(RATE)


def join_on_dealer_product(
    rates: DataFrame, lookup: DataFrame, how: str = "inner"
) -> DataFrame:
    """Inner- or left-join maximum rates or percents to ``lookup`` on dealer and product.

    Rates that are still co-partitioned are shuffled as one array per dealer and product.
    """
    if not get_copartition_keys(rates):
        return join_on(rates, lookup, DEALER_PRODUCT_KEY, how)
    nested_columns = [
        name for name in (ACCESSORY, RATE, "rate_percent") if name in rates.columns
    ]
    by_product = rates.groupBy(*rates.drop(*nested_columns).columns)
    nested_rates = by_product.agg(
        collect_list(struct(*nested_columns)).alias("_rates")
    ).drop(PARTITION_ID)
    joined = join_on(nested_rates, lookup, DEALER_PRODUCT_KEY, how)
    return joined.select("*", inline("_rates")).drop("_rates")
