"""Classify rules as kept at dealer level, pooled, or quarantined.

A quarantined rule stays in the table with its reason and does not affect any other rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, when

from fitrate.functions.classes import collapse_correlation, in_best_quartile
from fitrate.operators.lookups import geography_error_reason
from fitrate.terms import (
    ACCESSORY,
    CORRELATION,
    CORRELATION_SIDE,
    DEALER_LEVEL,
    QUARANTINE_REASON,
    QUARTILE,
    RATE,
    SEGMENT,
)


def sales_error_reason() -> Column:
    """Return the validation error for a rule's joined sales, or null if they are valid."""
    return when(col("sales_rows") > 1, "repeated sales history")


def screen_rules(
    rules: DataFrame, threshold: float | Column, level: Column
) -> DataFrame:
    """Add each rule's correlation side, ``kept`` flag and quarantine reason, if any.

    ``rules`` must have sales and geography attached. Where the roll-up's ``level`` is the
    dealer level, every rule is kept and geography is not checked.
    """
    pooling_enabled = level != DEALER_LEVEL
    correlation_side = collapse_correlation(col(CORRELATION))
    is_top_performer = (col(RATE) >= threshold) & in_best_quartile(
        correlation_side, col(QUARTILE)
    )
    is_kept = coalesce(~pooling_enabled | is_top_performer, lit(False))
    has_null_key = (
        col(ACCESSORY).isNull() | col(SEGMENT).isNull() | col(QUARTILE).isNull()
    )
    reason = coalesce(
        when(level.isNull(), "no roll-up level"),
        when(pooling_enabled, concat(geography_error_reason(), lit(" geography"))),
        sales_error_reason(),
        when(~is_kept & has_null_key, "missing group key"),
    )
    return rules.withColumns(
        {CORRELATION_SIDE: correlation_side, "kept": is_kept, QUARANTINE_REASON: reason}
    )


def exclude_quarantined(rules: DataFrame) -> DataFrame:
    """Return the rules that are not quarantined."""
    return rules.filter(col(QUARANTINE_REASON).isNull())


def quarantined(rules: DataFrame) -> DataFrame:
    """Return the rules that cannot be rolled up, with their quarantine reason."""
    return rules.filter(col(QUARANTINE_REASON).isNotNull())


def is_pooled() -> Column:
    """Return a predicate for screened rules that are aggregated into a district group."""
    return ~col("kept") & col(QUARANTINE_REASON).isNull()


def filter_dealer_level_rules(screened_rules: DataFrame) -> DataFrame:
    """Return the screened rules that stay at dealer level."""
    return exclude_quarantined(screened_rules).filter("kept")


def filter_rules_to_pool(screened_rules: DataFrame) -> DataFrame:
    """Return the screened rules that are aggregated into district groups."""
    return screened_rules.filter(is_pooled())
