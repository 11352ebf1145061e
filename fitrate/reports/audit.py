"""Summaries of the fallback entries in an audit log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, grouping

from fitrate.functions.classes import translate
from fitrate.functions.months import month_index
from fitrate.terms import BUSINESS_MONTH, DEALER, FALLBACK_CATEGORY, MODEL, SERIES


def _filter_fallback_entries(audit_log: DataFrame) -> DataFrame:
    entries = audit_log.filter(col("category") == FALLBACK_CATEGORY)
    valid_entries = entries.dropna(subset=[BUSINESS_MONTH, DEALER])
    return valid_entries.withColumn("unserved", col("rules_created").eqNullSafe("No"))


def summarize_fallbacks(audit_log: DataFrame) -> DataFrame:
    """Count entries, dealers and dealers without rules by series and month, by series and overall.

    The grand total row is included even if the log has no fallback entries.
    """
    grouping_sets = [[SERIES, BUSINESS_MONTH, DEALER], [SERIES, DEALER], [DEALER]]
    rollup_level = grouping(SERIES) + grouping(BUSINESS_MONTH)
    per_dealer = (
        _filter_fallback_entries(audit_log)
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(
            translate(rollup_level, {0: "month", 1: "series", 2: "all"}).alias("scope"),
            count("*").alias("entries"),
            F.max("unserved").alias("unserved"),
        )
    )
    default_total = audit_log.sparkSession.sql("SELECT 'all' AS scope, 0L AS entries")
    return (
        per_dealer.unionByName(default_total, allowMissingColumns=True)
        .groupBy("scope", SERIES, BUSINESS_MONTH)
        .agg(
            F.sum("entries").alias("entries"),
            count(DEALER).alias("dealers"),
            count_if("unserved").alias("dealers_without_rules"),
        )
    )


def find_fallback_streaks(audit_log: DataFrame, min_months: int) -> DataFrame:
    """Find streaks of at least ``min_months`` consecutive fallback months per dealer and product."""
    key = (DEALER, SERIES, MODEL)
    grouped_entries = _filter_fallback_entries(audit_log).groupBy(*key, BUSINESS_MONTH)
    fallback_months = grouped_entries.agg(F.max("unserved").alias("unserved"))
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(BUSINESS_MONTH))
    return (
        fallback_months.withColumn(
            "streak", month_index(col(BUSINESS_MONTH)) - row_number
        )
        .groupBy(SERIES, MODEL, DEALER, "streak")
        .agg(
            F.min(BUSINESS_MONTH).alias("first_month"),
            F.max(BUSINESS_MONTH).alias("last_month"),
            count("*").cast("int").alias("streak_months"),
            count_if("unserved").cast("int").alias("months_without_rules"),
        )
        .filter(col("streak_months") >= min_months)
        .drop("streak")
    )
