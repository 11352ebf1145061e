"""Checks on rule set coverage of allocated dealers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_distinct, when

from fitrate.operators.assignment import uses_dealer_rules
from fitrate.operators.fallback import tag_rules
from fitrate.operators.joins import join_on
from fitrate.operators.routing import apply_routes, compute_rule_set_coverage, with_tier
from fitrate.terms import (
    BUSINESS_MONTH,
    CELL_KEY,
    DEALER,
    MODEL,
    NEW_PRODUCT,
    NO_RULES_TIER,
    PROVENANCE_COLUMNS,
    RULE_SET_KEY,
    SEGMENT,
)


def compute_cell_coverage(
    allocations: DataFrame, routes: DataFrame, rules: DataFrame
) -> DataFrame:
    """Return each cell's size, rule set and fallback tier for every mode in ``routes``."""
    cells = allocations.groupBy(*CELL_KEY).agg(
        count("*").alias("allocation_rows"),
        count_distinct(DEALER).alias("dealers"),
        F.min(BUSINESS_MONTH).alias("first_month"),
    )
    coverage = compute_rule_set_coverage(
        rules.select(*RULE_SET_KEY, SEGMENT, MODEL).distinct()
    )
    return with_tier(apply_routes(cells, routes), coverage).select(
        "rule_mode",
        *CELL_KEY,
        *PROVENANCE_COLUMNS,
        "allocation_rows",
        "dealers",
        "first_month",
    )


def find_unserved_dealers(
    allocations: DataFrame, cells: DataFrame, dealer_rules: DataFrame
) -> DataFrame:
    """Return dealers with no matching rule in one of their cells, along with the reason.

    A cell counts as covered if any dealer has dealer-level rules for it, so a dealer without
    them gets neither a fallback nor an audit entry. Only this check detects those dealers.
    """
    is_empty_rule_set = col("tier") == NO_RULES_TIER
    candidate_cells = cells.filter(is_empty_rule_set | uses_dealer_rules()).select(
        *CELL_KEY, *PROVENANCE_COLUMNS
    )
    cell_dealers = (
        join_on(allocations, candidate_cells, CELL_KEY)
        .groupBy(DEALER, *CELL_KEY, *PROVENANCE_COLUMNS)
        .agg(
            count("*").alias("allocation_rows"),
            F.min(BUSINESS_MONTH).alias("first_month"),
            bool_or(col(NEW_PRODUCT).eqNullSafe("Yes")).alias("new_grain"),
        )
    )
    join_key = (DEALER, *RULE_SET_KEY, SEGMENT, MODEL)
    dealers_with_rules = tag_rules(dealer_rules, "dealer").select(*join_key).distinct()
    reason = when(is_empty_rule_set, "empty rule set").otherwise("no own rule")
    return join_on(cell_dealers, dealers_with_rules, join_key, "left_anti").select(
        *CELL_KEY,
        DEALER,
        reason.alias("reason"),
        "allocation_rows",
        "first_month",
        "new_grain",
    )
