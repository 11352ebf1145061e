"""Record which dealers needed a fallback and which got no rules at all."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from fitrate.operators.hot_keys import join_with_skew_handling
from fitrate.operators.routing import filter_uncovered_cells
from fitrate.sources import schemas
from fitrate.sources.scratch import materialize
from fitrate.terms import (
    BUSINESS_MONTH,
    CELL_KEY,
    DEALER,
    FALLBACK_CATEGORY,
    MODEL,
    NEW_MODEL_CATEGORY,
    NO_RULES_TIER,
    SERIES,
)

ENTRY_KEY = (DEALER, SERIES, MODEL, BUSINESS_MONTH)


def rules_created(tier: Column) -> Column:
    """Return ``No`` for a cell whose rule set is empty, otherwise ``Yes``."""
    return when(tier == NO_RULES_TIER, "No").otherwise("Yes")


def new_models(audit_log: DataFrame) -> DataFrame:
    """Return the distinct models logged as new, regardless of series."""
    return (
        audit_log.filter(col("category") == NEW_MODEL_CATEGORY)
        .select(MODEL)
        .dropna()
        .distinct()
    )


def flag_new_models(df: DataFrame, audit_log: DataFrame) -> DataFrame:
    """Add a ``new_model`` column that is true if the row's model is in :func:`new_models`."""
    flags = materialize(new_models(audit_log), "new-models").withColumn(
        "new_model", lit(True)
    )
    return join_with_skew_handling(df, flags, [MODEL], "left").fillna(
        False, "new_model"
    )


def audit_events(
    allocations: DataFrame, cells: DataFrame, audit_log: DataFrame
) -> DataFrame:
    """Return a run's audit log changes: one row per uncovered cell, business month and dealer."""
    outcomes = filter_uncovered_cells(cells).select(
        *CELL_KEY, rules_created(col("tier")).alias("rules_created")
    )
    members = allocations.select(*CELL_KEY, BUSINESS_MONTH, DEALER)
    events = flag_new_models(
        join_with_skew_handling(members, outcomes, CELL_KEY), audit_log
    )
    return events.select(*schemas.AUDIT_EVENTS.names).distinct()


def exclude_new_models(df: DataFrame) -> DataFrame:
    """Drop rows flagged as new models, since their lack of history is already logged."""
    return df.filter(~col("new_model")).drop("new_model")


def build_fallback_entries(events: DataFrame) -> DataFrame:
    """Convert events to log entries in the fallback category, excluding new models."""
    entries = exclude_new_models(events).withColumn("category", lit(FALLBACK_CATEGORY))
    return entries.select(
        *CELL_KEY, BUSINESS_MONTH, DEALER, "category", "rules_created"
    )


def append_audit(audit_log: DataFrame, events: DataFrame) -> DataFrame:
    """Append the run's new entries to the audit log."""
    entries = build_fallback_entries(events).select(
        *ENTRY_KEY, "category", "rules_created"
    )
    return audit_log.unionByName(entries, allowMissingColumns=True)


def mark_entries_without_rules(
    audit_log: DataFrame, events: DataFrame, sized_like: DataFrame | None = None
) -> DataFrame:
    """Set ``rules_created`` to ``No`` on every entry for an allocation that got no rules.

    Skewed entry keys are spread across partitions; see ``hot_keys`` for this and ``sized_like``.
    """
    no_rule_keys = (
        events.filter(col("rules_created") == "No").select(*ENTRY_KEY).distinct()
    )
    updates = no_rule_keys.withColumn("mark", lit("No"))
    joined = join_with_skew_handling(
        audit_log, updates, ENTRY_KEY, "left", sized_like=sized_like
    )
    return joined.withColumn("rules_created", coalesce("mark", "rules_created")).drop(
        "mark"
    )


def set_brand(audit_log: DataFrame, brand: str) -> DataFrame:
    """Set the brand on every entry, including those from earlier runs."""
    return audit_log.withColumn("brand", lit(brand))


def update_audit_log(audit_log: DataFrame, events: DataFrame, brand: str) -> DataFrame:
    """Return the full log with new entries appended, entries without rules marked and brand set."""
    marked = mark_entries_without_rules(
        append_audit(audit_log, events), events, sized_like=audit_log
    )
    return set_brand(marked, brand).select(*schemas.AUDIT_LOG.names)
