"""Maintain the audit log without computing recommendations."""

from __future__ import annotations

from fitrate.operators.audit import mark_entries_without_rules
from fitrate.plans.recommend import RunPlan
from fitrate.sources.run_store import RunStore
from fitrate.sources.stored_log import StoredLog
from fitrate.sources.versioned import VersionedTable


def write_updated_log(plan: RunPlan, output_root: str, run_version: str) -> StoredLog:
    """Write the input audit log with the new entries and flags for all units in the plan.

    The write is idempotent: the result depends only on the inputs, so a rerun adds no duplicates.
    """
    store = RunStore(plan.inputs.spark, output_root, run_version, plan.settings)
    store.replace_audit_log(plan.audit_log())
    return store.audit_log


def mark_stored_log(plan: RunPlan, log_table: VersionedTable) -> None:
    """Flag the stored log entries of dealers that get no rules, leaving the rest unchanged."""
    log_table.replace(mark_entries_without_rules(log_table.read(), plan.audit_events()))
