"""Test that a run avoids redundant scans of large tables."""

import pytest

from fitrate import RunPlan
from fitrate.operators import hot_keys
from fitrate.terms import CELL_KEY
from tests.builders import NAN, SETTINGS, multiset, inputs, row, collect_multiset

# Synthetic rules with duplicates, missing keys and rates, and a unit excluded from the run.
EDGE_CASE_RULES = [
    row(),
    row(),
    row(label=None, rate=NAN),
    row(model=7, rate=None),
    row(series="Z"),
]


def test_skips_hot_key_sampling_when_rates_are_broadcast(spark, configure, monkeypatch):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    sampled_keys = []
    monkeypatch.setattr(
        hot_keys, "hot_keys", lambda _, keys: sampled_keys.append(tuple(keys)) or {}
    )
    run_inputs = inputs(
        spark, allocations=[row(), row()], peer_rules=[row(quartile="medium")]
    )
    assert collect_multiset(
        RunPlan(run_inputs, SETTINGS).findings(), "quarantine_reason count"
    ) == multiset((None, 1))
    assert sampled_keys and CELL_KEY not in sampled_keys
