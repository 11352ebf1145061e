"""Test that concurrent writes to a run version lose no updates and commit each unit atomically."""

import json
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest
from fitrate.sources import manifests
from tests.builders import (
    MONTH,
    multiset,
    inputs,
    row,
    collect_multiset,
    settings,
    table,
)

# The first unit appends an audit entry for the next business month, which the second unit updates.
APPENDS = ("A", MONTH)
MARKS = ("A", MONTH + 1)
APART = ("B", MONTH)
POOL_RULE = row(quartile="medium", label=1, vehicles_sold=10, accessories_sold=3)
TABLES = {
    "allocations": [
        row(business_month=MONTH + 1),
        row(month=MONTH + 1, business_month=MONTH + 1),
        row(series="B"),
    ],
    "peer_rules": [POOL_RULE, POOL_RULE | row(series="B")],
    "audit_log": [row(series="C", category="note"), row(series=None, category="note")],
}
NOTES = multiset(("C", None), (None, None))


def read_store_contents(store):
    store = store.snapshot()
    audit_entries = collect_multiset(store.audit_log.read(), "series rules_created")
    return collect_multiset(store.recommendations(), "series month"), audit_entries


def read_latest_manifest(path):
    return json.loads(max(path.glob("_manifests/*.json")).read_text())


def count_rows_with_pyarrow(path, folders=None):
    folders = read_latest_manifest(path)["folders"] if folders is None else folders
    return sum(
        pq.read_table(path / name, partitioning=None).num_rows for name in folders
    )


def test_concurrent_manifest_updates_are_not_lost(spark, tmp_path):
    def add_entry(name):
        return manifests.update_manifest(
            spark, str(tmp_path), lambda manifest: manifest | {name: True}
        )

    writer_names = [f"writer {i}" for i in range(24)]
    with ThreadPoolExecutor(8) as executor:
        assert sorted(executor.map(add_entry, writer_names)) == list(range(1, 25))
    assert manifests.read_manifest(spark, str(tmp_path)).keys() == set(writer_names)
    assert not list(tmp_path.rglob("*.draft*"))
