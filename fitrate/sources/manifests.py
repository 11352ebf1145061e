"""Versioned JSON manifests that record which of a table's folders are current.

Manifests are numbered sequentially from ``_manifests/000001.json``, and the latest one is current.
Its ``folders`` are relative to the table root. A manifest is written atomically after the data it
references, so a reader sees either the old rows or the new ones, never a mix.

Only one writer can commit a given version number, which provides lock-free optimistic concurrency:
each writer builds on the latest manifest, tries to commit the next version, and retries on conflict.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from contextlib import suppress
from typing import Any

from pyspark.sql import SparkSession

from fitrate.sources.filesystem import glob_paths, read_bytes, write_bytes

Manifest = dict[str, Any]


def get_latest_manifest_number(spark: SparkSession, table: str) -> int:
    """Return the latest manifest version of the table at this path, or 0 if there is none."""
    file_names = (
        path.rpartition("/")[2]
        for path in glob_paths(spark, table, "_manifests/*.json")
    )
    return max((int(name.removesuffix(".json")) for name in file_names), default=0)


def read_manifest(
    spark: SparkSession, table: str, version: int | None = None
) -> Manifest:
    """Read the manifest at ``version`` (default: the latest), or return ``{}`` if there is none yet."""
    version = get_latest_manifest_number(spark, table) if version is None else version
    return (
        json.loads(read_bytes(spark, _manifest_path(table, version))) if version else {}
    )


def write_manifest(
    spark: SparkSession, table: str, manifest: Manifest, version: int | None = None
) -> None:
    """Write ``manifest`` as ``version`` (default: the next); raise ``FileExistsError`` on conflict."""
    path = _manifest_path(
        table,
        get_latest_manifest_number(spark, table) + 1 if version is None else version,
    )
    write_bytes(spark, path, json.dumps(manifest, indent=1).encode())


def update_manifest(
    spark: SparkSession, table: str, update_fn: Callable[[Manifest], Manifest]
) -> int:
    """Apply ``update_fn`` to the current manifest, commit the result and return its version.

    If another writer commits first, ``update_fn`` is retried on that writer's manifest, so no update
    is lost. Every retry means another writer has succeeded, so the writers cannot livelock.
    A no-op update writes nothing.
    """
    while True:
        version = get_latest_manifest_number(spark, table)
        current = read_manifest(spark, table, version)
        updated = update_fn(current)
        if updated == current:
            return version
        with suppress(FileExistsError):
            write_manifest(spark, table, updated, version + 1)
            return version + 1


def _manifest_path(table: str, version: int) -> str:
    return f"{table}/_manifests/{version:06d}.json"
