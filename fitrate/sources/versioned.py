"""Versioned tables stored as immutable folders, one per write.

Overwriting a folder is not atomic: a failed write can lose the existing data. Each write
therefore goes to a new numbered folder, which readers ignore until Spark commits it with a
``_SUCCESS`` marker. A manifest then lists the active folders for readers that don't use this
library. Concurrent writers are not supported.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit
from pyspark.sql.types import StructType

from fitrate.operators.large_groups import top_n_per_group
from fitrate.sources.catalog import TableEntry, restore_empty_series
from fitrate.sources.filesystem import escape_wildcards, glob_paths, get_folder_size
from fitrate.sources.manifests import read_manifest, write_manifest
from fitrate.sources.small_tables import create_literal_table
from fitrate.terms import SERIES

VERSION = "_version"

_VERSION_FOLDER_PATTERN = re.compile(
    r"/v(?P<number>\d+)-(?P<kind>all|added|batch|since)(?P<label>\d*)$"
)
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


@dataclass(frozen=True, order=True)
class Version:
    """A single write, which supersedes earlier versions numbered ``since`` or higher.

    ``since`` is the version's own number for an append, 0 for an overwrite, and the start of the
    merged range for a compaction.
    """

    number: int
    path: str
    since: int
    batch: int | None

    @classmethod
    def at(cls, path: str) -> Version:
        """Parse the version number and write type from a folder name."""
        match = _VERSION_FOLDER_PATTERN.search(path)
        if match is None:
            raise ValueError(f"{path} is not a version of a table")
        number = int(match["number"])
        label = int(match["label"] or 0)
        since = label if match["kind"] in ("all", "since") else number
        return cls(number, path, since, label if match["kind"] == "batch" else None)


@dataclass(frozen=True)
class VersionedTable:
    """A file-based table with atomic writes.

    Attributes:
        key: Optional primary key. If set, added rows are upserted on it.
        partition_by: Columns to partition each version by.
        rebalance: Whether to shuffle rows by the partition columns before writing.
        sort_by: Columns to sort each version by, so that readers can skip whole files.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    rebalance: bool = True
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    sort_by: Sequence[str] = ()

    def replace(self, rows: DataFrame, **metadata: Any) -> None:
        """Overwrite the table with ``rows``, which may be derived from the table itself.

        Any ``metadata`` is recorded in the manifest.
        """
        self._write(rows, "all", **metadata)

    def add(self, rows: DataFrame, batch: int | None = None) -> None:
        """Append ``rows``, which must be unique by key, and record their ``batch`` ID."""
        self._write(rows, "added" if batch is None else f"batch{batch}")

    def has_batch(self, batch: int) -> bool:
        """Return whether this batch ID has ever been committed."""
        return any(version.batch == batch for version in self._finished())

    def compact(self, max_versions: int = 16) -> None:
        """Merge the latest versions into one if more than ``max_versions`` are active.

        Compaction is size-tiered: an older version is included only if it is no larger than the
        newer ones combined, so a row is rewritten about once each time the table doubles in size.
        """
        remaining = self.versions()
        if len(remaining) <= max_versions:
            return
        to_merge, total_size = [], 0
        while remaining and (
            len(to_merge) < 2
            or get_folder_size(self.spark, remaining[-1].path) <= total_size
        ):
            to_merge.append(remaining.pop())
            total_size += get_folder_size(self.spark, to_merge[-1].path)
        self._write(self._current(to_merge), f"since{to_merge[-1].since}")

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes."""
        return self._current(self.versions())

    def manifest(self) -> dict[str, Any]:
        """Return the last completed write's manifest: its ``folders`` and any metadata."""
        return read_manifest(self.spark, self.path)

    def newest(self, rows: DataFrame) -> DataFrame:
        """Deduplicate ``rows`` by key, keeping the row from the latest version."""
        return top_n_per_group(rows, self.key, [desc(VERSION)], 1).drop("place")

    def read_versions(self, versions: Sequence[Version]) -> DataFrame:
        """Read all rows of ``versions``, including superseded rows, with a ``_version`` column."""
        version_dfs = [
            TableEntry(escape_wildcards(version.path), self.format, self.options)
            .read(self.spark, self.schema)
            .select(*self.schema.names, lit(version.number).alias(VERSION))
            for version in versions
        ]
        if not version_dfs:
            return create_literal_table(self.spark, [], self.schema).withColumn(
                VERSION, lit(0)
            )
        df = reduce(DataFrame.union, version_dfs)
        return restore_empty_series(df) if SERIES in self.partition_by else df

    def versions(self) -> list[Version]:
        """Return the active (committed and not superseded) versions, oldest first."""
        active: list[Version] = []
        for version in self._finished():
            active = [older for older in active if older.number < version.since] + [
                version
            ]
        return active

    def folders(self) -> list[str]:
        """Return the folder names of the active versions, oldest first."""
        return [version.path.rpartition("/")[2] for version in self.versions()]

    def superseded_folders(self) -> list[str]:
        """Return the folders that new readers don't need. Cleanup is left to the storage owner."""
        active = self.versions()
        latest_number = active[-1].number if active else 0
        return [
            old.path
            for old in self._started()
            if old not in active and old.number < latest_number
        ]

    def _started(self) -> list[Version]:
        return sorted(
            Version.at(path) for path in glob_paths(self.spark, self.path, "v[0-9]*")
        )

    def _finished(self) -> list[Version]:
        markers = glob_paths(self.spark, self.path, "v[0-9]*/_SUCCESS")
        return sorted(
            Version.at(marker.removesuffix("/_SUCCESS")) for marker in markers
        )

    def _current(self, versions: Sequence[Version]) -> DataFrame:
        df = self.read_versions(versions)
        return (self.newest(df) if self.key and len(versions) > 1 else df).drop(VERSION)

    def _write(self, rows: DataFrame, kind: str, **metadata: Any) -> None:
        next_number = (
            max((version.number for version in self._started()), default=0) + 1
        )
        options = {**self.options, **_SUCCESS_MARKER_OPTIONS}
        entry = TableEntry(
            f"{self.path}/v{next_number:06d}-{kind}", self.format, options
        )
        rows = rows.select(*self.schema.names)
        rows = rows.orderBy(*self.sort_by) if self.sort_by else rows
        entry.write(rows, self.partition_by, self.rebalance)
        manifest = {"format": self.format, "folders": self.folders(), **metadata}
        write_manifest(self.spark, self.path, manifest)
