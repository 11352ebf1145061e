"""Table catalog: storage locations, file formats and read/write options."""

from __future__ import annotations

import uuid
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, count_if, lit
from pyspark.sql.types import StructType

from fitrate.sources import schemas
from fitrate.sources.filesystem import (
    escape_wildcards,
    exists,
    matching,
    qualify_path,
    write_bytes,
)
from fitrate.sources.small_tables import create_literal_table
from fitrate.terms import DEALER, SERIES, UNIT_KEY

# Spark's CSV defaults trim whitespace and conflate empty strings with null. With these options,
# null is an empty field, an empty string is "", and a type mismatch fails the read.
_CSV_DIALECT = {"header": "true", "escape": '"'}
_READ_OPTIONS = {
    "csv": {
        **_CSV_DIALECT,
        "mode": "FAILFAST",
        "enforceSchema": "false",
        "nullValue": "\0null\0",
    },
    "json": {"mode": "FAILFAST"},
}
_WRITE_OPTIONS = {
    "csv": _CSV_DIALECT
    | {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"},
    "json": {"ignoreNullFields": "false"},
}

# Multiline CSV files cannot be split across tasks, so multiLine is only enabled for tables with
# free-text columns, and for those where a write detected a line break and left this marker file.
_FREE_TEXT_COLUMNS = {"category", "dealer_name"}
_SPANS_LINES = "_SPANS_LINES"

# Spark's partition directory value for nulls and empty strings.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Every join between two large inputs includes these keys. The unit key spreads a high-volume
# fleet account across buckets to reduce skew.
BUCKET_KEY = (DEALER, *UNIT_KEY)


@dataclass(frozen=True)
class TableEntry:
    """A table's location, format and options for Spark's reader and writer.

    If ``buckets`` is set, the table is bucketed by dealer and unit. Tables with the same bucket
    count join without a shuffle in a session configured with ``session.BUCKETED_JOIN_CONFIG``.
    """

    path: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    buckets: int | None = None

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read the table with an explicit schema."""
        return spark.read.load(
            self.path, self.format, schema, **self.read_options(spark, schema)
        )

    def read_commits(
        self, spark: SparkSession, schema: StructType, commit_ids: Collection[str]
    ) -> DataFrame:
        """Read the given ``commit=<id>`` partitions in a single scan.

        The table path must not be a glob pattern. The result includes the ``commit`` column.
        """
        schema_with_commit = schemas.schema(*schema, commit=schemas.TEXT)
        if not commit_ids:
            return create_literal_table(spark, [], schema_with_commit)
        commit_glob = (
            f"{escape_wildcards(self.path)}/commit={{{','.join(sorted(commit_ids))}}}"
        )
        entry = replace(
            self, path=commit_glob, options={**self.options, "basePath": self.path}
        )
        return entry.read(spark, schema_with_commit).select(*schema_with_commit.names)

    def read_buckets(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read like :meth:`read`, but declare the bucketing used by :meth:`write` to Spark."""
        options = self.read_options(spark, schema) | {
            "path": qualify_path(spark, self.path)
        }
        options_sql = ", ".join(
            f"{_to_sql_literal(key)} {_to_sql_literal(value)}"
            for key, value in options.items()
        )
        with _temp_table_name(spark) as name:
            spark.sql(
                f"CREATE TABLE {name} ({schema.toDDL()}) USING {self.format} OPTIONS ({options_sql}) "
                f"CLUSTERED BY ({', '.join(BUCKET_KEY)}) INTO {int(self.buckets)} BUCKETS"
            )
            return spark.table(name)

    def read_stream(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read the table's directory as a streaming file source."""
        options = self.read_options(spark, schema)
        return spark.readStream.load(self.path, self.format, schema, **options)

    def write(
        self,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        rebalance: bool = True,
        append: bool = False,
    ) -> None:
        """Write the table, failing if the path already exists unless ``append`` is set.

        Rebalancing writes one file per small partition and splits skewed partitions across tasks.
        The extra shuffle is not worthwhile for only a few partitions.
        """
        if self.buckets and (
            partition_by or append or exists(rows.sparkSession, self.path)
        ):
            raise ValueError(
                "a table with buckets is written once, whole, to a new path"
            )
        if partition_by and rebalance:
            rows = rows.hint("rebalance", *partition_by)
        newline_observation = Observation() if self.format == "csv" else None
        if newline_observation:
            string_columns = [
                col(f"`{name}`") for name, dtype in rows.dtypes if dtype == "string"
            ]
            rows = rows.observe(
                newline_observation,
                count_if(concat_ws("", *string_columns).rlike("[\r\n]")),
            )
        options = {**_WRITE_OPTIONS.get(self.format, {}), **self.options}
        mode = "append" if append else "errorifexists"
        if self.buckets:
            writer = rows.repartition(self.buckets, *BUCKET_KEY).write
            writer = writer.bucketBy(self.buckets, *BUCKET_KEY).sortBy(*BUCKET_KEY)
            path = qualify_path(rows.sparkSession, self.path)
            with _temp_table_name(rows.sparkSession) as name:
                writer.saveAsTable(name, self.format, path=path, **options)
        else:
            rows.write.save(self.path, self.format, mode, list(partition_by), **options)
        if newline_observation and any(newline_observation.get.values()):
            write_bytes(
                rows.sparkSession, f"{self.path}/{_SPANS_LINES}-{uuid.uuid4().hex}", b""
            )

    def read_options(self, spark: SparkSession, schema: StructType) -> dict[str, str]:
        """Return the format's strict default read options, overridden by this entry's options."""
        defaults = dict(_READ_OPTIONS.get(self.format, {}))
        if self.format == "csv":
            markers = matching(spark, f"{self.path}/{_SPANS_LINES}*")
            if markers or _FREE_TEXT_COLUMNS.intersection(schema.names):
                defaults["multiLine"] = "true"
        return {**defaults, **self.options}


Catalog = Mapping[str, TableEntry]


def build_folder_catalog(data_dir: str) -> Catalog:
    """Build a catalog for a directory that stores each input table as ``<name>.parquet``."""
    return {
        name: TableEntry(f"{data_dir}/{name}.parquet") for name in schemas.INPUT_TABLES
    }


def build_catalog_from_config(
    entries: Mapping[str, Mapping[str, Any]], **path_params: str
) -> Catalog:
    """Build a catalog from the ``catalog`` section of a job file.

    Path placeholders such as ``{run_version}`` are substituted from ``path_params``.
    """
    return {
        name: TableEntry(**{**entry, "path": entry["path"].format(**path_params)})
        for name, entry in entries.items()
    }


def restore_empty_series(rows: DataFrame) -> DataFrame:
    """Replace a null series with an empty string.

    Spark reads empty partition values as null, but a series is never null.
    """
    return rows.withColumn(SERIES, coalesce(SERIES, lit("")))


def parse_unit_from_path(path: str) -> tuple[str, int | None]:
    """Parse the series and target month from a path's partition directories."""
    partition_values = dict(segment.partition("=")[::2] for segment in path.split("/"))
    series, month = (
        unquote(partition_values[name]).replace(_HIVE_DEFAULT_PARTITION, "")
        for name in UNIT_KEY
    )
    return series, int(month) if month else None


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table, and drop the table on exit.

    Spark only stores bucketing metadata in the session catalog. Dropping an external table removes
    the catalog entry but leaves its files, and any DataFrames created from it, intact.
    """
    name = f"fitrate_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def _to_sql_literal(value: object) -> str:
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"
