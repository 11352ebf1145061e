"""List, validate and read the source files of an input table or a subset of it."""

from __future__ import annotations

import re
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field, replace
from functools import cached_property
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.errors.exceptions.captured import CapturedException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from fitrate.errors import MissingColumnError
from fitrate.operators.units import (
    Unit,
    prune_to_unit_partitions,
    is_in_units,
    collect_distinct_units,
)
from fitrate.sources import completeness, schemas
from fitrate.sources.catalog import (
    TableEntry,
    restore_empty_series,
    parse_unit_from_path,
)
from fitrate.sources.filesystem import escape_wildcards, read_parquet_column_names
from fitrate.terms import MODEL, SERIES, UNIT_KEY

SPARK_ERRORS = (Py4JJavaError, CapturedException)


@dataclass(frozen=True)
class FileSource:
    """Files of the input ``table`` that share a location and a ``declared`` schema.

    Attributes:
        units: If set, only rows for these units are read.
        manifest: If set, only the partitions of its units are read.
        constants: Columns omitted from the files because they have the same value in every row.
    """

    spark: SparkSession
    table: str
    entry: TableEntry
    declared: StructType
    units: Collection[Unit] | None = None
    manifest: DataFrame | None = None
    constants: Mapping[str, str] = field(default_factory=dict)

    @property
    def is_by_unit(self) -> bool:
        """Whether the files are partitioned by unit."""
        return set(UNIT_KEY) <= set(self._folder_columns)

    @cached_property
    def files(self) -> list[str]:
        """URIs of the files that may contain selected rows, in the form that scans report."""
        files = sorted(map(_normalize_uri, self._listing.inputFiles()))
        if self.units is None or not self.is_by_unit:
            return files
        return _filter_files_by_unit(files, self.units)

    @cached_property
    def layout(self) -> StructType:
        """The read schema. CSV columns are matched by position, so they follow the header order."""
        if self.entry.format != "csv":
            return self.declared
        header = next(
            filter(None, map(self.checked_header, self._wanted_files())), None
        )
        if header is None:
            return self.declared
        types = {column.name: column.dataType for column in self.declared}
        names = (*header, *self._folder_columns)
        return schemas.schema(**{name: types.get(name, schemas.TEXT) for name in names})

    def read(self, needs_model: Callable[[], Column]) -> DataFrame:
        """Read the selected rows with the declared columns the files have, plus the constants.

        Raises:
            MissingColumnError: If any file is missing a required column. The model column is
                required for rows that match ``needs_model()``.
        """
        self._require_columns(needs_model)
        read_fn = self.entry.read_buckets if self.entry.buckets else self.entry.read
        df = self._wanted(read_fn(self.spark, self.layout))
        constants = (lit(value).alias(name) for name, value in self.constants.items())
        return df.select(
            *(n for n in self.declared.names if n in self.layout.names), *constants
        )

    def scan(self, schema: StructType, **options: str) -> DataFrame:
        """Read the selected files unvalidated, with extra reader ``options``, and add ``_file``."""
        entry = replace(self.entry, options={**self.entry.options, **options})
        metadata = col("_metadata")
        metadata_columns = {
            completeness.SOURCE_FILE: metadata.file_path,
            "_split_start": metadata.file_block_start,
        }
        df = entry.read(self.spark, schema).withColumns(metadata_columns)
        return self._wanted(df) if self.is_by_unit else df

    def checked_header(self, file: str) -> list[str]:
        """Validate and return the column names of a Parquet or CSV file.

        The list is empty if the file is unreadable or has none of the declared columns.

        Raises:
            MissingColumnError: If the file has some declared columns but not all required ones.
        """
        try:
            header = self._header(unquote(file))
        except SPARK_ERRORS:
            return []
        if not set(header) & set(self.declared.names):
            return []
        present_columns = [*header, *self._folder_columns]
        completeness.validate_required_columns(
            self.table, self.declared, present_columns, file
        )
        return header

    def footer_problem(self, file: str) -> str | None:
        """Return the error from reading a Parquet footer, if any, without running a Spark job."""
        if self.entry.format == "parquet":
            try:
                self._header(unquote(file))
            except SPARK_ERRORS as error:
                return _get_error_message(_get_cause_chain(error)[-1])
        return None

    def _header(self, path: str) -> list[str]:
        if self.entry.format == "parquet":
            return read_parquet_column_names(self.spark, path)
        options = self.entry.read_options(self.spark, self.declared)
        if self.entry.format != "csv" or str(options["header"]).lower() != "true":
            return []
        return self.spark.read.load(escape_wildcards(path), "csv", **options).columns

    def _require_columns(self, needs_model: Callable[[], Column]) -> None:
        unverified = completeness.required_columns(self.table, self.declared)
        # A single file can be validated from its header alone, without a Spark job.
        file_count = len(self._listing._jdf.inputFiles())
        verified = (
            self.checked_header(self.files[0])
            if file_count == 1 and self._wanted_files()
            else []
        )
        unverified = [
            name
            for name in unverified
            if name not in (*verified, *self._folder_columns)
        ]
        if not unverified or not file_count:
            return
        model_required = needs_model() if MODEL in unverified else lit(False)
        columns_to_read = [name for name in unverified if name in self.layout.names]
        checks = {MODEL: model_required} | completeness.lacks(
            self.layout, columns_to_read, model_required
        )
        df = self.scan(
            completeness.with_sentinel_defaults(self.layout, columns_to_read)
        )
        if self.entry.format == "csv":
            # Spark checks each header against the read schema and fails on the first mismatch.
            df = df.filter("_split_start = 0")
        try:
            completeness.raise_on_missing_columns(
                df, self.table, checks, self.entry.format
            )
        except SPARK_ERRORS as error:
            file, _ = parse_read_failure(error)
            header = self.checked_header(file)
            if header and MODEL in columns_to_read and MODEL not in header:
                raise MissingColumnError(self.table, MODEL, file) from error
            raise

    @cached_property
    def _listing(self) -> DataFrame:
        return self.entry.read(self.spark, schemas.schema(_unread=schemas.INT))

    @cached_property
    def _folder_columns(self) -> list[str]:
        return self._listing.columns[1:]

    def _wanted_files(self) -> list[str]:
        if self.manifest is None:
            return self.files
        return _filter_files_by_unit(self.files, collect_distinct_units(self.manifest))

    def _wanted(self, df: DataFrame) -> DataFrame:
        if SERIES in self._folder_columns:
            df = restore_empty_series(df)
        if self.units is not None:
            df = df.filter(is_in_units(self.units))
        return (
            df if self.manifest is None else prune_to_unit_partitions(df, self.manifest)
        )


def parse_unit_from_uri(file: str) -> Unit:
    """Parse the unit from the partition folders in a file's URI."""
    return parse_unit_from_path(unquote(file))


def parse_read_failure(error: Exception) -> tuple[str, str]:
    """Return the file and root cause of a read failure. Re-raise any other Spark error."""
    causes = _get_cause_chain(error)
    read_failures = [
        cause
        for cause in causes
        if _get_error_message(cause).startswith("[FAILED_READ_FILE")
    ]
    if not read_failures:
        raise error
    return _normalize_uri(
        read_failures[-1].getMessageParameters().get("path")
    ), _get_error_message(causes[-1])


def _get_cause_chain(error: Exception) -> list[JavaObject]:
    """Return the Java exception behind a Spark error, followed by its chain of causes."""
    causes = [
        error.java_exception if isinstance(error, Py4JJavaError) else error._origin
    ]
    while causes[-1] is not None:
        causes.append(causes[-1].getCause())
    return causes[:-1]


def _get_error_message(exception: JavaObject) -> str:
    return " ".join((exception.getMessage() or exception.toString()).split())


def _normalize_uri(uri: str) -> str:
    return re.sub(r"^([^/]+:)///", r"\1/", uri)


def _filter_files_by_unit(files: list[str], units: Collection[Unit]) -> list[str]:
    selected_units = set(units)
    return [file for file in files if parse_unit_from_uri(file) in selected_units]
