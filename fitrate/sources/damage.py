"""Detect corrupt files in a table partitioned by unit, so that each fails only its own unit.

A single permissive scan covers all files. It captures text records that do not match the declared
schema, and flags files that return no rows or fewer than their metadata reports. Only these suspect
files are then read in strict mode to diagnose each one. The pipeline jobs never read permissively,
so corrupt data cannot be silently skipped or converted to nulls.

An unreadable file aborts its scan, and the error identifies only that file. The remaining files are
then bisected and scanned concurrently, so each is read only a few times however many are corrupt.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from itertools import batched, chain, pairwise
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    format_string,
    from_csv,
    left,
    lit,
    when,
    xxhash64,
)

from fitrate.operators.units import MAX_UNITS, Unit
from fitrate.session import run_concurrently
from fitrate.sources import schemas
from fitrate.sources.completeness import SOURCE_FILE
from fitrate.sources.deliveries import (
    SPARK_ERRORS,
    FileSource,
    parse_read_failure,
    parse_unit_from_uri,
)
from fitrate.sources.filesystem import get_folder_size
from fitrate.sources.small_tables import collect_bounded, create_literal_table
from fitrate.terms import UNIT_KEY

_TEXT_FORMATS = ("csv", "json")
_CORRUPT_RECORD = "_corrupt_record"
_PERMISSIVE_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD,
}
_CHECKSUM_OPTIONS = {"parquet.page.verify-checksum.enabled": "true"}
_MAX_EXCERPT_LENGTH = 200
_MAX_CONCURRENT_SCANS = 8

# Builds a job's DataFrame from only the files that match a predicate.
_FileJob = Callable[[Column], DataFrame]


class CorruptFile(NamedTuple):
    """A file of an input ``table`` that cannot be read with its declared format and schema."""

    unit: Unit
    table: str
    path: str
    reason: str


def damaged_files(delivery: FileSource) -> list[CorruptFile]:
    """Return the corrupt files of the source's units. Nulls, NaN and missing folders do not count.

    Files shared by several units are not checked; a corrupt one fails any job that reads it.

    Raises:
        MissingColumnError: If a CSV file is missing a required column.
    """
    if not delivery.is_by_unit or not delivery.files:
        return []
    suspects, reasons = _run_with_error_isolation(
        delivery, delivery.files, _build_corruption_scan(delivery)
    )
    undiagnosed_files = []
    for file, scan_reason, _ in suspects:
        if reason := scan_reason or _precheck_file(delivery, file):
            reasons[file] = reason
        else:
            undiagnosed_files.append(file)
    if undiagnosed_files:
        strict_df = delivery.scan(
            delivery.layout, ignoreCorruptFiles="false", **_CHECKSUM_OPTIONS
        )
        suspect_df = strict_df.filter(col(SOURCE_FILE).isin(undiagnosed_files))

        def decode_files(file_filter: Column) -> DataFrame:
            return suspect_df.filter(file_filter).agg(_force_decode_aggregate(delivery))

        reasons |= _run_with_error_isolation(delivery, undiagnosed_files, decode_files)[
            1
        ]
    return [
        CorruptFile(
            parse_unit_from_uri(file),
            delivery.table,
            unquote(file),
            reason[: 4 * _MAX_EXCERPT_LENGTH],
        )
        for file, reason in sorted(reasons.items())
    ]


def _run_with_error_isolation(
    delivery: FileSource, files: Sequence[str], job: _FileJob
) -> tuple[list[Row], dict[str, str]]:
    """Run ``job`` and return its rows for readable files and the error for each unreadable one."""
    rows: list[Row] = []
    reasons: dict[str, str] = {}

    def scan_or_split(stretch: Sequence[str]) -> list[Sequence[str]]:
        try:
            rows.extend(
                collect_bounded(job(_within(stretch)), MAX_UNITS, "damaged files")
            )
        except SPARK_ERRORS as error:
            file, reason = parse_read_failure(error)
            if file not in stretch:
                raise
            delivery.checked_header(file)
            reasons[file] = reason
            failed_index = stretch.index(file)
            split_points = sorted(
                {0, failed_index, failed_index + 1, len(stretch) // 2, len(stretch)}
            )
            return [
                stretch[start:end]
                for start, end in pairwise(split_points)
                if start != failed_index
            ]
        return []

    pending: list[Sequence[str]] = [sorted(files)]
    while pending:
        batches = batched(
            [partial(scan_or_split, file_range) for file_range in pending],
            _MAX_CONCURRENT_SCANS,
        )
        pending = [
            remaining
            for batch in batches
            for remaining in chain(*run_concurrently(delivery.spark, *batch))
        ]
    return rows, reasons


def _within(stretch: Sequence[str]) -> Column:
    """Return a predicate for rows from a range of sorted files. The scan prunes all other files."""
    return col(SOURCE_FILE).between(stretch[0], stretch[-1])


def _precheck_file(delivery: FileSource, file: str) -> str | None:
    """Return any problem with a file that can be detected without running a Spark job."""
    if delivery.entry.format != "json" and not get_folder_size(
        delivery.spark, unquote(file)
    ):
        return "the file has no bytes"
    return delivery.footer_problem(file)


def _build_corruption_scan(delivery: FileSource) -> _FileJob:
    """Build a job that finds possibly corrupt files, with the ``reason`` if it is already known."""
    is_text = delivery.entry.format in _TEXT_FORMATS
    row_count = count("*").alias("rows")
    if is_text:
        schema = schemas.schema(*delivery.layout, **{_CORRUPT_RECORD: schemas.TEXT})
        scan_df = delivery.scan(
            schema, ignoreCorruptFiles="false", **_PERMISSIVE_OPTIONS
        )
    else:
        scan_df = delivery.scan(
            delivery.layout, ignoreCorruptFiles="true", **_CHECKSUM_OPTIONS
        )
    files_schema = schemas.schema(**{SOURCE_FILE: schemas.TEXT})
    files_df = create_literal_table(delivery.spark, zip(delivery.files), files_schema)

    def find_suspect_files(file_filter: Column) -> DataFrame:
        by_file = scan_df.filter(file_filter).groupBy(SOURCE_FILE)
        if is_text:
            counts = count(_CORRUPT_RECORD), count("*")
            prefix = format_string("%d of %d records are malformed: ", *counts)
            reason = concat(prefix, F.min(_describe_corrupt_record(delivery))).alias(
                "reason"
            )
            stats_df = by_file.agg(row_count, reason, _force_decode_aggregate(delivery))
            stats_df = stats_df.withColumn("promised", col("rows"))
        else:
            # A count-only query is answered from the file footers.
            expected_df = by_file.agg(
                count("*").alias("promised"), lit(None).alias("reason")
            )
            stats_df = by_file.agg(row_count, _force_decode_aggregate(delivery)).join(
                expected_df, SOURCE_FILE
            )
        joined_df = files_df.filter(file_filter).join(stats_df, SOURCE_FILE, "left")
        is_suspect = "rows IS NULL OR rows <> promised OR reason IS NOT NULL"
        return joined_df.filter(is_suspect).select(SOURCE_FILE, "reason", "hash")

    return find_suspect_files


def _force_decode_aggregate(delivery: FileSource) -> Column:
    """Return an aggregate that forces the scan to decode every column."""
    return F.max(xxhash64(*(f"`{name}`" for name in delivery.layout.names))).alias(
        "hash"
    )


def _describe_corrupt_record(delivery: FileSource) -> Column:
    """Describe a corrupt record by its first type mismatch, falling back to its raw text."""
    record = col(_CORRUPT_RECORD)
    type_errors = []
    if delivery.entry.format == "csv":
        file_schema = schemas.drop_fields(delivery.layout, *UNIT_KEY)
        string_schema = schemas.schema(**dict.fromkeys(file_schema.names, schemas.TEXT))
        options = delivery.entry.read_options(delivery.spark, file_schema) | {
            "mode": "PERMISSIVE"
        }
        values = from_csv(record, string_schema.toDDL(), options)
        for column in file_schema:
            value = values[column.name]
            type_name = column.dataType.simpleString()
            cast_failed = (value != "") & value.try_cast(type_name).isNull()
            message = format_string(
                "%s is '%s', not %s", lit(column.name), value, lit(type_name)
            )
            type_errors.append(when(cast_failed, message))
    return when(
        record.isNotNull(),
        left(coalesce(*type_errors, record), lit(_MAX_EXCERPT_LENGTH)),
    )
