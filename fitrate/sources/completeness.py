"""Detect input files missing a required column, which Spark would silently fill with nulls.

Each column is read with a sentinel default that never occurs in real data and is only applied to
files missing that column. For columnar formats, footer statistics rule out the sentinel, so the
check reads little more than the footers. Files are checked in parallel. A column that contains
nulls is not considered missing.
"""

from __future__ import annotations

import operator
from collections.abc import Collection, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    every,
    expr,
    lit,
    raise_error,
    when,
)
from pyspark.sql.types import StructField, StructType

from fitrate.errors import MissingColumnError
from fitrate.sources import schemas
from fitrate.terms import MODEL

# Column that holds the source file path of each scanned row.
SOURCE_FILE = "_file"

# Sentinel SQL literal that marks a missing column, by data type.
_MISSING_SENTINELS = {
    schemas.TEXT: "'\\u0000absent'",
    schemas.INT: "-2147483647",
    schemas.LONG: "-9223372036854775807L",
    schemas.DOUBLE: "-1.7E308D",
    schemas.TIMESTAMP: "TIMESTAMP '9999-12-30 23:59:59.999997Z'",
    schemas.RETAIL_REPORTS["accessories"].dataType: (
        "array(named_struct('accessory_code', '\\u0000absent', 'msrp_cents', 0L))"
    ),
}


def required_columns(table: str, schema: StructType) -> list[str]:
    """Return the columns of ``schema`` that are required for the input ``table``."""
    return [
        name
        for name in schema.names
        if name not in schemas.OPTIONAL_COLUMNS.get(table, ())
    ]


def validate_required_columns(
    table: str,
    schema: StructType,
    actual_columns: Collection[str],
    file: str | None = None,
) -> None:
    """Raise ``MissingColumnError`` if any required column other than the model is missing."""
    for column in required_columns(table, schema):
        if column not in actual_columns and column != MODEL:
            raise MissingColumnError(table, column, file)


def with_sentinel_defaults(schema: StructType, columns: Collection[str]) -> StructType:
    """Return ``schema`` with sentinel defaults on ``columns``, for :func:`lacks` to detect."""
    defaults = {
        name: {"EXISTS_DEFAULT": _MISSING_SENTINELS[schema[name].dataType]}
        for name in columns
    }
    return StructType(
        [StructField(f.name, f.dataType, metadata=defaults.get(f.name)) for f in schema]
    )


def lacks(
    schema: StructType, columns: Collection[str], needs_model: Column
) -> dict[str, Column]:
    """Return a predicate per column, true if a row requires the column but its file lacks it."""
    predicates = {
        name: expr(f"`{name}` = {_MISSING_SENTINELS[schema[name].dataType]}")
        for name in columns
    }
    return {
        name: is_missing & needs_model if name == MODEL else is_missing
        for name, is_missing in predicates.items()
    }


def raise_on_missing_columns(
    df: DataFrame, table: str, predicates: Mapping[str, Column], file_format: str
) -> None:
    """Raise ``MissingColumnError`` if ``df`` matches any of the missing-column ``predicates``."""
    file = col(SOURCE_FILE).alias("file")
    if file_format == "json":
        # JSON writers often omit null fields, so a column is missing only if no record in the
        # file has it.
        missing_in_all_rows = (
            every(is_missing.eqNullSafe(True)).alias(name)
            for name, is_missing in predicates.items()
        )
        df = df.groupBy(file).agg(*missing_in_all_rows)
        file = col("file")
        predicates = {name: col(name) for name in predicates}
    invalid_df = df.filter(reduce(operator.or_, predicates.values()))
    violations = invalid_df.select(
        _first_missing_column(predicates).alias("column"), file
    )
    if violation := violations.orderBy(*violations.columns).first():
        raise MissingColumnError(table, *violation)


def with_missing_column_check(
    df: DataFrame, table: str, predicates: Mapping[str, Column]
) -> DataFrame:
    """Add a runtime check to ``df`` that fails the job if a row matches any of the ``predicates``.

    Intended for streaming sources, whose files cannot be validated in advance.
    """
    column = _first_missing_column(predicates)
    file = col("_metadata.file_path")
    message = concat(lit(f"{table} lacks the column "), column, lit(" in "), file)
    return df.filter(when(column.isNull(), True).otherwise(raise_error(message)))


def _first_missing_column(predicates: Mapping[str, Column]) -> Column:
    return coalesce(
        *(when(is_missing, name) for name, is_missing in predicates.items())
    )
