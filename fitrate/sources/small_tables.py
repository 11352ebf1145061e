"""Helpers for small config and key tables, the only data moved between Python and Spark."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_MAX_DISTINCT_MONTHS = 12 * 9999
_BROADCAST_THRESHOLD_BYTES = 10 << 20


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a DataFrame via Arrow, which gives Spark size stats and avoids Python workers."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df`` without triggering a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size is at most 10 MB, which any session can broadcast."""
    return estimate_size_bytes(df) <= _BROADCAST_THRESHOLD_BYTES


def broadcast_settings(settings_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a settings table of up to 10 MB, regardless of session config.

    Settings tables have so few distinct keys that a shuffle join would leave most tasks empty.
    """
    return broadcast(settings_df) if is_broadcastable(settings_df) else settings_df


def has_broadcast_hint(df: DataFrame) -> bool:
    """Return whether ``df`` has a broadcast hint, looking through any projections."""
    plan = df._jdf.queryExecution().analyzed()
    while plan.nodeName() == "Project":
        plan = plan.child()
    return (
        plan.nodeName() == "ResolvedHint"
        and "strategy=broadcast" in plan.hints().toString()
    )


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect settings or keys to the driver, raising if there are more than ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"expected at most {limit:,} {description}")
    return rows


def collect_distinct_months(df: DataFrame, month: Column) -> list[int]:
    """Return the distinct values of ``month`` in ascending order."""
    months = collect_bounded(
        df.select(month).distinct(), _MAX_DISTINCT_MONTHS, "months"
    )
    return sorted(value for (value,) in months)
