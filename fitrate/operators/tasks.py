"""Repartition rows so that partition size does not grow with the table.

Spark sizes partitions by compressed bytes. Rows of keys and rates compress so well that such a
partition exceeds task memory, and every sort or aggregation on it spills all rows to disk. This
module derives the partition count from the row count instead.

Repartitioned rows store their partition ID in ``PARTITION_ID``. A later step that adds it to its
keys needs no shuffle, and gives the same result provided that rows with equal keys have equal IDs.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, pmod, xxhash64

from fitrate.operators.large_groups import get_skew_threshold

PARTITION_ID = "_task"
# Sentinel ID for rows whose group is too large for a single partition.
SCATTERED_PARTITION_ID = -1

_MIN_ROW_LIMIT = 2_000
_MIN_ROWS_PER_CORE = 20_000


def get_target_partition_rows(df: DataFrame) -> int:
    """Return the target rows per partition: twice the skew threshold, subject to a minimum."""
    return max(2 * get_skew_threshold(df), _MIN_ROW_LIMIT)


def get_partition_count(df: DataFrame, row_count: float) -> int:
    """Return a partition count that bounds partition size and keeps the cores busy."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return max(
        math.ceil(row_count / get_target_partition_rows(df)),
        min(cores, int(row_count // _MIN_ROWS_PER_CORE)),
        1,
    )


def repartition_by_id(
    df: DataFrame, partition_id: Column, num_partitions: int
) -> DataFrame:
    """Shuffle each row to the partition given by its zero-based ``partition_id``."""
    df_with_id = df.withColumn(PARTITION_ID, partition_id.cast("int")).withMetadata(
        PARTITION_ID, {"tasks": num_partitions}
    )
    return df_with_id.repartitionById(num_partitions, col(PARTITION_ID))


def hash_partition(
    df: DataFrame, keys: Sequence[str], num_partitions: int
) -> DataFrame:
    """Hash-partition rows by ``keys``.

    Tables partitioned the same way, on keys of the same types, join without another shuffle.
    """
    return repartition_by_id(df, pmod(xxhash64(*keys), num_partitions), num_partitions)


def get_copartition_keys(*dfs: DataFrame) -> list[str]:
    """Return ``PARTITION_ID`` as an extra key if all ``dfs`` have it, otherwise an empty list."""
    return [PARTITION_ID] if all(PARTITION_ID in df.columns for df in dfs) else []


def repartition_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by new ``keys``, keeping the partition count recorded on ``PARTITION_ID``.

    A DataFrame with no recorded partition count is returned unchanged.
    """
    num_partitions = (
        df.schema[PARTITION_ID].metadata.get("tasks")
        if get_copartition_keys(df)
        else None
    )
    return (
        df.drop(PARTITION_ID).repartition(num_partitions, *keys)
        if num_partitions
        else df
    )
