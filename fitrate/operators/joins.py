"""Equi-joins that are null-safe on the model key by default."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fitrate.terms import MODEL


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    null_safe: Collection[str] = (MODEL,),
) -> DataFrame:
    """Join on the shared ``keys``, keeping only the left side's key columns.

    Keys in ``null_safe`` use null-safe equality. No join strategy is forced: Spark broadcasts
    a side if it is small enough, and otherwise shuffles and splits skewed partitions.
    """
    aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"`{key}` {'<=>' if key in null_safe else '='} `{alias}`"
        for key, alias in aliases.items()
    )
    joined = left.join(right.withColumnsRenamed(aliases), expr(condition), how)
    return joined.drop(*aliases.values())
