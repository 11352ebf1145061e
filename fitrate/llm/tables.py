"""DataFrame helpers shared by the text and vector operators."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, broadcast, coalesce, col, lit, xxhash64

BROADCAST_BYTES_SETTING = "spark.fitrate.llm.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 256 << 20

# Conservative estimate of the size of a narrow row in a join's hash table.
_HASHED_ROW_BYTES = 256


def broadcast_limit(df: DataFrame) -> int:
    """Return the maximum number of bytes an operator may broadcast."""
    return int(
        df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the estimated size of ``df`` is below the broadcast limit.

    This triggers a count, and expects a materialized table with a few fixed-width columns.
    Without the hint, the join shuffles both sides and gives the same result.
    """
    within_limit = df.count() * _HASHED_ROW_BYTES < broadcast_limit(df)
    return broadcast(df) if within_limit else df


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return documents.select(col("doc_id").cast("long"), text_or_empty().alias("text"))


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it no longer collides with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def mean_label_per_document(labels: DataFrame, label_col: str) -> DataFrame:
    """Return the mean 0/1 ``label`` per ``doc_id``, omitting documents with no valid label."""
    label = col(label_col).cast("double")
    valid_labels = labels.filter(col("doc_id").isNotNull() & label.between(0, 1))
    by_document = valid_labels.groupBy(col("doc_id").cast("long").alias("doc_id"))
    return by_document.agg(avg(label).alias("label"))


def bounded_sample(df: DataFrame, limit: int, key: Column, seed: int) -> DataFrame:
    """Sample at most ``limit`` rows by a seeded hash of ``key``, independent of partitioning.

    Rows are counted and pre-filtered before the sort, so the tasks send only slightly more than
    ``limit`` rows in total.
    """
    uniform_hash = xxhash64(lit(seed), key) / 2.0**64 + 0.5
    fraction = (limit + 6 * math.sqrt(limit) + 10) / max(df.count(), 1)
    return df.filter(uniform_hash <= fraction).orderBy(uniform_hash).limit(limit)
