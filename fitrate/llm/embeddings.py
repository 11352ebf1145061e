"""Shared helpers for operators that train on a table of embeddings."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, forall, lit, size, transform


def has_finite_embedding() -> Column:
    """Check that ``embedding`` is not null and contains no null, NaN or infinity."""
    embedding = col("embedding").cast("array<double>")
    return forall(embedding, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))


def to_fixed_point(vectors: DataFrame, scale: float) -> DataFrame:
    """Keep rows with a finite ``embedding`` and quantise each component to ``floor(scale * x)``.

    Components outside the 64-bit integer range are clamped to it.
    """
    quantised = transform("embedding", lambda x: floor(x.cast("double") * scale))
    return vectors.filter(has_finite_embedding()).withColumn("embedding", quantised)


def get_count_and_dimension(vectors: DataFrame) -> tuple[int, int]:
    """Return the row count and the maximum ``embedding`` length."""
    count, dimension = vectors.agg(F.count("*"), F.max(size("embedding"))).first()
    return count, dimension or 0
