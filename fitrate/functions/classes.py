"""Column expressions that classify dealers by correlation and quartile."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

from fitrate.terms import RANKED_QUARTILES


def translate(key: Column, mapping: Mapping[Any, Any]) -> Column:
    """Look up ``key`` in a small ``mapping``, returning null if there is no match."""
    return coalesce(*(when(key == old, lit(new)) for old, new in mapping.items()))


def collapse_correlation(category: Column) -> Column:
    """Map a correlation category to its pooling group. Unknown and null values are negative."""
    return when(category.isin("None", "Positive"), "None/Positive").otherwise(
        "Negative"
    )


def in_best_quartile(correlation_group: Column, quartile: Column) -> Column:
    """Return whether a dealer is already in the target quartile for its correlation group."""
    return quartile == when(correlation_group == "Negative", "lowest").otherwise("high")


def quartile_rank(quartile: Column) -> Column:
    """Map a quartile name to its rank, from 0 (``lowest``) to 3 (``high``), or null if unknown."""
    return translate(
        quartile, {name: rank for rank, name in enumerate(RANKED_QUARTILES)}
    )


def quartile_name(rank: Column) -> Column:
    """Map a rank to its quartile name; the inverse of :func:`quartile_rank`."""
    return translate(rank, dict(enumerate(RANKED_QUARTILES)))
