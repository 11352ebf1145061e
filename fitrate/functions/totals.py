"""Aggregates that return 0 instead of null when there are no values to sum."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when


def total(value: Column | str) -> Column:
    """Sum the non-null values."""
    return coalesce(F.sum(value), lit(0))


def sum_if(condition: Column, column: str) -> Column:
    """Sum ``column`` over the rows that match ``condition``."""
    return total(when(condition, col(column)))
