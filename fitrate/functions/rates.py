"""Arithmetic on installation rates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    floor,
    greatest,
    isnan,
    least,
    lit,
    rint,
    shiftright,
    try_divide,
    when,
    zeroifnull,
)

# Pooled rates have 14 decimal places and are summed as fixed-point integers at this scale.
_SCALE = 1e14
# Halves of this bit width can be summed as longs over a window's maximum of 2^31 rows.
_HALF_BITS = 31


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null. Spark would otherwise sort it above every number."""
    return when(~isnan(value), value)


def boost_rate(rate: Column, factor: float | Column) -> Column:
    """Increase a rate by the fraction ``factor``, capped at 1. A null rate becomes 1."""
    return least(lit(1.0), rate * (1.0 + factor))


def reduce_rate(rate: Column, factor: float | Column) -> Column:
    """Decrease a rate by the fraction ``factor``, floored at 0. A null rate becomes 0."""
    return greatest(lit(0.0), rate * (1.0 - factor))


def adjust_rate(
    rate: Column,
    adjustment: Column,
    boost_factor: float | Column,
    reduce_factor: float | Column,
) -> Column:
    """Boost, reduce or keep a rate according to ``adjustment``."""
    return (
        when(adjustment == "boost", boost_rate(rate, boost_factor))
        .when(adjustment == "reduce", reduce_rate(rate, reduce_factor))
        .otherwise(rate)
    )


def safe_rate(accessories: Column, vehicles: Column) -> Column:
    """Return accessories per vehicle, uncapped; 0 if either is null or no vehicles were sold."""
    return coalesce(try_divide(accessories, vehicles), lit(0.0))


def round_to_pooled_precision(rate: Column) -> Column:
    """Round a rate or threshold to the 14 decimal places used for pooled rates."""
    return rint(rate * _SCALE) / _SCALE


def install_parts(rate: Column, weight: Column) -> tuple[Column, Column]:
    """Return rate times weight as an exact fixed-point term and an overflow term, to sum per group.

    Decimal sums are exact for any possible total group weight, so neither row order nor
    partitioning can move a group's rate across a threshold. Only rates of 10,000 or more are out of
    range; they go into the floating-point overflow term so that they cannot fail the job.
    """
    scaled = rint(rate * _SCALE)
    in_range = F.abs(scaled) < 1e18
    fixed_point = when(in_range, scaled).cast("long").cast("decimal(18, 0)")
    return fixed_point * weight.cast("decimal(19, 0)"), when(~in_range, scaled * weight)


def split_install_parts(
    rate: Column, weight: Column
) -> tuple[Column, Column, Column, Column]:
    """Like :func:`install_parts`, but split the exact term into high, low and remainder parts.

    Summing longs is much faster than summing decimals, so the decimal remainder is null unless the
    product is too large for the two halves. :func:`combine_install_parts` combines the three sums.
    """
    scaled = rint(rate * _SCALE)
    fits_in_long = (F.abs(scaled) < 1e18) & (F.abs(scaled * weight) < 4e18)
    product = when(fits_in_long, scaled.cast("long") * weight.cast("long"))
    high = shiftright(product, _HALF_BITS)
    low = product.bitwiseAND(2**_HALF_BITS - 1)
    exact, overflow = install_parts(rate, weight)
    return high, low, when(~fits_in_long, exact), overflow


def combine_install_parts(high: Column, low: Column, remainder: Column) -> Column:
    """Combine the sums of :func:`split_install_parts` into the double nearest the exact total."""
    high, low = zeroifnull(high), zeroifnull(low)
    # Up to 2^53 both terms are exact doubles, so their sum is rounded once, like the decimal.
    fits_in_double = remainder.isNull() & (greatest(F.abs(high), low) <= 2**53)
    exact = high.cast("decimal(19, 0)") * 2**_HALF_BITS + low + zeroifnull(remainder)
    return when(fits_in_double, high * 2.0**_HALF_BITS + low).otherwise(
        exact.cast("double")
    )


def weighted_rate(
    exact: Column, overflow: Column, weight: Column, median: Column
) -> Column:
    """Compute a group's weighted mean rate from its totals, or use ``median`` if it had no sales.

    ``exact`` and ``overflow`` are the sums of :func:`install_parts`, so a null rate counts as 0.
    """
    installs = zeroifnull(exact.cast("double")) + zeroifnull(overflow)
    mean = rint(safe_rate(installs, weight)) / _SCALE
    return when(weight == 0, round_to_pooled_precision(median)).otherwise(mean)


def rate_percent(rate: Column) -> Column:
    """Convert a rate to a whole percentage, rounding half up despite floating-point error."""
    return floor(rate * 100 + 0.500001)


def stable_round(value: Column, digits: int, epsilon: float = 1e-9) -> Column:
    """Round a sum after adding ``epsilon``, so that ties do not depend on summation order."""
    return F.round(value + epsilon, digits)
