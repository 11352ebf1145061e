"""Select the units (series and target month) in a run and their eligible allocation rows."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, when

from fitrate.sources.small_tables import broadcast_settings, collect_bounded
from fitrate.terms import (
    GRAINS,
    MODEL,
    SEGMENT,
    SERIES,
    SERIES_GRAIN,
    TARGET_MONTH,
    UNIT_KEY,
)

Unit = tuple[str, int]

# A manifest lists series and months, so its length does not depend on the number of dealers.
MAX_UNITS = 100_000


def _series_predicate(series_names: Iterable[str]) -> str:
    # Hex-encode the names so that none of their characters can be interpreted as SQL.
    literals = ", ".join(f"string(X'{name.encode().hex()}')" for name in series_names)
    return f"{SERIES} IN ({literals})" if literals else "false"


def is_in_units(units: Iterable[Unit]) -> Column:
    """Return a predicate for rows in ``units``, in a form that supports pruning at scan time."""
    series_by_month = defaultdict(list)
    for series, month in units:
        series_by_month[int(month)].append(series)
    month_predicates = [
        f"{TARGET_MONTH} = {m} AND {_series_predicate(s)}"
        for m, s in series_by_month.items()
    ]
    return expr(" OR ".join(month_predicates) or "false")


def collect_distinct_units(df: DataFrame) -> list[Unit]:
    """Collect the distinct units of ``df`` as a sorted list."""
    units = collect_bounded(df.select(*UNIT_KEY).distinct(), MAX_UNITS, "units")
    return sorted(tuple(unit) for unit in units)


def listed_units(manifest: DataFrame, series_settings: DataFrame) -> DataFrame:
    """Return the distinct manifest units with their series' ``grain``, valid or not."""
    return manifest.select(*UNIT_KEY).distinct().join(series_settings, SERIES, "left")


def get_run_units(manifest: DataFrame, series_settings: DataFrame) -> DataFrame:
    """Return the manifest units whose series has a valid grain."""
    return listed_units(manifest, series_settings).filter(col("grain").isin(*GRAINS))


def lookup_grain(grain_by_unit: Mapping[Unit, str]) -> Column:
    """Return an expression that looks up the grain of a row's series in ``grain_by_unit``."""
    series_by_grain = {grain: set() for grain in GRAINS}
    for (series, _), grain in grain_by_unit.items():
        series_by_grain[grain].add(series)
    predicates = {
        grain: _series_predicate(sorted(names))
        for grain, names in series_by_grain.items()
    }
    return coalesce(
        *(when(expr(predicate), grain) for grain, predicate in predicates.items())
    )


def grain_error_reason(grain: Column) -> Column:
    """Return the validation error for a unit's grain, or null if it is valid."""
    return when(grain.isNull(), "no grain").when(~grain.isin(*GRAINS), "unknown grain")


def filter_to_units(df: DataFrame, units: DataFrame) -> DataFrame:
    """Return the rows that belong to any of ``units``."""
    unit_keys = broadcast_settings(units.select(*UNIT_KEY))
    return df.join(unit_keys, list(UNIT_KEY), "left_semi").select(*df.columns)


def prune_to_unit_partitions(df: DataFrame, units: DataFrame) -> DataFrame:
    """Apply :func:`filter_to_units` to a table partitioned by unit, skipping other partitions.

    Spark applies dynamic partition pruning from the stored ``units``, however many there are.
    It does so only if that table has a filter, hence the always-true predicate on the month.
    """
    return filter_to_units(df, units.filter(col(TARGET_MONTH) >= -(2**31)))


def filter_to_run_units(
    df: DataFrame, manifest: DataFrame, series_settings: DataFrame
) -> DataFrame:
    """Return the rows that belong to the run's units, with their ``grain``."""
    valid_settings = series_settings.filter(col("grain").isin(*GRAINS))
    return filter_to_units(df, manifest).join(
        broadcast_settings(valid_settings), SERIES
    )


def is_missing_model() -> Column:
    """Return a predicate for rows with a null model whose ``grain`` requires one."""
    return col(MODEL).isNull() & (col("grain") != SERIES_GRAIN)


def filter_valid_allocations(allocations: DataFrame) -> DataFrame:
    """Return the allocation rows that have a segment and, if their ``grain`` needs it, a model."""
    return allocations.filter(col(SEGMENT).isNotNull() & ~is_missing_model())


def filter_eligible_allocations(
    allocations: DataFrame, manifest: DataFrame, series_settings: DataFrame
) -> DataFrame:
    """Return the valid allocation rows of the run's units, with their ``grain``."""
    return filter_valid_allocations(
        filter_to_run_units(allocations, manifest, series_settings)
    )
