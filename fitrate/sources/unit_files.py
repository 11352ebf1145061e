"""Input tables delivered as files partitioned by series and target month.

Files at ``series`` grain have no model column, and rules are split across seven separate
tables. Loading normalizes both into the unified, typed tables that the jobs consume.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fitrate.session import run_concurrently
from fitrate.sources.catalog import Catalog, TableEntry
from fitrate.sources.inputs import RULE_ENTRIES, Inputs, has_unit_files
from fitrate.terms import MODEL, QUARTILE, SERIES, SERIES_GRAIN, UNIT_KEY


def write_unit_files(
    df: DataFrame, series_settings: DataFrame, entry: TableEntry
) -> None:
    """Write to a new path, partitioned by unit, dropping the model column at ``series`` grain."""
    series_grain_df = series_settings.filter(col("grain") == SERIES_GRAIN)
    entry.write(df.join(series_grain_df, SERIES, "left_anti"), UNIT_KEY)
    entry.write(
        df.join(series_grain_df, SERIES, "left_semi").drop(MODEL), UNIT_KEY, append=True
    )


def write_rule_files(inputs: Inputs, catalog: Catalog) -> None:
    """Write the peer and dealer rules in ``inputs`` to the seven rule tables in ``catalog``."""

    def write_rule_set(table: str, quartile: str) -> None:
        rule_set = inputs[table].filter(col(QUARTILE) == quartile).drop(QUARTILE)
        entry = catalog[RULE_ENTRIES[table][quartile]]
        write_unit_files(rule_set, inputs["series_settings"], entry)

    writes = [
        partial(write_rule_set, table, name)
        for table in RULE_ENTRIES
        for name in RULE_ENTRIES[table]
    ]
    run_concurrently(inputs.spark, *writes)


def with_unit_files(inputs: Inputs, catalog: Catalog) -> Inputs:
    """Return a copy of ``inputs`` that reads from per-unit files wherever ``catalog`` has them.

    The catalog may define ``allocations``, ``sales_history`` and the tables in ``RULE_ENTRIES``.
    Only partitions for the run's units are read. A unit or table with no files is treated as empty.
    """
    remaining = {
        name: df
        for name, df in inputs.given.items()
        if not has_unit_files(catalog, name)
    }
    return replace(inputs, given=remaining, unit_files={**inputs.unit_files, **catalog})
