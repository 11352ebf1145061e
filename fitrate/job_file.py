"""Build a monthly run from a configuration mapping, such as a parsed JSON job file."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import SparkSession

from fitrate.operators.routing import build_default_routes
from fitrate.plans.monthly_run import MonthlyRun
from fitrate.settings import RunSettings
from fitrate.sources import schemas
from fitrate.sources.catalog import TableEntry, build_catalog_from_config
from fitrate.sources.inputs import Inputs
from fitrate.sources.small_tables import create_literal_table
from fitrate.sources.unit_files import with_unit_files


def open_run(
    spark: SparkSession, job: Mapping[str, Any], run_version: str
) -> MonthlyRun:
    """Build the run configured by ``job``, validating its parameters before reading any data.

    A job config has these sections:

    * ``parameters``: the run settings. ``aggregation_level``, a map from series to grain, may
      replace the ``series_settings`` table.
    * ``catalog``: each input table's ``path``, ``format``, ``options`` and ``buckets``. If
      ``rule_routes`` is omitted, the default routes are used.
    * ``unit_files`` (optional): the same fields for inputs stored as one folder per unit.
    * ``output``: the output folder, optionally accompanied by ``output_format``.
    * ``outputs`` (optional): ``path``, ``format`` and ``options`` overrides for
      ``recommendations`` or ``audit_log``.

    Input paths may contain the placeholders ``{run_version}``, ``{mode}`` and ``{brand}``.
    """
    settings = RunSettings.from_parameters(job["parameters"])
    path_vars = {
        "run_version": run_version,
        "mode": settings.mode,
        "brand": settings.brand,
    }
    inputs = Inputs(
        spark,
        build_catalog_from_config(job["catalog"], **path_vars),
        settings.segment_column,
    )

    if grains := job["parameters"].get("aggregation_level"):
        series_settings = create_literal_table(
            spark, grains.items(), schemas.SERIES_SETTINGS
        )
        inputs = inputs.replacing(series_settings=series_settings)
    if "rule_routes" not in inputs.catalog:
        inputs = inputs.replacing(rule_routes=build_default_routes(spark))
    if "unit_files" in job:
        inputs = with_unit_files(
            inputs, build_catalog_from_config(job["unit_files"], **path_vars)
        )
    output_format = job.get("output_format", "parquet")
    outputs = {
        name: TableEntry(**entry) for name, entry in job.get("outputs", {}).items()
    }
    return MonthlyRun(
        inputs, settings, job["output"], run_version, output_format, outputs
    )
