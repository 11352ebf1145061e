"""Standard settings for the lite and maxi monthly runs, used by the built-in queries."""

from dataclasses import replace

from pyspark.sql import SparkSession

from fitrate.plans.monthly_run import MonthlyRun
from fitrate.plans.recommend import RunPlan
from fitrate.settings import RunSettings
from fitrate.sources.inputs import Inputs
from fitrate.sources.scratch import create_scratch_folder
from fitrate.terms import (
    DEALER_LEVEL,
    DISTRICT_LEVEL,
    SEGMENT_CORRELATION_LEVEL,
    SEGMENT_LEVEL,
    WHOLE_DISTRICT_LEVEL,
)

RUN_VERSION = "standard"

LITE = RunSettings(
    mode="lite",
    brand="Orvessa",
    threshold=0.171717,
    booster=0.05,
    reducer=0.05,
    levels={
        "series": WHOLE_DISTRICT_LEVEL,
        "model": SEGMENT_LEVEL,
        "grade": SEGMENT_CORRELATION_LEVEL,
    },
)

MAXI = replace(
    LITE,
    mode="maxi",
    levels={
        "series": DISTRICT_LEVEL,
        "model": WHOLE_DISTRICT_LEVEL,
        "grade": DEALER_LEVEL,
    },
)


def build_standard_plan(
    spark: SparkSession, data_dir: str, settings: RunSettings = LITE
) -> RunPlan:
    """Build the plan for a standard run over the tables in ``data_dir``."""
    return RunPlan(Inputs.from_folder(spark, data_dir), settings)


def build_standard_run(
    spark: SparkSession, data_dir: str, settings: RunSettings = LITE
) -> MonthlyRun:
    """Build a standard run that reads from ``data_dir`` and writes to a new scratch directory."""
    inputs = Inputs.from_folder(spark, data_dir)
    return MonthlyRun(
        inputs, settings, create_scratch_folder(spark, "run"), RUN_VERSION
    )
