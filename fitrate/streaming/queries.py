"""Backfill each streaming job from the tables in a folder and return its stored result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from fitrate.presets import LITE, build_standard_plan
from fitrate.sources.inputs import Inputs
from fitrate.sources.scratch import create_scratch_folder
from fitrate.streaming.allocations import AuditRegisterStream, RecommendationStream
from fitrate.streaming.district_rates import DistrictRateStream
from fitrate.streaming.job import backfill
from fitrate.streaming.retail import InstallRateStream, ReportDelayStream


def stream_apply_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all allocations and return the dealer recommendations."""
    plan = build_standard_plan(spark, data_dir)
    job = RecommendationStream(
        plan, create_scratch_folder(spark, "recommendation-stream")
    )
    return backfill(job, plan.inputs, "allocations")


def stream_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all allocations and return the audit entries for dealers that need a fallback."""
    plan = build_standard_plan(spark, data_dir)
    job = AuditRegisterStream(plan, create_scratch_folder(spark, "audit-stream"))
    return backfill(job, plan.inputs, "allocations")


def stream_district_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all dealer rules and return the rate for each district group."""
    inputs = Inputs.from_folder(spark, data_dir)
    job = DistrictRateStream(
        inputs, LITE.threshold, create_scratch_folder(spark, "district-stream")
    )
    return backfill(job, inputs, "dealer_rules")
