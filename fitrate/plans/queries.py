"""Queries that run the monthly job or its stages with standard settings on a data directory.

Output is written to the shared scratch directory and only lasts for the lifetime of the application.
To persist results, use ``MonthlyRun`` with your own output directory.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit
from pyspark.sql.types import StructType

from fitrate.operators.assignment import conform_recommendations
from fitrate.operators.units import filter_to_units, collect_distinct_units
from fitrate.plans.audit_job import mark_stored_log, write_updated_log
from fitrate.plans.recommend import RunPlan
from fitrate.plans.rollup_job import RolledUpRules, prepare_rules, roll_up_rules
from fitrate.presets import (
    LITE,
    MAXI,
    RUN_VERSION,
    build_standard_plan,
    build_standard_run,
)
from fitrate.session import run_concurrently
from fitrate.sources import schemas
from fitrate.sources.catalog import TableEntry
from fitrate.sources.inputs import Inputs
from fitrate.sources.scratch import create_scratch_folder
from fitrate.sources.small_tables import create_literal_table
from fitrate.sources.versioned import VersionedTable
from fitrate.terms import (
    ACCESSORY,
    CORRELATION,
    DEALER,
    DEALER_LEVEL,
    DISTRICT_LEVEL,
    PRODUCT_KEY,
    QUARANTINE_REASON,
    QUARTILE,
    RATE,
    SEGMENT,
    SEGMENT_CORRELATION_LEVEL,
    SEGMENT_LEVEL,
    SERIES,
    TARGET_MONTH,
    WHOLE_DISTRICT_LEVEL,
)

_RULE_COLUMNS = (
    *PRODUCT_KEY,
    DEALER,
    SEGMENT,
    CORRELATION,
    "correl",
    QUARTILE,
    ACCESSORY,
    RATE,
)


def recommend_all_lite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run and write all listed units in lite mode, which targets each dealer's next better quartile."""
    return build_standard_run(spark, data_dir, LITE).run_all().recommendations()


def recommend_all_maxi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run and write all listed units in maxi mode, which targets the best quartile."""
    return build_standard_run(spark, data_dir, MAXI).run_all().recommendations()


def recommend_unit(
    spark: SparkSession,
    data_dir: str,
    series: str = "Averlune",
    target_month: int = 202601,
) -> DataFrame:
    """Run and write a single unit (one series and target month)."""
    return (
        build_standard_run(spark, data_dir)
        .run_unit(series, target_month)
        .recommendations()
    )


def _read_as_external_consumer(
    spark: SparkSession, table_path: str, schema: StructType
) -> DataFrame:
    """Read a table with plain Spark, resolving each unit's current path from the latest manifest."""
    reader = spark.read.schema("folders array<string>").option("multiLine", True)
    manifests = reader.json(f"{table_path}/_manifests/*.json")
    latest_manifest = manifests.orderBy(desc("_metadata.file_name")).first()
    current_paths = (
        [f"{table_path}/{name}" for name in latest_manifest.folders]
        if latest_manifest
        else []
    )
    # Escape glob characters so that Spark treats the paths as literals.
    escaped_paths = [
        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in current_paths
    ]
    df = (
        spark.read.schema(schema).option("basePath", table_path).parquet(*escaped_paths)
    )
    return df.select(*schema.names).fillna("", SERIES)


def write_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all units and return the written audit log, updated only for units that pass validation."""
    return build_standard_run(spark, data_dir).run_all().audit_log.read()


def apply_rules_lite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each allocated dealer's rates before roll-up: the next better quartile's, or its own."""
    plan = build_standard_plan(spark, data_dir, LITE)
    return conform_recommendations(plan.dealer_recommendations(), LITE)


def apply_rules_maxi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each allocated dealer's rates before roll-up: the best quartile's, or its own."""
    plan = build_standard_plan(spark, data_dir, MAXI)
    return conform_recommendations(plan.dealer_recommendations(), MAXI)


def audit_log_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the audit log with the run's fallback entries, no-rules flags and brand."""
    output_root = create_scratch_folder(spark, "run")
    return write_updated_log(
        build_standard_plan(spark, data_dir), output_root, RUN_VERSION
    ).read()


def audit_mark_no_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the audit log, then flag the entries of dealers that have no fallback."""
    plan = build_standard_plan(spark, data_dir)
    log_table = VersionedTable(
        spark, create_scratch_folder(spark, "audit-log"), schemas.AUDIT_LOG
    )
    log_table.replace(plan.inputs["audit_log"])
    mark_stored_log(plan, log_table)
    return log_table.read()


def prepare_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid dealer rules with sales and geography; ``kept`` flags those left at dealer level."""
    inputs = Inputs.from_folder(spark, data_dir)
    rules = inputs["dealer_rules"].select(*_RULE_COLUMNS)
    prepared = prepare_rules(
        rules, inputs, LITE.threshold, create_scratch_folder(spark, "prepared")
    )
    dealer_level_rules = prepared.kept.withColumn("kept", lit(True))
    return dealer_level_rules.union(prepared.to_pool.withColumn("kept", lit(False)))


def _run_rollup(spark: SparkSession, data_dir: str, level: str) -> RolledUpRules:
    inputs = Inputs.from_folder(spark, data_dir)
    rules = inputs["dealer_rules"].select(*_RULE_COLUMNS)
    output_dir = create_scratch_folder(spark, "rolled-up")
    return roll_up_rules(rules, inputs, LITE.threshold, level, output_dir)


def rollup_dealer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dealer rules with their sales and aggregation level, without pooling."""
    return _run_rollup(spark, data_dir, DEALER_LEVEL).rules


def rollup_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up dealer rules to district groups; dealers that meet the threshold keep their own rates."""
    return _run_rollup(spark, data_dir, DISTRICT_LEVEL).rules


def rollup_district_segment_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up dealer rules to district groups, pooling below-threshold groups across quartiles."""
    return _run_rollup(spark, data_dir, SEGMENT_CORRELATION_LEVEL).rules


def rollup_district_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up dealer rules to district groups, pooling below-threshold groups by segment."""
    return _run_rollup(spark, data_dir, SEGMENT_LEVEL).rules


def rollup_district_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up dealer rules to district groups, pooling below-threshold groups across the district."""
    return _run_rollup(spark, data_dir, WHOLE_DISTRICT_LEVEL).rules


def quarantined_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dealer rules quarantined by the coarsest roll-up, with the reason for each."""
    quarantined = _run_rollup(spark, data_dir, WHOLE_DISTRICT_LEVEL).quarantined
    return quarantined.select(*_RULE_COLUMNS, QUARANTINE_REASON)
