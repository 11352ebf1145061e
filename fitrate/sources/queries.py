"""Predefined queries that load a run's inputs from the tables in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fitrate.operators.fallback import union_rule_sets, tag_rules
from fitrate.operators.units import filter_to_run_units
from fitrate.sources.catalog import TableEntry
from fitrate.sources.inputs import RULE_ENTRIES, Inputs
from fitrate.sources.scratch import create_scratch_folder
from fitrate.sources.unit_files import (
    with_unit_files,
    write_rule_files,
    write_unit_files,
)
from fitrate.terms import (
    ACCESSORIES_SOLD,
    ACCESSORY,
    CORRELATION,
    DEALER,
    DISTRICT_KEY,
    MODEL,
    RATE,
    SEGMENT,
    UNIT_KEY,
    VEHICLES_SOLD,
)

RULE_COLUMNS = (
    "rule_kind",
    "source_quartile",
    *UNIT_KEY,
    SEGMENT,
    MODEL,
    DEALER,
    CORRELATION,
    "correl",
    ACCESSORY,
    RATE,
    VEHICLES_SOLD,
    ACCESSORIES_SOLD,
)


def _scan_run_units(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    inputs = Inputs.from_folder(spark, data_dir)
    df = filter_to_run_units(
        inputs.pruned(table), inputs["run_manifest"], inputs["series_settings"]
    )
    return df.drop("grain")


def scan_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the allocations for the run's units."""
    return _scan_run_units(spark, data_dir, "allocations")


def scan_dealer_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the dealer-specific rules for the run's units, tagged with their rule set."""
    return tag_rules(_scan_run_units(spark, data_dir, "dealer_rules"), "dealer").select(
        *RULE_COLUMNS
    )


def scan_sales_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the dealer sales history for the run's units."""
    return _scan_run_units(spark, data_dir, "sales_history")


def scan_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all dealer region and district records, without deduplicating them."""
    return Inputs.from_folder(spark, data_dir)["dealer_geography"].select(
        DEALER, *DISTRICT_KEY
    )


def scan_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the audit log as it was before the run. Columns missing from its files are null."""
    return Inputs.from_folder(spark, data_dir)["audit_log"]


def load_rule_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rules as seven tables partitioned by unit, then read back the run's rules."""
    inputs = Inputs.from_folder(spark, data_dir)
    folder = create_scratch_folder(spark, "rule-files")
    names = [name for entries in RULE_ENTRIES.values() for name in entries.values()]
    catalog = {name: TableEntry(f"{folder}/{name}") for name in names}
    write_rule_files(inputs, catalog)
    loaded = with_unit_files(inputs, catalog)
    return union_rule_sets(loaded["peer_rules"], loaded["dealer_rules"]).select(
        *RULE_COLUMNS
    )


def load_allocation_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the allocations as CSV partitioned by unit, then read back the run's allocations."""
    inputs = Inputs.from_folder(spark, data_dir)
    entry = TableEntry(
        f"{create_scratch_folder(spark, 'allocation-files')}/allocations", "csv"
    )
    write_unit_files(inputs["allocations"], inputs["series_settings"], entry)
    return with_unit_files(inputs, {"allocations": entry})["allocations"]
