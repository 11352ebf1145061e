"""Test that sequential runs reuse intermediate results and match independent runs."""

import re
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, when

from fitrate import RunPlan
from fitrate.operators.routing import build_default_routes
from tests.builders import multiset, inputs, row, collect_multiset, settings

MAXI_SETTINGS = settings(mode="maxi")


@pytest.fixture
def scratch_tables(monkeypatch):
    """Count the writes to each intermediate table."""
    write_counts = Counter()
    write = DataFrameWriter.parquet

    def write_spy(writer, path, *args, **options):
        write_counts.update(re.findall(r"fitrate-([a-z-]+)-[0-9a-f]{32}/rows", path))
        write(writer, path, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    return write_counts


def test_dealer_rates_use_mode_specific_routes_and_factors(spark):
    top_quartile_rows = [row(correlation="Positive", quartile="high", rate=0.4)]
    lite_only_adjustment = when(
        col("rule_mode") == "lite", col("adjustment")
    ).otherwise("keep")
    routes = build_default_routes(spark).withColumn("adjustment", lite_only_adjustment)
    run_inputs = inputs(
        spark, allocations=top_quartile_rows, dealer_rules=top_quartile_rows
    ).replacing(rule_routes=routes)
    plan = RunPlan(run_inputs, settings(booster=0.5))
    for run_settings, rate in (
        (settings(mode="maxi", booster=0.5), 0.4),
        (settings(booster=1.0), 0.8),
    ):
        assert collect_multiset(
            plan.under(run_settings).located_recommendations, "rate"
        ) == multiset((rate,))
