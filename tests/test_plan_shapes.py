"""Tests for the physical plan properties that determine scalability."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, md5, when

from fitrate import Inputs
from fitrate.operators.districts import DISTRICT_GROUP_KEY
from fitrate.operators.large_groups import top_n_per_group
from fitrate.operators.lookups import attach_geography, attach_sales_weight
from fitrate.operators.rollup import roll_up, roll_up_scenarios
from fitrate.presets import build_standard_plan, build_standard_run
from fitrate.sources.schemas import RECOMMENDATIONS
from fitrate.terms import DEALER, LEVELS, NEW_PRODUCT, RATE, SEGMENT_LEVEL, WEIGHT
from tests.builders import report, table


@pytest.fixture
def plan_of(capsys, configure):
    configure("spark.sql.maxMetadataStringLength", 10_000)

    def explain(df):
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return explain


@pytest.fixture(scope="module")
def recommendations(spark, data_dir):
    return build_standard_plan(spark, data_dir).located_recommendations


def count(operator, plan):
    return len(re.findall(rf"\b{operator} ", plan))


def get_operator_output_columns(operator, df):
    """Return the output column names of each physical plan node named ``operator``."""
    outputs = []
    stack = [df._jdf.queryExecution().executedPlan().initialPlan()]
    while stack:
        node = stack.pop()
        stack += [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == operator:
            outputs.append(set(node.schema().fieldNames()))
    return outputs


def test_rate_fan_out_to_dealers_does_not_shuffle(recommendations, plan_of):
    plan = plan_of(recommendations)
    assert count("Exchange", plan) == 0
    assert not re.search("Python|Cartesian|NestedLoop", plan)


def test_rollup_shuffles_and_sorts_once_regardless_of_scenario_count(
    recommendations, plan_of
):
    scenarios = [(0.2, level) for level in LEVELS]
    single_scenario_df = roll_up(recommendations, 0.2, SEGMENT_LEVEL)
    for rollup_df in (
        single_scenario_df,
        roll_up_scenarios(recommendations, scenarios),
    ):
        plan = plan_of(rollup_df)
        assert (
            count("Exchange", plan),
            count("Sort", plan),
            count("Window", plan),
        ) == (1, 1, 2)


def test_group_keys_stay_packed_through_sort_and_windows(recommendations):
    rollup_df = roll_up(recommendations, 0.2, SEGMENT_LEVEL).select(
        *RECOMMENDATIONS.names
    )
    outputs = get_operator_output_columns(
        "Sort", rollup_df
    ) + get_operator_output_columns("Window", rollup_df)
    assert [columns & set(DISTRICT_GROUP_KEY) for columns in outputs] == [set()] * 3


def test_packing_preserves_column_pruning_before_shuffle(recommendations):
    rollup_df = roll_up(recommendations, 0.2, SEGMENT_LEVEL).select(DEALER, RATE)
    (shuffled_columns,) = get_operator_output_columns("Exchange", rollup_df)
    assert DEALER in shuffled_columns and not {"correl", NEW_PRODUCT} & shuffled_columns


def test_run_shuffles_largest_table_once_without_intermediate_copy(
    spark, data_dir, monkeypatch
):
    plans = {}
    for method in ("parquet", "save"):
        write = getattr(DataFrameWriter, method)

        def write_spy(writer, path, *args, write=write, **options):
            plans[path] = writer._df._jdf.queryExecution().executedPlan().toString()
            write(writer, path, *args, **options)

        monkeypatch.setattr(DataFrameWriter, method, write_spy)
    store = build_standard_run(spark, data_dir).run_all()
    ((path, plan),) = (
        (path, plan) for path, plan in plans.items() if count("Window", plan)
    )
    assert path.startswith(store.published_folder) and count("Exchange", plan) == 1
    num_written_units = store.units().filter("status = 'written'").count()
    assert len(store.recommendations().inputFiles()) == num_written_units


def test_unit_filter_and_projection_are_pushed_down_to_scan(spark, data_dir, plan_of):
    rules = Inputs.from_folder(spark, data_dir).only([("it's", 202601)])["dealer_rules"]
    plan = plan_of(rules.select(DEALER))
    assert (
        "EqualTo(series_name,it's)" in plan
        and "EqualTo(target_month_min,202601)" in plan
    )
    assert f"struct<series_name:string,target_month_min:int,{DEALER}:bigint>" in plan


def test_top_n_applies_partial_limit_before_shuffle(recommendations, plan_of):
    plan = plan_of(top_n_per_group(recommendations, ["region_code"], [DEALER], 3))
    assert re.search(r"Exchange .*WindowGroupLimit .*Partial", plan, re.DOTALL)


@pytest.mark.parametrize("attach", [attach_sales_weight, attach_geography])
def test_aqe_splits_skewed_dealer_when_lookup_is_too_large_to_broadcast(
    spark, configure, plan_of, attach
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.shuffle.partitions", 40)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    product_exprs = [
        "'A' AS series_name",
        "202601 AS target_month_min",
        "bigint(NULL) AS model_number",
    ]
    dealers = spark.range(0, 30_000, numPartitions=4).selectExpr(
        "id", f"id AS {DEALER}", *product_exprs
    )
    lookup_df = dealers.withColumns(
        dict.fromkeys([WEIGHT, "region_code", "district_code"], lit(1))
    )
    skewed_key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    joined_df = attach(
        dealers.withColumns({DEALER: skewed_key, "id": md5(F.hex("id"))}), lookup_df
    )
    assert len(joined_df.collect()) == 30_000
    assert "skew=true" in plan_of(joined_df)
