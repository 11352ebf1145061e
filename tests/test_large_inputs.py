"""Tests for bucketed joins, salting of skewed keys and manifest-based partition pruning."""

import re
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, spark_partition_id

from fitrate import Inputs, RunPlan, TableEntry
from fitrate.operators.assignment import fan_out_shared_rates
from fitrate.operators.audit import flag_new_models, mark_entries_without_rules
from fitrate.operators.hot_keys import (
    join_with_skew_handling,
    filter_to_groups,
    split_skewed_groups,
)
from fitrate.operators.joins import join_on
from fitrate.operators.large_groups import SKEW_THRESHOLD_CONFIG_KEY
from fitrate.operators.lookups import attach_geography, attach_sales_weight
from fitrate.operators.units import filter_eligible_allocations
from fitrate.plans.sql import LITE_RUN
from fitrate.presets import LITE
from fitrate.session import BUCKETED_JOIN_CONFIG
from fitrate.sources.queries import scan_allocation
from fitrate.terms import (
    DEALER,
    MODEL,
    NEW_MODEL_CATEGORY,
    PROVENANCE_COLUMNS,
    SEGMENT,
    UNIT_KEY,
)
from tests.builders import (
    SETTINGS,
    multiset,
    write_input_folder,
    inputs,
    row,
    collect_multiset,
    table,
)
from tests.comparison import assert_same_rows

NUM_ROWS = 30_000


def final_plan(df):
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_shuffles(df):
    return len(re.findall(r"\bExchange ", final_plan(df)))


@pytest.fixture(scope="module")
def plain_and_bucketed(spark, data_dir, tmp_path_factory):
    unbucketed = Inputs.from_folder(spark, data_dir)
    root = tmp_path_factory.mktemp("buckets")
    table_names = ("allocations", "dealer_rules", "sales_history")
    entries = {
        name: TableEntry(f"{root}/it's {name}", buckets=6) for name in table_names
    }
    for name, entry in entries.items():
        entry.write(unbucketed[name])
    return unbucketed, replace(unbucketed, catalog=unbucketed.catalog | entries)


@pytest.fixture
def bucketed_joins(configure):
    for name, value in BUCKETED_JOIN_CONFIG.items():
        configure(name, value)


@pytest.fixture
def unaided_session(configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.shuffle.partitions", 20)


def with_sales(inputs):
    return attach_sales_weight(inputs["dealer_rules"], inputs["sales_history"])


def with_own_rules(inputs):
    plan = RunPlan(inputs, LITE)
    return plan.own_rates(plan.allocations.distinct())


# Dealer rules also join to the cells, which do not grow with dealer count and may be broadcast.
@pytest.mark.parametrize(
    ("join", "broadcast"), [(with_sales, -1), (with_own_rules, "40k")]
)
def test_bucketed_tables_join_without_shuffle(
    configure, plain_and_bucketed, bucketed_joins, join, broadcast
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast)
    unbucketed_df, bucketed_df = map(join, plain_and_bucketed)
    assert count_shuffles(unbucketed_df) >= 2 and count_shuffles(bucketed_df) == 0
    assert "SortMergeJoin" in final_plan(bucketed_df)
    assert_same_rows(bucketed_df.toArrow(), unbucketed_df.toArrow())


def generate_rows(spark, table_name, column, sql_expr):
    """Generate ``NUM_ROWS`` rows with a unique ``id`` and ``column`` set to ``sql_expr``."""
    defaults_df = table(spark, table_name, [row(sales=1)])
    df = spark.range(0, NUM_ROWS, numPartitions=3).join(F.broadcast(defaults_df))
    return df.withColumn(column, expr(sql_expr))


def with_geography(spark):
    df = generate_rows(spark, "allocations", DEALER, f"if(id < {NUM_ROWS / 3}, 0, id)")
    return attach_geography(
        df, generate_rows(spark, "dealer_geography", DEALER, "id * 2").drop("id")
    )


def with_peer_rates(spark):
    members = generate_rows(
        spark, "allocations", SEGMENT, f"if(id < {NUM_ROWS / 3}, 0, id)"
    )
    rates = generate_rows(spark, "dealer_rules", SEGMENT, "id")
    return fan_out_shared_rates(
        members, rates.withColumns(dict.fromkeys(PROVENANCE_COLUMNS, lit(0)))
    )


def with_new_models(spark):
    df = generate_rows(
        spark, "allocations", MODEL, f"if(id < {NUM_ROWS / 3}, NULL, id)"
    )
    audit_entry = row(model=NUM_ROWS - 1, category=NEW_MODEL_CATEGORY)
    return flag_new_models(df, table(spark, "audit_log", [audit_entry]))


def with_marks(spark):
    log_df = generate_rows(
        spark, "audit_log", DEALER, f"if(id < {NUM_ROWS / 3}, 0, id)"
    )
    return mark_entries_without_rules(
        log_df, table(spark, "audit_log", [row(dealer=0, rules_created="No")])
    )


def of_counted_groups(spark):
    df = generate_rows(
        spark, "dealer_rules", SEGMENT, f"if(id < {NUM_ROWS / 3}, 0, id)"
    )
    return filter_to_groups(
        df, df.groupBy(SEGMENT, MODEL).count(), [SEGMENT, MODEL], "count"
    )


def max_partition_rows(df):
    return max(
        Counter(df.select(spark_partition_id()).toArrow()[0].to_pylist()).values()
    )


@pytest.mark.parametrize(
    "join",
    [with_geography, with_peer_rates, with_new_models, with_marks, of_counted_groups],
)
def test_salting_splits_contiguous_hot_key_without_broadcast_or_aqe(
    spark, configure, unaided_session, join
):
    def collect_with_max_partition_size():
        result = join(spark).withColumn("task", spark_partition_id()).toArrow()
        return result.drop_columns("task"), max(
            Counter(result["task"].to_pylist()).values()
        )

    unsalted, unsalted_max_size = collect_with_max_partition_size()
    configure(SKEW_THRESHOLD_CONFIG_KEY, 1000)
    salted, salted_max_size = collect_with_max_partition_size()
    assert unsalted_max_size > NUM_ROWS / 3 and salted_max_size < NUM_ROWS / 10
    assert salted.num_rows == NUM_ROWS
    assert_same_rows(salted, unsalted)


def test_skewed_group_is_isolated_and_stays_distributed(
    spark, configure, unaided_session
):
    configure(SKEW_THRESHOLD_CONFIG_KEY, 1000)
    df = generate_rows(
        spark, "dealer_rules", SEGMENT, f"if(id < {NUM_ROWS / 3}, NULL, id)"
    )
    unskewed_df, skewed_df = split_skewed_groups(df, [SEGMENT])
    assert (unskewed_df.count(), skewed_df.count()) == (NUM_ROWS * 2 / 3, NUM_ROWS / 3)
    assert max_partition_rows(skewed_df) < NUM_ROWS / 10


def test_large_unit_joins_settings_without_shuffle(spark, unaided_session):
    settings = (
        table(spark, name, [row()]) for name in ("run_manifest", "series_settings")
    )
    eligible_df = filter_eligible_allocations(
        generate_rows(spark, "allocations", DEALER, "id"), *settings
    )
    assert count_shuffles(eligible_df) == 0 and eligible_df.count() == NUM_ROWS


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_with_null_keys_and_duplicates(
    spark, configure, unaided_session, how
):
    configure(SKEW_THRESHOLD_CONFIG_KEY, 20)
    df = spark.range(300).selectExpr(
        "nullif(id % 4, 3) AS model_number", "id % 2 AS _salt"
    )
    lookup_df = spark.sql(
        "VALUES (0, 'a'), (0, 'b'), (NULL, 'c'), (1, 'd') AS (model_number, `x.y`)"
    )
    salted_df = join_with_skew_handling(df, lookup_df, ["model_number"], how)
    assert "SPARK_PARTITION_ID" in final_plan(salted_df)
    assert collect_multiset(salted_df) == collect_multiset(
        join_on(df, lookup_df, ["model_number"], how)
    )


def test_partitions_not_in_manifest_are_pruned(spark, tmp_path, unaided_session):
    allocations = [row(), row(series="B"), row(series="", dealer=2), row(month=202001)]
    manifest = [row(), row(series="")]
    peer_rules = [row(quartile="medium")]
    input_dir = write_input_folder(
        spark,
        tmp_path,
        allocations=allocations,
        run_manifest=manifest,
        peer_rules=peer_rules,
    )
    table_path = tmp_path / "allocations.parquet"
    table_path.unlink()
    TableEntry(str(table_path)).write(
        table(spark, "allocations", allocations), UNIT_KEY
    )
    # Corrupt the unlisted partitions so that the test fails if they are read.
    for file in (
        *table_path.glob("*=B/*/*.parquet"),
        *table_path.glob("*/*=202001/*.parquet"),
    ):
        file.write_bytes(b"not for reading")

    scanned_df = scan_allocation(spark, input_dir)
    assert collect_multiset(scanned_df, "series dealer") == multiset(("A", 1), ("", 2))
    assert "dynamicpruning" in final_plan(scanned_df)
    file_inputs = Inputs.from_folder(spark, input_dir)
    for inputs in (
        file_inputs,
        file_inputs.replacing(run_manifest=table(spark, "run_manifest", manifest)),
    ):
        rates = RunPlan(inputs, SETTINGS).recommendations()
        assert collect_multiset(rates, "series dealer rate") == multiset(("A", 1, 0.1))
