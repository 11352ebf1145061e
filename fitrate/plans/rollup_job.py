"""Standalone jobs that roll up any table of dealer-level rules and quarantine invalid rules.

Unlike the monthly run, which fails a whole unit, these jobs quarantine individual rules.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from fitrate.errors import RowCountError
from fitrate.operators.districts import compute_group_rates
from fitrate.operators.lookups import (
    attach_lookups,
    attach_sales_weight,
    estimate_pool_sizes,
)
from fitrate.operators.rollup import finalize_at_dealer_level, roll_up
from fitrate.operators.screening import filter_rules_to_pool, screen_rules
from fitrate.settings import require_one_of
from fitrate.sources import schemas
from fitrate.sources.inputs import Inputs
from fitrate.sources.versioned import VersionedTable
from fitrate.terms import (
    DEALER_LEVEL,
    DISTRICT_LEVEL,
    GROUP_WEIGHT,
    LEVEL,
    LEVELS,
    QUARANTINE_REASON,
    WEIGHT,
)


@dataclass(frozen=True)
class RolledUpRules:
    """Roll-up output: rules with their final rates, and quarantined rules with their reasons."""

    rules: DataFrame
    quarantined: DataFrame


@dataclass(frozen=True)
class PreparedRules:
    """Rules split into those kept at dealer level, those to pool, and those quarantined."""

    kept: DataFrame
    to_pool: DataFrame
    quarantined: DataFrame


def _write_partitioned(
    source: DataFrame, result: DataFrame, partition_col: Column, output_dir: str
) -> DataFrame:
    """Write ``result`` partitioned by ``partition_col`` and check its row count against ``source``."""
    columns = [*source.columns, *schemas.ROLL_UP_COLUMNS.names]
    partition_col = when(col(QUARANTINE_REASON).isNull(), partition_col).otherwise(
        "quarantined"
    )
    output_df = result.select(*columns, QUARANTINE_REASON, partition_col.alias("part"))
    table = VersionedTable(
        output_df.sparkSession,
        output_dir,
        output_df.schema,
        partition_by=["part"],
        rebalance=False,
    )
    table.replace(output_df)

    written_df = table.read()
    input_count = source.count()
    output_count = written_df.count()
    if input_count != output_count:
        raise RowCountError(
            f"{input_count:,} rules went in but {output_count:,} are in {output_dir}"
        )
    return written_df


def _select_partition(df: DataFrame, name: str) -> DataFrame:
    partition_df = df.filter(col("part") == name).drop("part")
    return (
        partition_df if name == "quarantined" else partition_df.drop(QUARANTINE_REASON)
    )


def enrich_and_screen_rules(
    rules: DataFrame, inputs: Inputs, threshold: float
) -> DataFrame:
    """Join sales and geography from ``inputs`` to the rules and screen them for pooling."""
    enriched = attach_lookups(
        rules, inputs["sales_history"], inputs["dealer_geography"]
    )
    return screen_rules(enriched, threshold, lit(DISTRICT_LEVEL))


def prepare_rules(
    rules: DataFrame, inputs: Inputs, threshold: float, output_dir: str
) -> PreparedRules:
    """Split rules as the roll-up would and write the three partitions to ``output_dir``."""
    is_kept = col("kept")
    level_columns = {
        GROUP_WEIGHT: when(is_kept, col(WEIGHT)),
        LEVEL: when(is_kept, DEALER_LEVEL),
    }
    screened = enrich_and_screen_rules(rules, inputs, threshold).withColumns(
        level_columns
    )
    written_df = _write_partitioned(
        rules, screened, when(is_kept, "kept").otherwise("to_pool"), output_dir
    )
    return PreparedRules(
        *(
            _select_partition(written_df, name)
            for name in ("kept", "to_pool", "quarantined")
        )
    )


def roll_up_rules(
    rules: DataFrame, inputs: Inputs, threshold: float, level: str, output_dir: str
) -> RolledUpRules:
    """Roll up rules to ``level`` and write the results and quarantined rules to ``output_dir``.

    ``inputs`` supplies the sales history and, except at dealer level, the geography.
    """
    require_one_of(level, LEVELS, "roll-up level")
    sales = inputs["sales_history"]
    if level == DEALER_LEVEL:
        result = finalize_at_dealer_level(attach_sales_weight(rules, sales))
    else:
        geography = inputs["dealer_geography"]
        enriched = attach_lookups(rules, sales, geography)
        result = roll_up(
            enriched, threshold, level, estimate_pool_sizes(rules, geography)
        )
    written_df = _write_partitioned(rules, result, lit("rules"), output_dir)
    return RolledUpRules(
        _select_partition(written_df, "rules"),
        _select_partition(written_df, "quarantined"),
    )


def compute_district_groups(
    rules: DataFrame, inputs: Inputs, threshold: float
) -> DataFrame:
    """Compute the sales-weighted rate of each district group that the rules are pooled into."""
    return compute_group_rates(
        filter_rules_to_pool(enrich_and_screen_rules(rules, inputs, threshold))
    )
