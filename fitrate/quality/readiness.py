"""Pre-run validation of units and allocation rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    greatest,
    lit,
    when,
)

from fitrate.functions.totals import total, sum_if
from fitrate.operators.audit import flag_new_models
from fitrate.operators.fallback import union_rule_sets
from fitrate.operators.lookups import (
    attach_geography,
    attach_sales_weight,
    geography_error_reason,
    has_district,
    join_dealer_aggregate,
)
from fitrate.operators.units import (
    grain_error_reason,
    filter_to_units,
    is_missing_model,
)
from fitrate.sources.inputs import Inputs
from fitrate.terms import (
    CORRELATION,
    CORRELATIONS,
    DEALER,
    DEALER_PRODUCT_KEY,
    DISTRICT_KEY,
    MODEL,
    PRODUCT_KEY,
    QUARTILE,
    QUARTILES,
    RULE_SET_KEY,
    SEGMENT,
    SERIES,
    SERIES_GRAIN,
    UNIT_KEY,
    WEIGHT,
)


def check_unit_readiness(inputs: Inputs) -> DataFrame:
    """Return the grain, input row counts and status of every listed or allocated unit."""

    def count_by_unit(table: str, alias: str) -> DataFrame:
        return inputs[table].groupBy(*UNIT_KEY).agg(count("*").alias(alias))

    routed_sets = (
        inputs["rule_routes"].select("rule_kind", "source_quartile").distinct()
    )
    rule_sets = (
        union_rule_sets(inputs["peer_rules"], inputs["dealer_rules"])
        .groupBy(*RULE_SET_KEY)
        .count()
    )
    counts = [
        count_by_unit("run_manifest", "times_listed"),
        count_by_unit("allocations", "allocation_rows"),
        count_by_unit("sales_history", "sales_rows"),
        rule_sets.join(
            routed_sets.withColumn("routed", lit(True)), routed_sets.columns, "left"
        ),
    ]
    all_counts = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), counts)
    unit_counts = all_counts.groupBy(*UNIT_KEY).agg(
        total("times_listed").alias("times_listed"),
        total("allocation_rows").alias("allocation_rows"),
        sum_if(col("rule_kind") == "peer", "count").alias("peer_rule_rows"),
        sum_if(col("rule_kind") == "dealer", "count").alias("dealer_rule_rows"),
        total("sales_rows").alias("sales_rows"),
        (routed_sets.count() - count("routed")).cast("int").alias("empty_rule_sets"),
    )

    is_listed = col("times_listed") > 0
    is_allocated = col("allocation_rows") > 0
    status = coalesce(
        when(~is_listed, "not listed"),
        grain_error_reason(col("grain")),
        when(is_allocated, "ready").otherwise("nothing allocated"),
    )
    units = unit_counts.filter(is_listed | is_allocated).join(
        inputs["series_settings"], SERIES, "left"
    )
    return units.select(
        *UNIT_KEY,
        "times_listed",
        "grain",
        "allocation_rows",
        "peer_rule_rows",
        "dealer_rule_rows",
        "sales_rows",
        "empty_rule_sets",
        status.alias("status"),
    )


def find_skipped_allocations(allocations: DataFrame, units: DataFrame) -> DataFrame:
    """Return allocation rows that map to no cell in ``units``, with the first matching reason."""

    def is_unknown(name: str, allowed_values: tuple[str, ...]) -> Column:
        return col(name).isNull() | ~col(name).isin(*allowed_values)

    reason = (
        when(col("grain").isNull(), "unit not run")
        .when(col(SEGMENT).isNull(), "no segment")
        .when(is_missing_model(), "no model")
        .when(is_unknown(CORRELATION, CORRELATIONS), "unknown correlation")
        .when(is_unknown(QUARTILE, QUARTILES), "unknown quartile")
    )
    skipped = allocations.join(units, list(UNIT_KEY), "left").filter(reason.isNotNull())
    return skipped.select(*allocations.columns, reason.alias("reason"))


def find_invalid_geography(allocations: DataFrame, geography: DataFrame) -> DataFrame:
    """Return each unit's allocated dealers whose geography is missing, duplicated or incomplete."""
    dealers = allocations.groupBy(*UNIT_KEY, DEALER).agg(
        count("*").alias("allocation_rows")
    )
    checked = attach_geography(dealers, geography).withColumn(
        "problem", geography_error_reason()
    )
    district_counts = (
        geography.filter(has_district())
        .groupBy(DEALER)
        .agg(count_distinct(*DISTRICT_KEY).alias("districts"))
    )
    findings = join_dealer_aggregate(
        checked.dropna(subset="problem"), district_counts
    ).fillna(0, "districts")
    return findings.select(
        *UNIT_KEY, DEALER, "problem", "geography_rows", "districts", "allocation_rows"
    )


def check_join_row_counts(
    recommendation_counts: DataFrame,
    units: DataFrame,
    sales_history: DataFrame,
    geography: DataFrame,
) -> DataFrame:
    """Compute the per-unit row counts that left joins to sales and geography would produce.

    Each row of ``recommendation_counts`` represents ``count`` recommendations. The results are
    computed by multiplying the row counts per join key, without materializing the joined rows.
    """
    geography_counts = geography.groupBy(DEALER).agg(
        count("*").alias("listings"), count_if(~has_district()).alias("unplaced")
    )
    key_counts = attach_sales_weight(
        recommendation_counts.select(*DEALER_PRODUCT_KEY, "count"), sales_history
    )
    key_counts = join_dealer_aggregate(key_counts, geography_counts).fillna(
        1, ["listings", "unplaced"]
    )
    rows_with_sales = col("count") * greatest("sales_rows", lit(1))
    unit_counts = key_counts.groupBy(*UNIT_KEY).agg(
        F.sum("count").alias("rows_in"),
        F.sum(rows_with_sales).alias("rows_with_sales"),
        F.sum(rows_with_sales * col("listings")).alias("rows_with_geography"),
        F.sum(rows_with_sales * col("unplaced")).alias("rows_without_district"),
    )
    is_conserved = expr("rows_with_geography = rows_in AND rows_without_district = 0")
    all_units = (
        units.select(*UNIT_KEY).join(unit_counts, list(UNIT_KEY), "left").fillna(0)
    )
    return all_units.withColumn("conserved", is_conserved)


def find_model_gaps(
    allocations: DataFrame,
    sales_history: DataFrame,
    units: DataFrame,
    audit_log: DataFrame,
) -> DataFrame:
    """Models that are allocated without any past sales, or sold before but are not allocated."""
    allocated = allocations.select(*DEALER_PRODUCT_KEY, lit(True).alias("allocated"))
    sold = sales_history.filter(col(WEIGHT) > 0).select(*DEALER_PRODUCT_KEY, lit(False))
    model_level_units = units.filter(col("grain") != SERIES_GRAIN)
    dealer_models = filter_to_units(
        allocated.union(sold).dropna(subset=MODEL), model_level_units
    )
    gap = when(F.min("allocated"), "new model").when(
        ~F.max("allocated"), "not allocated"
    )
    models = dealer_models.groupBy(*PRODUCT_KEY).agg(
        gap.alias("gap"), count_distinct(DEALER).alias("dealers")
    )
    gaps = flag_new_models(models.dropna(subset="gap"), audit_log)
    return gaps.withColumnRenamed("new_model", "logged_as_new")
