"""Map cells to rule sets. Routes are stored as a table, so callers can supply their own."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    col,
    collect_set,
    concat_ws,
    count,
    count_if,
    struct,
    when,
)

from fitrate.operators.joins import join_on
from fitrate.settings import require_one_of
from fitrate.sources import schemas
from fitrate.sources.small_tables import create_literal_table
from fitrate.terms import (
    ADJUSTMENTS,
    BUSINESS_MONTH,
    CELL_KEY,
    CORRELATION,
    CORRELATIONS,
    CROSS_SEGMENT_TIER,
    EXACT_TIER,
    MODEL,
    MODES,
    NO_RULES_TIER,
    QUARTILE,
    QUARTILES,
    RANKED_QUARTILES,
    RULE_SET_KEY,
    RULE_TABLES,
    SEGMENT,
    SEGMENT_TIER,
    UNRANKED,
)

ROUTE_KEY = ("rule_mode", CORRELATION, QUARTILE)

# Adjustment applied to a dealer's own rates when the dealer is already in the best quartile.
_BEST_QUARTILE_ADJUSTMENT = {"Positive": "boost", "Negative": "reduce", "None": "keep"}


def _get_default_target(
    mode: str, correlation: str, quartile: str
) -> tuple[str, str, str]:
    if quartile == UNRANKED:
        return "dealer", quartile, "keep"
    ordered_quartiles = (
        RANKED_QUARTILES[::-1] if correlation == "Negative" else RANKED_QUARTILES
    )
    better_quartiles = ordered_quartiles[ordered_quartiles.index(quartile) + 1 :]
    if not better_quartiles:
        return "dealer", quartile, _BEST_QUARTILE_ADJUSTMENT[correlation]
    return (
        "peer",
        better_quartiles[0] if mode == "lite" else better_quartiles[-1],
        "keep",
    )


def build_default_routes(spark: SparkSession) -> DataFrame:
    """Build the default routing table for both modes.

    Dealers are routed to peer rules from a quartile closer to ``high``, or closer to ``lowest``
    where accessories correlate negatively with sales. Unranked dealers and those already in the
    best quartile use their own rules.
    """
    keys = product(MODES, CORRELATIONS, QUARTILES)
    rows = [(*key, *_get_default_target(*key)) for key in keys]
    return create_literal_table(spark, rows, schemas.RULE_ROUTES)


def validate_routes(routes: DataFrame) -> None:
    """Raise ``ValueError`` if a route is repeated or names an unknown rule set or adjustment."""
    rule_sets = [
        f"{kind}/{name}" for kind, names in RULE_TABLES.items() for name in names
    ]
    is_known_rule_set = concat_ws("/", "rule_kind", "source_quartile").isin(rule_sets)
    is_known_adjustment = col("adjustment").isin(*ADJUSTMENTS)
    error_reason = (
        when(count("*") > 1, "is repeated")
        .when(count_if(is_known_rule_set) == 0, "names an unknown rule set")
        .when(count_if(is_known_adjustment) == 0, "names an unknown adjustment")
    )
    checked_routes = routes.groupBy(*ROUTE_KEY).agg(error_reason.alias("problem"))
    invalid_route = checked_routes.filter(col("problem").isNotNull()).first()
    if invalid_route:
        raise ValueError(
            f"the route for {invalid_route[:len(ROUTE_KEY)]} {invalid_route.problem}"
        )


def filter_routes_by_mode(routes: DataFrame, mode: str) -> DataFrame:
    """Return the routes that apply in ``mode``."""
    require_one_of(mode, MODES, "mode")
    return routes.filter(col("rule_mode") == mode).drop("rule_mode")


def has_same_dealer_routes(routes: DataFrame, mode: str, other_mode: str) -> bool:
    """Return whether two modes have identical routes to dealer rules, including adjustments."""
    dealer_routes = routes.filter(col("rule_kind") == "dealer").groupBy(
        *routes.drop("rule_mode").columns
    )
    in_mode, in_other_mode = (
        bool_or(col("rule_mode") == name) for name in (mode, other_mode)
    )
    return (
        dealer_routes.agg((in_mode != in_other_mode).alias("differs"))
        .filter("differs")
        .isEmpty()
    )


def apply_routes(df: DataFrame, routes: DataFrame) -> DataFrame:
    """Add the rule set and adjustment to cells or allocation rows; drop those without a route."""
    return join_on(df, routes, [CORRELATION, QUARTILE])


def cell_months(allocations: DataFrame) -> DataFrame:
    """Return one row per cell, with its earliest business month as ``first_month``."""
    return allocations.groupBy(*CELL_KEY).agg(
        F.min(BUSINESS_MONTH).alias("first_month")
    )


def compute_rule_set_coverage(rules: DataFrame) -> DataFrame:
    """One row per non-empty rule set, with the segments and models that it ``covers``.

    The list is as long as one series' product range; it does not grow with the dealers.
    """
    return rules.groupBy(*RULE_SET_KEY).agg(
        collect_set(struct(SEGMENT, MODEL)).alias("covers")
    )


def with_tier(routed_df: DataFrame, coverage: DataFrame) -> DataFrame:
    """Add the best ``tier`` at which each routed row matches its rule set."""
    covers = col("covers")
    tier = (
        when(covers.isNull(), NO_RULES_TIER)
        .when(array_contains(covers, struct(SEGMENT, MODEL)), EXACT_TIER)
        .when(array_contains(covers[SEGMENT], col(SEGMENT)), SEGMENT_TIER)
        .otherwise(CROSS_SEGMENT_TIER)
    )
    return (
        join_on(routed_df, coverage, RULE_SET_KEY, "left")
        .withColumn("tier", tier)
        .drop("covers")
    )


def filter_uncovered_cells(cells: DataFrame) -> DataFrame:
    """Return the cells whose rule set has no rule for their segment and model."""
    return cells.filter(col("tier") != EXACT_TIER)
