"""Assign each cell's rules to its dealers.

Rules are matched, adjusted and deduplicated per cell before they are joined to the dealers, so
the result, by far the largest table of a run, needs no further shuffle for deduplication.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    inline,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from fitrate.functions.rates import adjust_rate
from fitrate.operators.fallback import assign_fallback_rates, tag_rules
from fitrate.operators.hot_keys import join_with_skew_handling
from fitrate.operators.joins import join_on
from fitrate.operators.tasks import PARTITION_ID, hash_partition, get_partition_count
from fitrate.settings import RunSettings
from fitrate.sources import schemas
from fitrate.sources.scratch import materialize
from fitrate.sources.small_tables import broadcast_settings
from fitrate.terms import (
    ACCESSORY,
    BUSINESS_MONTH,
    CELL_KEY,
    CORRELATION,
    DEALER,
    EXACT_TIER,
    MODEL,
    PROVENANCE_COLUMNS,
    QUARTILE,
    RATE,
    RULE_SET_KEY,
    SEGMENT,
    USES_FALLBACK,
)

_EXACT_MATCH_KEY = (*RULE_SET_KEY, SEGMENT, MODEL)
_RULE_COLUMNS = (DEALER, "rule_correlation", "correl")
_DEFERRED_FLAG = "_waiting"
# Surrogate keys for a cell and for its source: the rule set, segment and model that it uses.
_CELL_ID, _SOURCE_ID = "_cell_id", "_source_id"


def uses_dealer_rules() -> Column:
    """Return whether a cell uses dealer-specific rules rather than shared rates."""
    return (col("rule_kind") == "dealer") & (col("tier") == EXACT_TIER)


def match_exact_rules(
    cells: DataFrame,
    rules: DataFrame,
    settings: RunSettings,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Join cells to rules on rule set, segment and model, then adjust rates and deduplicate.

    ``extra_columns`` lists additional columns of the tagged ``rules`` to include.
    """
    matched = join_with_skew_handling(
        rules.select(*_EXACT_MATCH_KEY, ACCESSORY, RATE, *extra_columns),
        cells,
        _EXACT_MATCH_KEY,
    )
    return _adjust_and_deduplicate(matched, settings)


def _adjust_and_deduplicate(rules: DataFrame, settings: RunSettings) -> DataFrame:
    rate = adjust_rate(col(RATE), col("adjustment"), settings.booster, settings.reducer)
    return rules.withColumn(RATE, rate).distinct()


def match_peer_rules(
    cells: DataFrame, peer_rules: DataFrame, settings: RunSettings
) -> DataFrame:
    """Return the exact-match rules for cells that use a peer rule set."""
    return match_exact_rules(cells, tag_rules(peer_rules, "peer"), settings)


def match_dealer_rules(
    cells: DataFrame, dealer_rules: DataFrame, settings: RunSettings
) -> DataFrame:
    """Return the exact-match rules for cells that use a dealer rule set, across all dealers."""
    return match_exact_rules(
        cells, _tag_dealer_rules(dealer_rules), settings, _RULE_COLUMNS
    )


def _tag_dealer_rules(dealer_rules: DataFrame) -> DataFrame:
    return tag_rules(dealer_rules, "dealer").withColumnRenamed(
        CORRELATION, "rule_correlation"
    )


def build_shared_rates(
    cells: DataFrame,
    peer_rules: DataFrame,
    rule_totals: DataFrame,
    settings: RunSettings,
) -> DataFrame:
    """Build the rates shared by all dealers of a cell: exact peer rules or fallback rates.

    The result does not grow with the dealer count. Materializing it lets Spark see its size and
    broadcast it.
    """
    exact_rates = match_peer_rules(cells, peer_rules, settings)
    return materialize(
        exact_rates.unionByName(assign_fallback_rates(cells, rule_totals)), "cell-rates"
    )


def fan_out_shared_rates(members: DataFrame, cell_rates: DataFrame) -> DataFrame:
    """Join each distinct allocation row in ``members`` to all peer or pooled rates of its cell."""
    return join_with_skew_handling(
        members,
        cell_rates.select(*CELL_KEY, ACCESSORY, RATE, *PROVENANCE_COLUMNS),
        CELL_KEY,
    )


def with_deferred_members(recommendations: DataFrame, members: DataFrame) -> DataFrame:
    """Append one placeholder row per member for :func:`serve_waiting_members` to fan out."""
    deferred = members.withColumn(_DEFERRED_FLAG, lit(True))
    return recommendations.unionByName(deferred, allowMissingColumns=True)


def serve_waiting_members(rows: DataFrame, cell_rates: DataFrame) -> DataFrame:
    """Join the deferred members in ``rows`` to their shared rates without a shuffle.

    ``cell_rates`` must be small enough to broadcast.
    """
    aliases = {
        name: f"_shared_{name}" for name in (ACCESSORY, RATE, *PROVENANCE_COLUMNS)
    }
    rates = cell_rates.select(*CELL_KEY, *aliases, lit(True).alias(_DEFERRED_FLAG))
    joined = join_on(
        rows,
        broadcast(rates.withColumnsRenamed(aliases)),
        [*CELL_KEY, _DEFERRED_FLAG],
        "left",
    )
    filled = joined.withColumns(
        {name: coalesce(name, aliases[name]) for name in aliases}
    )
    return _flag_fallbacks(
        filled.dropna(subset="tier").drop(_DEFERRED_FLAG, *aliases.values())
    )


def count_recommendations(
    members: DataFrame,
    cell_rates: DataFrame,
    dealer_rates: DataFrame,
    *group_exprs: Column,
) -> DataFrame:
    """Return representative recommendations per dealer with a ``count``, avoiding a full fan-out.

    Each cell's shared rates are collapsed to one row per distinct value of ``group_exprs``.
    """
    max_exprs = [F.max(name).alias(name) for name in (ACCESSORY, RATE)]
    rate_counts = cell_rates.groupBy(*CELL_KEY, *group_exprs).agg(
        *max_exprs, count("*").alias("count")
    )
    rate_counts = broadcast_settings(
        rate_counts.select(*CELL_KEY, ACCESSORY, RATE, "count")
    )
    shared_rates = join_with_skew_handling(members, rate_counts, CELL_KEY)
    return shared_rates.unionByName(
        dealer_rates.withColumn("count", lit(1)), allowMissingColumns=True
    )


def assign_dealer_rules(
    members: DataFrame, cells: DataFrame, dealer_rules: DataFrame, settings: RunSettings
) -> DataFrame:
    """Assign adjusted, dealer-specific rules to the ``members`` of cells that use dealer rules.

    Output rows keep the rule's correlation and take the cell's first month. Columns of ``members``
    outside the allocation schema are passed through and must depend only on dealer and product.
    """
    dealer_cells = cells.filter(uses_dealer_rules())
    matched = match_dealer_rules(dealer_cells, dealer_rules, settings)
    cell_members = join_with_skew_handling(members, dealer_cells, CELL_KEY, "left_semi")
    dealers = cell_members.select(
        DEALER, *CELL_KEY, *_passthrough_columns(members)
    ).distinct()
    return _to_dealer_rates(join_on(matched, dealers, [DEALER, *CELL_KEY]))


def materialize_dealer_rules(
    members: DataFrame,
    cells: DataFrame,
    dealer_rules: DataFrame,
    settings: RunSettings,
    rule_count: int,
) -> DataFrame:
    """Return the same rows as :func:`assign_dealer_rules`, materialized for repeated reads.

    Rules are joined to dealers in a single shuffle with bounded partition sizes. A surrogate key
    replaces the cell columns in the shuffle and on disk, so ``cells`` must be small enough to
    broadcast. ``rule_count`` is the row count of ``dealer_rules``.
    """
    cells = _number_cells(cells.filter(uses_dealer_rules()))
    sources = broadcast(cells.select(*_EXACT_MATCH_KEY, _SOURCE_ID).distinct())
    rules = join_on(_tag_dealer_rules(dealer_rules), sources, _EXACT_MATCH_KEY)
    rules = rules.select(_SOURCE_ID, *_RULE_COLUMNS, ACCESSORY, RATE)
    dealers = join_on(members, broadcast(cells), CELL_KEY)
    dealers = dealers.select(
        DEALER, _SOURCE_ID, _CELL_ID, "adjustment", *_passthrough_columns(members)
    )

    join_keys = (DEALER, _SOURCE_ID)
    num_partitions = get_partition_count(rules, max(rule_count, members.count()))
    dealers = hash_partition(dealers, join_keys, num_partitions).distinct()
    matched = join_with_skew_handling(
        hash_partition(rules, join_keys, num_partitions),
        dealers,
        [*join_keys, PARTITION_ID],
    ).drop(_SOURCE_ID)
    rates = _adjust_and_deduplicate(matched, settings).drop(PARTITION_ID, "adjustment")
    # A dealer's rows are very similar, so sorting them together improves file and shuffle compression.
    rates = rates.sortWithinPartitions(DEALER, _CELL_ID)
    materialized = join_on(
        materialize(rates, "own-rates"), broadcast(cells), [_CELL_ID]
    )
    return _to_dealer_rates(materialized.drop(_CELL_ID, _SOURCE_ID))


def _number_cells(cells: DataFrame) -> DataFrame:
    """Add cell and source surrogate keys, materialized because they depend on row order."""
    cell_structs = collect_set(struct(*cells.drop(*_EXACT_MATCH_KEY).columns)).alias(
        "followers"
    )
    sources = cells.groupBy(*_EXACT_MATCH_KEY).agg(cell_structs)
    sources = sources.withColumn(_SOURCE_ID, monotonically_increasing_id())
    exploded = sources.select(*_EXACT_MATCH_KEY, _SOURCE_ID, inline("followers"))
    return materialize(
        exploded.withColumn(_CELL_ID, monotonically_increasing_id()), "own-cells"
    )


def _passthrough_columns(members: DataFrame) -> list[str]:
    return [name for name in members.columns if name not in schemas.ALLOCATIONS.names]


def _to_dealer_rates(rates: DataFrame) -> DataFrame:
    column_mapping = {"rule_correlation": CORRELATION, "first_month": BUSINESS_MONTH}
    return rates.drop(CORRELATION).withColumnsRenamed(column_mapping)


def union_recommendations(
    shared_rates: DataFrame, dealer_rates: DataFrame
) -> DataFrame:
    """Union shared and dealer-specific rates, flagging those that come from a fallback."""
    return _flag_fallbacks(
        shared_rates.unionByName(dealer_rates, allowMissingColumns=True)
    )


def _flag_fallbacks(rates: DataFrame) -> DataFrame:
    flag = when(col("tier") == EXACT_TIER, "No").otherwise("Yes")
    return rates.withColumn(USES_FALLBACK, flag)


def conform_recommendations(rows: DataFrame, settings: RunSettings) -> DataFrame:
    """Select the published recommendation columns and apply the configured segment column name."""
    published = rows.select(*schemas.DEALER_RECOMMENDATIONS.names)
    return published.withColumnRenamed(SEGMENT, settings.segment_column)
