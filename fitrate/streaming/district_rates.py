"""Incrementally update sales-weighted district rates from a stream of dealer rules."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from fitrate.operators import districts
from fitrate.operators.districts import (
    DISTRICT_GROUP_KEY,
    POOL_PARTITION_COLUMNS,
    POOL_HASH,
    TOTALS_SCHEMA,
    with_pool_hash,
)
from fitrate.operators.gathering import PoolLayout
from fitrate.operators.hot_keys import join_with_skew_handling
from fitrate.operators.joins import join_on
from fitrate.operators.lookups import estimate_pool_sizes
from fitrate.operators.screening import filter_rules_to_pool
from fitrate.operators.tasks import (
    PARTITION_ID,
    get_partition_count,
    get_copartition_keys,
)
from fitrate.operators.units import Unit, is_in_units, collect_distinct_units
from fitrate.plans.rollup_job import enrich_and_screen_rules
from fitrate.sources import schemas
from fitrate.sources.inputs import Inputs
from fitrate.sources.scratch import materialize
from fitrate.sources.versioned import VERSION, VersionedTable
from fitrate.streaming.job import StreamJob, append_batch_idempotently
from fitrate.terms import (
    ACCESSORY,
    CELL_KEY,
    DEALER,
    DISTRICT_KEY,
    GROUP_WEIGHT,
    PRODUCT_KEY,
    RATE,
    WEIGHT,
)

# Above this ratio of stored rows to batch rows, it is cheaper to prefilter with a semi join.
_SMALL_BATCH_RATIO = 10

_GROUP_FIELDS = [schemas.RECOMMENDATIONS[name] for name in DISTRICT_GROUP_KEY]
_RATE_COUNTS_SCHEMA = schemas.schema(
    *_GROUP_FIELDS,
    rec_retail_installation_rate=schemas.DOUBLE,
    copies=schemas.LONG,
    quantity_retail_grain=schemas.LONG,
    never_sold=schemas.BOOLEAN,
)
_RATES_SCHEMA = schemas.schema(
    *_GROUP_FIELDS,
    *TOTALS_SCHEMA,
    rec_retail_installation_rate=schemas.DOUBLE,
    below_threshold=schemas.BOOLEAN,
)


class DistrictRateStream(StreamJob):
    """Maintains one rate per district group. ``inputs`` provides sales history and geography.

    Each rate is stored with its group's exact running totals, which each batch increments, so
    earlier batches add no recomputation cost.

    A group with no sales uses its median rate, which cannot be derived from totals, so each batch
    also stores a count per rate. Counts for groups that have never sold go in a separate
    partition. The rest are read only if returns cancel out all of a group's sales.
    """

    stateful = False

    def __init__(self, inputs: Inputs, threshold: float, root: str) -> None:
        super().__init__(inputs.spark, root)
        self.inputs = inputs
        self.threshold = threshold
        self._tallies = VersionedTable(
            self.spark,
            f"{root}/tallies",
            _RATE_COUNTS_SCHEMA,
            partition_by=["never_sold"],
            rebalance=False,
        )
        self._rates = VersionedTable(
            self.spark,
            f"{root}/rates",
            _RATES_SCHEMA,
            key=DISTRICT_GROUP_KEY,
            sort_by=DISTRICT_GROUP_KEY,
        )

    def changes(self, stream: DataFrame) -> DataFrame:
        return stream.select(*CELL_KEY, DEALER, ACCESSORY, RATE)

    def store(self, changes: DataFrame, batch_id: int) -> None:
        if self._rates.has_batch(batch_id):
            return
        units = collect_distinct_units(changes)
        # Join per micro-batch, because Spark would not split a skewed dealer key in the stream.
        pooled_rules = filter_rules_to_pool(
            enrich_and_screen_rules(changes, self.inputs.only(units), self.threshold)
        )
        layout = PoolLayout.of(
            estimate_pool_sizes(changes, self.inputs["dealer_geography"])
        )
        rate_counts = materialize(
            _count_rates_by_group(pooled_rules, layout), "tallies"
        )
        totals = materialize(
            self._totals_with(rate_counts, units, layout), "group-totals"
        )

        never_sold_groups = totals.filter(
            f"{GROUP_WEIGHT} = 0 AND heaviest = 0"
        ).select(*DISTRICT_GROUP_KEY)
        flags = never_sold_groups.withColumn("never_sold", lit(True))
        # A non-zero weight implies that the group has sales, so those rows can skip the join.
        is_zero_weight = col(WEIGHT) == 0
        flagged = join_with_skew_handling(
            rate_counts.filter(is_zero_weight), flags, DISTRICT_GROUP_KEY, "left"
        )
        flagged = flagged.unionByName(
            rate_counts.filter(~is_zero_weight), allowMissingColumns=True
        )
        append_batch_idempotently(
            self._tallies, flagged.fillna(False, "never_sold"), batch_id
        )

        def read_rate_counts(max_weight: int) -> DataFrame:
            stored_counts = self._tallies.read().filter(is_in_units(units))
            return stored_counts if max_weight else stored_counts.filter("never_sold")

        rates = districts.with_group_rates(
            totals, DISTRICT_GROUP_KEY, read_rate_counts, col("copies")
        )
        append_batch_idempotently(
            self._rates, districts.flag_below_threshold(rates, self.threshold), batch_id
        )

    def read(self) -> DataFrame:
        output_columns = "rule_rows", GROUP_WEIGHT, RATE, "below_threshold"
        stored = self._rates.read_versions(self._rates.versions())
        repartitioned = stored.repartition(
            get_partition_count(stored, stored.count()), *PRODUCT_KEY, *DISTRICT_KEY
        )
        return self._rates.newest(repartitioned).select(
            *DISTRICT_GROUP_KEY, *output_columns
        )

    def _totals_with(
        self, rate_counts: DataFrame, units: list[Unit], layout: PoolLayout
    ) -> DataFrame:
        """Add a batch's ``rate_counts`` to the stored totals and return the affected groups."""
        stored = self._rates.read_versions(self._rates.versions()).filter(
            is_in_units(units)
        )
        new_row_count = rate_counts.count()
        stored_row_count = stored.count()
        if new_row_count * _SMALL_BATCH_RATIO < stored_row_count:
            batch_groups = rate_counts.select(*DISTRICT_GROUP_KEY).distinct()
            stored = join_on(stored, batch_groups, DISTRICT_GROUP_KEY, "left_semi")

        batch_totals = districts.to_partial_totals(
            rate_counts, DISTRICT_GROUP_KEY, col("copies")
        )
        batch_totals, skewed = layout.split(batch_totals)
        if skewed is not None:
            batch_totals = batch_totals.unionByName(
                districts.merge_totals(skewed, DISTRICT_GROUP_KEY)
            )
        stored_totals = stored.select(*batch_totals.columns, VERSION)
        combined = batch_totals.unionByName(stored_totals, allowMissingColumns=True)
        repartitioned = replace(layout, rows=new_row_count + stored_row_count).gather(
            combined
        )

        window = Window.partitionBy(*POOL_PARTITION_COLUMNS, *DISTRICT_GROUP_KEY)
        is_new = col(VERSION).isNull()
        is_latest = col(VERSION) == F.max(VERSION).over(window)
        should_merge = is_new | (is_latest & F.max(is_new).over(window))
        to_merge = repartitioned.withColumn("counts", should_merge).filter("counts")
        return districts.merge_totals(
            to_merge, (*DISTRICT_GROUP_KEY, PARTITION_ID)
        ).drop(PARTITION_ID)


def _count_rates_by_group(pooled_rules: DataFrame, layout: PoolLayout) -> DataFrame:
    """Count the occurrences of each rate per group. Sorting the counts improves compression."""

    def count_rates(rules: DataFrame) -> DataFrame:
        grouped = rules.groupBy(*DISTRICT_GROUP_KEY, RATE, *get_copartition_keys(rules))
        return grouped.agg(
            count("*").alias("copies"), F.sum(WEIGHT).alias(WEIGHT)
        ).drop(PARTITION_ID)

    non_skewed, skewed = layout.split(pooled_rules)
    rate_counts = with_pool_hash(
        count_rates(layout.gather(non_skewed))
    ).sortWithinPartitions(POOL_HASH)
    rate_counts = rate_counts.drop(POOL_HASH)
    return (
        rate_counts if skewed is None else rate_counts.unionByName(count_rates(skewed))
    )
