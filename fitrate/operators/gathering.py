"""Assign each pool to a partition for the roll-up.

An *area* is a (unit, district) pair. All pools in an area share a partition, so each dealer can be
shuffled as a single row and given its cell's rates afterwards. Only large areas are split across
multiple partitions, by pool key.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, pmod, when, xxhash64

from fitrate.operators.districts import COARSEST_POOL_KEY, with_pool_hash
from fitrate.operators.hot_keys import split_skewed_groups
from fitrate.operators.large_groups import get_skew_threshold
from fitrate.operators.tasks import (
    repartition_by_id,
    get_partition_count,
    get_target_partition_rows,
)
from fitrate.operators.units import Unit
from fitrate.sources import schemas
from fitrate.sources.small_tables import broadcast_settings, create_literal_table
from fitrate.terms import DISTRICT_KEY, UNIT_KEY

_AREA_HASH = f"xxhash64({', '.join((*UNIT_KEY, *DISTRICT_KEY))})"
_UNIT_PARTITIONS_SCHEMA = schemas.schema(
    *schemas.RUN_MANIFEST, _first_task=schemas.INT, _tasks=schemas.INT
)


@dataclass(frozen=True)
class PoolLayout:
    """Pool and area size statistics that determine how rules are partitioned.

    Attributes:
        sizes: Any DataFrame whose ``count`` column sums to each pool's approximate rule count.
        rows: Estimated total number of rules.
        large_areas: Hashes of the areas that exceed the skew threshold; at most two per partition.
        has_crowded_pool: Whether any single pool exceeds the skew threshold.
        unit_rows: Row count per unit. If set, only these units are kept, each in as few partitions as
            possible, so the result can be written by unit in few files without another shuffle.
        on_arrival: Transformation applied to the rules after the shuffle.
    """

    sizes: DataFrame
    rows: float
    large_areas: Sequence[int]
    has_crowded_pool: bool
    unit_rows: Mapping[Unit, int] | None = None
    on_arrival: Callable[[DataFrame], DataFrame] = lambda rules: rules

    @classmethod
    def of(cls, sizes: DataFrame) -> PoolLayout:
        """Compute pool and area statistics from ``sizes`` in a single job."""
        skew_threshold = get_skew_threshold(sizes)
        total_count = F.sum("count").alias("count")
        pool_sizes = sizes.groupBy(*COARSEST_POOL_KEY).agg(total_count)
        by_area = pool_sizes.groupBy(expr(_AREA_HASH).alias("area"))
        area_sizes = by_area.agg(total_count, F.max("count").alias("pool"))
        large_area_hash = when(col("count") > skew_threshold, col("area")).alias(
            "large"
        )
        stats = (
            area_sizes.groupBy(large_area_hash)
            .agg(total_count, F.max("pool").alias("pool"))
            .collect()
        )
        return cls(
            sizes,
            rows=sum(row["count"] for row in stats),
            large_areas=[row.large for row in stats if row.large is not None],
            has_crowded_pool=any(row.pool > skew_threshold for row in stats),
        )

    @property
    def in_large_area(self) -> Column:
        """Whether a row is in a large area, and is therefore partitioned by pool instead of by area."""
        hash_literals = ", ".join(f"{area_hash}L" for area_hash in self.large_areas)
        return expr(f"{_AREA_HASH} IN ({hash_literals})" if hash_literals else "false")

    def split(self, rules: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Split rules into non-skewed pools and any skewed pools, which occur only in large areas."""
        if not self.has_crowded_pool:
            return rules, None
        return split_skewed_groups(
            rules, COARSEST_POOL_KEY, self.sizes.filter(self.in_large_area)
        )

    def gather(self, rules: DataFrame, fanout: int = 1) -> DataFrame:
        """Co-locate each pool's rules, sizing partitions for ``fanout`` copies of each rule."""
        key_hash = when(self.in_large_area, xxhash64(*COARSEST_POOL_KEY)).otherwise(
            expr(_AREA_HASH)
        )
        if self.unit_rows is None:
            num_partitions = get_partition_count(rules, self.rows * fanout)
            partitioned = repartition_by_id(
                rules, pmod(key_hash, num_partitions), num_partitions
            )
        else:
            unit_sizes = {
                unit: row_count * fanout for unit, row_count in self.unit_rows.items()
            }
            partitioned = _repartition_by_unit(rules, key_hash, unit_sizes)
        return with_pool_hash(self.on_arrival(partitioned))


def _repartition_by_unit(
    rules: DataFrame, key_hash: Column, unit_sizes: Mapping[Unit, int]
) -> DataFrame:
    """Give each large unit several dedicated partitions and bin-pack small units into shared ones."""
    total_rows = sum(unit_sizes.values())
    target_rows = get_target_partition_rows(rules)
    rows_per_partition = total_rows / get_partition_count(rules, total_rows)
    assignments = []
    num_partitions = 0
    remaining_capacity = -1.0
    for unit, size in sorted(unit_sizes.items(), key=lambda item: -item[1]):
        unit_partitions = max(math.ceil(size / target_rows), 1)
        if size > remaining_capacity:
            num_partitions = num_partitions + unit_partitions
            remaining_capacity = rows_per_partition
        remaining_capacity -= size
        assignments.append((*unit, num_partitions - unit_partitions, unit_partitions))
    lookup = broadcast_settings(
        create_literal_table(rules.sparkSession, assignments, _UNIT_PARTITIONS_SCHEMA)
    )
    partition_id = col("_first_task") + pmod(key_hash, "_tasks")
    partitioned = repartition_by_id(
        rules.join(lookup, list(UNIT_KEY)), partition_id, max(num_partitions, 1)
    )
    return partitioned.drop("_first_task", "_tasks")
