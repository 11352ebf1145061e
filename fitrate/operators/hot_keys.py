"""Skew-resistant lookup joins that salt hot keys.

Broadcast joins need no skew handling. For other joins, hot keys are detected by sampling. Their rows
are salted across several partitions, and the matching lookup rows are replicated for each salt. This
works with any session configuration, and also when a key's rows are concentrated in one input file,
which adaptive query execution cannot split.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from fitrate.operators.joins import join_on
from fitrate.operators.large_groups import get_skew_threshold, sample_for_size_estimates
from fitrate.operators.tasks import PARTITION_ID, get_copartition_keys
from fitrate.settings import require_one_of
from fitrate.sources.scratch import materialize
from fitrate.sources.small_tables import (
    estimate_size_bytes,
    has_broadcast_hint,
    is_broadcastable,
)
from fitrate.terms import MODEL

# Use several salts per partition to balance the load when salts hash to the same partition.
_SALTS_PER_PARTITION = 4
# Replicated lookup rows would appear as duplicates in any join that keeps unmatched lookup rows.
_SALTABLE_JOINS = ("inner", "left", "left_semi", "left_anti")


def join_with_skew_handling(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    null_safe: Collection[str] = (MODEL,),
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti :func:`join_on`, salting the hot keys in ``rows``.

    If ``rows`` is expensive to compute, pass a cheaper DataFrame with similar key counts as
    ``sized_like`` to sample instead. Regardless of session configuration, explicitly partitioned
    rows are not reshuffled if the lookup is broadcastable, or if it is co-partitioned and
    ``PARTITION_ID`` is a join key.
    """
    if PARTITION_ID in keys:
        return _join_salted(rows, lookup.hint("shuffle_hash"), keys, how, null_safe, {})
    if get_copartition_keys(rows) and is_broadcastable(lookup):
        return _join_salted(rows, broadcast(lookup), keys, how, null_safe, {})
    sample_source = rows if sized_like is None else sized_like
    salt_counts = hot_keys(sample_source, keys) if _may_cause_skew(rows, lookup) else {}
    return _join_salted(rows, lookup, keys, how, null_safe, salt_counts)


def filter_to_groups(
    rows: DataFrame, groups: DataFrame, keys: Sequence[str], size: str
) -> DataFrame:
    """Semi-join ``rows`` to materialized ``groups``, using their ``size`` column to avoid sampling."""
    salt_counts = _compute_group_salt_counts(rows, groups, keys, size)
    return _join_salted(
        rows, groups.select(*keys), keys, "left_semi", (MODEL,), salt_counts
    )


def split_skewed_groups(
    rows: DataFrame, keys: Sequence[str], sizes: DataFrame | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into those of groups that fit one task and those of crowded groups.

    The second part is ``None`` if no group is crowded. Sizes are only estimated, so callers must
    give a group the same result in either part. If ``rows`` are costly to compute, pass ``sizes``:
    any table whose ``count`` adds up to about each group's rows.
    """
    counts = sample_for_size_estimates(rows) if sizes is None else sizes
    group_sizes = counts.groupBy(*keys).agg(F.sum("count").alias("count"))
    skewed_groups = group_sizes.filter(col("count") > get_skew_threshold(rows))
    if skewed_groups.isEmpty():
        return rows, None
    skewed_groups = materialize(skewed_groups, "crowded")
    salt_counts = _compute_group_salt_counts(rows, skewed_groups, keys, "count")

    def join_skewed_groups(how: str) -> DataFrame:
        return _join_salted(
            rows, skewed_groups.select(*keys), keys, how, keys, salt_counts
        )

    return join_skewed_groups("left_anti"), join_skewed_groups("left_semi")


def hot_keys(rows: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Return a mapping from each hot key's hash to the number of salts it needs.

    The result is capped at the shuffle partition count, since any further key holds less than an
    average partition's rows. Hash collisions are harmless: the colliding key is just salted too.
    """
    sampled = sample_for_size_estimates(rows.select(_key_hash(keys).alias("key")))
    return _compute_salt_counts(
        sampled.groupBy("key").agg(F.sum("count").alias("size"))
    )


def _compute_group_salt_counts(
    rows: DataFrame, groups: DataFrame, keys: Sequence[str], size: str
) -> dict[int, int]:
    if not _may_cause_skew(rows, groups.select(*keys)):
        return {}
    return _compute_salt_counts(
        groups.select(_key_hash(keys), size).toDF("key", "size")
    )


def _join_salted(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    null_safe: Collection[str],
    salt_counts: Mapping[int, int],
) -> DataFrame:
    require_one_of(how, _SALTABLE_JOINS, "kind of join")
    if not salt_counts:
        return join_on(rows, lookup, keys, how, null_safe)

    salt_col = "_salt"
    while salt_col in map(str.lower, (*rows.columns, *lookup.columns)):
        salt_col = f"_{salt_col}"
    num_salts = _salt_count(keys, salt_counts)
    # Salts must be deterministic across task retries, regardless of row order. Hashing the partition ID
    # also spreads identical rows, so no task receives many more duplicates than an input partition held.
    hashable_cols = [
        _quoted_col(name) for name, dtype in rows.dtypes if "map<" not in dtype
    ]
    salted = rows.withColumn(
        salt_col, pmod(F.hash(spark_partition_id(), *hashable_cols), num_salts)
    )
    replicated_lookup = lookup.withColumn(
        salt_col, explode(sequence(lit(0), num_salts - 1))
    )
    return join_on(salted, replicated_lookup, [*keys, salt_col], how, null_safe).drop(
        salt_col
    )


def _compute_salt_counts(key_sizes: DataFrame) -> dict[int, int]:
    skew_threshold = max(get_skew_threshold(key_sizes), 1)
    num_partitions = (
        key_sizes.sparkSession._jsparkSession.sessionState()
        .conf()
        .numShufflePartitions()
    )
    top_keys = (
        key_sizes.filter(col("size") > skew_threshold)
        .orderBy(desc("size"))
        .limit(num_partitions)
    )
    return {
        key: _SALTS_PER_PARTITION
        * min(2 ** math.ceil(math.log2(size / skew_threshold)), num_partitions)
        for key, size in top_keys.collect()
    }


def _may_cause_skew(rows: DataFrame, lookup: DataFrame) -> bool:
    if rows.isStreaming or has_broadcast_hint(lookup):
        return False
    sql_conf = lookup.sparkSession._jsparkSession.sessionState().conf()
    return estimate_size_bytes(lookup) > sql_conf.autoBroadcastJoinThreshold()


def _key_hash(keys: Sequence[str]) -> Column:
    # Cast to string so both sides produce the same hash even if one uses a narrower key type.
    return xxhash64(*(_quoted_col(key).cast("string") for key in keys))


def _salt_count(keys: Sequence[str], salt_counts: Mapping[int, int]) -> Column:
    def has_salt_count(count: int) -> Column:
        return _key_hash(keys).isin(
            [key for key in salt_counts if salt_counts[key] == count]
        )

    distinct_counts = sorted(set(salt_counts.values()))
    return coalesce(
        *(when(has_salt_count(count), count) for count in distinct_counts), lit(1)
    )


def _quoted_col(name: str) -> Column:
    return col(f"`{name.replace('`', '``')}`")
