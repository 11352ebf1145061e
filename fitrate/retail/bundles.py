"""Frequent itemset mining: accessories often installed together, as candidates for packages."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    array_join,
    col,
    collect_list,
    count,
    flatten,
    posexplode,
    size,
    sort_array,
)

from fitrate.sources.scratch import LoopState, materialize
from fitrate.terms import SERIES


def _extend_bundles(occurrences: DataFrame) -> DataFrame:
    """Extend each bundle occurrence by one code, emitting a row per later code on the vehicle."""
    exploded = occurrences.select("*", posexplode("later").alias("position", "code"))
    return exploded.select(
        SERIES,
        "vehicles",
        array_append("codes", col("code")).alias("codes"),
        F.slice("later", col("position") + 2, size("later")).alias("later"),
    )


def find_frequent_bundles(
    vehicles: DataFrame, min_vehicles: int, inverse_min_support: int
) -> DataFrame:
    """Find the accessory bundles that meet the minimum count and support within each series.

    A bundle must appear on at least ``min_vehicles`` vehicles and on at least
    ``1 / inverse_min_support`` of the series' vehicles.

    Bundles are extended by one code per iteration (Agrawal and Srikant's Apriori principle).
    Infrequent codes are pruned first. Only frequent bundles are extended, and only with codes on
    the same vehicle, which avoids enumerating every subset of a long accessory list. Each
    iteration reads the materialized output of the previous one.
    """
    vehicle_count = col("vehicles")
    vehicle_sum = F.sum("vehicles").alias("vehicles")
    empty_bundle = array().cast("array<string>").alias("codes")
    baskets = vehicles.groupBy(SERIES, empty_bundle, sort_array("codes").alias("later"))
    occurrences = LoopState(baskets.agg(count("*").alias("vehicles")), "baskets")
    totals = materialize(
        occurrences.rows.groupBy(SERIES).agg(vehicle_sum.alias("total")), "totals"
    )

    def find_frequent_extensions() -> DataFrame:
        counts = (
            _extend_bundles(occurrences.rows)
            .groupBy(SERIES, "codes")
            .agg(vehicle_sum)
            .join(totals, SERIES)
        )
        frequent = counts.filter(
            (vehicle_count >= min_vehicles)
            & (vehicle_count * inverse_min_support >= col("total"))
        )
        return materialize(frequent, "bundles")

    frequent_by_size = [find_frequent_extensions()]
    frequent_codes = (
        frequent_by_size[0]
        .groupBy(SERIES)
        .agg(flatten(collect_list("codes")).alias("common"))
    )
    pruned = occurrences.rows.join(frequent_codes, SERIES)
    pruned = pruned.groupBy(
        SERIES, "codes", array_intersect("later", "common").alias("later")
    )
    frontier = _extend_bundles(pruned.agg(vehicle_sum))
    while not frequent_by_size[-1].isEmpty():
        occurrences.advance(frontier.filter(size("later") > 0))
        frequent_by_size.append(find_frequent_extensions())
        frontier = _extend_bundles(occurrences.rows).join(
            frequent_by_size[-1], [SERIES, "codes"], "left_semi"
        )

    bundles = reduce(DataFrame.union, frequent_by_size).filter(size("codes") > 1)
    return bundles.select(
        SERIES,
        array_join("codes", "+").alias("bundle"),
        size("codes").alias("bundle_size"),
        vehicle_count,
        (vehicle_count / col("total")).alias("support"),
    )
