"""Approximate nearest-neighbour search over dealers' accessory profiles, by cosine similarity.

An all-pairs comparison is quadratic. Instead, dealers are sorted by their nearest randomly
sampled pivot dealers (a permutation index, after Chavez, Figueroa and Navarro), which places
similar dealers close together. The ordering is split into equal-sized blocks, and each dealer's
top peers are selected within its block. Identical profiles simply span more blocks.

A single ordering misses peers across block boundaries, so orderings with new pivots are added
until recall on a sample of dealers, measured against an exact search, reaches the target.
If recall stalls, the block size is doubled, which guarantees that the search terminates.
"""

from __future__ import annotations

import itertools
import logging
import math
import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, expr, lit, xxhash64

from fitrate.learning.profiles import sparse_profiles
from fitrate.operators.large_groups import top_n_per_group, with_running_totals
from fitrate.sources import schemas
from fitrate.sources.scratch import LoopState, materialize
from fitrate.sources.small_tables import create_literal_table
from fitrate.terms import ACCESSORY, DEALER, RATE

logger = logging.getLogger(__name__)

# Pickle this module's helpers with the task closure so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PAIRS_SCHEMA = schemas.schema(
    dealer_number_latest=schemas.LONG,
    peer_dealer=schemas.LONG,
    similarity=schemas.DOUBLE,
)
_ORDERINGS_PER_PASS = 8
# A pass has stalled if it reduces the miss rate by less than this fraction.
_MIN_IMPROVEMENT = 0.25
_BATCH_SIZE = 1024
_MIN_PIVOTS, _MAX_PIVOTS = 32, 2048
_PIVOTS_PER_SORT_KEY = 4
_RECALL_SAMPLE_SIZE = 500


def _active_dimensions(rows: pa.Table) -> np.ndarray:
    return np.unique(pc.list_flatten(rows["indices"]).to_numpy())


def _unit_vectors(rows: pa.Table | pa.RecordBatch, dims: np.ndarray) -> np.ndarray:
    """L2-normalize the sparse profiles, then project them onto ``dims`` as a dense matrix."""
    row_ids = np.repeat(
        np.arange(rows.num_rows), pc.list_value_length(rows["indices"]).to_numpy()
    )
    indices, values = (
        pc.list_flatten(rows[name]).to_numpy() for name in ("indices", "values")
    )
    values = values / np.sqrt(np.bincount(row_ids, values**2))[row_ids]
    col_ids = dims.searchsorted(indices).clip(max=len(dims) - 1)
    in_dims = dims[col_ids] == indices
    vectors = np.zeros((rows.num_rows, len(dims)))
    vectors[row_ids[in_dims], col_ids[in_dims]] = values[in_dims]
    return vectors


def _split_into_batches(rows: pa.Table | pa.RecordBatch) -> list:
    return [
        rows.slice(start, _BATCH_SIZE) for start in range(0, rows.num_rows, _BATCH_SIZE)
    ]


def _find_nearest_pairs(
    queries: pa.Table, candidates: pa.Table | pa.RecordBatch, count: int
) -> pa.Table:
    """Return a superset of each query's top ``count`` candidate pairs, excluding self-matches."""
    batch_pairs = itertools.product(
        _split_into_batches(queries), _split_into_batches(candidates)
    )
    return pa.concat_tables(
        _find_nearest_pairs_in_batch(*pair, count) for pair in batch_pairs
    )


def _find_nearest_pairs_in_batch(
    queries: pa.Table, candidates: pa.Table, count: int
) -> pa.Table:
    query_ids = queries[DEALER].to_numpy()
    candidate_ids = candidates[DEALER].to_numpy()
    dims = _active_dimensions(queries)
    cosines = _unit_vectors(queries, dims) @ _unit_vectors(candidates, dims).T
    cosines[query_ids[:, None] == candidate_ids] = -np.inf
    k = min(count, len(candidate_ids))
    top_k = np.argpartition(cosines, -k, axis=1)[:, -k:]
    similarity = np.take_along_axis(cosines, top_k, axis=1).ravel()
    columns = [
        np.repeat(query_ids, k),
        candidate_ids[top_k].ravel(),
        similarity.clip(-1, 1),
    ]
    return pa.table(columns, names=_PAIRS_SCHEMA.names).filter(np.isfinite(similarity))


def _sample_profiles(
    profiles: DataFrame, num_dealers: int, size: int, seed: int
) -> pa.Table:
    """Collect a deterministic sample. Pre-filtering stops each task from sending ``size`` rows."""
    unit_hash = xxhash64(lit(seed), DEALER) / 2.0**64 + 0.5
    return (
        profiles.filter(unit_hash <= 2 * size / num_dealers)
        .orderBy(unit_hash)
        .limit(size)
        .toArrow()
    )


def _top_k_pairs(pairs_df: DataFrame, count: int) -> DataFrame:
    deduped_df = pairs_df.groupBy(DEALER, "peer_dealer").agg(
        F.max("similarity").alias("similarity")
    )
    top_df = top_n_per_group(
        deduped_df, [DEALER], [desc("similarity"), "peer_dealer"], count
    )
    return top_df.select(DEALER, "place", "peer_dealer", "similarity")


def _build_sort_keys(profiles: DataFrame, pivot_profiles: pa.Table) -> DataFrame:
    """Encode each dealer's nearest pivots, nearest first, as a ``sort_key`` per ``ordering``."""
    dims = _active_dimensions(pivot_profiles)
    pivot_vectors = _unit_vectors(pivot_profiles, dims)
    centroid = pivot_vectors.mean(axis=0)
    offsets = pivot_vectors - centroid
    directions = offsets / np.linalg.norm(offsets, axis=1, keepdims=True).clip(
        min=1e-12
    )
    pivot_sets = np.array_split(directions, min(_ORDERINGS_PER_PASS, len(directions)))

    def compute_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in itertools.chain.from_iterable(map(_split_into_batches, batches)):
            vectors = _unit_vectors(batch, dims) - centroid
            for ordering, pivots in enumerate(pivot_sets):
                nearest = np.argsort(-vectors @ pivots.T, axis=1)[
                    :, :_PIVOTS_PER_SORT_KEY
                ]
                key = np.ravel_multi_index(nearest.T, [len(pivots)] * nearest.shape[1])
                columns = [batch[DEALER], np.full(len(key), ordering), key]
                yield pa.record_batch(columns, names=[DEALER, "ordering", "sort_key"])

    return profiles.mapInArrow(
        compute_keys, f"{DEALER} long, ordering long, sort_key long"
    )


def _refine_peers(
    found: DataFrame, profiles: DataFrame, pivots: pa.Table, blocks: int, count: int
) -> DataFrame:
    """Merge ``found`` with candidates from blocking on ``pivots``, keeping the top peers."""
    keys_df = _build_sort_keys(profiles, pivots)
    ranked_df = with_running_totals(
        keys_df, ["ordering"], ["sort_key", DEALER], {"dealers": lit(1)}
    )
    block = expr(f"(running_dealers - 1) * {blocks} DIV total_dealers").alias("block")
    members_df = ranked_df.select(DEALER, "ordering", block).join(profiles, DEALER)
    pairs_df = members_df.groupBy("ordering", "block").applyInArrow(
        lambda dealers: _find_nearest_pairs(dealers, dealers, count), _PAIRS_SCHEMA
    )
    return _top_k_pairs(pairs_df.union(found.drop("place")), count)


def _find_exact_peers(queries: pa.Table, profiles: DataFrame, count: int) -> DataFrame:
    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _find_nearest_pairs(queries, batch, count).to_batches()

    return _top_k_pairs(profiles.mapInArrow(scan_partition, _PAIRS_SCHEMA), count)


def _recall_within_tolerance(
    found: DataFrame, exact_df: DataFrame, tolerance: float
) -> float:
    joined_df = found.join(
        exact_df.withColumnRenamed("similarity", "best"), [DEALER, "place"]
    )
    within_tolerance = col("similarity") >= col("best") - tolerance
    return joined_df.agg(avg(within_tolerance.cast("double"))).first()[0]


def find_nearest_peers(
    mean_rates_df: DataFrame,
    count: int,
    tolerance: float = 0.02,
    target_recall: float = 0.95,
    block_size: int = 1024,
) -> DataFrame:
    """Find each dealer's ``count`` nearest peers, with rank (``place``) and exact ``similarity``.

    Args:
        mean_rates_df: Mean rates per dealer and accessory. Dealers with only zeros are excluded.
        count: Number of peers to return per dealer, if that many exist.
        tolerance: Maximum similarity shortfall compared with the true peer at the same rank.
        target_recall: Minimum fraction of sampled rows that must be within the tolerance.
        block_size: Initial number of dealers compared with each other in a block.
    """
    if block_size < 2 * (count + 1):
        raise ValueError("block_size is too small to give every dealer its peers")
    sparse_df = sparse_profiles(
        mean_rates_df.filter(col(RATE) != 0), xxhash64(ACCESSORY), col(RATE)
    )
    profiles = materialize(sparse_df, "profiles")
    num_dealers = profiles.count()
    spark = mean_rates_df.sparkSession
    empty_df = _top_k_pairs(create_literal_table(spark, [], _PAIRS_SCHEMA), count)
    if num_dealers < 2:
        return empty_df

    recall_sample = _sample_profiles(profiles, num_dealers, _RECALL_SAMPLE_SIZE, seed=0)
    exact_df = materialize(
        _find_exact_peers(recall_sample, profiles, count), "exact-peers"
    )
    state = LoopState(empty_df, "peers")
    miss_rate = 1.0
    for seed in itertools.count(1):
        blocks = math.ceil(num_dealers / block_size)
        pivots_per_pass = (
            min(max(blocks, _MIN_PIVOTS), _MAX_PIVOTS) * _ORDERINGS_PER_PASS
        )
        pivots = _sample_profiles(profiles, num_dealers, pivots_per_pass, seed)
        state.advance(
            partial(_refine_peers, state.rows, profiles, pivots, blocks, count)
        )
        recall = _recall_within_tolerance(state.rows, exact_df, tolerance)
        logger.info(
            "%.1f%% of audited peers are close enough after pass %d", 100 * recall, seed
        )
        if recall >= target_recall or blocks == 1:
            return state.rows
        if 1 - recall > (1 - _MIN_IMPROVEMENT) * miss_rate:
            block_size *= 2
        miss_rate = 1 - recall
