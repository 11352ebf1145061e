"""Exact top-k search by inner product, with block-max pruning (Mallia, Suel and Tonellotto, 2024).

Each component of an integer vector is treated as a term. A shard's rows are ordered by similarity
and split into blocks, and each block stores the maximum and minimum weight of every term. Summing
these over a query's terms gives an upper bound on the score of every row in the block. Blocks are
scored through their forward index in descending order of that bound, until the next bound is below
the k-th best score. The same bound is used to prune whole shards; see ``vector_search``.

Pruning effectiveness depends on the data: most blocks are skipped for sparse or clustered vectors,
and almost none for dense, uniformly distributed ones. The result is exact either way.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass
from decimal import Decimal
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    format_string,
    least,
    lit,
    raise_error,
    sign,
    transform,
    when,
)

from fitrate.llm.arrays import Arrays
from fitrate.llm.vector_search import (
    COMPONENTS_PER_SHARD,
    Hits,
    ShardedVectors,
    build_shards,
    filter_finite_vectors,
    pad_columns,
)

_INITIAL_BLOCKS_PER_ROUND = 8
_QUERY_BATCH_SIZE = 32
# Intermediate scores are decimals clamped to this magnitude. Only returned scores must fit 64 bits.
_MAX_SCORE = 10**37

_to_python_ints = np.frompyfunc(int, 1, 1)


@dataclass(frozen=True)
class BlockMaxIndex:
    """The stored ``shards``, with the quantisation scale and block size used to build them."""

    shards: ShardedVectors
    scale: float
    block_size: int

    def search(self, queries: DataFrame, k: int = 5) -> DataFrame:
        """Return the top ``k`` rows per query as ``query_id``, ``rank``, ``vec_id``, ``score``.

        Ties are broken by the smaller id, and rows with the query's own id are excluded. Queries
        that would be invalid for indexing return no rows; queries with the same id share one
        ranking. Scores are exact for vectors of any length, and the job fails if a returned score
        overflows 64 bits.
        """
        hits_df = self.shards.search(
            _quantise(queries, self.scale), _InnerProductSearch(k, self.block_size)
        )
        overflow_message = format_string(
            "the score of %d for %d exceeds 64 bits", "vec_id", "query_id"
        )
        score = coalesce((-col("cost")).try_cast("long"), raise_error(overflow_message))
        return hits_df.withColumn("score", score).drop("cost")


@dataclass(frozen=True)
class _InnerProductSearch:
    """Search strategy that uses the negated inner product as its cost."""

    k: int
    block_size: int
    cost_type: str = "decimal(38, 0)"

    def least_costs(
        self, queries: np.ndarray, minima: np.ndarray, maxima: np.ndarray
    ) -> np.ndarray:
        tolerance = 1e-9 * np.abs(queries) @ np.maximum(-minima, maxima).T
        return np.minimum(
            -_score_upper_bounds(queries, minima.T, maxima.T) - tolerance,
            float(_MAX_SCORE),
        )

    def in_shard(
        self,
        shard: Arrays,
        query_ids: np.ndarray,
        queries: np.ndarray,
        max_costs: np.ndarray,
    ) -> Hits:
        dimension = shard["vectors"].shape[1]
        queries, results = pad_columns(queries, dimension)[:, :dimension], []
        min_scores = np.where(max_costs < float(_MAX_SCORE), -max_costs, -np.inf)
        for start in range(0, len(query_ids), _QUERY_BATCH_SIZE):
            batch = (
                values[start : start + _QUERY_BATCH_SIZE]
                for values in (queries, query_ids, min_scores)
            )
            hits, _ = search_top_k(shard, self.block_size, *batch, self.k)
            results.append(hits._replace(askers=start + hits.askers))
        query_indices, vec_ids, costs = map(np.concatenate, zip(*results))
        clamped_costs = [
            Decimal(max(min(int(cost), _MAX_SCORE), -_MAX_SCORE)) for cost in costs
        ]
        return Hits(
            query_indices, vec_ids, pa.array(clamped_costs, pa.decimal128(38, 0))
        )


def build_block_max_index(
    vectors: DataFrame,
    scale: float = 256.0,
    block_size: int = 8,
    components_per_shard: int = COMPONENTS_PER_SHARD,
) -> BlockMaxIndex:
    """Index ``vec_id`` and ``embedding``, quantising each component to ``floor(scale * x)``.

    Rows are dropped if their id is null, or if their vector is null or contains a null, NaN or
    infinity. Duplicate rows are indexed once, and shorter vectors are zero-padded.
    """
    if block_size < 1:
        raise ValueError("block_size must be positive")
    index_fn = partial(block_bounds, block_size=block_size)
    shards = build_shards(_quantise(vectors, scale), index_fn, components_per_shard)
    return BlockMaxIndex(shards, scale, block_size)


def block_bounds(vectors: np.ndarray, block_size: int) -> Arrays:
    """Return the maximum and minimum weight of each term in each block, one row per term."""
    starts = np.arange(0, len(vectors), block_size)
    return {
        "greatest": np.maximum.reduceat(vectors, starts).T.copy(),
        "least": np.minimum.reduceat(vectors, starts).T.copy(),
    }


def search_top_k(
    shard: Arrays,
    block_size: int,
    queries: np.ndarray,
    query_ids: np.ndarray,
    min_scores: np.ndarray,
    k: int,
) -> tuple[Hits, int]:
    """Return each query's top ``k`` hits that meet ``min_scores``, and the number of blocks scored.

    In each round every query selects its next blocks, and all selected blocks are scored for the
    whole query batch with one matrix product. Rounds grow in size, which takes far fewer calls
    than scoring one block at a time.
    """
    ids = shard["ids"]
    minima = shard["least"]
    maxima = shard["greatest"]
    with np.errstate(over="ignore"):
        max_abs_score = (
            np.abs(queries) @ np.maximum(-minima, maxima).max(axis=1)
        ).max()
    # Integers below 2**53 are exact as doubles; beyond that, fall back to Python ints.
    to_exact = np.asarray if max_abs_score < 2**53 else _to_python_ints
    queries = to_exact(queries)
    bounds = _score_upper_bounds(queries, to_exact(minima), to_exact(maxima))
    block_order = np.argsort(-bounds, axis=1)
    is_scored = np.zeros(bounds.shape[1], bool)

    top_scores = np.repeat(min_scores.astype(bounds.dtype)[:, None], k, axis=1)
    candidates = [(query_ids[:0], ids[:0], bounds[0, :0])]
    offset = 0
    while offset < len(is_scored):
        next_blocks = block_order[
            :, offset : max(4 * offset, _INITIAL_BLOCKS_PER_ROUND)
        ]
        offset += next_blocks.shape[1]
        blocks = np.unique(
            next_blocks[
                np.take_along_axis(bounds, next_blocks, axis=1) >= top_scores[:, :1]
            ]
        )
        if not len(blocks):
            break
        rows = (
            blocks[~is_scored[blocks], None] * block_size + np.arange(block_size)
        ).ravel()
        rows, is_scored[blocks] = rows[rows < len(ids)], True
        scores = queries @ to_exact(shard["vectors"][rows]).T
        not_self = ids[rows] != query_ids[:, None]
        top_scores = np.partition(
            np.hstack([top_scores, np.where(not_self, scores, -np.inf)]), -k
        )[:, -k:]
        query_indices, positions = np.nonzero(not_self & (scores >= top_scores[:, :1]))
        candidates.append(
            (query_indices, ids[rows[positions]], -scores[query_indices, positions])
        )

    query_indices, vec_ids, costs = map(np.concatenate, zip(*candidates))
    order = np.lexsort(
        (vec_ids, np.unique(costs, return_inverse=True)[1], query_indices)
    )
    top_k = order[
        np.arange(len(order)) - query_indices[order].searchsorted(query_indices[order])
        < k
    ]
    return Hits(query_indices[top_k], vec_ids[top_k], costs[top_k]), int(
        is_scored.sum()
    )


def _score_upper_bounds(
    queries: np.ndarray, minima: np.ndarray, maxima: np.ndarray
) -> np.ndarray:
    return np.maximum(queries, 0) @ maxima + np.minimum(queries, 0) @ minima


def _quantise(vectors: DataFrame, scale: float) -> DataFrame:
    """Quantise components to integers, stored as doubles to allow values beyond 64 bits."""

    def quantise_component(x: Column) -> Column:
        clamped = sign(x) * least(F.abs(x * scale), lit(sys.float_info.max))
        return when(F.abs(x * scale) < 2.0**53, floor(x * scale)).otherwise(clamped)

    return filter_finite_vectors(vectors).withColumn(
        "embedding", transform("embedding", quantise_component)
    )
