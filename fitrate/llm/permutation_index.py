"""Approximate nearest neighbour search with a permutation index (Amato and Savino, 2008).

Each vector is represented by the ranked list of its nearest pivots. Each pivot has an inverted file
(posting list) of the vectors that reference it, along with its rank in their lists. A query reads
the posting lists of its own nearest pivots to compute its Spearman footrule distance to every
vector, then reranks candidates in that order by exact distance. Each round doubles the number of
reranked rows, until a round brings no improvement. The number of candidates is therefore adaptive:
dense clusters take more rounds.

The index is partitioned into shards of similar vectors, and a query scans only the shards that may
contain a neighbour; see ``vector_search``.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, exists

from fitrate.llm.arrays import Arrays, lengths_to_offsets, ranges
from fitrate.llm.vector_search import (
    COMPONENTS_PER_SHARD,
    Hits,
    ShardedVectors,
    build_shards,
    filter_finite_vectors,
    pad_columns,
)

_BATCH_SIZE = 1024
_MIN_RERANKED_PER_RESULT = 8


@dataclass(frozen=True)
class PermutationIndex:
    """A sharded index that represents each vector by its ``prefix`` nearest pivots."""

    prefix: int
    shards: ShardedVectors

    def search(
        self, queries: DataFrame, k: int = 10, first_share: float = 0.02
    ) -> DataFrame:
        """Return each query's approximate top ``k``: ``query_id``, ``rank``, ``vec_id``, ``score``.

        The score is the exact Euclidean distance. Ties are broken by the smaller id, and rows with
        the query's own id are excluded. ``first_share`` is the fraction of a shard reranked in the
        first round, so 1 makes the search exact. Queries that are not valid for indexing return no
        rows, and queries with the same id share one result list.
        """
        strategy = _EuclideanSearch(k, self.prefix, first_share)
        results_df = self.shards.search(_nonzero_vectors(queries), strategy)
        return results_df.withColumnRenamed("cost", "score")

    def recall(
        self, queries: DataFrame, k: int = 10, first_share: float = 0.02
    ) -> float:
        """Return recall@k: the fraction of the exact nearest neighbours that ``search`` finds."""
        approx_df = self.search(queries, k, first_share).select(
            "query_id", "vec_id", "rank"
        )
        exact_df = self.search(queries, k, first_share=1.0).select("query_id", "vec_id")
        is_hit = col("rank").isNotNull().cast("int")
        hit_rate = (
            exact_df.join(approx_df, ["query_id", "vec_id"], "left")
            .agg(avg(is_hit))
            .first()[0]
        )
        return 1.0 if hit_rate is None else hit_rate


@dataclass(frozen=True)
class _EuclideanSearch:
    """Search strategy that uses Euclidean distance as the cost."""

    k: int
    prefix: int
    first_share: float
    cost_type: str = "double"

    def least_costs(
        self, queries: np.ndarray, mins: np.ndarray, maxs: np.ndarray
    ) -> np.ndarray:
        box_offsets = (
            queries - queries.clip(low, high) for low, high in zip(mins, maxs)
        )
        return np.column_stack(
            [np.linalg.norm(offsets, axis=1) for offsets in box_offsets]
        )

    def in_shard(
        self,
        shard: Arrays,
        query_ids: np.ndarray,
        queries: np.ndarray,
        thresholds: np.ndarray,
    ) -> Hits:
        vectors = pad_columns(shard["vectors"], queries.shape[1])
        queries = pad_columns(queries, vectors.shape[1])
        requested_size = math.ceil(self.first_share * len(vectors))
        initial_size = max(requested_size, _MIN_RERANKED_PER_RESULT * self.k)
        hits = []
        pivot_lists = nearest_pivots(queries, vectors[shard["pivots"]], self.prefix)
        for query_index, query_pivots in enumerate(pivot_lists):
            order = np.argsort(footrule_distances(shard, query_pivots), kind="stable")
            candidates = order[shard["ids"][order] != query_ids[query_index]]
            query = queries[query_index]
            top_ids, distances = _rerank(
                query, shard["ids"], vectors, candidates, initial_size, self.k
            )
            in_range = distances <= thresholds[query_index]
            hits.append(
                (
                    np.full(in_range.sum(), query_index),
                    top_ids[in_range],
                    distances[in_range],
                )
            )
        return Hits(*map(np.concatenate, zip(*hits)))


def build_permutation_index(
    vectors: DataFrame,
    pivots: int = 1024,
    prefix: int = 128,
    seed: int = 0,
    components_per_shard: int = COMPONENTS_PER_SHARD,
) -> PermutationIndex:
    """Build a permutation index over the ``vec_id`` and ``embedding`` columns.

    Each shard has its own ``pivots``, so they can distinguish its rows even when these are very
    similar. Pivots are selected by farthest point sampling from a seeded sample of twice that size.

    Rows with a null id are dropped, as are vectors that are null, all zero, or contain a null, NaN
    or infinity. Duplicate rows are indexed once, and shorter vectors are zero-padded.
    """
    if not 0 < prefix <= pivots:
        raise ValueError("prefix must be between 1 and the number of pivots")

    def index_shard(matrix: np.ndarray) -> Arrays:
        sample = np.random.default_rng(seed).permutation(len(matrix))[: 2 * pivots]
        pivot_rows = sample[_farthest_point_sample(matrix[sample], pivots)]
        inverted_files = build_inverted_files(
            nearest_pivots(matrix, matrix[pivot_rows], prefix), len(pivot_rows)
        )
        return {"pivots": pivot_rows, **inverted_files}

    shards = build_shards(_nonzero_vectors(vectors), index_shard, components_per_shard)
    return PermutationIndex(prefix, shards)


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, prefix: int) -> np.ndarray:
    """Return the indices of up to ``prefix`` nearest pivots for each vector, nearest first."""
    prefix = min(prefix, len(pivots))
    squared_norms = np.einsum("ij,ij->i", pivots, pivots)
    pivot_lists = []
    for batch in np.split(vectors, range(_BATCH_SIZE, len(vectors), _BATCH_SIZE)):
        distances = squared_norms - 2 * batch @ pivots.T
        nearest = np.argpartition(distances, prefix - 1, axis=1)[:, :prefix]
        order = np.argsort(np.take_along_axis(distances, nearest, axis=1), axis=1)
        pivot_lists.append(np.take_along_axis(nearest, order, axis=1))
    return np.concatenate(pivot_lists)


def build_inverted_files(pivot_lists: np.ndarray, pivots: int) -> Arrays:
    """Build each pivot's posting list: the rows that reference it and its rank in each row."""
    num_rows, prefix = pivot_lists.shape
    pivot_ids = pivot_lists.ravel().astype(np.min_scalar_type(pivots))
    postings = np.argsort(pivot_ids, kind="stable")
    return {
        "file_starts": lengths_to_offsets(np.bincount(pivot_ids, minlength=pivots)),
        "posted_rows": (postings // prefix).astype(np.min_scalar_type(num_rows)),
        "posted_places": (postings % prefix).astype(np.min_scalar_type(prefix)),
    }


def footrule_distances(inverted_files: Arrays, query_pivots: np.ndarray) -> np.ndarray:
    """Return the footrule distance from ``query_pivots`` to each row; missing pivots rank last.

    Disjoint pivot lists have the maximum distance and each shared pivot reduces it, so only the
    posting lists of the query's pivots need to be read.
    """
    prefix = len(query_pivots)
    starts = inverted_files["file_starts"][query_pivots]
    sizes = inverted_files["file_starts"][query_pivots + 1] - starts
    postings = ranges(starts, sizes)
    max_ranks = np.maximum(
        inverted_files["posted_places"][postings], np.repeat(np.arange(prefix), sizes)
    )
    num_rows = len(inverted_files["posted_rows"]) // prefix
    overlap = np.bincount(
        inverted_files["posted_rows"][postings], prefix - max_ranks, num_rows
    )
    return (prefix * (prefix + 1) - 2 * overlap).astype(
        np.min_scalar_type(prefix * (prefix + 1))
    )


def _farthest_point_sample(points: np.ndarray, count: int) -> np.ndarray:
    """Greedily pick the point farthest from those selected, to spread pivots across clusters."""
    centred = points - points.mean(axis=0)
    gram = centred @ centred.T
    squared_norms = np.diag(gram)
    min_distances = np.full(len(points), np.inf)
    selected = []
    for _ in range(min(count, len(points))):
        selected.append(min_distances.argmax())
        min_distances = np.fmin(
            min_distances,
            squared_norms + squared_norms[selected[-1]] - 2 * gram[selected[-1]],
        )
        min_distances[selected[-1]] = -np.inf
    return np.array(selected)


def _rerank(
    query: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    candidates: np.ndarray,
    initial_size: int,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    best_ids, best_distances = ids[:0], np.empty(0)
    num_reranked = 0
    while num_reranked < len(candidates):
        rows = candidates[num_reranked : max(2 * num_reranked, initial_size)]
        num_reranked += len(rows)
        distances = np.sqrt(np.square(vectors[rows] - query).sum(axis=1))
        if len(best_ids) == k and distances.min() > best_distances[-1]:
            break
        best_ids, best_distances = _top_k_by_cost(
            np.append(best_ids, ids[rows]), np.append(best_distances, distances), k
        )
    return best_ids, best_distances


def _top_k_by_cost(
    ids: np.ndarray, costs: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and costs of the ``k`` lowest-cost entries, sorted by cost and then id."""
    if len(ids) > k:
        within_cutoff = costs <= np.partition(costs, k - 1)[k - 1]
        ids = ids[within_cutoff]
        costs = costs[within_cutoff]
    top_indices = np.lexsort((ids, costs))[:k]
    return ids[top_indices], costs[top_indices]


def _nonzero_vectors(vectors: DataFrame) -> DataFrame:
    return filter_finite_vectors(vectors).filter(exists("embedding", lambda x: x != 0))
