"""Shared vector search utilities: similarity-based sharding and query routing with shard pruning.

Rows are ordered by similarity and range-partitioned into equal-sized shards, so a dense cluster
cannot skew one task. A *directory* holds each shard's mean and bounding box. A query first searches
the shard with the best-scoring mean to get a k-th best cost, which becomes its threshold. It then
searches only the shards whose box could meet that threshold, and each returns only rows that do.

Pruning never loses a result. How many shards are pruned depends on the data: nearly all if the
vectors are clustered, and none if they are uniformly distributed in all directions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, struct, xxhash64

from fitrate.llm import likeness
from fitrate.llm.arrays import Arrays, from_list_array, serialize_arrays
from fitrate.llm.batches import (
    Batches,
    Columns,
    map_groups,
    map_partitions,
    with_computed_columns,
)
from fitrate.llm.embeddings import get_count_and_dimension, has_finite_embedding
from fitrate.llm.shards import (
    SHARD_SCHEMA,
    serialize_batch,
    serve_in_lanes,
    thawed,
    search_all_shards,
)
from fitrate.llm.tables import bounded_sample
from fitrate.operators.large_groups import top_n_per_group
from fitrate.sources.scratch import materialize

COMPONENTS_PER_SHARD = 1 << 19

_NUM_LANDMARKS = 1024
_SHARDS_PER_PAGE = 1024
_SHARD_STATS = ("mean", "least", "greatest")


class Hits(NamedTuple):
    """Matches for a query batch: the query's index in the batch, the matched id and its cost."""

    askers: np.ndarray
    ids: np.ndarray
    costs: np.ndarray | pa.Array


class Search(Protocol):
    """A search for the ``k`` lowest-cost rows, where costs have the SQL type ``cost_type``."""

    k: int
    cost_type: str

    def least_costs(
        self, queries: np.ndarray, least: np.ndarray, most: np.ndarray
    ) -> np.ndarray:
        """Return, per query and bounding box, a lower bound on the cost of any vector inside."""

    def in_shard(
        self, shard: Arrays, ids: np.ndarray, queries: np.ndarray, bars: np.ndarray
    ) -> Hits:
        """Return each query's best matches in the shard, excluding rows with the query's own id.

        Rows whose cost exceeds the query's threshold in ``bars`` may be omitted.
        """


@dataclass(frozen=True)
class ShardedVectors:
    """A vector index made of materialized ``shards`` and their paged ``directory``."""

    shards: DataFrame
    directory: DataFrame

    def search(self, queries: DataFrame, search: Search) -> DataFrame:
        """Return each query's overall top k as ``query_id``, ``rank``, ``vec_id``, ``cost``."""
        if search.k < 1:
            raise ValueError("at least one result per query must be asked for")
        distinct_queries = materialize(queries.distinct(), "queries")
        initial_hits = self._ranked(
            distinct_queries.withColumn("bar", lit(np.inf)), search, _best_shard_mask
        )
        kth_hits = initial_hits.filter(col("rank") == search.k)
        thresholds = kth_hits.select(
            col("query_id").alias("vec_id"), col("cost").cast("double")
        )
        bounded_queries = distinct_queries.join(
            thresholds, "vec_id", "left"
        ).withColumnRenamed("cost", "bar")
        bounded_queries = materialize(bounded_queries.fillna(np.inf, "bar"), "bars")
        return self._ranked(bounded_queries, search, _candidate_shard_mask)

    def _ranked(
        self, queries: DataFrame, search: Search, select_shards: Callable
    ) -> DataFrame:
        def route_queries(page: Arrays, batch: pa.RecordBatch) -> Iterator[Columns]:
            vectors = to_matrix(batch["embedding"])
            width = max(vectors.shape[1], page["mean"].shape[1])
            stats = {name: pad_columns(page[name], width) for name in _SHARD_STATS}
            with np.errstate(over="ignore", invalid="ignore"):
                mask = select_shards(
                    search, pad_columns(vectors, width), batch["bar"].to_numpy(), stats
                )
            for shard_idx in np.flatnonzero(mask.any(axis=0)):
                yield [
                    [page["shards"][shard_idx]],
                    [serialize_batch(batch.filter(mask[:, shard_idx]))],
                ]

        def search_shard(
            _: int, shard: Arrays, requests: Iterator[bytes]
        ) -> Iterator[Columns]:
            for batch in map(thawed, requests):
                ids = batch["vec_id"].to_numpy()
                thresholds = batch["bar"].to_numpy()
                hits = search.in_shard(
                    shard,
                    ids,
                    to_matrix(batch["embedding"]),
                    _relax_thresholds(thresholds),
                )
                yield [ids[hits.askers], hits.ids, hits.costs]

        requests = search_all_shards(
            self.directory, queries, route_queries, SHARD_SCHEMA
        )
        schema = f"query_id long, vec_id long, cost {search.cost_type}"
        hits = serve_in_lanes(self.shards, requests, search_shard, schema)
        ranked = top_n_per_group(hits, ["query_id"], ["cost", "vec_id"], search.k)
        return ranked.select("query_id", col("place").alias("rank"), "vec_id", "cost")


def filter_finite_vectors(vectors: DataFrame) -> DataFrame:
    """Select ``vec_id`` and ``embedding`` (as doubles), dropping rows with null, NaN or inf."""
    valid_df = vectors.filter(col("vec_id").isNotNull() & has_finite_embedding())
    return valid_df.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )


def to_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert embeddings to a matrix with one row per vector, zero-padding shorter ones."""
    values, lengths = from_list_array(embeddings)
    matrix = np.zeros((len(lengths), lengths.max(initial=0)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def pad_columns(matrix: np.ndarray, width: int) -> np.ndarray:
    """Zero-pad ``matrix`` on the right to at least ``width`` columns."""
    padding = width - matrix.shape[1]
    return np.pad(matrix, ((0, 0), (0, padding))) if padding > 0 else matrix


def build_shards(
    vectors: DataFrame, index: Callable[[np.ndarray], Arrays], components_per_shard: int
) -> ShardedVectors:
    """Deduplicate rows and materialize them as shards of ``ids``, ``vectors`` and ``index``."""
    row_count, width = get_count_and_dimension(vectors)
    sample = bounded_sample(
        vectors, _NUM_LANDMARKS, struct("vec_id", "embedding"), seed=0
    )
    landmarks = likeness.order_landmarks(to_matrix(sample.toArrow()["embedding"]))

    def assign_landmarks(embeddings: pa.Array) -> Columns:
        return [likeness.nearest_landmark_indices(to_matrix(embeddings), landmarks)]

    def build_shard(batches: Batches) -> Iterator[Columns]:
        if batch_list := list(batches):
            table = pa.Table.from_batches(batch_list)
            table = table.sort_by([("place", "ascending"), ("vec_id", "ascending")])
            matrix = to_matrix(table["embedding"])
            arrays = {
                "ids": table["vec_id"].to_numpy(),
                "vectors": matrix,
                **index(matrix),
            }
            stats = (
                (matrix / len(matrix)).sum(axis=0),
                matrix.min(axis=0),
                matrix.max(axis=0),
            )
            yield [
                [TaskContext.get().partitionId()],
                [serialize_arrays(arrays)],
                *([stat] for stat in stats),
            ]

    def build_directory_page(page: tuple, batches: Batches) -> Iterator[Columns]:
        table = pa.Table.from_batches(batches)
        stats = {name: to_matrix(table[name]) for name in _SHARD_STATS}
        yield [
            list(page),
            [serialize_arrays({"shards": table["shard"].to_numpy(), **stats})],
        ]

    assigned = with_computed_columns(
        vectors.distinct(), ["embedding"], assign_landmarks, "place int"
    )
    num_shards = row_count * (width + 1) // components_per_shard + 1
    partitioned = assigned.repartitionByRange(
        num_shards, "place", xxhash64("vec_id", "embedding")
    )
    schema = ", ".join(
        [SHARD_SCHEMA, *(f"{name} array<double>" for name in _SHARD_STATS)]
    )
    shards = materialize(
        map_partitions(partitioned, build_shard, schema), "vector-index"
    )
    paged = shards.select(
        "shard", *_SHARD_STATS, expr(f"shard DIV {_SHARDS_PER_PAGE} AS page")
    )
    directory = map_groups(paged, ["page"], build_directory_page, SHARD_SCHEMA)
    return ShardedVectors(shards, materialize(directory, "vector-directory"))


def _best_shard_mask(
    search: Search, queries: np.ndarray, _: np.ndarray, page: Arrays
) -> np.ndarray:
    costs = search.least_costs(queries, page["mean"], page["mean"])
    return costs.argmin(axis=1, keepdims=True) == np.arange(costs.shape[1])


def _candidate_shard_mask(
    search: Search, queries: np.ndarray, bars: np.ndarray, page: Arrays
) -> np.ndarray:
    lower_bounds = search.least_costs(queries, page["least"], page["greatest"])
    return ~np.isfinite(lower_bounds) | (
        lower_bounds <= _relax_thresholds(bars)[:, None]
    )


def _relax_thresholds(bars: np.ndarray) -> np.ndarray:
    """Add a relative tolerance so rounding error cannot exclude a row tied with the threshold."""
    return bars + np.abs(bars) * 1e-9
