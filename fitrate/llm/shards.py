"""Store data structures that grow with the corpus as bounded-size shards, and query them.

A shard table has the columns ``shard``, ``payload`` (serialized arrays) and ``bytes``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    length,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.types import StructType

from fitrate.llm.arrays import Arrays, deserialize_arrays
from fitrate.llm.batches import (
    Batches,
    Columns,
    map_groups,
    map_partitions,
    slice_batches,
)
from fitrate.operators.hot_keys import join_with_skew_handling
from fitrate.sources.scratch import materialize

SHARD_SCHEMA = "shard int, payload binary"

RequestHandler = Callable[[int, Arrays, Iterator[bytes]], Iterable[Columns]]

_MAX_PARTITIONS = 100_000
_QUERIES_PER_GROUP = 8192
_BYTES_PER_LANE = 16 << 20


def store_shards(shards: DataFrame, name: str) -> DataFrame:
    """Materialize the shards with a ``bytes`` column, so sizing them needs no payload scan."""
    return materialize(
        shards.select("shard", "payload", length("payload").alias("bytes")), name
    )


def shard_of(key: Column, count: int) -> Column:
    """Return the shard id for a 64-bit hash, splitting its upper 32 bits into equal ranges."""
    return shiftrightunsigned(shiftrightunsigned(key, 32) * count, 32).cast("int")


def serialize_batch(batch: pa.RecordBatch) -> bytes:
    """Serialize a record batch and its schema to an Arrow IPC payload."""
    return batch.schema.serialize().to_pybytes() + batch.serialize().to_pybytes()


def thawed(payload: bytes) -> pa.RecordBatch:
    """Deserialize a record batch written by :func:`serialize_batch`."""
    return pa.ipc.open_stream(payload).read_next_batch()


def process_shard_requests(
    shards: DataFrame, requests: DataFrame, handler: RequestHandler, schema: str
) -> DataFrame:
    """Co-partition ``requests`` (``shard``, ``payload``) with their shards and apply ``handler``.

    ``handler`` receives a shard's id, its arrays and an iterator over its requests. Requests are
    streamed, so a task holds only one shard and a few requests in memory at a time. Requests for
    a missing shard are dropped.
    """
    num_partitions = min(_shard_count(shards), _MAX_PARTITIONS)
    combined = _union_shards_and_requests(shards, requests, "shard")
    return _apply_request_handler(
        combined.repartitionById(num_partitions, "shard"), handler, schema
    )


def serve_in_lanes(
    shards: DataFrame, requests: DataFrame, handler: RequestHandler, schema: str
) -> DataFrame:
    """Like :func:`process_shard_requests`, but salt the requests to handle skew across shards.

    Each shard is replicated to as many *lanes* (salt buckets) as its request volume requires.
    Shards with no requests are not shuffled. Note that ``requests`` is evaluated twice.
    """
    num_lanes = (
        ceil(F.sum(length("payload")) / _BYTES_PER_LANE).cast("int").alias("lanes")
    )
    lane_counts = materialize(requests.groupBy("shard").agg(num_lanes), "lanes")
    lane_ids = explode(sequence(lit(0), col("lanes") - 1))
    replicated_shards = shards.join(lane_counts, "shard").withColumn("lane", lane_ids)
    salt = pmod(F.hash("payload"), col("lanes"))
    salted_requests = join_with_skew_handling(
        requests, lane_counts, ["shard"]
    ).withColumn("lane", salt)
    combined = _union_shards_and_requests(
        replicated_shards, salted_requests, "shard", "lane"
    )
    return _apply_request_handler(
        combined.repartition("shard", "lane"), handler, schema
    )


def search_all_shards(
    shards: DataFrame,
    queries: DataFrame,
    search_fn: Callable[[Arrays, pa.RecordBatch], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``search_fn`` on every combination of query batch and shard.

    Queries are hash-partitioned into lanes of a few thousand rows, and the shards are replicated
    to each lane. This parallelizes the search even when there is only one shard.
    """
    num_shards = _shard_count(shards)
    num_lanes = queries.count() // _QUERIES_PER_GROUP + 1
    num_lanes = min(num_lanes, max(_MAX_PARTITIONS // num_shards, 1))

    def serialize_queries(key: tuple, batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches):
            yield [list(key), [serialize_batch(batch)]]

    def handle_requests(
        _: int, arrays: Arrays, requests: Iterator[bytes]
    ) -> Iterator[Columns]:
        for payload in requests:
            yield from search_fn(arrays, thawed(payload))

    def replicate(rows: DataFrame, name: str, num_copies: int) -> DataFrame:
        replicated = rows.withColumn(
            name, explode(sequence(lit(0), lit(num_copies - 1)))
        )
        return replicated.withColumn("shard", col("lane") * num_shards + col("shard"))

    bucketed = queries.withColumn(
        "lane", pmod(xxhash64(*queries.columns), num_lanes).cast("int")
    )
    query_batches = map_groups(
        bucketed, ["lane"], serialize_queries, "lane int, payload binary"
    )
    return process_shard_requests(
        replicate(shards, "lane", num_lanes),
        replicate(query_batches, "shard", num_shards),
        handle_requests,
        schema,
    )


def with_shard_lookup(
    rows: DataFrame,
    key: str,
    shards: DataFrame,
    lookup_fn: Callable[[Arrays, np.ndarray], np.ndarray],
    result_ddl: str,
) -> DataFrame:
    """Add a column to narrow ``rows`` by looking up each 64-bit hash ``key`` in its shard.

    ``result_ddl`` gives the new column's name and type. Every shard must be present. Rows are
    shuffled to their shard and streamed, so no shard is ever collected or broadcast.
    """
    routed = rows.withColumn("shard", shard_of(col(key), _shard_count(shards)))
    combined = routed.unionByName(
        shards.select("shard", "payload"), allowMissingColumns=True
    )
    sorted_df = combined.repartition("shard").sortWithinPartitions(
        "shard", col("payload").isNull()
    )
    input_columns = rows.columns

    def process_partition(batches: Batches) -> Iterator[Columns]:
        shard: Arrays = {}
        for batch in batches:
            shard_indices = np.flatnonzero(batch["payload"].is_valid()).tolist()
            for shard_index, end in zip(
                [-1, *shard_indices], [*shard_indices, batch.num_rows]
            ):
                if shard_index >= 0:
                    shard = deserialize_arrays(batch["payload"][shard_index].as_py())
                chunk = batch[shard_index + 1 : end].select(input_columns)
                if chunk.num_rows:
                    yield [
                        *chunk.columns,
                        lookup_fn(shard, chunk[key].to_numpy().view(np.uint64)),
                    ]

    return map_partitions(
        sorted_df,
        process_partition,
        StructType([*rows.schema, *StructType.fromDDL(result_ddl)]),
    )


def _union_shards_and_requests(
    shards: DataFrame, requests: DataFrame, *keys: str
) -> DataFrame:
    tagged_shards = shards.select(*keys, lit(False).alias("is_request"), "payload")
    return tagged_shards.union(requests.select(*keys, lit(True), "payload"))


def _apply_request_handler(
    combined: DataFrame, handler: RequestHandler, schema: str
) -> DataFrame:
    keys = combined.columns[:-2]

    def process_partition(batches: Batches) -> Iterator[Columns]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for _, group in groupby(rows, itemgetter(*keys)):
            first = next(group)
            if not first["is_request"]:
                payloads = map(itemgetter("payload"), group)
                yield from handler(
                    first["shard"], deserialize_arrays(first["payload"]), payloads
                )

    return map_partitions(
        combined.sortWithinPartitions(*keys, "is_request"), process_partition, schema
    )


def _shard_count(shards: DataFrame) -> int:
    return (shards.agg(F.max("shard")).first()[0] or 0) + 1
