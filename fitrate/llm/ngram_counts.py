"""Count all n-grams of a corpus in shards, and query the shards with compact lookup requests.

A token is keyed by a 64-bit hash, since its count must be exact. A longer n-gram is keyed by its
shard and 32 bits of its hash, and only those 32 bits are shuffled. Key collisions within a shard
are still far rarer than the false positives of its Bloom filter.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fitrate.llm.arrays import (
    Arrays,
    downcast_unsigned,
    lengths_to_row_indices,
    serialize_arrays,
    sum_by_key,
    deserialize_arrays,
)
from fitrate.llm.batches import Batches, Columns, map_groups, map_slices
from fitrate.llm.bloom import LogFrequencyCode
from fitrate.llm.shards import SHARD_SCHEMA
from fitrate.llm.words import extend_ngrams, token_positions, split_words

# N-grams below this level are never broadcast, so a lower result from that filter is a miss.
MIN_FREQUENT_LEVEL = 3

KeyCounts = tuple[np.ndarray, np.ndarray]

_END_TOKEN_HASH = np.uint64(0xE7037ED1A0B428DB)
_MAX_BUFFERED_KEYS = 1 << 19
_KEY_TYPES = {"tokens": np.uint64, "ngrams": np.uint32}


def ngram_keys(texts: pa.Array, order: int, shards: int) -> tuple[np.ndarray, ...]:
    """Return the n-gram keys, the token positions and the number of tokens per text.

    The keys have one row per order, holding the n-gram that ends at each token. Position 0 of each
    text is an end token that is used only as context.
    """
    words = split_words(texts, lower_case=True)
    lengths = words.per_text + 2
    tokens = np.full(lengths.sum(), _END_TOKEN_HASH)
    tokens[
        np.arange(len(words.starts)) + 2 * lengths_to_row_indices(lengths - 2) + 1
    ] = words.hashes()
    keys, hashes = [tokens], tokens
    for _ in range(1, order):
        hashes = extend_ngrams(hashes, tokens)
        keys.append(
            restore_full_keys(hashes.astype(np.uint32), _shard_of_hash(hashes, shards))
        )
    return np.stack(keys), token_positions(lengths), lengths


def restore_full_keys(short_keys: np.ndarray, shard: int | np.ndarray) -> np.ndarray:
    """Rebuild full n-gram keys from their shard and their 32-bit short keys."""
    return np.uint64(shard) << np.uint64(32) | short_keys


def count_in_shards(
    texts: DataFrame,
    order: int,
    shards: int,
    encoding: LogFrequencyCode,
    num_frequent: int,
) -> DataFrame:
    """Return each ``shard`` with its filter, token counts, total ``tokens`` and ``vocabulary`` size.

    Each shard also contributes its most common tokens and n-grams for broadcast, up to an equal
    share of ``num_frequent``.
    """

    def count_slice(batch: pa.RecordBatch) -> Columns:
        keys, positions, _ = ngram_keys(batch["text"], order, shards)
        is_complete = positions >= np.maximum(np.arange(order), 1)[:, None]
        rows = []
        for kind, valid_keys in zip(
            _KEY_TYPES, (keys[0][is_complete[0]], keys[1:][is_complete[1:]])
        ):
            unique_keys, counts = np.unique(valid_keys, return_counts=True)
            for shard, run in _iter_runs(_shard_of_key(kind, unique_keys, shards)):
                short_keys = unique_keys[run].astype(_KEY_TYPES[kind])
                rows.append((shard, kind, *_serialize_counts(short_keys, counts[run])))
        return list(map(list, zip(*rows)))

    def build_shard(group_key: tuple, batches: Batches) -> Iterator[Columns]:
        (shard,), counters = group_key, {
            kind: _CountAccumulator(dtype) for kind, dtype in _KEY_TYPES.items()
        }
        for row in (
            row for batch in batches for row in batch.to_pylist() if row["kind"]
        ):
            counters[row["kind"]].add(row["keys"], row["repeats"])
        (tokens, token_counts), (ngrams, counts) = (
            counter.total() for counter in counters.values()
        )
        ngrams = restore_full_keys(ngrams, shard)
        shard_arrays = {
            "tokens": tokens,
            "token_counts": downcast_unsigned(token_counts),
        }
        shard_arrays["filter"] = encoding.build(ngrams, counts)

        quota = num_frequent * (shard + 1) // shards - num_frequent * shard // shards
        is_frequent = encoding.quantise(counts) >= MIN_FREQUENT_LEVEL
        frequent_arrays = _most_common(tokens, token_counts, quota)
        frequent_arrays += _most_common(ngrams[is_frequent], counts[is_frequent], quota)
        frequent_payload = serialize_arrays(
            dict(zip(("tokens", "token_counts", "ngrams", "counts"), frequent_arrays))
        )
        row = (
            shard,
            serialize_arrays(shard_arrays),
            frequent_payload if quota else None,
            token_counts.sum(),
            len(tokens),
        )
        yield [[value] for value in row]

    partial_counts = map_slices(
        texts, count_slice, "shard int, kind string, keys binary, repeats binary"
    )
    all_shards = texts.sparkSession.range(shards).select(
        col("id").cast("int").alias("shard")
    )
    combined = partial_counts.unionByName(all_shards, allowMissingColumns=True)
    schema = f"{SHARD_SCHEMA}, frequent binary, tokens long, vocabulary long"
    return map_groups(combined, ["shard"], build_shard, schema)


def build_broadcast_shard(shards: DataFrame, encoding: LogFrequencyCode) -> Arrays:
    """Merge the frequent tokens and n-grams of all shards into one extra shard for broadcast."""
    frequent_arrays = [
        deserialize_arrays(payload)
        for (payload,) in shards.select("frequent").dropna().collect()
    ]

    def concat_field(name: str, dtype: type) -> np.ndarray:
        return np.concatenate(
            [
                np.empty(0, dtype),
                *(arrays[name].astype(dtype) for arrays in frequent_arrays),
            ]
        )

    tokens, token_counts = sum_by_key(
        concat_field("tokens", np.uint64), concat_field("token_counts", np.int64)
    )
    filter_bits = encoding.build(
        concat_field("ngrams", np.uint64), concat_field("counts", np.int64)
    )
    return {
        "tokens": tokens,
        "token_counts": downcast_unsigned(token_counts),
        "filter": filter_bits,
    }


@dataclass(frozen=True)
class ShardLookup:
    """Deduplicated lookup requests per shard, and a ``memo`` for restoring the input order.

    The memo stores no keys, only each key's shard and the first occurrence of each duplicate.
    """

    requests: dict[int, bytes]
    memo: Arrays

    @classmethod
    def about(cls, tokens: np.ndarray, ngrams: np.ndarray, shards: int) -> ShardLookup:
        """Build the lookup requests for the given token and n-gram keys."""
        memo, payloads = {}, []
        for kind, keys in zip(_KEY_TYPES, (tokens, ngrams)):
            _, first_indices, inverse = np.unique(
                keys, return_index=True, return_inverse=True
            )
            is_first = first_indices[inverse] == np.arange(len(keys))
            shard_ids = downcast_unsigned(_shard_of_key(kind, keys[is_first], shards))
            sort_order = np.argsort(shard_ids, kind="stable")
            sorted_keys = keys[is_first][sort_order].astype(_KEY_TYPES[kind])
            payloads.append(
                {
                    shard: sorted_keys[run].tobytes()
                    for shard, run in _iter_runs(shard_ids[sort_order])
                }
            )
            memo[f"{kind}_shards"], memo[f"{kind}_is_first"] = shard_ids, np.packbits(
                is_first
            )
            memo[f"{kind}_originals"] = downcast_unsigned(
                first_indices[inverse][~is_first]
            )

        def build_request(shard: int) -> bytes:
            token_bytes, ngram_bytes = (
                by_shard.get(shard, b"") for by_shard in payloads
            )
            return len(token_bytes).to_bytes(8) + token_bytes + ngram_bytes

        return cls(
            {
                shard: build_request(shard)
                for shard in sorted({*payloads[0], *payloads[1]})
            },
            memo,
        )

    @staticmethod
    def read_request(request: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Parse a request into its token keys and its short n-gram keys."""
        ngram_offset = 8 + int.from_bytes(request[:8])
        return np.frombuffer(request[8:ngram_offset], np.uint64), np.frombuffer(
            request[ngram_offset:], np.uint32
        )

    @staticmethod
    def in_asked_order(results: np.ndarray, memo: Arrays, kind: str) -> np.ndarray:
        """Map shard-ordered ``results`` back to the input order of the ``tokens`` or ``ngrams``."""
        first_indices = memo[f"{kind}_originals"]
        values = np.empty(len(results) + len(first_indices), results.dtype)
        is_first = np.unpackbits(memo[f"{kind}_is_first"], count=len(values)).view(bool)
        request_order = np.argsort(memo[f"{kind}_shards"], kind="stable")
        values[np.flatnonzero(is_first)[request_order]] = results
        values[~is_first] = values[first_indices]
        return values


@dataclass
class _CountAccumulator:
    """Sums partial counts, merging once the buffer reaches both a fixed limit and the merged size."""

    key_type: type
    _tallies: list[KeyCounts] = field(default_factory=list)
    _waiting: int = 0

    def add(self, key_bytes: bytes, count_bytes: bytes) -> None:
        keys = np.frombuffer(key_bytes, self.key_type)
        repeat_counts = np.frombuffer(count_bytes, np.uint32)
        counts = np.ones(len(keys), np.int64)
        counts[: len(repeat_counts)] = repeat_counts
        self._tallies.append((keys, counts))
        self._waiting += len(keys)
        if self._waiting >= max(_MAX_BUFFERED_KEYS, len(self._tallies[0][0])):
            self._tallies, self._waiting = [self.total()], 0

    def total(self) -> KeyCounts:
        empty = np.empty(0, self.key_type), np.empty(0, np.int64)
        return sum_by_key(*map(np.concatenate, zip(empty, *self._tallies)))


def _serialize_counts(keys: np.ndarray, counts: np.ndarray) -> tuple[bytes, bytes]:
    """Serialize counts for the shuffle. Repeated keys come first, and only they store a count."""
    is_repeated = counts > 1
    ordered_keys = np.append(keys[is_repeated], keys[~is_repeated])
    return ordered_keys.tobytes(), counts[is_repeated].astype(np.uint32).tobytes()


def _most_common(keys: np.ndarray, counts: np.ndarray, limit: int) -> KeyCounts:
    top_indices = np.argsort(-counts, kind="stable")[:limit]
    return keys[top_indices], downcast_unsigned(counts[top_indices])


def _shard_of_hash(hashes: np.ndarray, shards: int) -> np.ndarray:
    return (hashes >> 32) * np.uint64(shards) >> 32


def _shard_of_key(kind: str, keys: np.ndarray, shards: int) -> np.ndarray:
    return _shard_of_hash(keys, shards) if kind == "tokens" else keys >> 32


def _iter_runs(sorted_values: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Yield each distinct value with the slice that covers its run."""
    starts = np.flatnonzero(
        np.diff(sorted_values.astype(np.int64), prepend=-1)
    ).tolist()
    for start, end in zip(starts, [*starts[1:], len(sorted_values)]):
        yield int(sorted_values[start]), slice(start, end)
