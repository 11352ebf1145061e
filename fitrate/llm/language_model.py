"""Score texts with an n-gram language model stored in a log-frequency Bloom filter.

Every n-gram in the training texts is counted exactly, with no pruning: tasks compute partial
counts, which are merged in hash-range shards, and each shard becomes one partition of the filter.
Exact token counts are stored alongside the filter and also provide a unigram baseline.

The filter grows with the corpus, so it is never sent to an executor in full. Instead, a second
filter holding a fixed number of the most frequent n-grams is broadcast. A task probes that first
and sends only the misses to their shards, as deduplicated four-byte keys; a shard responds with
one byte per key. Texts are read once and never shuffled. The query plan is the same at any scale.

Texts are lower-cased (A-Z only) and split on ASCII whitespace. An end token is appended and also
serves as the context of the first word. Each order is smoothed towards the next lower order,

    P(w | h) = (c(h w) + m * P(w | shorter h)) / (c(h) + m),

which requires only n-gram counts and limits the effect of a false positive to about ``1 / m``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from fitrate.llm.arrays import (
    Arrays,
    lengths_to_offsets,
    lengths_to_row_indices,
    serialize_arrays,
    find_sorted_indices,
    deserialize_arrays,
)
from fitrate.llm.batches import Batches, Columns, map_groups, map_partitions
from fitrate.llm.bloom import LogFrequencyCode
from fitrate.llm.ngram_counts import (
    MIN_FREQUENT_LEVEL,
    ShardLookup,
    count_in_shards,
    build_broadcast_shard,
    ngram_keys,
    restore_full_keys,
)
from fitrate.llm.shards import process_shard_requests
from fitrate.llm.tables import select_id_and_text, text_or_empty
from fitrate.llm.words import token_positions
from fitrate.sources.scratch import materialize


@dataclass(frozen=True)
class NgramSettings:
    """Settings for an n-gram language model of the given ``order``.

    ``prior_weight`` is the smoothing weight m, and ``pseudo_count`` is added to each token's count.
    At most ``frequent`` higher-order n-grams and ``frequent`` tokens are broadcast.
    """

    order: int = 2
    prior_weight: float = 2000.0
    pseudo_count: float = 0.1
    code: LogFrequencyCode = LogFrequencyCode()
    frequent: int = 1 << 20

    def __post_init__(self) -> None:
        if self.order < 1 or self.prior_weight <= 0 or self.pseudo_count <= 0:
            raise ValueError("order, prior_weight and pseudo_count must be positive")


@dataclass(frozen=True)
class _Scorer:
    """Executor-side scoring logic, with the settings, shard count and broadcast shard it needs."""

    settings: NgramSettings
    shard_count: int
    frequent: Broadcast[Arrays]
    mass: float

    def ask(self, batches: Batches) -> Iterator[Columns]:
        """Yield each slice's partial state (``memo``) and shard requests for its unresolved keys."""
        first_slice_id = TaskContext.get().partitionId() << 32
        for slice_id, batch in enumerate(batches, start=first_slice_id):
            state, requests = self._memo_and_requests(batch)
            payloads = [slice_id.to_bytes(8) + request for request in requests.values()]
            yield [[slice_id], [-1], [None], [serialize_arrays(state, compressed=True)]]
            yield [
                [slice_id] * len(payloads),
                list(requests),
                payloads,
                [None] * len(payloads),
            ]

    def answer(
        self, shard: int, arrays: Arrays, requests: Iterator[bytes]
    ) -> Iterator[Columns]:
        """Yield the n-gram levels and exact token counts for each request to a shard."""
        for request_batch in batched(requests, 16):
            tokens, ngrams = zip(
                *(ShardLookup.read_request(request[8:]) for request in request_batch)
            )
            keys = restore_full_keys(np.concatenate(ngrams), shard)
            levels = self.settings.code.probe(arrays["filter"], keys)
            levels_per_request = np.split(
                levels.astype(np.uint8), np.cumsum(list(map(len, ngrams)))[:-1]
            )
            yield [
                [int.from_bytes(request[:8]) for request in request_batch],
                [shard] * len(request_batch),
                [request_levels.tobytes() for request_levels in levels_per_request],
                [
                    _lookup_token_counts(arrays, request_tokens).tobytes()
                    for request_tokens in tokens
                ],
            ]

    def finish(self, _: tuple, batches: Batches) -> Iterator[Columns]:
        """Compute the scores for one slice from its partial state and the shard responses."""
        table = pa.Table.from_batches(batches).sort_by("shard")
        state = deserialize_arrays(table["memo"][0].as_py())
        responses = table[1:].to_pydict()
        levels = state["levels"]
        text_lengths = state["per_text"]
        code = self.settings.code
        positions = token_positions(text_lengths)
        is_unresolved = _unresolved_ngram_mask(levels, positions)

        counts = np.frombuffer(b"".join(responses["counts"]), np.int64)
        counts = ShardLookup.in_asked_order(counts, state, "tokens")
        fetched_levels = np.frombuffer(b"".join(responses["levels"]), np.uint8)
        fetched_levels = ShardLookup.in_asked_order(fetched_levels, state, "ngrams")
        levels[is_unresolved] = np.append(code.quantise(counts), fetched_levels)
        n_known, base_scores = self._baseline(counts, is_unresolved[0], text_lengths)

        probabilities = _token_probabilities(
            code.expected_counts(levels), positions, self.mass, self.settings
        )
        log_probs = np.where(positions > 0, np.log10(probabilities), 0)
        scores = np.add.reduceat(log_probs, lengths_to_offsets(text_lengths)[:-1])
        doc_ids = pa.array(state["ids"], mask=state["nameless"])
        yield [
            doc_ids,
            text_lengths - 1,
            state["known"] + n_known,
            state["base"] + base_scores,
            scores,
        ]

    def _memo_and_requests(
        self, batch: pa.RecordBatch
    ) -> tuple[Arrays, dict[int, bytes]]:
        broadcast_shard = self.frequent.value
        code = self.settings.code
        keys, positions, text_lengths = ngram_keys(
            batch["text"], self.settings.order, self.shard_count
        )
        unique_keys, inverse = np.unique(keys[0], return_inverse=True)
        counts = _lookup_token_counts(broadcast_shard, unique_keys)[inverse]
        unique_keys, inverse = np.unique(keys[1:], return_inverse=True)
        probed_levels = code.probe(broadcast_shard["filter"], unique_keys)
        # To pass this cutoff, a false positive must recur at every level up to the broadcast minimum.
        probed_levels[probed_levels < MIN_FREQUENT_LEVEL] = 0
        levels = np.vstack([code.quantise(counts), probed_levels[inverse]]).astype(
            np.uint8
        )

        is_unresolved = _unresolved_ngram_mask(levels, positions)
        lookup = ShardLookup.about(
            keys[0][is_unresolved[0]], keys[1:][is_unresolved[1:]], self.shard_count
        )
        n_known, base_scores = self._baseline(
            counts[counts > 0], counts > 0, text_lengths
        )
        doc_ids = batch["doc_id"]
        state = {
            "ids": doc_ids.fill_null(0).to_numpy(),
            "nameless": np.asarray(doc_ids.is_null()),
        }
        state |= {
            "per_text": text_lengths,
            "levels": levels,
            "known": n_known,
            "base": base_scores,
        }
        return state | lookup.memo, lookup.requests

    def _baseline(
        self, counts: np.ndarray, token_mask: np.ndarray, text_lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's known-token count and unigram score over the selected tokens.

        ``counts`` holds the training count of each token selected by ``token_mask``.
        """
        is_scored = token_positions(text_lengths)[token_mask] > 0
        text_indices = lengths_to_row_indices(text_lengths)[token_mask][is_scored]
        counts = counts[is_scored]
        log_probs = np.log10((counts + self.settings.pseudo_count) / self.mass)
        n_known = np.bincount(text_indices[counts > 0], minlength=len(text_lengths))
        return n_known, np.bincount(text_indices, log_probs, len(text_lengths)).astype(
            float
        )


@dataclass(frozen=True)
class BloomLanguageModel:
    """A trained model: the filter ``shards``, the training token count and the vocabulary size."""

    shards: DataFrame
    tokens: int
    vocabulary: int
    _scorer: _Scorer

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

        ``score`` is the log10 probability of the whole text. ``base_score`` is the same under the
        exact unigram counts, and ``n_known`` is the number of its tokens seen in training. A null
        or empty text is scored as a single end token. Null and duplicate ids pass through
        unchanged. Each text, however long, is processed by one task and needs about fifteen times
        its size in memory per order.
        """
        scorer = self._scorer
        schema = "slice long, shard int, payload binary, memo binary"
        # Materialize the partial state and requests together so they stay consistent across retries.
        lookups_df = materialize(
            map_partitions(select_id_and_text(documents), scorer.ask, schema),
            "inquiries",
        )
        schema = "slice long, shard int, levels binary, counts binary"
        responses_df = process_shard_requests(
            self.shards, lookups_df.filter("shard >= 0"), scorer.answer, schema
        )
        state_df = lookups_df.filter("shard < 0").drop("payload")
        combined_df = responses_df.unionByName(state_df, allowMissingColumns=True)
        schema = (
            "doc_id long, n_tokens long, n_known long, base_score double, score double"
        )
        return map_groups(combined_df, ["slice"], scorer.finish, schema)


def train_language_model(
    documents: DataFrame,
    settings: NgramSettings = NgramSettings(),
    text_bytes_per_shard: int = 32 << 20,
) -> BloomLanguageModel:
    """Train a model on the ``text`` column, counting duplicate rows and treating nulls as empty.

    The shard count scales with the input size to keep each shard small. With no input rows, the
    vocabulary is empty and the model assigns probability 1 to every text.
    """
    texts_df = documents.select(text_or_empty().alias("text"))
    total_bytes = texts_df.agg(F.sum(octet_length("text"))).first()[0] or 0
    shard_count = max(math.ceil(total_bytes * settings.order / text_bytes_per_shard), 1)
    counts_df = count_in_shards(
        texts_df, settings.order, shard_count, settings.code, settings.frequent
    )
    shards_df = materialize(counts_df, "language-model")
    token_count, vocabulary_size = shards_df.agg(
        F.sum("tokens"), F.sum("vocabulary")
    ).first()
    broadcast_shard = documents.sparkSession.sparkContext.broadcast(
        build_broadcast_shard(shards_df, settings.code)
    )
    smoothed_total = token_count + settings.pseudo_count * (vocabulary_size + 1)
    return BloomLanguageModel(
        shards_df,
        token_count,
        vocabulary_size,
        _Scorer(settings, shard_count, broadcast_shard, smoothed_total),
    )


def _lookup_token_counts(shard_arrays: Arrays, tokens: np.ndarray) -> np.ndarray:
    """Return each token's exact count in a regular or broadcast shard, or 0 if it is missing."""
    indices = find_sorted_indices(shard_arrays["tokens"], tokens)
    counts = np.zeros(len(tokens), np.int64)
    counts[indices >= 0] = shard_arrays["token_counts"][indices[indices >= 0]]
    return counts


def _unresolved_ngram_mask(levels: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return an (order, last token) mask of n-grams that fit in their text and have no level yet."""
    return (levels == 0) & (positions >= np.arange(len(levels))[:, None])


def _token_probabilities(
    counts: np.ndarray,
    positions: np.ndarray,
    smoothed_total: float,
    settings: NgramSettings,
) -> np.ndarray:
    """Compute each token's probability from the estimated counts of the n-grams ending at it."""
    lower_order_counts = counts[0]
    probability = np.minimum(
        (lower_order_counts + settings.pseudo_count) / smoothed_total, 1.0
    )
    for context_length, higher_order_counts in enumerate(counts[1:], start=1):
        context_counts = np.roll(lower_order_counts, 1)
        # An n-gram cannot outnumber its prefix or suffix, so capping removes many false positives.
        lower_order_counts = np.minimum(
            higher_order_counts, np.minimum(lower_order_counts, context_counts)
        )
        prior_weight = settings.prior_weight
        smoothed = (lower_order_counts + prior_weight * probability) / (
            context_counts + prior_weight
        )
        probability = np.where(positions >= context_length, smoothed, probability)
    return probability
