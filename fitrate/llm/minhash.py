"""Word n-gram sets and MinHash LSH banding for finding similar sets."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from fitrate.llm.arrays import GOLDEN_RATIO, mix64, lengths_to_offsets
from fitrate.llm.words import extend_ngrams, split_words

# Small enough for a batch to stay in the CPU cache while every hash function is applied to it.
_NGRAM_BATCH_SIZE = 1 << 16


def ngram_sets(texts: pa.Array, ngram_size: int) -> list[np.ndarray]:
    """Return each text's distinct n-grams of ``ngram_size`` words, as sorted 64-bit hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer words, including
    an empty one, yields a single n-gram of all its words.
    """
    words = split_words(texts, lower_case=True)
    hashes_by_order = [words.hashes()]
    for _ in range(1, ngram_size):
        hashes_by_order.append(extend_ngrams(hashes_by_order[-1], hashes_by_order[0]))
    offsets = lengths_to_offsets(words.per_text).tolist()

    def get_distinct_ngrams(start: int, end: int) -> np.ndarray:
        if start == end:
            return np.zeros(1, np.uint64)
        order_index = min(end - start, ngram_size) - 1
        ngrams = np.sort(hashes_by_order[order_index][start + order_index : end])
        return ngrams[np.concatenate([[True], ngrams[1:] != ngrams[:-1]])]

    return list(map(get_distinct_ngrams, offsets, offsets[1:]))


@dataclass(frozen=True)
class LshBanding:
    """LSH parameters: two sets are candidates if all ``rows`` MinHashes match in any band."""

    bands: int
    rows: int
    seed: int = 0

    @classmethod
    def for_recall(
        cls, threshold: float, recall: float, max_hashes: int, seed: int = 0
    ) -> LshBanding:
        """Return the most selective banding that reaches ``recall`` at similarity ``threshold``."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError("threshold must be in (0, 1] and recall in (0, 1)")
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if (banding := cls(bands, rows, seed)).recall_at(threshold) >= recall:
                    return banding
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at {threshold}"
        )

    def recall_at(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity become candidates."""
        return 1 - math.pow(1 - similarity**self.rows, self.bands)

    def band_hashes(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return one row of band hashes per non-empty set, each salted with its band number."""
        signatures = self._min_hashes(sets).reshape(self.rows, self.bands, len(sets))
        hashes = np.arange(1, self.bands + 1, dtype=np.uint64)[:, None]
        for row in signatures:
            hashes = mix64(hashes * GOLDEN_RATIO + row)
        return hashes.T

    def _min_hashes(self, sets: list[np.ndarray]) -> np.ndarray:
        """Compute the MinHash signature of each set.

        Odd multipliers permute the 32-bit integers, which suffices as the inputs are already hashes.
        """
        num_hashes = self.bands * self.rows
        multipliers = np.random.default_rng(self.seed).integers(
            2**32, size=num_hashes, dtype=np.uint32
        )
        ngrams = np.concatenate(sets).astype(np.uint32)
        set_offsets = lengths_to_offsets(
            np.array([len(ngram_set) for ngram_set in sets])
        )[:-1]
        signatures = np.full((num_hashes, len(sets)), 2**32 - 1, np.uint32)
        for start in range(0, len(ngrams), _NGRAM_BATCH_SIZE):
            batch = ngrams[start : start + _NGRAM_BATCH_SIZE]
            first_set = set_offsets.searchsorted(start, "right") - 1
            end_set = set_offsets.searchsorted(start + len(batch))
            batch_offsets = np.maximum(set_offsets[first_set:end_set] - start, 0)
            batch_minima = [
                np.minimum.reduceat(batch * multiplier, batch_offsets)
                for multiplier in multipliers | 1
            ]
            signatures[:, first_set:end_set] = np.minimum(
                signatures[:, first_set:end_set], batch_minima
            )
        return signatures
