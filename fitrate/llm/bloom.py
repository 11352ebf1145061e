"""A log-frequency Bloom filter (Talbot and Osborne, 2007): approximate counts without storing keys.

A count is quantised to a level, ``1 + floor(log(count))``, and its key is inserted once for each
level up to that one. A lookup probes successive levels until one is absent. A level is therefore
never underestimated, and is overestimated by ``d`` with probability ``false_positive_rate ** d``.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from fitrate.llm.arrays import mix64

_KEY_BATCH_SIZE = 1 << 15
_MIN_FILTER_BYTES = 64


@dataclass(frozen=True)
class LogFrequencyCode:
    """Encodes counts into a Bloom filter's bits and decodes them.

    ``base`` is the ratio between levels. Ten bits per entry give under 1% false positives.
    """

    base: int = 2
    bits_per_entry: int = 10

    def __post_init__(self) -> None:
        if self.base < 2 or self.bits_per_entry < 2:
            raise ValueError("base and bits_per_entry must be at least 2")

    def build(self, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Build a filter sized for the given distinct keys and return its bytes."""
        levels = self.quantise(counts)
        num_bytes = max(int(levels.sum()) * self.bits_per_entry // 8, _MIN_FILTER_BYTES)
        bits = np.zeros(8 * num_bytes, bool)
        level = 1
        while len(keys):
            for start in range(0, len(keys), _KEY_BATCH_SIZE):
                bits[
                    self._positions(
                        keys[start : start + _KEY_BATCH_SIZE], level, num_bytes
                    )
                ] = True
            keys = keys[levels > level]
            levels = levels[levels > level]
            level += 1
        return np.packbits(bits, bitorder="little")

    def probe(self, filter_bytes: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Look up the level of each key in a filter; 0 means the key is definitely absent."""
        levels = np.zeros(len(keys), np.int64)
        for start in range(0, len(keys), _KEY_BATCH_SIZE):
            active = np.arange(start, min(start + _KEY_BATCH_SIZE, len(keys)))
            level = 0
            while len(active):
                level += 1
                positions = self._positions(keys[active], level, len(filter_bytes))
                bits = filter_bytes[positions >> 3] >> (positions & 7).astype(np.uint8)
                active = active[np.bitwise_and.reduce(bits, axis=0) & 1 > 0]
                levels[active] = level
        return levels

    def quantise(self, counts: np.ndarray) -> np.ndarray:
        """Map each count to its level."""
        thresholds = self.base ** np.arange(int(62 / math.log2(self.base)) + 1)
        return np.searchsorted(thresholds, counts, side="right")

    def expected_counts(self, levels: np.ndarray) -> np.ndarray:
        """Return the geometric midpoint of each level's count range."""
        powers = float(self.base) ** np.arange(int(levels.max(initial=0)) + 1)
        return np.sqrt(powers / self.base * (powers - 1))[levels]

    def _positions(self, keys: np.ndarray, level: int, num_bytes: int) -> np.ndarray:
        """Compute the keys' bit positions at a level by double hashing, one row per hash function."""
        hash_indices = np.arange(
            max(round(self.bits_per_entry * math.log(2)), 1), dtype=np.uint32
        )
        hashes = mix64(keys + np.uint64(level * 0xD6E8FEB86659FD93 % 2**64))
        base_hash = hashes.astype(np.uint32)
        step = (hashes >> 32).astype(np.uint32)
        positions = (base_hash + hash_indices[:, None] * step).astype(np.int64)
        positions *= 8 * num_bytes
        positions >>= 32
        return positions
