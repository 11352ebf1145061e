"""A vectorised cuckoo filter (Fan, Andersen, Kaminsky and Mitzenmacher, 2014).

Each key is stored as a 16-bit fingerprint in one of two buckets. Unlike a Bloom filter, it supports
deletion, and a key inserted twice is counted twice.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from fitrate.llm.arrays import mix64

SLOTS_PER_BUCKET = 4

_MAX_EVICTION_ROUNDS = 500


@dataclass
class CuckooFilter:
    """Fingerprint ``slots`` per bucket (0 if empty), plus a sorted ``stash`` of overflow entries."""

    slots: np.ndarray
    stash: np.ndarray

    @classmethod
    def empty(cls, buckets: int) -> CuckooFilter:
        """Create an empty filter with the given number of ``buckets``, a power of two."""
        if buckets < 2 or buckets.bit_count() != 1:
            raise ValueError("buckets must be a power of two, at least 2")
        return cls(
            np.zeros((buckets, SLOTS_PER_BUCKET), np.uint16), np.empty(0, np.int64)
        )

    def count(self, keys: np.ndarray) -> np.ndarray:
        """Return the count of each unsigned 64-bit key. Never undercounts, and rarely overcounts."""
        buckets, fingerprints = self._address(keys)
        candidate_slots = np.hstack(
            [self.slots[buckets], self.slots[self._other(buckets, fingerprints)]]
        )
        entries = self._stash_entries(buckets, fingerprints)
        stash_counts = self.stash.searchsorted(
            entries, "right"
        ) - self.stash.searchsorted(entries)
        return (candidate_slots == fingerprints[:, None]).sum(axis=1) + stash_counts

    def insert(self, keys: np.ndarray) -> None:
        """Insert one occurrence of each key. A bucket accepts one key per round, evicting if full."""
        buckets, fingerprints = self._address(keys)
        rng = np.random.default_rng(0)
        for _ in range(_MAX_EVICTION_ROUNDS):
            if not len(fingerprints):
                return
            targets, indices = np.unique(buckets, return_index=True)
            is_free = self.slots[targets] == 0
            eviction_slots = rng.integers(SLOTS_PER_BUCKET, size=len(targets))
            slots = np.where(
                is_free.any(axis=1), is_free.argmax(axis=1), eviction_slots
            )
            self.slots[targets, slots], fingerprints[indices] = (
                fingerprints[indices],
                self.slots[targets, slots],
            )
            buckets = buckets[fingerprints > 0]
            fingerprints = fingerprints[fingerprints > 0]
            buckets = self._other(buckets, fingerprints)
        self.stash = np.sort(
            np.append(self.stash, self._stash_entries(buckets, fingerprints))
        )

    def delete(self, keys: np.ndarray) -> None:
        """Remove one occurrence of each key. Only keys that were inserted may be deleted."""
        buckets, fingerprints = self._address(keys)
        while len(fingerprints):
            in_first_bucket = (self.slots[buckets] == fingerprints[:, None]).any(axis=1)
            buckets = np.where(
                in_first_bucket, buckets, self._other(buckets, fingerprints)
            )
            matches = self.slots[buckets] == fingerprints[:, None]
            in_table = matches.any(axis=1)
            for entry in self._stash_entries(
                buckets[~in_table], fingerprints[~in_table]
            ):
                self.stash = np.delete(
                    self.stash, np.flatnonzero(self.stash == entry)[:1]
                )
            flat_slots = buckets * SLOTS_PER_BUCKET + matches.argmax(axis=1)
            slots_to_clear, first_indices = np.unique(
                flat_slots[in_table], return_index=True
            )
            self.slots.flat[slots_to_clear] = 0
            buckets, fingerprints = (
                np.delete(arr[in_table], first_indices)
                for arr in (buckets, fingerprints)
            )

    def _address(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes = mix64(keys)
        buckets = (hashes >> 16).astype(np.int64) & (len(self.slots) - 1)
        return buckets, np.maximum(hashes.astype(np.uint16), 1)

    def _other(self, buckets: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        """Return each fingerprint's alternate bucket, given either of its two buckets."""
        xor_masks = mix64(fingerprints.astype(np.uint64)).astype(np.int64) & (
            len(self.slots) - 1
        )
        return buckets ^ (xor_masks | 1)

    def _stash_entries(
        self, buckets: np.ndarray, fingerprints: np.ndarray
    ) -> np.ndarray:
        return (
            np.minimum(buckets, self._other(buckets, fingerprints)) << 16 | fingerprints
        )
