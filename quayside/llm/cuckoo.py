"""A vectorized cuckoo filter (Fan et al., 2014) over arrays of 64-bit hashes."""

from __future__ import annotations

import numpy as np

SLOTS_PER_BUCKET = 4

_INITIAL_LOAD_FACTOR = 0.7
_MAX_LOAD_FACTOR = 0.95
_MAX_EVICTION_ROUNDS = 500
# Odd multiplier that spreads fingerprints across bucket indices.
_HASH_MULTIPLIER = 0x5BD1E995


class FilterFullError(Exception):
    """Raised when the hashes do not fit in the filter. The filter is left unchanged."""


class CuckooFilter:
    """An approximate membership filter that supports deletion.

    There are no false negatives, and the false positive rate is about 1 in 10,000. Each member is
    stored as a 16-bit fingerprint in one of two buckets. Either bucket index can be derived from
    the other and the fingerprint. Empty slots hold 0.
    """

    def __init__(self, table: bytes):
        self._slots = np.frombuffer(table, "<u2").reshape(-1, SLOTS_PER_BUCKET)

    @classmethod
    def holding(cls, hashes: np.ndarray) -> CuckooFilter:
        """Build a filter containing ``hashes``, with spare capacity for later inserts."""
        num_buckets = (
            1 << int(len(hashes) / SLOTS_PER_BUCKET / _INITIAL_LOAD_FACTOR).bit_length()
        )
        while True:
            cuckoo_filter = cls(bytes(2 * SLOTS_PER_BUCKET * num_buckets))
            try:
                cuckoo_filter.insert(hashes)
                return cuckoo_filter
            except FilterFullError:
                num_buckets *= 2

    def to_bytes(self) -> bytes:
        return self._slots.tobytes()

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        fingerprints, buckets = self._locate(hashes)
        candidate_slots = np.hstack(
            [self._slots[buckets], self._slots[self._other(fingerprints, buckets)]]
        )
        return (candidate_slots == fingerprints[:, None]).any(axis=1)

    def insert(self, hashes: np.ndarray) -> None:
        """Insert hashes that are not already members. The resulting table is deterministic."""
        slots = self._slots.copy()
        if np.count_nonzero(slots) + len(hashes) > _MAX_LOAD_FACTOR * slots.size:
            raise FilterFullError
        fingerprints, buckets = self._locate(np.sort(hashes))
        rng = np.random.default_rng(0)
        for _ in range(_MAX_EVICTION_ROUNDS):
            if not len(fingerprints):
                self._slots = slots
                return
            # Insert one fingerprint per bucket per round, evicting another if no slot is free.
            unique_buckets, first_indices = np.unique(buckets, return_index=True)
            is_free = slots[unique_buckets] == 0
            eviction_slot = rng.integers(SLOTS_PER_BUCKET, size=len(unique_buckets))
            slot = np.where(is_free.any(axis=1), is_free.argmax(axis=1), eviction_slot)
            fingerprints[first_indices], slots[unique_buckets, slot] = (
                slots[unique_buckets, slot],
                fingerprints[first_indices],
            )
            fingerprints, buckets = (
                fingerprints[fingerprints != 0],
                self._other(fingerprints, buckets)[fingerprints != 0],
            )
        raise FilterFullError

    def delete(self, hashes: np.ndarray) -> None:
        """Delete members. Never pass a non-member: it could remove a member's fingerprint."""
        slots = self._slots.copy()
        fingerprints, buckets = self._locate(np.sort(hashes))
        while len(fingerprints):
            in_bucket = (slots[buckets] == fingerprints[:, None]).any(axis=1)
            buckets = np.where(in_bucket, buckets, self._other(fingerprints, buckets))
            unique_buckets, first_indices = np.unique(buckets, return_index=True)
            matches = slots[unique_buckets] == fingerprints[first_indices, None]
            if not matches.any(axis=1).all():
                raise KeyError("not a member of the filter")
            slots[unique_buckets, matches.argmax(axis=1)] = 0
            fingerprints = np.delete(fingerprints, first_indices)
            buckets = np.delete(buckets, first_indices)
        self._slots = slots

    def _locate(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes = hashes.view(np.int64)
        return np.maximum((hashes >> 48).astype("<u2"), 1), hashes & (
            len(self._slots) - 1
        )

    def _other(self, fingerprints: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        return (buckets ^ fingerprints.astype(np.int64) * _HASH_MULTIPLIER) & (
            len(self._slots) - 1
        )
