"""A cuckoo filter (Fan et al., 2014) with vectorized insert, delete and lookup over arrays of 64-bit hashes."""

import numpy as np

from cohortline.llm.arrays import mix64
from cohortline.operators.batches import register_pickle_by_value

register_pickle_by_value(__name__)

SLOTS_PER_BUCKET = 4
MAX_EVICTIONS = 500
_EMPTY = 0


class CuckooFilter:
    """A set of 16-bit fingerprints, each in one of two buckets. The false positive rate is about 1 in 10,000."""

    def __init__(self, slots: np.ndarray):
        self.slots = slots.reshape(-1, SLOTS_PER_BUCKET)

    @classmethod
    def holding(cls, keys: np.ndarray) -> "CuckooFilter":
        """Build a filter from distinct keys, with a load factor of at most 0.5."""
        n_slots = 1 << max(2 * len(keys), 32).bit_length()
        while not (cuckoo_filter := cls(np.zeros(n_slots, "<u2"))).insert(keys):
            n_slots *= 2
        return cuckoo_filter

    @classmethod
    def from_bytes(cls, data: bytes) -> "CuckooFilter":
        """Deserialize a filter from the output of ``to_bytes``."""
        return cls(np.frombuffer(data, "<u2").copy())

    def to_bytes(self) -> bytes:
        """Serialize the filter."""
        return self.slots.tobytes()

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """Return a mask of the keys that may be present. There are no false negatives."""
        fingerprints, buckets = self._locate(keys)
        return (
            self.slots.ravel()[self._homes(fingerprints, buckets)]
            == fingerprints[:, None]
        ).any(axis=1)

    def insert(self, keys: np.ndarray) -> bool:
        """Insert keys not already present. Return False on overflow: keys were lost and the filter must be rebuilt."""
        fingerprints, buckets = self._locate(keys)
        rng = np.random.default_rng(0)
        for _ in range(MAX_EVICTIONS):
            if not len(fingerprints):
                break
            # Insert one fingerprint per bucket per iteration, evicting a random entry if the bucket is full.
            bucket_idx, key_idx = np.unique(buckets, return_index=True)
            is_free = self.slots[bucket_idx] == _EMPTY
            slot_idx = np.where(
                is_free.any(axis=1),
                is_free.argmax(axis=1),
                rng.integers(0, SLOTS_PER_BUCKET, len(key_idx)),
            )
            fingerprints[key_idx], self.slots[bucket_idx, slot_idx] = (
                self.slots[bucket_idx, slot_idx],
                fingerprints[key_idx],
            )
            buckets[key_idx] = self._other_bucket(fingerprints[key_idx], bucket_idx)
            is_pending = fingerprints != _EMPTY
            fingerprints = fingerprints[is_pending]
            buckets = buckets[is_pending]
        return not len(fingerprints)

    def delete(self, keys: np.ndarray) -> None:
        """Delete keys known to be present. Deleting an absent key could remove a colliding key's fingerprint."""
        fingerprints, buckets = self._locate(keys)
        candidate_slots = self._homes(fingerprints, buckets)
        slots = self.slots.ravel()
        while len(fingerprints):
            matches = slots[candidate_slots] == fingerprints[:, None]
            if not matches.any(axis=1).all():
                raise KeyError("a key to delete is not in the filter")
            slot_idx, key_idx = np.unique(
                candidate_slots[
                    np.arange(len(candidate_slots)), matches.argmax(axis=1)
                ],
                return_index=True,
            )
            slots[slot_idx] = _EMPTY
            fingerprints = np.delete(fingerprints, key_idx)
            candidate_slots = np.delete(candidate_slots, key_idx, axis=0)

    def _locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.maximum((keys >> 48).astype(np.uint16), 1), keys & (
            len(self.slots) - 1
        )

    def _other_bucket(
        self, fingerprints: np.ndarray, buckets: np.ndarray
    ) -> np.ndarray:
        return (buckets ^ mix64(fingerprints.astype(np.uint64)).view(np.int64)) & (
            len(self.slots) - 1
        )

    def _homes(self, fingerprints: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        """Return the flat slot indices of both candidate buckets for each fingerprint."""
        bucket_pairs = np.stack(
            [buckets, self._other_bucket(fingerprints, buckets)], axis=1
        )
        return (
            bucket_pairs[:, :, None] * SLOTS_PER_BUCKET + np.arange(SLOTS_PER_BUCKET)
        ).reshape(-1, 2 * SLOTS_PER_BUCKET)
