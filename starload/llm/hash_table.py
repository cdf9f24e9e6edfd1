"""Hash tables mapping 64-bit hashes to counts, stored in two flat arrays for cheap broadcast and bulk lookup."""

import numpy as np

MISSING = -1

# 2 ** 64 divided by the golden ratio, the standard multiplier for Fibonacci hashing.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def hash_int64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers. Distinct inputs never collide."""
    product = values.view(np.uint64) * _GOLDEN_RATIO_64
    return (product ^ product >> 32).view(np.int64)


class HashTable:
    """An immutable hash table with linear probing and a load factor of at most 0.5.

    Keys must be distinct hashes, and values must be non-negative.
    """

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self._mask = (2 << max(len(keys) - 1, 0).bit_length()) - 1
        self._keys = np.zeros(self._mask + 1, np.int64)
        self._values = np.full(self._mask + 1, MISSING, values.dtype)
        slots = keys & self._mask
        while len(keys):
            is_free = self._values[slots] == MISSING
            self._keys[slots[is_free]] = keys[is_free]
            inserted = is_free & (self._keys[slots] == keys)
            self._values[slots[inserted]] = values[inserted]
            keys = keys[~inserted]
            values = values[~inserted]
            slots = (slots[~inserted] + 1) & self._mask

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the value for each key, or ``MISSING`` if the key is absent."""
        result = np.full(len(keys), MISSING, np.int64)
        pending = np.arange(len(keys))
        slots = keys & self._mask
        while len(pending):
            values = self._values[slots]
            is_hit = self._keys[slots] == keys[pending]
            result[pending[is_hit]] = values[is_hit]
            is_collision = ~is_hit & (values != MISSING)
            pending = pending[is_collision]
            slots = (slots[is_collision] + 1) & self._mask
        return result


class HashCache:
    """A direct-mapped cache with ``2 ** bits`` slots. A new key evicts the existing entry in its slot."""

    def __init__(self, bits: int):
        self._mask = (1 << bits) - 1
        self._keys = np.zeros(self._mask + 1, np.int64)
        self._values = np.full(self._mask + 1, MISSING, np.int32)

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the value for each key, or ``MISSING`` on a cache miss."""
        slots = keys & self._mask
        return np.where(self._keys[slots] == keys, self._values[slots], MISSING)

    def put(self, keys: np.ndarray, values: np.ndarray) -> None:
        slots, first_indices = np.unique(keys & self._mask, return_index=True)
        self._keys[slots], self._values[slots] = (
            keys[first_indices],
            values[first_indices],
        )
