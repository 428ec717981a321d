"""A minimal perfect hash that maps n known keys to slots 0 to n - 1 with constant-time lookup.

Implements hash-and-displace (Belazzougui, Botelho and Dietzfelbinger, 2009). Keys are hashed into
buckets of about two. In descending order of size, each bucket gets the first pilot under which all
its keys hash to free slots. Singleton buckets come last and take the remaining slots, which their
pilots encode directly.
"""

import numpy as np

from tablework.llm.words import mix64

PILOT_TYPE = np.dtype("<i4")

_KEYS_PER_BUCKET = 2


def get_bucket_count(key_count: int) -> int:
    """Return the number of buckets, and therefore pilots, for ``key_count`` keys."""
    return key_count // _KEYS_PER_BUCKET + 1


def compute_buckets(keys: np.ndarray, key_count: int) -> np.ndarray:
    """Return the bucket index of each unsigned 64-bit key."""
    return (mix64(keys) % get_bucket_count(key_count)).astype(np.int64)


def compute_slots(keys: np.ndarray, pilots: np.ndarray, key_count: int) -> np.ndarray:
    """Return each key's slot, given its bucket's pilot. Unknown keys map to an arbitrary slot."""
    hashed = mix64(keys ^ mix64(pilots.astype(np.uint64) + 1)) % key_count
    return np.where(pilots < 0, ~pilots, hashed.astype(np.int64))


def find_pilots(keys: np.ndarray) -> np.ndarray:
    """Find a pilot for every bucket. ``keys`` must be distinct unsigned 64-bit integers."""
    key_count = len(keys)
    if len(np.unique(keys)) < key_count:
        raise ValueError("the keys of a perfect hash must be distinct")
    buckets = compute_buckets(keys, key_count)
    sizes = np.bincount(buckets, minlength=get_bucket_count(key_count))
    keys = keys[np.argsort(buckets)]
    bucket_offsets = np.cumsum(sizes) - sizes
    pilots = np.zeros(len(sizes), PILOT_TYPE)
    is_occupied = np.zeros(key_count, bool)

    for size in range(sizes.max(), 1, -1):
        pending = np.flatnonzero(sizes == size)
        while len(pending):
            bucket_keys = keys[bucket_offsets[pending, None] + np.arange(size)]
            slots = compute_slots(bucket_keys, pilots[pending, None], key_count)
            is_first_occurrence = np.zeros(slots.size, bool)
            is_first_occurrence[np.unique(slots, return_index=True)[1]] = True
            is_collision_free = (
                is_first_occurrence.reshape(slots.shape) & ~is_occupied[slots]
            ).all(axis=1)
            is_occupied[slots[is_collision_free]] = True
            pending = pending[~is_collision_free]
            pilots[pending] += 1
    pilots[sizes == 1] = ~np.flatnonzero(~is_occupied)
    return pilots
