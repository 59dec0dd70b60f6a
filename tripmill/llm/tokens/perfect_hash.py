"""Minimal perfect hashing by hash and displace (Belazzougui, Botelho and Dietzfelbinger, 2009).

Keys are distinct 64-bit hashes, assigned to buckets of two keys on average. Each bucket has a
*pilot* (displacement value) that maps its keys to slots without collisions, so ``n`` keys fill
exactly ``n`` slots at 16 bits per key. A negative pilot directly encodes the slot of a single-key
bucket.
"""

from __future__ import annotations

import numpy as np

from tripmill.llm.arrays import GOLDEN_RATIO_64, mix64, sizes_to_offsets

PILOT_DTYPE = np.dtype("<i4")


def bucket_count(n_keys: int) -> int:
    """Return the number of buckets, and therefore pilots, for ``n_keys`` keys."""
    return n_keys // 2 + 1


def compute_buckets(keys: np.ndarray, n_keys: int) -> np.ndarray:
    """Return the bucket index of each key."""
    return (mix64(keys) % np.uint64(bucket_count(n_keys))).astype(np.int64)


def compute_slots(keys: np.ndarray, pilots: np.ndarray, n_keys: int) -> np.ndarray:
    """Return each key's slot given its bucket's pilot. Unknown keys map to an arbitrary slot."""
    displaced = mix64(
        keys + (pilots.astype(np.uint64) + 1) * GOLDEN_RATIO_64
    ) % np.uint64(n_keys)
    return np.where(pilots < 0, -1 - pilots, displaced.astype(np.int64))


def find_pilots(keys: np.ndarray) -> np.ndarray:
    """Find pilots for distinct ``keys``, placing buckets in batches by size, largest first."""
    n_keys = len(keys)
    buckets = compute_buckets(keys, n_keys)
    sizes = np.bincount(buckets, minlength=bucket_count(n_keys))
    keys_by_bucket = keys[np.argsort(buckets)]
    starts = sizes_to_offsets(sizes)
    pilots = np.zeros(len(sizes), PILOT_DTYPE)
    is_free = np.ones(n_keys, bool)
    key_by_slot = np.zeros(n_keys, np.uint64)
    for size in range(sizes.max(), 1, -1):
        pending = np.flatnonzero(sizes == size)
        while len(pending):
            bucket_keys = keys_by_bucket[starts[pending, None] + np.arange(size)]
            slots = compute_slots(bucket_keys, pilots[pending, None], n_keys)
            key_by_slot[slots] = bucket_keys
            is_placed = (is_free[slots] & (key_by_slot[slots] == bucket_keys)).all(
                axis=1
            )
            is_free[slots[is_placed]] = False
            pending = pending[~is_placed]
            pilots[pending] += 1
    pilots[sizes == 1] = -1 - np.flatnonzero(is_free)
    return pilots
