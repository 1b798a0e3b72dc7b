"""Minimal perfect hashing using hash-and-displace (Belazzougui, Botelho and Dietzfelbinger, 2009).

Keys are hashed into buckets of about two. Each bucket has a *pilot* (displacement value) that maps its keys to
unique slots, so `n` keys fill exactly `n` slots and a lookup reads a single pilot regardless of `n`.
"""

import numpy as np

from spinledger.llm.batches import lengths_to_offsets
from spinledger.llm.words import GOLDEN, mix64

PILOT = np.dtype("<i4")


def bucket_count(num_keys: int) -> int:
    return num_keys // 2 + 1


def bucket_indices(hashes: np.ndarray, num_keys: int) -> np.ndarray:
    return (hashes % bucket_count(num_keys)).astype(np.int64)


def slot_indices(hashes: np.ndarray, pilots: np.ndarray, num_keys: int) -> np.ndarray:
    """Map hashes to slots using their buckets' pilots. A negative pilot is the bitwise complement of the slot."""
    displaced = mix64(hashes + pilots.astype(np.uint64) * GOLDEN) % num_keys
    return np.where(pilots < 0, ~pilots, displaced.astype(np.int64))


def find_pilots(hashes: np.ndarray) -> np.ndarray:
    """Find the pilot for each bucket, given distinct unsigned 64-bit hashes.

    The largest buckets are placed first, while most slots are free. Buckets of equal size try the same pilot
    together and accept it if their slots are free and collision-free. Single-key buckets get the remaining slots.
    """
    num_keys = len(hashes)
    if len(np.unique(hashes)) < num_keys:
        raise ValueError("keys must be distinct")
    buckets = bucket_indices(hashes, num_keys)
    sizes = np.bincount(buckets, minlength=bucket_count(num_keys))
    hashes_by_bucket = hashes[np.argsort(buckets, kind="stable")]
    offsets = lengths_to_offsets(sizes)
    pilots = np.zeros(len(sizes), PILOT)
    is_occupied = np.zeros(num_keys, bool)
    for size in range(sizes.max(), 1, -1):
        pending = np.flatnonzero(sizes == size)
        while len(pending):
            pilots[pending] += 1
            slots = slot_indices(
                hashes_by_bucket[offsets[pending, None] + np.arange(size)],
                pilots[pending, None],
                num_keys,
            )
            candidates = np.flatnonzero(~is_occupied[slots].any(axis=1))
            _, inverse, slot_counts = np.unique(
                slots[candidates], return_inverse=True, return_counts=True
            )
            placed = candidates[
                (slot_counts[inverse] == 1).reshape(-1, size).all(axis=1)
            ]
            is_occupied[slots[placed]] = True
            pending = np.delete(pending, placed)
    pilots[sizes == 1] = ~np.flatnonzero(~is_occupied)
    return pilots
