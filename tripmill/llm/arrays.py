"""Helpers for ragged arrays, stored as a flat array of values plus segment offsets."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa

# SplitMix64 constants: the generator's increment and its finaliser's multipliers.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_FILTER_SLOTS_PER_KEY = 16


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def find_segment_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the segment containing each position."""
    return np.searchsorted(offsets, positions, "right") - 1


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of the consecutive runs in which all ``keys`` are constant."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def distinct_per_segment(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each segment's sorted distinct values and their offsets.

    Sorts each segment of ``values`` in place.
    """
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    distinct_indices = np.flatnonzero(is_first[:-1])
    return values[distinct_indices], np.searchsorted(distinct_indices, offsets)


def bounded_slices(sizes: np.ndarray, limit: int) -> list[slice]:
    """Batch segments into consecutive slices that exceed ``limit`` by at most the last segment."""
    boundaries = run_offsets(sizes_to_offsets(sizes)[:-1] // limit)
    return [slice(start, end) for start, end in pairwise(boundaries.tolist())]


def search_sorted_keys(
    keys: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each target's insertion index in sorted ``keys`` and a mask of the targets found."""
    indices = np.searchsorted(keys, targets)
    found = indices < len(keys)
    found[found] = keys[indices[found]] == targets[found]
    return indices, found


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from named field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def release_memory() -> None:
    """Release unused Arrow pool memory to the OS, since Python workers are reused across tasks."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


class HashSet:
    """Sorted 64-bit hashes with a prefilter on their low bits that rejects most non-members."""

    def __init__(self, sorted_hashes: np.ndarray) -> None:
        self.hashes = sorted_hashes
        self._filter = np.zeros(
            1 << (len(self.hashes) * _FILTER_SLOTS_PER_KEY).bit_length(), bool
        )
        self._filter[self._slots(self.hashes)] = True

    def find(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of matching ``targets`` and each one's first index in ``hashes``."""
        candidates = np.flatnonzero(self._filter[self._slots(targets)])
        indices, found = search_sorted_keys(self.hashes, targets[candidates])
        return candidates[found], indices[found]

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return hashes.view(np.int64) & (len(self._filter) - 1)
