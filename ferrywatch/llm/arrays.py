"""Shared NumPy utilities for hashing, ragged ranges, sorting and lookups."""

from collections.abc import Iterator

import numpy as np

# Standard SplitMix64 constants.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with SplitMix64, a bijection in which every output bit depends on every input bit."""
    mixed = values.view(np.uint64) + GOLDEN_RATIO_64
    mixed ^= mixed >> 30
    mixed *= _MIX_FIRST
    mixed ^= mixed >> 27
    mixed *= _MIX_SECOND
    mixed ^= mixed >> 31
    return mixed


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the end offset of the last one."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the sizes of consecutive segments."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each maximal run of rows that are equal in all columns."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``limit``; an oversized element gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stable-sort uint64 keys in ascending order and return them with their original indices.

    NumPy's ``sort`` is several times faster than ``argsort``, so the indices are packed into the keys'
    low bits. A second sort corrects the rare keys that differ only in those bits.
    """
    index_mask = np.uint64(2 ** len(keys).bit_length() - 1)
    packed = (keys & ~index_mask) | np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    order = (packed & index_mask).view(np.int64)
    sorted_keys = keys.take(order)
    if (sorted_keys[1:] < sorted_keys[:-1]).any():
        fixup_order = np.argsort(sorted_keys, kind="stable")
        return sorted_keys[fixup_order], order[fixup_order]
    return sorted_keys, order


class VectorizedHashMap:
    """An immutable hash map from unique 64-bit keys to values, with vectorized lookups."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, default: float) -> None:
        slot_bits = (8 * len(keys) + 1).bit_length()
        self._shift = np.uint64(64 - slot_bits)
        order = np.argsort(self._slots(keys), kind="stable")
        slots = self._slots(keys[order])
        starts, sizes = runs(slots)
        # Entry 0 is a sentinel that holds the value for missing keys and terminates every collision chain.
        self._keys = np.insert(keys[order].view(np.uint64), 0, 0)
        self._values = np.insert(values[order], 0, default)
        self._first = np.zeros(2**slot_bits, np.min_scalar_type(len(keys)))
        self._first[slots[starts]] = starts + 1
        self._next = np.arange(1, len(keys) + 2)
        self._next[starts + sizes] = 0

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * GOLDEN_RATIO_64) >> self._shift).view(np.int64)

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        keys = keys.view(np.uint64)
        entries = self._first.take(self._slots(keys)).astype(np.int64)
        pending = np.flatnonzero((self._keys.take(entries) != keys) & (entries != 0))
        while len(pending):
            entries[pending] = candidates = self._next.take(entries[pending])
            pending = pending[
                (self._keys.take(candidates) != keys[pending]) & (candidates != 0)
            ]
        return self._values.take(entries)
