"""Hashing, grouping and searching NumPy arrays inside a task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# The multipliers of the SplitMix64 generator.
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def pair_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each ordered pair of 64-bit hashes."""
    mixed = (left + np.uint64(1)) * _MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(32)
    mixed += right
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(29)
    return mixed


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of a row of parts begins, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Where a new combination of values begins in columns that are sorted together."""
    is_new = np.zeros(len(columns[0]), bool)
    is_new[:1] = True
    for column in columns:
        is_new[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_new)


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values; on hashes, sorting is much quicker than ``np.unique``."""
    ordered = np.sort(values)
    return ordered[run_starts(ordered)]


def find(ordered: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``wanted`` occur in a sorted array, and where they are there."""
    places = np.searchsorted(ordered, wanted)
    inside = np.flatnonzero(places < len(ordered))
    found = inside[ordered[places[inside]] == wanted[inside]]
    return found, places[found]


def batch_slices(sizes: np.ndarray, limit: int) -> list[slice]:
    """Cut a row of parts into runs that exceed ``limit`` by less than their last part."""
    edges = [*run_starts(sizes_to_offsets(sizes)[:-1] // limit).tolist(), len(sizes)]
    return [slice(start, stop) for start, stop in zip(edges, edges[1:])]


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """The parts of ``values`` between ``offsets``, as a column of arrays."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)
