"""NumPy utilities for ragged arrays, stored as contiguous segments of one flat array."""

from __future__ import annotations

from itertools import pairwise

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to uniform 64-bit values with the bijective SplitMix64 finalizer."""
    mixed = values.astype(np.uint64) + np.uint64(_BASE)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the total size."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers in each segment. Empty segments sum to 0."""
    return np.diff(sizes_to_offsets(values)[offsets])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def run_offsets(is_run_start: np.ndarray) -> np.ndarray:
    """Convert a run-start mask to run offsets, followed by the total length."""
    return np.append(np.flatnonzero(is_run_start), len(is_run_start))


def distinct(values: np.ndarray) -> np.ndarray:
    """Return sorted distinct values. For integers, sorting is much faster than ``np.unique``."""
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]


def distinct_per_segment(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each segment, returning the values and their new offsets."""
    sorted_values = values.copy()
    for start, end in pairwise(offsets.tolist()):
        sorted_values[start:end].sort()
    is_run_start = run_start_mask(sorted_values)
    is_run_start[offsets[offsets < len(is_run_start)]] = True
    return sorted_values[is_run_start], sizes_to_offsets(is_run_start)[offsets]


def is_repeated(values: np.ndarray) -> np.ndarray:
    """Return a mask of all elements whose value occurs more than once."""
    order = np.argsort(values)
    sorted_values = values[order]
    duplicate_indices = np.flatnonzero(sorted_values[1:] == sorted_values[:-1])
    mask = np.zeros(len(values), bool)
    mask[order[duplicate_indices]] = mask[order[duplicate_indices + 1]] = True
    return mask


def interval_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking positions covered by any half-open interval."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, np.int32(1))
    np.add.at(deltas, ends, np.int32(-1))
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


class RollingHash:
    """Polynomial rolling hash modulo 2**64 that hashes any subarray in constant time."""

    def __init__(self, values: np.ndarray):
        self._sums = np.zeros(len(values) + 1, np.uint64)
        powers = np.cumprod(np.full(len(values), _BASE, np.uint64))
        np.cumsum(powers * values, out=self._sums[1:])
        self._rescale = np.cumprod(np.full(len(values), _BASE_INVERSE, np.uint64))

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the hash of each half-open range ``[start, end)``."""
        return (self._sums[ends] - self._sums[starts]) * self._rescale[starts]

    def windows(self, length: int) -> np.ndarray:
        """Return the hash of each sliding window of ``length`` elements, indexed by its start."""
        sums = self._sums[length:] - self._sums[:-length]
        return sums * self._rescale[: len(sums)]
