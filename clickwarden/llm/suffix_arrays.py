"""Suffix and longest common prefix (LCP) arrays for byte shards, with merging by binary search."""

from __future__ import annotations

import numpy as np

from clickwarden.llm.arrays import run_start_mask, run_offsets

# Three positions must fit into one sort key.
MAX_SHARD_BYTES = (1 << 21) - 16

_KASAI_LANE = 128


def _fixed_width_view(text: np.ndarray, dtype: str) -> np.ndarray:
    """Return a zero-padded view of the fixed-width value at each offset, including ``len(text)``."""
    padded = np.pad(text, (0, np.dtype(dtype).itemsize))
    return np.ndarray(len(text) + 1, dtype, padded, strides=(1,))


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling (Larsson and Sadakane, "Faster Suffix Sorting", 2007).

    Suffixes with the same prefix form a group, ranked by its position in the sort order. Each round
    sorts a group's members by the rank of the suffix ``depth`` bytes ahead, doubling the depth.
    Singleton groups are fully sorted and are skipped in later rounds.
    """
    if len(text) > MAX_SHARD_BYTES:
        raise ValueError(f"a shard may hold {MAX_SHARD_BYTES} bytes, not {len(text)}")
    size, bits, initial_depth = len(text), 21, 5
    positions, depth = np.arange(size), initial_depth
    prefixes = _fixed_width_view(text, ">u8")[:size] >> np.uint64(
        64 - 8 * initial_depth
    )
    keys = (prefixes.view(np.int64) << bits) | positions
    # Positions past the end get the lowest ranks so that shorter suffixes sort first.
    ranks = np.append(
        np.zeros(size, np.int32), np.arange(initial_depth, dtype=np.int32)[::-1]
    )
    while len(keys):
        keys.sort()
        starts = keys & ((1 << bits) - 1)
        group_mask = run_start_mask(keys >> bits)
        ranks[starts] = group_ranks = (
            np.maximum.accumulate(positions * group_mask) + initial_depth
        )
        group_mask[:-1] &= group_mask[1:]
        unsorted = np.flatnonzero(~group_mask)
        positions = positions[unsorted]
        starts = starts[unsorted]
        group_ranks = group_ranks[unsorted]
        keys = (((group_ranks << bits) | ranks[starts + depth]) << bits) | starts
        depth *= 2
    order = np.empty(size, np.int64)
    order[ranks[:size] - initial_depth] = np.arange(size)
    return order


def lcp_array(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return the LCP length of each suffix in ``order`` and its predecessor (Kasai et al., 2001).

    In text order, the LCP drops by at most one byte between suffixes, so each comparison resumes
    from that bound. The text is split into vectorized lanes, each comparing eight bytes at a time.
    """
    size = len(text)
    words = np.ascontiguousarray(_fixed_width_view(text, "<u8"))
    predecessors = np.full(size, size)
    lcp = np.zeros(size, np.int64)
    predecessors[order[1:]] = order[:-1]
    max_lcp = size - np.maximum(predecessors, np.arange(size))
    positions = np.arange(0, size, _KASAI_LANE)
    lane_ends = np.minimum(positions + _KASAI_LANE, size)
    min_lcp = np.zeros(len(positions), np.int64)
    while len(positions):
        for _ in range((lane_ends - positions).min()):
            diff_bits = (
                words[positions + min_lcp] ^ words[predecessors[positions] + min_lcp]
            )
            matching_bytes = (
                np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3
            )
            lcp[positions] = match_lengths = np.minimum(
                min_lcp + matching_bytes, max_lcp[positions]
            )
            is_done = match_lengths < min_lcp + 8
            positions = positions + is_done
            min_lcp = np.maximum(match_lengths - is_done, 0)
        is_active = positions < lane_ends
        positions = positions[is_active]
        lane_ends = lane_ends[is_active]
        min_lcp = min_lcp[is_active]
    return lcp[order]


def sorted_windows(
    text: np.ndarray, is_start: np.ndarray, window_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each distinct window's first offset, sorted by content, and all offsets of repeats."""
    order = suffix_array(text)
    window_ranks = np.flatnonzero(is_start[order])
    window_ids = np.cumsum(lcp_array(text, order) < window_length)[window_ranks]
    starts = order[window_ranks]
    offsets = run_offsets(run_start_mask(window_ids))
    counts = np.diff(offsets)
    return (
        np.minimum.reduceat(starts, offsets[:-1]),
        starts[np.repeat(counts > 1, counts)],
    )


def merge_windows(
    text: np.ndarray,
    left_starts: np.ndarray,
    right_starts: np.ndarray,
    window_length: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Merge two shards' sorted distinct windows, also returning the offsets of windows in both."""
    if len(left_starts) == 0 or len(right_starts) == 0:
        return np.append(left_starts, right_starts), right_starts[:0]
    windows = _fixed_width_view(text, f"S{window_length}")
    right_windows = windows[right_starts]
    # NumPy requires one sorter index per element; padding with the last index preserves the order.
    sorter = np.pad(left_starts, (0, len(windows) - len(left_starts)), mode="edge")
    insertion_points = np.searchsorted(windows, right_windows, sorter=sorter).clip(
        max=len(left_starts)
    )
    candidate_starts = left_starts.take(insertion_points, mode="clip")
    is_match = windows[candidate_starts] == right_windows
    merged = np.insert(
        left_starts, insertion_points[~is_match], right_starts[~is_match]
    )
    return merged, np.append(candidate_starts[is_match], right_starts[is_match])
