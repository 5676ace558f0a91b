"""Content-defined chunking to co-locate identical windows, and duplicate search over the chunks.

A window's *anchor* is its minimizer: the smallest hash among its fixed-length substrings. Identical
windows therefore have identical anchors. Consecutive windows usually share an anchor, and each such
run forms one *chunk*.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from clickwarden.llm.arrays import (
    RollingHash,
    interval_mask,
    is_repeated,
    sizes_to_offsets,
    concat_ranges,
    run_start_mask,
    run_offsets,
)
from clickwarden.llm.batches import to_binary_array, slices
from clickwarden.llm.suffix_arrays import merge_windows, sorted_windows

# Cap the number of windows per chunk, since a periodic text has the same anchor throughout.
_MAX_WINDOWS = 2_048

_SEPARATOR_BYTES = 4
_HASH_MULTIPLIER = 0x3F58476D1CE4E5B9


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


class AnchoredChunks(NamedTuple):
    """Chunk positions and anchors. A chunk can have internal repeats only if ``recurs`` is true."""

    starts: np.ndarray
    sizes: np.ndarray
    anchors: np.ndarray
    recurs: np.ndarray


def split_into_chunks(
    data: np.ndarray, offsets: np.ndarray, window_length: int, anchor_length: int
) -> AnchoredChunks:
    """Split texts into chunks so that every window belongs to exactly one chunk."""
    hashes = RollingHash(data).windows(anchor_length).view(np.int64) * _HASH_MULTIPLIER
    anchors = _sliding_minimum(hashes, window_length - anchor_length + 1)
    is_run_start = run_start_mask(anchors)
    stops = np.maximum(offsets[1:] - window_length + 1, offsets[:-1])
    for bounds in (offsets, stops):
        is_run_start[bounds[bounds < len(is_run_start)]] = True
    run_bounds = run_offsets(is_run_start)
    within_text = (
        run_bounds[:-1]
        < stops[np.searchsorted(offsets, run_bounds[:-1], side="right") - 1]
    )
    run_starts = run_bounds[:-1][within_text]
    run_ends = run_bounds[1:][within_text]

    chunk_counts = -((run_starts - run_ends) // _MAX_WINDOWS)
    starts = np.repeat(run_starts, chunk_counts) + _MAX_WINDOWS * concat_ranges(
        np.zeros_like(chunk_counts), chunk_counts
    )
    window_counts = np.minimum(np.repeat(run_ends, chunk_counts) - starts, _MAX_WINDOWS)
    anchors = anchors[starts]
    candidate_hashes = hashes[hashes <= anchors.max(initial=np.iinfo(np.int64).min)]
    return AnchoredChunks(
        starts,
        window_counts + window_length - 1,
        anchors,
        np.isin(anchors, candidate_hashes[is_repeated(candidate_hashes)]),
    )


def find_repeated_windows(
    data: np.ndarray,
    offsets: np.ndarray,
    groups: np.ndarray,
    window_length: int,
    shard_bytes: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks over ``data``: starts of repeated windows and starts of first occurrences.

    Chunks must be sorted by ``groups``; only windows in the same group need to be compared.
    Identical chunks in a group are deduplicated before building the suffix array, but their windows
    still count as repeated.
    """
    content_ids = to_binary_array(data, offsets).dictionary_encode().indices.to_numpy()
    dedup_keys = np.cumsum(run_start_mask(groups)) << 32 | content_ids
    _, unique_indices, inverse, counts = np.unique_all(dedup_keys)
    sizes = np.diff(offsets)[unique_indices]
    is_duplicate, is_first = _search_shards(
        data[concat_ranges(offsets[unique_indices], sizes)],
        sizes,
        groups[unique_indices],
        window_length,
        shard_bytes,
    )
    bounds = sizes_to_offsets(sizes)
    has_duplicates = counts > 1
    is_duplicate[
        concat_ranges(
            bounds[:-1][has_duplicates], sizes[has_duplicates] - window_length + 1
        )
    ] = True
    positions = concat_ranges(bounds[inverse], sizes[inverse])
    return is_duplicate[positions], is_first[positions] & np.repeat(
        unique_indices[inverse] == np.arange(len(inverse)), sizes[inverse]
    )


def _search_shards(
    data: np.ndarray,
    sizes: np.ndarray,
    groups: np.ndarray,
    window_length: int,
    shard_bytes: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Find repeated windows using one suffix array per shard of about ``shard_bytes``.

    When a group crosses a shard boundary, its sorted windows are carried over and merged with those
    of the next shard.
    """
    # A unique separator after each chunk keeps common prefixes short, so the sort finishes sooner.
    bounds = sizes_to_offsets(sizes + _SEPARATOR_BYTES)
    is_data = interval_mask(bounds[:-1], bounds[:-1] + sizes, bounds[-1])
    is_start = interval_mask(
        bounds[:-1], bounds[:-1] + sizes - window_length + 1, bounds[-1]
    )
    text = np.empty(bounds[-1], np.uint8)
    text[is_data], text[~is_data] = data, np.arange(len(sizes), dtype="<u4").view(
        np.uint8
    )

    group_bounds = bounds[run_offsets(run_start_mask(groups))]
    is_duplicate = np.zeros(len(text), bool)
    is_first = np.zeros(len(text), bool)
    carryover = np.zeros(0, np.int64)
    for rows in slices(np.diff(bounds), shard_bytes):
        start, end = bounds[rows.start], bounds[rows.stop]
        windows, duplicates = sorted_windows(
            text[start:end], is_start[start:end], window_length
        )
        windows += start
        is_first[windows] = is_duplicate[duplicates + start] = True

        leading_group_end = group_bounds[np.searchsorted(group_bounds, start)]
        trailing_group_start = group_bounds[
            np.searchsorted(group_bounds, end, side="right") - 1
        ]
        boundary_windows = windows[
            (windows < leading_group_end) | (windows >= trailing_group_start)
        ]
        merged, duplicates = merge_windows(
            text[:end], carryover, boundary_windows, window_length
        )
        is_duplicate[duplicates], is_first[duplicates[duplicates >= start]] = (
            True,
            False,
        )
        carryover = merged[merged >= trailing_group_start]
    return is_duplicate[is_data], is_first[is_data]
