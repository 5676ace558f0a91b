"""An LSH index for finding approximate matches of benchmark items in a batch of texts."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from clickwarden.llm.arrays import (
    RollingHash,
    distinct,
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)
from clickwarden.llm.edit_embedding import substring_distance, walks_for_recall
from clickwarden.llm.words import (
    Words,
    letters_and_single_symbols,
    letters_only,
    split_words,
)

# Each item uses the largest window width that does not exceed its length. Long items are split into
# parts; by the pigeonhole principle, at least one part matches as closely as the whole item.
WINDOW_WIDTHS = (1, 2, 3, 4, 5, 6, 8, 10, 12, 15, 18, 22, 26, 31, 37, 44, 53)
MAX_PART_WORDS = 64

_GRAM_LENGTHS = (2, 3)
_WINDOW_BATCH_SIZE = 4_096


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for matching texts against benchmark items.

    A text leaks an item if one of its substrings has an edit distance of at most ``edit_percent``
    percent of the item's word count. An edit inserts, deletes or replaces a word; case, whitespace
    and punctuation are ignored. ``recall`` is the target recall at the maximum edit distance.
    Exact copies are always found.

    Items under ``min_words`` are matched verbatim, including symbols but ignoring case and
    whitespace. They can occur by chance, so they count as leaks only when they match the entire
    text. A match within a longer text is a *short hit*.
    """

    edit_percent: int = 20
    recall: float = 0.98
    min_words: int = 5

    def edits(self, num_words: int) -> int:
        """Return the maximum edit distance allowed for an item of ``num_words`` words."""
        return self.edit_percent * num_words // 100


class _ItemPart(NamedTuple):
    item: int
    offset: int
    words: np.ndarray


def _split_normalized_words(
    texts: pa.Array, classify_char: Callable[[str], int] = letters_only
) -> Words:
    casefolded = pa.array(
        [text.casefold() for text in texts.to_pylist()], pa.large_string()
    )
    return split_words(casefolded, classify_char)


class _HashFilter:
    """A single-hash Bloom filter for uniform hashes, with a few percent false positives."""

    def __init__(self, hashes: np.ndarray):
        bits = len(hashes).bit_length() + 4
        self._shift = np.uint64(64 - bits)
        self._table = np.zeros(1 << bits, bool)
        self._table[hashes >> self._shift] = True

    def admits(self, hashes: np.ndarray) -> np.ndarray:
        return self._table.take((hashes >> self._shift).view(np.int64))


class _WidthTable:
    """An LSH table for all item parts with the same window width."""

    def __init__(self, width: int, parts: Sequence[_ItemPart], config: MatchConfig):
        max_length = max(len(part.words) for part in parts)
        self.width = width
        self.parts = parts
        self.edits = config.edits(max_length)
        self._walks = walks_for_recall(width, max_length, self.edits, config.recall)
        keys = self._keys_of(np.stack([part.words[:width] for part in parts]))
        order = np.argsort(keys)
        self._keys = keys[order]
        self._owners = (order % len(parts)).astype(np.int32)
        self._filter = _HashFilter(keys)

    def _keys_of(self, windows: np.ndarray) -> np.ndarray:
        return np.concatenate([walk.keys(windows) for walk in self._walks]).ravel()

    def collisions(self, windows: np.ndarray) -> Iterator[tuple[int, _ItemPart]]:
        """Yield (row index, part) for each window and item part that share an LSH key."""
        keys = self._keys_of(windows)
        candidates = np.flatnonzero(self._filter.admits(keys))
        starts = np.searchsorted(self._keys, keys[candidates])
        counts = np.searchsorted(self._keys, keys[candidates], side="right") - starts
        rows = np.repeat(candidates % len(windows), counts)
        for pair in distinct(
            (rows << 32) | self._owners[concat_ranges(starts, counts)]
        ).tolist():
            yield pair >> 32, self.parts[pair & 0xFFFFFFFF]


class _Windows:
    """Sliding windows starting at each word in a batch, padded past the end of their text."""

    def __init__(self, words: Words, ngram_filter: _HashFilter):
        self.owners = offsets_to_segment_ids(words.offsets)
        self._hashes, self._limits = words.hashes, words.offsets[self.owners + 1]
        self._rolling = RollingHash(words.hashes)
        self._known = {
            length: sizes_to_offsets(
                np.pad(
                    ngram_filter.admits(self._rolling.windows(length)),
                    (0, MAX_PART_WORDS),
                )
            ).astype(np.int32)
            for length in _GRAM_LENGTHS
        }

    def plausible(self, width: int, max_edits: int) -> np.ndarray:
        """Return the start positions of windows that could be within ``max_edits`` of an item.

        An edit changes at most n of a window's n-grams, so the count filter has no false negatives.
        """
        count = len(self._hashes)
        min_counts = {
            n: width - n + 1 - n * max_edits for n in _GRAM_LENGTHS if n <= width
        }
        mask = np.ones(count, bool)
        for n, min_count in min_counts.items():
            mask &= (
                self._known[n][width - n + 1 :][:count] - self._known[n][:count]
                >= min_count
            )
        starts = np.flatnonzero(mask)
        for n, min_count in min_counts.items():
            ends = np.maximum(self._ends(starts, width) - n + 1, starts)
            starts = starts[self._known[n][ends] - self._known[n][starts] >= min_count]
        return starts

    def _ends(self, starts: np.ndarray, width: int) -> np.ndarray:
        return np.minimum(starts + width, self._limits[starts])

    def collisions(self, table: _WidthTable) -> Iterator[tuple[int, _ItemPart]]:
        """Yield (window start, part) for each LSH collision, embedding duplicate windows once."""
        starts = self.plausible(table.width, table.edits)
        starts_by_hash = defaultdict(list)
        window_hashes = self._rolling.between(starts, self._ends(starts, table.width))
        for window_hash, start in zip(window_hashes.tolist(), starts.tolist()):
            starts_by_hash[window_hash].append(start)
        groups = list(starts_by_hash.values())
        for i in range(0, len(groups), _WINDOW_BATCH_SIZE):
            first_starts = np.array(
                [group[:1] for group in groups[i : i + _WINDOW_BATCH_SIZE]]
            )
            pos = first_starts + np.arange(table.width)
            windows = self._hashes.take(pos, mode="clip") * (
                pos < self._limits[first_starts]
            )
            for row, part in table.collisions(windows):
                yield from ((start, part) for start in groups[i + row])


class _ShortItemIndex:
    """An exact-match index keyed by a hash of each item's words and symbols. Skips blank items."""

    def __init__(self, texts: pa.Array, item_indices: np.ndarray):
        words = _split_normalized_words(
            texts.take(item_indices), letters_and_single_symbols
        )
        sizes = np.diff(words.offsets)
        nonempty = np.flatnonzero(sizes)
        keys = RollingHash(words.hashes).between(
            words.offsets[nonempty], words.offsets[nonempty + 1]
        )
        self._sizes = distinct(sizes[nonempty]).tolist()
        self._filter = _HashFilter(keys)
        self._items = defaultdict(list)
        for key, item_idx in zip(keys.tolist(), item_indices[nonempty].tolist()):
            self._items[key].append(item_idx)

    def copies(self, texts: pa.Array) -> Iterator[tuple[int, int, bool]]:
        """Yield the text index and item index of each match, and whether it spans the full text."""
        words = _split_normalized_words(texts, letters_and_single_symbols)
        rolling = RollingHash(words.hashes)
        text_indices = offsets_to_segment_ids(words.offsets)
        text_sizes = np.diff(words.offsets).tolist()
        for size in self._sizes:
            keys = rolling.windows(size)
            starts = np.flatnonzero(self._filter.admits(keys))
            starts = starts[text_indices[starts] == text_indices[starts + size - 1]]
            for text_idx, key in set(
                zip(text_indices[starts].tolist(), keys[starts].tolist())
            ):
                for item_idx in self._items.get(key, ()):
                    yield text_idx, item_idx, text_sizes[text_idx] == size


class ItemIndex:
    """LSH tables over embedded item windows. Items are identified by their input position."""

    def __init__(self, texts: pa.Array, config: MatchConfig):
        words = _split_normalized_words(texts)
        self._matching = config
        self._items = np.split(words.hashes, words.offsets[1:-1])
        rolling = RollingHash(words.hashes)
        self._grams = _HashFilter(
            np.concatenate([rolling.windows(n) for n in _GRAM_LENGTHS])
        )
        by_width = defaultdict(list)
        for part in self._parts():
            by_width[
                max(width for width in WINDOW_WIDTHS if width <= len(part.words))
            ].append(part)
        self._tables = [
            _WidthTable(width, parts, config) for width, parts in by_width.items()
        ]
        short_indices = np.flatnonzero(
            np.diff(words.offsets) < max(config.min_words, 1)
        )
        self._short = (
            _ShortItemIndex(texts, short_indices) if len(short_indices) else None
        )

    def _parts(self) -> Iterator[_ItemPart]:
        for item_idx, words in enumerate(self._items):
            if len(words) >= max(self._matching.min_words, 1):
                num_parts = math.ceil(len(words) / MAX_PART_WORDS)
                for positions in np.array_split(np.arange(len(words)), num_parts):
                    yield _ItemPart(item_idx, int(positions[0]), words[positions])

    def leaks(self, texts: pa.Array) -> list[list[tuple[int, int | None]]]:
        """Return a list of (item index, exact edit distance) matches for each text.

        Short hits are included with a distance of ``None``.
        """
        words = _split_normalized_words(texts)
        candidates = defaultdict(list)
        windows = _Windows(words, self._grams)
        for table in self._tables:
            for start, part in windows.collisions(table):
                candidates[int(windows.owners[start]), part.item].append(
                    start - part.offset
                )

        matches = [[] for _ in range(len(texts))]
        for (text_idx, item_idx), starts in sorted(candidates.items()):
            begin, end = words.offsets[text_idx : text_idx + 2]
            pattern = self._items[item_idx]
            edits = _local_edit_distance(
                pattern, words.hashes[begin:end], np.sort(starts) - begin
            )
            if edits <= self._matching.edits(len(pattern)):
                matches[text_idx].append((item_idx, edits))
        if self._short:
            for text_idx, item_idx, is_full_match in self._short.copies(texts):
                matches[text_idx].append((item_idx, 0 if is_full_match else None))
        return matches


def _local_edit_distance(
    pattern: np.ndarray, text: np.ndarray, starts: np.ndarray
) -> int:
    """Return the minimum edit distance to a substring within one pattern length of any start."""
    min_distance, size = len(pattern), len(pattern)
    for cluster in np.split(starts, np.flatnonzero(np.diff(starts) > 3 * size) + 1):
        if min_distance > 0:
            region = text[max(cluster[0] - size, 0) : cluster[-1] + 2 * size]
            min_distance = min(
                min_distance, substring_distance(pattern.tolist(), region.tolist())
            )
    return min_distance
