"""Shingle sets, parity sketches and exact similarity matching for a bounded number of texts.

Each shingle flips the sketch bit indexed by its hash. Shared shingles cancel, so the Hamming
distance between two sketches is at most the size of the sets' symmetric difference. Similar sets
differ in at most ``d`` shingles, so if their sketches are partitioned into blocks in the same way,
at most ``d`` blocks differ, by the pigeonhole principle.

Sketches have two representations. The sparse one has a bit for each of the 2**64 hashes, so a block
is effectively unique to its shingles, and its signature is the XOR of its set bit positions. The
dense one is folded to a few bits per shingle, and can prune a pair with a single popcount.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clickwarden.llm.arrays import (
    RollingHash,
    distinct_per_segment,
    splitmix64,
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)
from clickwarden.llm.words import between_spaces, split_words

_LOWEST_BAND_BITS = 7
_FOLDED_BITS_PER_BLOCK = 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle length (``shingle_words``) and minimum Jaccard similarity (``percent``) to match."""

    shingle_words: int = 5
    percent: int = 75

    def __post_init__(self):
        if not 50 <= self.percent <= 100:
            raise ValueError(
                "percent must be from 50 to 100, so that links stay within two bands"
            )

    def most_different(self, smaller_sizes: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference of matching sets, given the smaller set's size."""
        return smaller_sizes * (100 - self.percent) // self.percent

    def blocks(self, bands: np.ndarray) -> np.ndarray:
        """Return a power-of-two block count such that a set fills more blocks than can differ."""
        extra_bits = 0 if self.percent >= 72 else 1 if self.percent >= 63 else 4
        return 1 << (bands + _LOWEST_BAND_BITS - 1 + extra_bits)


@dataclass(frozen=True)
class PackedSets:
    """Sorted sets of 64-bit values, stored as a flat array with offsets."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The number of values in each set."""
        return np.diff(self.offsets)

    def __getitem__(self, number: int) -> np.ndarray:
        return self.values[self.offsets[number] : self.offsets[number + 1]]

    def take(self, indices: np.ndarray) -> PackedSets:
        """Return the sets at the given indices."""
        sizes = self.sizes[indices]
        return PackedSets(
            self.values[concat_ranges(self.offsets[indices], sizes)],
            sizes_to_offsets(sizes),
        )


def shingle_sets(texts: pa.Array, similarity: SimilarityConfig) -> PackedSets:
    """Return each text's hashed shingles. A short text yields one, or none if it has no words."""
    words = split_words(pc.ascii_lower(texts), between_spaces)
    lengths = np.diff(words.offsets)
    widths = np.minimum(lengths, similarity.shingle_words)
    counts = np.where(lengths > 0, lengths - widths + 1, 0)
    starts = concat_ranges(words.offsets[:-1], counts)
    hashes = RollingHash(words.hashes).between(
        starts, starts + np.repeat(widths, counts)
    )
    return PackedSets(
        *distinct_per_segment(splitmix64(hashes), sizes_to_offsets(counts))
    )


def size_band(sizes: np.ndarray) -> np.ndarray:
    """Return each set's size band. Band 0 covers sizes below 128, and each band doubles the limit."""
    return np.maximum(np.frexp(sizes)[1] - _LOWEST_BAND_BITS, 0).astype(np.int64)


def can_match_lower_band(sizes: np.ndarray, similarity: SimilarityConfig) -> np.ndarray:
    """Return whether each set can match one in the band below. Pairs use the smaller set's band."""
    return size_band(-(-sizes * similarity.percent // 100)) < size_band(sizes)


def block_signatures(
    sets: PackedSets, bands: np.ndarray, similarity: SimilarityConfig
) -> tuple[PackedSets, np.ndarray]:
    """Return each set's non-empty block signatures in a band, and how many a match may lack."""
    num_blocks = similarity.blocks(bands)
    offsets = sizes_to_offsets(num_blocks)
    block_indices = np.repeat(offsets[:-1], sets.sizes)
    block_indices += sets.values.view(np.int64) & np.repeat(num_blocks - 1, sets.sizes)
    sketches = np.zeros(offsets[-1], np.uint64)
    np.bitwise_xor.at(sketches, block_indices, sets.values)

    non_empty = np.flatnonzero(sketches != 0)
    offsets = np.searchsorted(non_empty, offsets)
    signatures = splitmix64(
        sketches[non_empty] ^ np.repeat(splitmix64(bands), np.diff(offsets))
    )
    max_set_size = (1 << (bands + _LOWEST_BAND_BITS)) - 1
    max_mismatches = similarity.most_different(np.minimum(sets.sizes, max_set_size))
    return PackedSets(signatures, offsets), max_mismatches


def folded_sketches(
    sets: PackedSets, bands: np.ndarray, similarity: SimilarityConfig
) -> PackedSets:
    """Return each set's dense sketch as 64-bit words. Sketches in a band have the same length."""
    num_bits = _FOLDED_BITS_PER_BLOCK * similarity.blocks(bands)
    offsets = sizes_to_offsets(num_bits)
    bit_indices = np.repeat(offsets[:-1], sets.sizes)
    bit_indices += sets.values.view(np.int64) & np.repeat(num_bits - 1, sets.sizes)
    flip_counts = np.zeros(offsets[-1], np.uint8)
    np.add.at(flip_counts, bit_indices, np.uint8(1))
    return PackedSets(np.packbits(flip_counts & 1).view(np.uint64), offsets // 64)


def merge_components(
    sets: PackedSets,
    bands: np.ndarray,
    buckets: PackedSets,
    components: np.ndarray,
    similarity: SimilarityConfig,
) -> np.ndarray:
    """Merge the ``components`` labels of sets that share a bucket and meet the Jaccard threshold.

    Pairs already in the same component are skipped. Shingles are compared only if the Hamming
    distance between the sketches does not rule out a match.
    """
    components = components.copy()
    sizes = sets.sizes
    percent = similarity.percent
    sketches = folded_sketches(sets, bands, similarity)
    _, bucket_ids, counts = np.unique(
        buckets.values, return_inverse=True, return_counts=True
    )
    members = PackedSets(
        offsets_to_segment_ids(buckets.offsets)[np.argsort(bucket_ids)],
        sizes_to_offsets(counts),
    )
    bucket_ids = PackedSets(bucket_ids, buckets.offsets)

    for i in range(len(sizes)):
        shares_bucket = np.zeros(len(sizes), bool)
        shares_bucket[
            members.values[
                concat_ranges(members.offsets[bucket_ids[i]], counts[bucket_ids[i]])
            ]
        ] = True
        shares_bucket[:i] = False
        candidates = np.flatnonzero(
            shares_bucket & (components != components[i]) & (bands == bands[i])
        )
        if len(candidates) == 0:
            continue
        candidate_sketches = sketches.values[
            sketches.offsets[candidates, None] + np.arange(len(sketches[i]))
        ]
        distances = np.bitwise_count(candidate_sketches ^ sketches[i]).sum(
            axis=1, dtype=np.int64
        )
        within_bound = distances * (100 + percent) <= (sizes[candidates] + sizes[i]) * (
            100 - percent
        )
        for j in candidates[within_bound]:
            if components[j] != components[i]:
                overlap = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if 100 * overlap >= percent * (sizes[i] + sizes[j] - overlap):
                    components[components == components[j]] = components[i]
    return components
