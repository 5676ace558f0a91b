"""Word vectors trained by random indexing in a single pass over the corpus.

Every word has a sparse random index vector derived from its hash. Its context vector is the sum
of its neighbours' index vectors across all occurrences (Sahlgren, "An Introduction to Random
Indexing", 2005). Words are hashed to a fixed number of rows, so the table does not grow with the
corpus. Sums are integers, so the result does not depend on how the corpus is partitioned.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clickwarden.llm.arrays import splitmix64, offsets_to_segment_ids
from clickwarden.llm.batches import to_binary_array, flatten_bytes, iter_text_slices
from clickwarden.llm.words import Words, letters_and_symbols, split_words

# Number of row blocks the table is split into. Each block is summed by a single task.
_NUM_BLOCKS = 256
_BLOCK_SCHEMA = "block int, sums binary"


@dataclass(frozen=True)
class RandomIndexingConfig:
    """The table shape, non-zero entries per index vector, and context window size on each side."""

    rows: int = 1 << 15
    dimensions: int = 32
    nonzeros: int = 2
    window: int = 2

    def rows_of(self, words: Words) -> np.ndarray:
        """Return the table row index for each word."""
        return (words.hashes % np.uint64(self.rows)).astype(np.int64)

    def add_contexts(self, sums: np.ndarray, words: Words) -> None:
        """Add the index vectors of each word's neighbours to its row of the flattened table."""
        text_ids = offsets_to_segment_ids(words.offsets)
        row_offsets = self.rows_of(words) * self.dimensions
        random_bits = words.hashes
        for _ in range(self.nonzeros):
            random_bits = splitmix64(random_bits)
            column = (
                (random_bits >> np.uint64(1)) % np.uint64(self.dimensions)
            ).astype(np.int64)
            sign = (random_bits & np.uint64(1)).astype(np.int64) * 2 - 1
            for lag in range(1, self.window + 1):
                same_text = text_ids[lag:] == text_ids[:-lag]
                np.add.at(
                    sums, row_offsets[:-lag] + column[lag:], sign[lag:] * same_text
                )
                np.add.at(
                    sums, row_offsets[lag:] + column[:-lag], sign[:-lag] * same_text
                )


@dataclass(frozen=True)
class WordVectors:
    """Context vectors of unit length."""

    indexing: RandomIndexingConfig
    table: np.ndarray

    @property
    def width(self) -> int:
        """The number of pooled features per text."""
        return 2 * self.indexing.dimensions + 3

    def pooled(self, texts: pa.Array) -> np.ndarray:
        """Return a feature vector for each text, or zeros for a text with no words.

        The features are the mean and standard deviation of the word vectors, the mean cosine
        similarity at lags 1 and 2, and lexical diversity (distinct vectors relative to length).
        """
        words = split_words(texts, letters_and_symbols)
        row_ids = self.indexing.rows_of(words)
        features = np.zeros((len(texts), self.width))
        for text_id, (start, end) in enumerate(pairwise(words.offsets)):
            if end > start:
                features[text_id] = self._pool(row_ids[start:end])
        return features

    def _pool(self, row_ids: np.ndarray) -> np.ndarray:
        unique_ids, counts = np.unique(row_ids, return_counts=True)
        vectors = self.table[unique_ids]
        weights = counts / len(row_ids)
        mean = weights @ vectors
        sequence = self.table.take(row_ids, axis=0)
        cosines = [
            np.vdot(sequence[lag:], sequence[:-lag]) / len(row_ids) for lag in (1, 2)
        ]
        diversity = np.log1p(len(unique_ids)) / np.log1p(len(row_ids))
        return np.hstack(
            [mean, np.sqrt(weights @ np.square(vectors - mean)), cosines, diversity]
        )


def _unit_vectors(sums: np.ndarray) -> np.ndarray:
    """Remove the common component caused by the most frequent neighbours, then L2-normalise."""
    common = sums.sum(axis=0, dtype=np.float64)
    common /= np.linalg.norm(common) or 1
    vectors = sums - np.outer(sums @ common, common)
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return (vectors / np.maximum(norms, 1e-6)).astype(np.float32)


def _unpack_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray]]:
    for batch in filter(len, batches):
        sums = flatten_bytes(batch["sums"])[0].view(np.int64).reshape(len(batch), -1)
        yield from zip(batch["block"].to_pylist(), sums)


def _pack_blocks(block_ids: np.ndarray, sums: np.ndarray) -> pa.RecordBatch:
    packed = to_binary_array(
        sums.ravel(), np.arange(len(sums) + 1) * sums.shape[1]
    ).cast(pa.binary())
    return pa.record_batch({"block": pa.array(block_ids, pa.int32()), "sums": packed})


def learn_word_vectors(
    docs: DataFrame, config: RandomIndexingConfig = RandomIndexingConfig()
) -> WordVectors:
    """Train word vectors on ``text``. Only the aggregated table is collected to the driver."""
    n_cells = config.rows * config.dimensions
    shape = _NUM_BLOCKS, -(-n_cells // _NUM_BLOCKS)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape, np.int64)
        for batch in batches:
            for _, texts in iter_text_slices(batch["text"]):
                config.add_contexts(
                    sums.ravel(), split_words(texts, letters_and_symbols)
                )
        nonzero_blocks = np.flatnonzero(sums.any(axis=1))
        yield _pack_blocks(nonzero_blocks, sums[nonzero_blocks])

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = {}
        for block_id, sums in _unpack_blocks(batches):
            totals[block_id] = totals.get(block_id, 0) + sums
        if totals:
            yield _pack_blocks(np.array(list(totals)), np.stack(list(totals.values())))

    partial_sums = docs.select("text").mapInArrow(compute_partial_sums, _BLOCK_SCHEMA)
    totals = partial_sums.repartition("block").mapInArrow(
        merge_partial_sums, _BLOCK_SCHEMA
    )
    table = np.zeros(shape, np.int64)
    for block_id, sums in _unpack_blocks(totals.toArrow().to_batches()):
        table[block_id] = sums
    return WordVectors(
        config, _unit_vectors(table.ravel()[:n_cells].reshape(config.rows, -1))
    )
