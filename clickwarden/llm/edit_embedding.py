"""Locality-sensitive hashing (LSH) for edit distance, with exact verification of candidates.

The CGK embedding (Chakraborty, Goldenberg and Koucký, 2016) walks over a sequence. At each step it
emits the current symbol, and a random bit derived from the step and symbol decides whether it
advances. Two walks misaligned by an edit eventually realign and then stay aligned. A small edit
distance thus maps to a small Hamming distance, so hashing sampled steps finds similar sequences.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence

import numpy as np

SAMPLINGS_PER_WALK = 16
STEPS_PER_SAMPLING = 4

_RECALL_TRIALS = 1_000
_MAX_WALKS = 256


def _random_symbols(rng: np.random.Generator, *shape: int) -> np.ndarray:
    return rng.integers(1 << 64, size=shape, dtype=np.uint64) | np.uint64(1)


class RandomWalkEmbedding:
    """A CGK embedding for windows of ``width`` symbols, with the steps sampled for its LSH keys."""

    def __init__(self, width: int, rng: np.random.Generator):
        num_steps = 2 * width
        self._coins = _random_symbols(rng, num_steps)
        shuffled = rng.permuted(
            np.tile(np.arange(num_steps), (SAMPLINGS_PER_WALK, 1)), axis=1
        )
        self._sampled = shuffled[:, :STEPS_PER_SAMPLING]
        self._factors = _random_symbols(rng, *self._sampled.shape, 1)

    def embed(self, windows: np.ndarray) -> np.ndarray:
        """Embed each row of ``windows`` as a column. A finished walk repeats its last symbol."""
        count, width = windows.shape
        positions = np.arange(count) * width
        last = positions + width - 1
        embedded = np.empty((len(self._coins), count), np.uint64)
        for step, multiplier in enumerate(self._coins):
            embedded[step] = windows.take(np.minimum(positions, last))
            positions += (embedded[step] * multiplier).view(np.int64) < 0
        return embedded

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """Return a column of LSH keys for each row of ``windows``."""
        return (self.embed(windows)[self._sampled] * self._factors).sum(axis=1)


def _apply_random_edits(
    symbols: np.ndarray, edits: int, rng: np.random.Generator
) -> list[int]:
    """Apply random substitutions, insertions and deletions, then pad with random symbols."""
    edited = symbols.tolist()
    new_symbols = _random_symbols(rng, 2 * edits).tolist()
    positions = np.sort(rng.choice(len(edited), edits, replace=False))[::-1]
    for pos, edit_type in zip(positions, rng.integers(3, size=edits)):
        symbol = new_symbols.pop()
        edited[pos : pos + 1] = ([symbol], [symbol, edited[pos]], [])[edit_type]
    return edited + new_symbols


def walks_for_recall(
    width: int, length: int, edits: int, recall: float
) -> list[RandomWalkEmbedding]:
    """Return enough walks to reach the target ``recall`` for windows of ``width`` symbols.

    The theoretical bounds are too loose to use, so walks are added until the target is met on
    sequences of ``length`` with ``edits`` random edits. Fewer edits and neighbouring windows can
    only increase recall.
    """
    rng = np.random.default_rng(width)
    originals = _random_symbols(rng, _RECALL_TRIALS, length)
    edited = np.array(
        [_apply_random_edits(row, edits, rng)[:width] for row in originals], np.uint64
    )
    originals = np.ascontiguousarray(originals[:, :width])
    walks = []
    matched = np.zeros(_RECALL_TRIALS, bool)
    while matched.mean() < recall:
        if len(walks) == _MAX_WALKS:
            raise ValueError(
                f"recall {recall} is out of reach for {edits} edits in {length} words"
            )
        walks.append(walk := RandomWalkEmbedding(width, rng))
        matched |= (walk.keys(originals) == walk.keys(edited)).any(axis=0)
    return walks


def substring_distance(pattern: Sequence[int], text: Iterable[int]) -> int:
    """Return the minimum edit distance between ``pattern`` and any substring of ``text``.

    Uses the bit-vector algorithm of Myers (1999).
    """
    symbol_masks = defaultdict(int)
    for pos, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << pos
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << (len(pattern) - 1)
    vert_pos, vert_neg = full_mask, 0
    min_distance = distance = len(pattern)
    for symbol in text:
        match_mask = symbol_masks.get(symbol, 0) | vert_neg
        diag_zero = (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & high_bit) - bool(horiz_neg & high_bit)
        min_distance = min(min_distance, distance)
        vert_neg = (horiz_pos << 1) & diag_zero & full_mask
        vert_pos = ((horiz_neg << 1) | ~(diag_zero | (horiz_pos << 1))) & full_mask
    return min_distance
