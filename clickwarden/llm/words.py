"""Split a batch of texts into characters and words, stored as flat arrays."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from clickwarden.llm.arrays import sizes_to_offsets, run_start_mask, run_offsets
from clickwarden.llm.batches import to_binary_array

# Character classes. A word is a run of one non-SPACE class, or a single SOLITARY character.
SPACE, WORDLIKE, SYMBOL, SOLITARY = range(4)


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points and per-text offsets. Texts must not be null."""
    codepoints = np.frombuffer(
        "".join(texts.to_pylist()).encode("utf-32-le"), np.uint32
    )
    return codepoints, sizes_to_offsets(pc.utf8_length(texts).to_numpy())


def translate(
    codepoints: np.ndarray, map_char: Callable[[str], int], dtype: type
) -> np.ndarray:
    """Map characters through a lookup table, calling ``map_char`` once per distinct character."""
    counts = np.bincount(codepoints)
    unique_codepoints = np.flatnonzero(counts)
    lookup = np.zeros(len(counts), dtype)
    lookup[unique_codepoints] = [
        map_char(chr(codepoint)) for codepoint in unique_codepoints
    ]
    return lookup.take(codepoints)


def between_spaces(character: str) -> int:
    """Classify a character so that words are split on ASCII whitespace."""
    return SPACE if character in " \t\n\v\f\r" else WORDLIKE


def letters_and_symbols(character: str) -> int:
    """Classify a character so that words are alphanumeric runs, symbol runs or single ideographs."""
    category = unicodedata.category(character)
    if category == "Lo" and unicodedata.east_asian_width(character) == "W":
        return SOLITARY
    if category[0] in "LMN":
        return WORDLIKE
    return SPACE if character.isspace() else SYMBOL


def letters_only(character: str) -> int:
    """Like ``letters_and_symbols``, but treat symbols as delimiters."""
    char_class = letters_and_symbols(character)
    return SPACE if char_class == SYMBOL else char_class


def letters_and_single_symbols(character: str) -> int:
    """Like ``letters_and_symbols``, but treat each symbol as a word, regardless of spacing."""
    char_class = letters_and_symbols(character)
    return SOLITARY if char_class == SYMBOL else char_class


@dataclass(frozen=True)
class Words:
    """A 64-bit hash and a span for each word. ``offsets`` delimit the words of each text."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array, classify_char: Callable[[str], int]) -> Words:
    """Split texts into words by character class. Spans are code point offsets within each text."""
    codepoints, text_offsets = code_points(texts)
    char_classes = translate(codepoints, classify_char, np.uint8)
    is_run_start = run_start_mask(char_classes) | (char_classes == SOLITARY)
    is_run_start[text_offsets[text_offsets < len(codepoints)]] = True
    run_bounds = run_offsets(is_run_start)
    word_runs = np.flatnonzero(char_classes[run_bounds[:-1]] != SPACE)
    starts = run_bounds[word_runs]
    ends = run_bounds[word_runs + 1]

    encoded_words = (
        to_binary_array(codepoints, run_bounds).take(word_runs).dictionary_encode()
    )
    vocabulary = encoded_words.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary))

    offsets = np.searchsorted(starts, text_offsets)
    text_starts = np.repeat(text_offsets[:-1], np.diff(offsets))
    return Words(
        hashes[encoded_words.indices.to_numpy()],
        starts - text_starts,
        ends - text_starts,
        offsets,
    )
