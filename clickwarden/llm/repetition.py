"""Quality filters based on repetition within a document.

The metrics follow Rae et al., "Scaling Language Models" (2021): the fraction of a text's
characters in duplicate lines and in duplicate word n-grams. A single prefix-sum pass provides
rolling hashes for every n-gram length, and an n-gram is checked only if the shorter n-gram at the
same position was repeated.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwarden.llm.arrays import (
    RollingHash,
    interval_mask,
    is_repeated,
    splitmix64,
    offsets_to_segment_ids,
    segment_sums,
)
from clickwarden.llm.batches import flatten_bytes, to_struct_array, make_text_udf
from clickwarden.llm.corpus import read_documents
from clickwarden.llm.words import Words, between_spaces, split_words

SYMBOLS = b"#*$%&|<>"
SHORT_NGRAM_LENGTH = 3


@dataclass(frozen=True)
class RepetitionThresholds:
    """Minimum word count and maximum repetition percentages for keeping a text.

    The n-gram thresholds are twice the published values because first occurrences also count here.
    """

    min_words: int = 50
    repeated_words: int = 50
    repeated_line_chars: int = 20
    repeated_gram_chars: Mapping[int, int] = field(
        default_factory=lambda: {5: 30, 6: 28, 7: 26, 8: 24, 9: 22, 10: 20}
    )


def _repeated_ngram_masks(words: Words, lengths: Sequence[int]) -> Iterator[np.ndarray]:
    """Yield one mask per length, marking words in n-grams that repeat within the same text.

    ``lengths`` must be in ascending order.
    """
    rolling_hash = RollingHash(words.hashes)
    text_ids = offsets_to_segment_ids(words.offsets)
    salts = splitmix64(text_ids)
    text_ends = words.offsets[text_ids + 1]
    starts = np.arange(len(text_ids))
    for length in lengths:
        starts = starts[starts + length <= text_ends[starts]]
        starts = starts[
            is_repeated(rolling_hash.between(starts, starts + length) ^ salts[starts])
        ]
        yield interval_mask(starts, starts + length, len(text_ids))


def _count_duplicate_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Count the non-blank lines in each text that repeat an earlier line, and their word characters."""
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    offsets = lines_by_text.offsets.to_numpy()
    data, line_offsets = flatten_bytes(lines)
    is_word_char = (
        (data != 0x20) & ((data < 0x09) | (data > 0x0D)) & ((data & 0xC0) != 0x80)
    )
    char_counts = segment_sums(is_word_char, line_offsets)
    keys = (
        offsets_to_segment_ids(offsets) << 32
    ) | lines.dictionary_encode().indices.to_numpy()
    char_counts[np.unique(keys, return_index=True)[1]] = 0
    return segment_sums(char_counts > 0, offsets), segment_sums(char_counts, offsets)


def _symbol_counts(texts: pa.Array) -> np.ndarray:
    data, offsets = flatten_bytes(texts)
    is_symbol = np.isin(np.arange(256), list(SYMBOLS))
    return np.diff(np.searchsorted(np.flatnonzero(is_symbol.take(data)), offsets))


def repetition_counts(text: Column | str, ngram_lengths: Sequence[int]) -> Column:
    """Return a struct of repetition counts for the full text, all 0 if it is null or empty.

    Words are delimited by ASCII whitespace, and character counts are code points within words.
    ``n_repeat_words`` and each ``dup_Ngram_chars`` include an n-gram's first occurrence, while
    ``n_dup_lines`` and ``dup_line_chars`` exclude a line's first occurrence.
    """
    lengths = sorted({SHORT_NGRAM_LENGTH, *ngram_lengths})
    field_names = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    field_names += [
        "dup_line_chars",
        *(f"dup_{length}gram_chars" for length in ngram_lengths),
    ]

    def compute_counts(texts: pa.Array) -> pa.Array:
        words = split_words(texts, between_spaces)
        word_lengths = words.ends - words.starts
        repeat_masks = dict(zip(lengths, _repeated_ngram_masks(words, lengths)))
        n_dup_lines, dup_line_chars = _count_duplicate_lines(texts)
        counts = [
            np.diff(words.offsets),
            segment_sums(word_lengths, words.offsets),
            _symbol_counts(texts),
            n_dup_lines,
            segment_sums(repeat_masks[SHORT_NGRAM_LENGTH], words.offsets),
            dup_line_chars,
            *(
                segment_sums(word_lengths * repeat_masks[length], words.offsets)
                for length in ngram_lengths
            ),
        ]
        return to_struct_array(**dict(zip(field_names, counts, strict=True)))

    return make_text_udf(
        compute_counts, ", ".join(f"{name} long" for name in field_names)
    )(text)


def evaluate_repetition(
    docs: DataFrame, thresholds: RepetitionThresholds = RepetitionThresholds()
) -> DataFrame:
    """Return the ``doc_id``, repetition counts and filter result for each row of ``docs``.

    ``base_failed`` is true if the text is too short (including null or empty) or has too many words
    in repeated trigrams. ``over_limit`` lists the character counts that exceed their thresholds. A
    text is ``kept`` if neither applies; a percentage equal to its threshold passes.
    """
    char_thresholds = {"dup_line_chars": thresholds.repeated_line_chars}
    char_thresholds |= {
        f"dup_{n}gram_chars": threshold
        for n, threshold in thresholds.repeated_gram_chars.items()
    }
    over_limit = F.array_compact(
        F.array(
            *(
                F.when(100 * F.col(name) > threshold * F.col("word_chars"), name)
                for name, threshold in char_thresholds.items()
            )
        )
    )
    base_failed = (F.col("n_words") < thresholds.min_words) | (
        100 * F.col("n_repeat_words") > thresholds.repeated_words * F.col("n_words")
    )
    counts = repetition_counts("text", list(thresholds.repeated_gram_chars)).alias(
        "counts"
    )
    counts_df = docs.select("doc_id", counts).select("doc_id", "counts.*")
    return counts_df.select(
        *(name for name in counts_df.columns if name not in char_thresholds),
        base_failed.alias("base_failed"),
        (~base_failed & (F.size(over_limit) == 0)).alias("kept"),
        *char_thresholds,
        over_limit.alias("over_limit"),
    )


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the repetition in every document and decide whether to keep it."""
    return evaluate_repetition(read_documents(spark, data_dir))
