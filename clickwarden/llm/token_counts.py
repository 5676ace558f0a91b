"""Token counts for the sections or fields of a text, based on tokenizing the whole text.

Encoding each part separately yields different tokens at its boundaries, so the counts do not sum
to the total. Instead, each text is encoded once, every token is mapped to its character span, and
the spans are joined with the section intervals. Both lists are sorted and belong to the same row,
so this is a task-local merge join and tokens are never shuffled.
"""

from __future__ import annotations

import base64
from collections.abc import Sequence
from typing import Literal, get_args

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwarden.llm.arrays import (
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    run_start_mask,
    segment_sums,
)
from clickwarden.llm.batches import (
    flatten_bytes,
    to_list_array,
    to_struct_array,
    make_text_udf,
)
from clickwarden.llm.corpus import read_documents, share, resolve_tokenizer_path

# How to allocate a token that overlaps several sections: to the first, the last, or the one with
# the largest character overlap (ties go to the earliest).
AllocationRule = Literal["first", "last", "largest"]

# Pre-tokenization regex for byte-level BPE. Long whitespace runs are matched in chunks, which
# produces the same splits without overflowing the regex engine's stack.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
    r"|(?:\s{256}(?=\s\s))*+\s+(?!\S)|\s+"
)

_COUNTS_SCHEMA = (
    "n_tokens long, n_crossing long, n_outside long,"
    " sections array<struct<start: long, end: long, n_tokens: long>>"
)


class ByteVocabulary:
    """A byte-level BPE vocabulary loaded from a rank file. Fixed in size, so safe to broadcast."""

    def __init__(self, path: str, pattern: str = SPLIT_PATTERN):
        with open(path, "rb") as rank_file:
            entries = [line.split() for line in rank_file if line.strip()]
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        self._pattern = pattern
        self._sizes = np.zeros(max(self._ranks.values()) + 1, np.int64)
        self._sizes[list(self._ranks.values())] = [len(token) for token in self._ranks]
        self._encoding = None

    def token_sizes(self, text: str) -> np.ndarray:
        """Return the byte length of each token in the text."""
        if self._encoding is None:
            self._encoding = tiktoken.Encoding(
                "ranks",
                pat_str=self._pattern,
                mergeable_ranks=self._ranks,
                special_tokens={},
            )
        return self._sizes[self._encoding.encode_to_numpy(text, disallowed_special=())]


def _token_spans(texts: pa.Array, vocabulary: ByteVocabulary) -> tuple[np.ndarray, ...]:
    """Return token starts and ends in the concatenated texts, plus per-text token offsets.

    Positions are in characters. A token that contains any byte of a character covers it.
    """
    token_sizes = [vocabulary.token_sizes(text) for text in texts.to_pylist()]
    byte_offsets = sizes_to_offsets(np.concatenate(token_sizes))
    char_counts = sizes_to_offsets((flatten_bytes(texts)[0] & 0xC0) != 0x80)
    starts = char_counts[byte_offsets[:-1] + 1] - 1
    ends = char_counts[byte_offsets[1:]]
    return starts, ends, sizes_to_offsets([len(sizes) for sizes in token_sizes])


def _line_spans(texts: pa.Array) -> pa.Array:
    lines = pc.split_pattern(texts, "\n")
    offsets = lines.offsets.to_numpy()
    bounds = sizes_to_offsets(pc.utf8_length(lines.flatten()).to_numpy() + 1)
    text_starts = np.repeat(bounds[offsets[:-1]], np.diff(offsets))
    return to_list_array(
        to_struct_array(start=bounds[:-1] - text_starts, end=bounds[1:] - text_starts),
        offsets,
    )


def _section_intervals(
    sections: pa.Array, text_offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return sorted, disjoint character intervals in the concatenated texts, plus per-text offsets."""
    offsets = sizes_to_offsets(sections.value_lengths().fill_null(0).to_numpy())
    text_ids = offsets_to_segment_ids(offsets)
    text_starts = text_offsets[text_ids]
    text_ends = text_offsets[text_ids + 1]
    starts, ends = (
        pc.struct_field(sections.flatten(), name)
        .fill_null(0)
        .to_numpy()
        .clip(0, text_ends - text_starts)
        + text_starts
        for name in ("start", "end")
    )
    ends = np.maximum.accumulate(np.maximum(starts, ends))
    starts[1:] = np.maximum(starts[1:], ends[:-1])
    return starts, ends, offsets


def _allocate_tokens(
    tokens: Sequence[np.ndarray], sections: Sequence[np.ndarray], rule: AllocationRule
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token count per section and the number of sections each token overlaps."""
    non_empty = np.flatnonzero(sections[1] > sections[0])
    starts = sections[0][non_empty]
    ends = sections[1][non_empty]
    assignments = np.searchsorted(ends, tokens[0], side="right")
    n_overlaps = np.searchsorted(starts, tokens[1], side="left") - assignments
    if rule == "last":
        assignments += n_overlaps - 1
    elif rule == "largest":
        crossing = np.flatnonzero(n_overlaps > 1)
        token_idx = np.repeat(crossing, n_overlaps[crossing])
        section_idx = concat_ranges(assignments[crossing], n_overlaps[crossing])
        overlap = np.minimum(tokens[1][token_idx], ends[section_idx])
        overlap -= np.maximum(tokens[0][token_idx], starts[section_idx])
        assignments[crossing] = section_idx[np.lexsort((-overlap, token_idx))][
            run_start_mask(token_idx)
        ]
    return (
        np.bincount(non_empty[assignments[n_overlaps > 0]], minlength=len(sections[0])),
        n_overlaps,
    )


def count_section_tokens(
    spark: SparkSession,
    vocabulary: ByteVocabulary,
    text: Column | str,
    sections: Column | str | None = None,
    rule: AllocationRule = "largest",
) -> Column:
    """Return a struct of ``n_tokens``, ``n_crossing``, ``n_outside`` and ``sections`` with counts.

    ``sections`` is an array of structs with ``start`` and ``end`` in code points, in text order.
    It defaults to the text's lines, each including its newline. Sections are clipped to the text
    and trimmed so they do not overlap earlier ones. A null bound is treated as 0 and a null array
    as empty. A token that overlaps several sections counts towards ``n_crossing`` and is allocated
    to one of them by ``rule``. A token that overlaps none counts towards ``n_outside``, so the
    section counts and ``n_outside`` sum to ``n_tokens``. A null or empty text has no tokens.
    """
    if rule not in get_args(AllocationRule):
        raise ValueError(
            f"rule must be one of {get_args(AllocationRule)}, not {rule!r}"
        )
    broadcast_vocab = share(spark, vocabulary)

    def count_tokens(
        texts: pa.Array, custom_sections: pa.Array | None = None
    ) -> pa.Array:
        text_offsets = sizes_to_offsets(pc.utf8_length(texts).to_numpy())
        *tokens, token_offsets = _token_spans(texts, broadcast_vocab.value)
        *spans, offsets = _section_intervals(
            _line_spans(texts) if custom_sections is None else custom_sections,
            text_offsets,
        )
        counts, n_overlaps = _allocate_tokens(tokens, spans, rule)
        text_starts = text_offsets[offsets_to_segment_ids(offsets)]
        section_counts = to_struct_array(
            start=spans[0] - text_starts, end=spans[1] - text_starts, n_tokens=counts
        )
        return to_struct_array(
            n_tokens=np.diff(token_offsets),
            n_crossing=segment_sums(n_overlaps > 1, token_offsets),
            n_outside=segment_sums(n_overlaps == 0, token_offsets),
            sections=to_list_array(section_counts, offsets),
        )

    return make_text_udf(count_tokens, _COUNTS_SCHEMA)(
        text, *([] if sections is None else [sections])
    )


def count_field_tokens(
    spark: SparkSession,
    vocabulary: ByteVocabulary,
    fields: Sequence[str],
    separator: str = "\n",
    rule: AllocationRule = "largest",
) -> Column:
    """Apply ``count_section_tokens`` to text columns concatenated with ``separator``.

    Each field is one section, and null fields are treated as empty. Tokens entirely within a
    separator count towards ``n_outside``.
    """
    values = [F.coalesce(field, F.lit("")) for field in fields]
    sections, start = [], F.lit(0).cast("long")
    for value in values:
        end = start + F.length(value)
        sections.append(F.struct(start.alias("start"), end.alias("end")))
        start = end + len(separator)
    text = F.concat_ws(separator, *values)
    return count_section_tokens(spark, vocabulary, text, F.array(*sections), rule)


def line_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens and attribute them to its lines."""
    vocabulary = ByteVocabulary(
        resolve_tokenizer_path("byte_bpe_50k.tiktoken", tokenizer_dir)
    )
    counts = count_section_tokens(spark, vocabulary, "text").alias("counts")
    return (
        read_documents(spark, data_dir)
        .select("doc_id", counts)
        .select("doc_id", "counts.*")
    )
