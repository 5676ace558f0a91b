"""Find candidate texts for a regular expression using an inverted trigram index.

The queries are derived as in Cox, "Regular Expression Matching with a Trigram Index" (2012).
Trigrams are three UTF-8 bytes with ASCII letters lowercased, so one index serves case-sensitive
and case-insensitive patterns. A query may produce false positives, but never false negatives.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from re import _parser as pattern_parser

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clickwarden.llm.arrays import distinct, offsets_to_segment_ids
from clickwarden.llm.batches import flatten_bytes

# A subpattern that expands to more strings than this is treated as matching anything.
MAX_ALTERNATIVES = 64

# Maximum number of iterations to unroll for a repetition.
_MAX_ROUNDS = 5


@dataclass(frozen=True)
class AllOf:
    """AND query: matches a text if all of its terms match."""

    terms: frozenset[Query]


@dataclass(frozen=True)
class AnyOf:
    """OR query: matches a text if any of its terms matches."""

    terms: frozenset[Query]


Query = bytes | AllOf | AnyOf

# The query for a pattern with no required trigrams.
MATCH_ALL = AllOf(frozenset())


def _combine(query_type: type[AllOf | AnyOf], queries: Iterable[Query]) -> Query:
    terms = frozenset().union(
        *(q.terms if isinstance(q, query_type) else [q] for q in queries)
    )
    if MATCH_ALL in terms:
        return MATCH_ALL
    return next(iter(terms)) if len(terms) == 1 else query_type(terms)


def _contains_any_query(strings: Iterable[bytes]) -> Query:
    trigram_lists = (
        [string[i : i + 3] for i in range(len(string) - 2)] for string in strings
    )
    return _combine(AnyOf, (_combine(AllOf, trigrams) for trigrams in trigram_lists))


@dataclass(frozen=True)
class _RegexInfo:
    """Constraints on every match: a prefix in ``heads``, a suffix in ``tails``, and ``query``.

    If ``exact`` is true, both sets contain the complete matching strings.
    """

    heads: frozenset[bytes]
    tails: frozenset[bytes]
    query: Query = MATCH_ALL
    exact: bool = False

    def whole_query(self) -> Query:
        return _combine(
            AllOf, [self.query, *map(_contains_any_query, (self.heads, self.tails))]
        )


def _exact_info(strings: Iterable[bytes]) -> _RegexInfo:
    strings = frozenset(strings)
    return _RegexInfo(strings, strings, exact=True)


_EMPTY_INFO = _exact_info([b""])
_ANY_INFO = _RegexInfo(_EMPTY_INFO.heads, _EMPTY_INFO.tails)


def _joined(left: frozenset[bytes], right: frozenset[bytes]) -> frozenset[bytes]:
    """Return all pairwise concatenations, or an empty set above ``MAX_ALTERNATIVES`` pairs."""
    if len(left) * len(right) > MAX_ALTERNATIVES:
        return frozenset()
    return frozenset(first + second for first in left for second in right)


def _concat_info(left: _RegexInfo, right: _RegexInfo) -> _RegexInfo:
    boundary_strings = _joined(left.tails, right.heads)
    if boundary_strings and left.exact and right.exact:
        return _exact_info(boundary_strings)
    required = [boundary_strings] if boundary_strings else [left.tails, right.heads]
    return _RegexInfo(
        boundary_strings if boundary_strings and left.exact else left.heads,
        boundary_strings if boundary_strings and right.exact else right.tails,
        _combine(AllOf, [left.query, right.query, *map(_contains_any_query, required)]),
    )


def _alternate_info(left: _RegexInfo, right: _RegexInfo) -> _RegexInfo:
    if left.exact and right.exact:
        return _exact_info(left.heads | right.heads)
    query = _combine(AnyOf, [left.whole_query(), right.whole_query()])
    return _RegexInfo(left.heads | right.heads, left.tails | right.tails, query)


def _analyze_character_class(members: Iterable[tuple], flags: int) -> _RegexInfo:
    codepoints = set()
    for opcode, value in members:
        if opcode.name == "LITERAL":
            codepoints.add(value)
        elif opcode.name == "RANGE" and value[1] - value[0] < MAX_ALTERNATIVES:
            codepoints.update(range(value[0], value[1] + 1))
        else:
            return _ANY_INFO
    strings = {
        chr(codepoint).encode(errors="surrogatepass").lower()
        for codepoint in codepoints
    }
    # With Unicode case folding, i, k and s also match non-ASCII letters.
    if flags & re.IGNORECASE and not flags & re.ASCII:
        if any(len(string) > 1 or string in b"iks" for string in strings):
            return _ANY_INFO
    return _exact_info(strings) if len(strings) <= MAX_ALTERNATIVES // 8 else _ANY_INFO


def _analyze_node(opcode: str, value, flags: int) -> _RegexInfo:
    match opcode:
        case "LITERAL":
            return _analyze_character_class([(pattern_parser.LITERAL, value)], flags)
        case "IN":
            return _analyze_character_class(value, flags)
        case "AT" | "ASSERT" | "ASSERT_NOT":
            return _EMPTY_INFO
        case "BRANCH":
            return reduce(
                _alternate_info,
                (_analyze_sequence(branch, flags) for branch in value[1]),
            )
        case "SUBPATTERN":
            _, added_flags, removed_flags, body = value
            removed_flags |= re.ASCII if added_flags & re.UNICODE else 0
            return _analyze_sequence(body, (flags | added_flags) & ~removed_flags)
        case "MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT":
            min_repeats, max_repeats, body = value
            body_info = _analyze_sequence(body, flags)
            if min_repeats == 0:
                return (
                    _alternate_info(body_info, _EMPTY_INFO)
                    if max_repeats == 1
                    else _ANY_INFO
                )
            unrolled = reduce(_concat_info, [body_info] * min(min_repeats, _MAX_ROUNDS))
            if min_repeats == max_repeats <= _MAX_ROUNDS:
                return unrolled
            return _RegexInfo(unrolled.heads, unrolled.tails, unrolled.query)
    return _ANY_INFO


def _analyze_sequence(nodes: Iterable[tuple], flags: int) -> _RegexInfo:
    return reduce(
        _concat_info,
        (_analyze_node(opcode.name, value, flags) for opcode, value in nodes),
        _EMPTY_INFO,
    )


def trigram_query(pattern: re.Pattern) -> Query:
    """Build a trigram query satisfied by every text that contains a match for the pattern."""
    parsed = pattern_parser.parse(pattern.pattern, pattern.flags)
    return _analyze_sequence(parsed, pattern.flags).whole_query()


class TrigramIndex:
    """An inverted index over a segment of texts, mapping each trigram to sorted text IDs."""

    def __init__(self, texts: pa.Array):
        data, offsets = flatten_bytes(pc.ascii_lower(texts))
        data = data.astype(np.int64)
        text_ids = offsets_to_segment_ids(offsets)
        entries = (
            (data[:-2] << 48) | (data[1:-1] << 40) | (data[2:] << 32) | text_ids[2:]
        )
        self._entries = distinct(entries[text_ids[:-2] == text_ids[2:]])
        self._size = len(texts)

    def postings(self, trigram: bytes) -> np.ndarray:
        """Return the IDs of the texts that contain the trigram."""
        code = int.from_bytes(trigram, "big")
        start, end = np.searchsorted(self._entries, [code << 32, (code + 1) << 32])
        return self._entries[start:end] & 0xFFFFFFFF

    def search(self, query: Query) -> np.ndarray:
        """Return the IDs of the texts that match the query."""
        if isinstance(query, bytes):
            return self.postings(query)
        if isinstance(query, AnyOf):
            return distinct(np.concatenate([self.search(term) for term in query.terms]))
        candidates = np.arange(self._size)
        for term in sorted(query.terms, key=lambda term: not isinstance(term, bytes)):
            if len(candidates):
                candidates = np.intersect1d(
                    candidates, self.search(term), assume_unique=True
                )
        return candidates
