"""Credential detection and masking.

Each task builds a trigram index over its texts, one segment at a time. A rule's regex runs only on
texts that match its trigram query, so additional rules are cheap. A rule with no required trigrams
runs on every text. The index is partitioned by document, so there is no shuffle and very common
trigrams cannot cause skew.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwarden.llm.batches import make_text_udf
from clickwarden.llm.corpus import read_documents
from clickwarden.llm.trigrams import TrigramIndex, trigram_query

SEGMENT_BYTES = 1 << 19
MASK = "[REDACTED]"

_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)

Span = tuple[str, int, int]


@dataclass(frozen=True)
class SecretRule:
    """A rule that flags matches of ``pattern`` whose ``group`` has at least ``min_length`` characters.

    Matches are leftmost and non-overlapping; the length filter is applied after matching.
    Character classes and case folding use ASCII semantics.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Assignments to credential-like names, cloud access key ids and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Publicly documented key and token formats.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
        r"(?:[A-Za-z0-9+/=\s]++-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
    SecretRule("github", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google", r"\bAIza[A-Za-z0-9_-]{35}"),
    SecretRule("stripe", r"\b[sr]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("bearer", r"(?i)\bauthorization: *bearer +[\w.~+/=-]{16,}"),
    SecretRule("url_login", r"://[^\s:/@]++:[^\s/@]++@"),
)

DEFAULT_RULES = BASE_RULES + FORMAT_RULES


class _SecretScanner:
    def __init__(self, rules: Sequence[SecretRule]):
        patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
        self._rules = list(zip(rules, patterns, map(trigram_query, patterns)))

    def spans(self, segment: pa.Array) -> list[list[Span]]:
        index = TrigramIndex(segment)
        texts = segment.to_pylist()
        spans_by_text = [[] for _ in texts]
        for rule, pattern, query in self._rules:
            for candidate in index.search(query).tolist():
                spans_by_text[candidate].extend(
                    (rule.kind, *match.span())
                    for match in pattern.finditer(texts[candidate])
                    if len(match[rule.group] or "") >= rule.min_length
                )
        return [sorted(spans, key=lambda span: span[1]) for spans in spans_by_text]


def secret_spans(
    text: Column | str, rules: Sequence[SecretRule] = DEFAULT_RULES
) -> Column:
    """Return an array with the ``kind``, ``start`` and ``end`` of every match in the full text.

    Offsets are in code points and ``end`` is exclusive. Spans are ordered by start, then by rule,
    and spans from different rules may overlap. Null or empty text produces an empty array.
    """
    scanner = _SecretScanner(rules)
    return make_text_udf(
        lambda segment: pa.array(scanner.spans(segment), _SPANS_TYPE),
        "array<struct<kind: string, start: long, end: long>>",
        SEGMENT_BYTES,
    )(text)


def _iter_text_outside_spans(text: str, spans: list[Span]) -> Iterator[str]:
    cursor = None
    for _, start, end in spans:
        if cursor is None or start > cursor:
            yield text[cursor:start]
        cursor = max(cursor or 0, end)
    yield text[cursor:]


def mask_secrets(
    text: Column | str, rules: Sequence[SecretRule] = DEFAULT_RULES, mask: str = MASK
) -> Column:
    """Replace secrets with ``mask``, merging adjacent or overlapping spans. Nulls are preserved."""
    scanner = _SecretScanner(rules)

    def mask_segment(segment: pa.Array) -> pa.Array:
        masked_texts = [
            (
                mask.join(_iter_text_outside_spans(segment[row].as_py(), spans))
                if spans
                else None
            )
            for row, spans in enumerate(scanner.spans(segment))
        ]
        return pa.array(masked_texts, pa.string())

    return F.coalesce(make_text_udf(mask_segment, "string", SEGMENT_BYTES)(text), text)


def _filter_spans_by_kind(*kinds: str) -> Column:
    return F.filter("found", lambda span: span["kind"].isin(*kinds))


def _listed(spans: Column | str) -> Column:
    formatted_spans = F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(formatted_spans, ",")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the secrets in every document, with counts and a digest for the base rules."""
    base_kinds = [rule.kind for rule in BASE_RULES]
    findings = read_documents(spark, data_dir).select(
        "doc_id", secret_spans("text").alias("found")
    )
    return findings.select(
        "doc_id",
        *(
            F.size(_filter_spans_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(_listed(_filter_spans_by_kind(*base_kinds)), 256).alias("base_sha256"),
        _listed("found").alias("spans"),
    )
