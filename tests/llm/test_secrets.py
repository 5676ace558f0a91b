import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickwarden.llm.secrets import (
    DEFAULT_RULES,
    mask_secrets,
    secret_findings,
    secret_spans,
)
from clickwarden.llm.trigrams import MATCH_ALL, TrigramIndex, trigram_query
from tests.llm.texts import (
    collect_sorted_by_id,
    evaluate_expression,
    generate_edge_case_corpus,
    sha256,
)

# All of these credentials are dummy test values.
SECRET_EXAMPLES = {
    "assign": "Api_Key' :  'not-a-real-key",
    "access": "AKIA" + "X7" * 8,
    "hex": "0123456789abcdef" * 2,
    "private_key": "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----",
    "github": "ghp_" + "x" * 36,
    "slack": "xoxb-" + "0" * 12,
    "google": "AIza" + "x" * 35,
    "stripe": "sk_live_" + "x" * 20,
    "jwt": "eyJxxxxxxxx.eyJxxxxxxxx.xxxxxxxx",
    "bearer": "Authorization: Bearer " + "x" * 20,
    "url_login": "://nobody:nothing@",
}
NEAR_MISSES = [
    "token=short",
    "token=token = abcdefgh",
    "ſecret=abcdefgh",
    "akia" + "X" * 16,
    "f" * 23,
]

REGEX_STRATEGY = st.recursive(
    st.sampled_from(
        ["a", "b", "Ab", "bab", "é", "k", "[ab]", "[^a]", ".", r"\b", "(?=a)"]
    ),
    lambda subpattern: st.one_of(
        st.lists(subpattern, min_size=2, max_size=4).map("".join),
        st.lists(subpattern, min_size=2, max_size=3).map(
            lambda parts: f"(?:{'|'.join(parts)})"
        ),
        st.builds(
            "(?:{}){}".format,
            subpattern,
            st.sampled_from(["?", "*", "+", "{2}", "{1,3}", "{6}"]),
        ),
        subpattern.map("(?i:{})".format),
    ),
    max_leaves=8,
)


def brute_force_scan(text, rules=DEFAULT_RULES):
    spans = [
        (rule.kind, *match.span())
        for rule in rules
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(max_examples=400, deadline=None)
@given(
    REGEX_STRATEGY,
    st.lists(st.text("aAbBéÉkK ", max_size=10), min_size=20, max_size=20),
)
def test_trigram_index_has_no_false_negatives(regex, texts):
    pattern = re.compile(regex)
    candidates = TrigramIndex(pa.array(texts)).search(trigram_query(pattern))
    assert {i for i, text in enumerate(texts) if pattern.search(text)} <= set(
        candidates
    )


@pytest.mark.parametrize("rule", DEFAULT_RULES, ids=lambda rule: rule.kind)
def test_trigram_index_prunes_candidates_per_rule(rule):
    query = trigram_query(re.compile(rule.pattern, re.ASCII))
    kinds = [
        list(SECRET_EXAMPLES)[i]
        for i in TrigramIndex(pa.array(SECRET_EXAMPLES.values())).search(query)
    ]
    assert (query == MATCH_ALL) if rule.kind == "hex" else (kinds == [rule.kind])


def test_spans_match_brute_force(spark):
    secret_texts = [f"é😀 {example} end" for example in SECRET_EXAMPLES.values()]
    texts = [
        *secret_texts,
        *NEAR_MISSES,
        " ".join(secret_texts),
        *generate_edge_case_corpus(),
    ]
    actual = evaluate_expression(spark, texts, secret_spans("text"))
    assert actual == [brute_force_scan(text) for text in texts]
    assert actual[: len(secret_texts)] == [
        [(kind, 3, 3 + len(text))] for kind, text in SECRET_EXAMPLES.items()
    ]
    assert not any(actual[len(secret_texts) :][: len(NEAR_MISSES)])
    assert evaluate_expression(spark, [], secret_spans("text")) == []


def test_overlapping_spans_are_masked_once(spark):
    hex_secret = SECRET_EXAMPLES["hex"]
    texts = [
        None,
        "",
        "clean",
        f"é token={hex_secret} and {hex_secret}",
        f"{hex_secret}!",
    ]
    masked = [None, "", "clean", "é [REDACTED] and [REDACTED]", "[REDACTED]!"]
    assert evaluate_expression(spark, texts, mask_secrets("text")) == masked


def test_sample_findings_match_brute_force(spark, sample_dir, sample_texts):
    def compute_expected_findings(text):
        base_spans, all_spans = brute_force_scan(
            text, DEFAULT_RULES[:3]
        ), brute_force_scan(text)
        counts = [
            sum(span[0] == kind for span in base_spans)
            for kind in ("assign", "access", "hex")
        ]
        base_spans, all_spans = (
            ",".join("%s:%d:%d" % span for span in spans)
            for spans in (base_spans, all_spans)
        )
        return *counts, sha256(base_spans), all_spans

    actual = collect_sorted_by_id(secret_findings(spark, sample_dir))
    assert [row[1:] for row in actual] == [
        compute_expected_findings(text) for text in sample_texts
    ]
    assert any(row.n_assign for row in actual)
