import random

import pytest
from tokenizers import Tokenizer

from clickwarden.llm.token_counts import (
    ByteVocabulary,
    count_field_tokens,
    line_token_counts,
    count_section_tokens,
)
from tests.llm.texts import (
    collect_sorted_by_id,
    evaluate_expression,
    generate_edge_case_corpus,
)

SECTIONED_DOCS_SCHEMA = (
    "doc_id long, text string, sections array<struct<start: int, end: int>>"
)


@pytest.fixture(scope="module")
def vocabulary(tokenizer_dir):
    return ByteVocabulary(f"{tokenizer_dir}/byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def token_spans(tokenizer_dir):
    """Provide reference token offsets from a Hugging Face tokenizer with the same vocabulary."""
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/byte_bpe_50k.json")
    tokenizer.encode_special_tokens, tokenizer.post_processor = True, None
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).offsets


def attribute_tokens_to_sections(tokens, sections, rule):
    counts = [0] * len(sections)
    n_crossing = 0
    n_outside = 0
    for start, end in tokens:
        overlaps = {i: min(end, b) - max(start, a) for i, (a, b) in enumerate(sections)}
        overlapping = [i for i, overlap in overlaps.items() if overlap > 0]
        n_crossing = n_crossing + (len(overlapping) > 1)
        n_outside = n_outside + (not overlapping)
        if overlapping:
            largest = max(overlapping, key=overlaps.get)
            counts[
                {"first": overlapping[0], "last": overlapping[-1], "largest": largest}[
                    rule
                ]
            ] += 1
    return len(tokens), n_crossing, n_outside, counts


def plain(counts):
    return *counts[:3], [section.n_tokens for section in counts.sections]


@pytest.mark.parametrize("rule", ["first", "last", "largest"])
def test_attributes_tokens_to_sections_by_rule(spark, vocabulary, token_spans, rule):
    rng, rows = random.Random(1), []
    for doc_id, text in enumerate(generate_edge_case_corpus()):
        boundaries = sorted(rng.randint(0, len(text or "")) for _ in range(8))
        rows.append(
            (
                doc_id,
                text,
                [
                    span
                    for span in zip(boundaries, boundaries[1:])
                    if rng.random() < 0.8
                ],
            )
        )
    counts = count_section_tokens(spark, vocabulary, "text", "sections", rule)
    actual = collect_sorted_by_id(
        spark.createDataFrame(rows, SECTIONED_DOCS_SCHEMA).select("doc_id", counts)
    )
    assert [plain(row[1]) for row in actual] == [
        attribute_tokens_to_sections(token_spans(text), sections, rule)
        for _, text, sections in rows
    ]
    assert any(row[1].n_crossing for row in actual)


def test_counts_tokens_in_long_whitespace_runs(spark, vocabulary, token_spans):
    sizes = [*range(255, 260), 513, 514]
    texts = [
        f"a{space * size}{suffix}"
        for space in " \n"
        for size in sizes
        for suffix in ("", "b")
    ]
    texts.append("\n" * 1_100_001 + "end")
    counts = evaluate_expression(
        spark, texts, count_section_tokens(spark, vocabulary, "text")["n_tokens"]
    )
    assert counts == [len(token_spans(text)) for text in texts]


def test_clamps_invalid_section_bounds(spark, vocabulary):
    sections = [None, [], [(-5, 3), None, (1, 7), (9, 2), (None, 99)]]
    rows = [
        (doc_id, "one two six", doc_sections)
        for doc_id, doc_sections in enumerate(sections)
    ]
    df = spark.createDataFrame(rows, SECTIONED_DOCS_SCHEMA)
    actual = collect_sorted_by_id(
        df.select("doc_id", count_section_tokens(spark, vocabulary, "text", "sections"))
    )
    assert [plain(row[1]) for row in actual] == [(3, 0, 3, [])] * 2 + [
        (3, 0, 0, [1, 0, 1, 0, 1])
    ]


def test_counts_field_tokens_in_concatenated_text(spark, vocabulary):
    df = spark.createDataFrame(
        [("hel", "lo world", None)], "a string, b string, c string"
    )
    undelimited, delimited = (
        count_field_tokens(spark, vocabulary, ["a", "b", "c"], sep)
        for sep in ("", "\n")
    )
    row = df.select(undelimited, delimited).first()
    assert [plain(counts) for counts in row] == [
        (2, 1, 0, [1, 1, 0]),
        (5, 0, 2, [1, 2, 0]),
    ]


def test_sample_line_token_counts_sum_to_total(
    spark, sample_dir, sample_texts, token_spans
):
    for row, text in zip(
        collect_sorted_by_id(line_token_counts(spark, sample_dir)),
        sample_texts,
        strict=True,
    ):
        lines = [
            text[line.start : line.end].removesuffix("\n") for line in row.sections
        ]
        assert lines == text.split("\n")
        assert (
            sum(line.n_tokens for line in row.sections)
            == row.n_tokens
            == len(token_spans(text))
        )


def test_handles_empty_input_and_rejects_unknown_rule(spark, vocabulary):
    assert (
        evaluate_expression(spark, [], count_section_tokens(spark, vocabulary, "text"))
        == []
    )
    with pytest.raises(ValueError, match="rule"):
        count_section_tokens(spark, vocabulary, "text", rule="middle")
