import random
from collections import Counter

from clickwarden.llm.repetition import evaluate_repetition, repetition_verdicts
from tests.llm.texts import (
    split_on_ascii_whitespace,
    collect_sorted_by_id,
    documents,
    generate_edge_case_corpus,
)


def find_repeated_ngram_positions(words, n):
    ngrams = [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]
    counts = Counter(ngrams)
    return {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(n)
    }


def compute_expected_counts(text):
    words = split_on_ascii_whitespace(text)
    seen = set()
    duplicate_lines = []
    for line in (text or "").split("\n"):
        if line in seen and split_on_ascii_whitespace(line):
            duplicate_lines.append("".join(split_on_ascii_whitespace(line)))
        seen.add(line)
    n_repeat_words = len(find_repeated_ngram_positions(words, 3))
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(duplicate_lines),
        "n_repeat_words": n_repeat_words,
        "base_failed": len(words) < 50 or 2 * n_repeat_words > len(words),
        "dup_line_chars": sum(map(len, duplicate_lines)),
    } | {
        f"dup_{n}gram_chars": sum(
            len(words[i]) for i in find_repeated_ngram_positions(words, n)
        )
        for n in range(5, 11)
    }


def assert_counts(df, texts):
    for row, text in zip(collect_sorted_by_id(df), texts, strict=True):
        expected = compute_expected_counts(text)
        assert {name: row[name] for name in expected} == expected
        assert row.kept == (not row.base_failed and not row.over_limit)


def test_counts_match_reference_for_edge_case_and_repetitive_texts(spark):
    rng = random.Random(1)
    fragments = ["a ", "é ", "b\n", "\n", " \n", "#|", "a\r\n"]
    texts = generate_edge_case_corpus() + [
        "".join(rng.choices(fragments, k=rng.randint(1, 200))) for _ in range(80)
    ]
    assert_counts(evaluate_repetition(documents(spark, texts)), texts)


def test_sample_counts_match_reference(spark, sample_dir, sample_texts):
    assert_counts(repetition_verdicts(spark, sample_dir), sample_texts)


def test_ratio_equal_to_threshold_passes(spark):
    def build_text(n_distinct, n_repeated):
        words = [f"w{i:03}" for i in range(n_distinct)]
        return " ".join(words + words[:n_repeated])

    texts = [
        build_text(49, 0),
        build_text(50, 0),
        build_text(90, 10),
        build_text(89, 10),
    ]
    rows = collect_sorted_by_id(evaluate_repetition(documents(spark, texts)))
    assert [(row.base_failed, row.kept, row.over_limit) for row in rows] == [
        (True, False, []),
        (False, True, []),
        (False, True, []),
        (False, False, ["dup_10gram_chars"]),
    ]


def test_preserves_row_count_with_null_and_duplicate_ids(spark):
    assert (
        evaluate_repetition(documents(spark, ["a", "a", "b"], [1, 1, None])).count()
        == 3
    )
    assert evaluate_repetition(documents(spark, [])).collect() == []
