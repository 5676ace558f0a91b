"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import hashlib
import random
import re

SYLLABLES = "ka lo mi ne su ra ti vo an el or um is de pa gu".split()

# Null and blank texts, unusual whitespace, rare characters, and texts far longer than a slice.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "x",
    "no break space\x1f\x85",
    "nul\x00byte � ﻿ \U0010ffff",
    "İSTANBUL Straße ſ K",
    "日本語のテキストと 😀👩‍👩‍👧 emoji",
    "▁ marks ▁▁ and <s> </s> <|endoftext|>",
    "again " * 700,
    "a" * 5_000,
    " " * 3_000 + "end",
]


def words(rng: random.Random, count: int, syllables=SYLLABLES) -> list[str]:
    return ["".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(count)]


def generate_prose(rng: random.Random, n_words: int, syllables=SYLLABLES) -> str:
    separators = rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 2, 1], k=n_words)
    return "".join(
        word + sep for word, sep in zip(words(rng, n_words, syllables), separators)
    ).strip()


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    tokens = text.split()
    for _ in range(n_edits):
        i = rng.randrange(len(tokens))
        new_token = f"new{rng.randrange(10**6)}"
        tokens[i : i + 1] = rng.choice([[new_token], [new_token, tokens[i]], []])
    return " ".join(tokens)


def generate_edge_case_corpus(seed: int = 0) -> list[str | None]:
    """Return the edge cases, regular prose, an exact duplicate and one large text (about 1/3 MB)."""
    rng = random.Random(seed)
    regular_texts = [generate_prose(rng, rng.randint(1, 300)) for _ in range(30)]
    return [
        *EDGE_CASE_TEXTS,
        *regular_texts,
        regular_texts[0],
        generate_prose(rng, 60_000),
    ]


def documents(spark, texts, ids=None):
    """Build a documents DataFrame whose extra columns collide with the operators' column names."""
    rows = list(zip(range(len(texts)) if ids is None else ids, texts))
    colliding_cols = [
        "doc",
        "node",
        "group",
        "count",
        "spans",
        "score",
        "text_hash",
        "`a.b`",
    ]
    df = spark.createDataFrame(rows, "doc_id long, text string").coalesce(2)
    return df.selectExpr(
        "*", *(f"map(1, 'extra') AS {name}" for name in colliding_cols)
    )


def collect_sorted_by_id(df) -> list:
    return sorted(df.collect(), key=lambda row: row[0])


def evaluate_expression(spark, texts, expression) -> list:
    """Evaluate a column expression on each text and return the results in input order."""
    return [
        row[1]
        for row in collect_sorted_by_id(
            documents(spark, texts).select("doc_id", expression)
        )
    ]


def split_on_ascii_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def sha256(value: str | bytes) -> str:
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()
