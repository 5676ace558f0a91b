import os
import random
from collections import Counter
from itertools import compress, groupby, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickwarden.llm.repeats import RepeatSearchConfig, remove_repeats, repeat_removals
from clickwarden.llm.stretches import split_into_chunks, find_repeated_windows
from clickwarden.llm.suffix_arrays import lcp_array, suffix_array
from tests.llm.texts import (
    collect_sorted_by_id,
    documents,
    generate_edge_case_corpus,
    generate_prose,
    sha256,
)

SMALL_ALPHABET_BYTES = st.lists(
    st.sampled_from([0, 1, 255]), min_size=1, max_size=60
).map(bytes)


def brute_force_remove_repeats(texts, window_size):
    """Return the size in bytes, removed spans and retained bytes for each text."""
    texts = [(text or "").encode() for text in texts]
    window_hashes = [
        [hash(t[i : i + window_size]) for i in range(len(t) - window_size + 1)]
        for t in texts
    ]
    counts = Counter(h for hashes in window_hashes for h in hashes)
    results = []
    for text, hashes in zip(texts, window_hashes):
        keep_mask = bytearray(b"\1" * len(text))
        spans = []
        offset = 0
        for start in compress(range(len(hashes)), (counts[h] > 1 for h in hashes)):
            keep_mask[start : start + window_size] = bytes(window_size)
        for is_retained, run in groupby(keep_mask):
            size = len(list(run))
            spans = spans + ([] if is_retained else [(offset, offset + size)])
            offset = offset + size
        results.append((len(text), spans, bytes(compress(text, keep_mask))))
    return results


@settings(max_examples=200, deadline=None)
@given(
    st.binary(min_size=1)
    | st.builds(bytes.__mul__, SMALL_ALPHABET_BYTES, st.integers(1, 12))
)
def test_suffix_and_lcp_arrays_match_brute_force(text):
    data = np.frombuffer(text, np.uint8)
    expected = sorted(range(len(text)), key=lambda i: text[i:])
    expected_lcp = [
        len(os.path.commonprefix([text[a:], text[b:]])) for a, b in pairwise(expected)
    ]
    suffix_order = suffix_array(data)
    assert suffix_order.tolist() == expected
    assert lcp_array(data, suffix_order).tolist() == [0, *expected_lcp]


@settings(max_examples=200, deadline=None)
@given(st.builds(bytes.__mul__, SMALL_ALPHABET_BYTES, st.integers(1, 4)))
def test_chunk_with_duplicate_windows_has_repeated_anchor(text):
    text, window_size = b"starts with " + text, 12
    chunks = split_into_chunks(
        np.frombuffer(text, np.uint8), np.array([0, len(text)]), window_size, 3
    )
    for start, size, _, has_repeated_anchor in zip(*chunks):
        windows = [
            text[i : i + window_size]
            for i in range(start, start + size - window_size + 1)
        ]
        assert has_repeated_anchor or len(set(windows)) == len(windows)


@pytest.mark.parametrize("shard_bytes", [1, 50, 10_000])
def test_repeated_windows_do_not_depend_on_shard_size(shard_bytes):
    data = np.random.default_rng(1).integers(0, 2, 600, np.uint8)
    data[100:160] = np.tile(data[:20], 3)
    offsets, window_size = np.arange(0, 601, 20), 9
    starts = [i for i in range(600) if i % 20 <= 20 - window_size]
    windows = [data[i : i + window_size].tobytes() for i in starts]
    is_repeated, is_first = find_repeated_windows(
        data, offsets, np.zeros(30), window_size, shard_bytes
    )
    duplicate_starts = {
        i for i, window in zip(starts, windows) if windows.count(window) > 1
    }
    assert set(np.flatnonzero(is_repeated)) == duplicate_starts
    assert set(np.flatnonzero(is_first)) == {
        starts[windows.index(window)] for window in windows
    }


def test_handles_edge_case_texts_and_min_length_boundary(spark):
    rng = random.Random(2)
    at_min = generate_prose(rng, 200)[:400]
    below_min = generate_prose(rng, 200)[:399]
    to_split = generate_prose(rng, 200)[:600]
    texts = [
        f"1{at_min}2",
        f"3{at_min}4",
        f"5{below_min}6",
        f"7{below_min}8",
        to_split,
        to_split[:300],
        to_split[300:],
    ]
    texts += ["x" * 400, "y" * 401, "é" + at_min[::-1] + "é", "ũ" + at_min[::-1] + "è"]
    texts += generate_edge_case_corpus()
    actual = [
        row[1:] for row in collect_sorted_by_id(remove_repeats(documents(spark, texts)))
    ]
    assert actual == brute_force_remove_repeats(texts, 400)
    assert [spans for _, spans, _ in actual[:9]] == [[(1, 401)]] * 2 + [[]] * 6 + [
        [(0, 401)]
    ]


def test_oversized_groups_match_brute_force(spark):
    rng = random.Random(3)
    passage = generate_prose(rng, 12)

    def generate_noise():
        return "".join(rng.choices("ab", k=rng.randint(0, 50)))

    texts = [
        generate_noise() + passage[: rng.randint(20, 60)] + generate_noise()
        for _ in range(60)
    ] + [passage] * 40
    config = RepeatSearchConfig(length=40, shard_bytes=300, group_stretches=8)
    actual = collect_sorted_by_id(remove_repeats(documents(spark, texts), config))
    assert [row[1:] for row in actual] == brute_force_remove_repeats(texts, 40)


def test_handles_null_and_duplicate_ids(spark):
    duplicate_text, unique_text, null_id_text = (
        generate_prose(random.Random(seed), 150) for seed in range(3)
    )
    texts = [duplicate_text, duplicate_text, duplicate_text, unique_text, null_id_text]
    ids = [1, 1, 1, 1, None]
    actual = remove_repeats(documents(spark, texts, ids)).collect()
    assert Counter((row.doc_id, bytes(row.kept).decode()) for row in actual) == Counter(
        zip(ids, ["", "", "", unique_text, null_id_text])
    )
    assert remove_repeats(documents(spark, [])).collect() == []


def test_sample_removals_match_brute_force(spark, sample_dir, sample_texts):
    assert [
        row[1:] for row in collect_sorted_by_id(repeat_removals(spark, sample_dir))
    ] == [
        (size, size - len(retained_bytes), len(spans), sha256(retained_bytes))
        for size, spans, retained_bytes in brute_force_remove_repeats(sample_texts, 400)
    ]
