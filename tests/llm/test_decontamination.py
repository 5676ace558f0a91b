import random
import re
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from clickwarden.llm.decontamination import (
    benchmark_contamination,
    flag_contamination,
    drop_contaminated,
)
from clickwarden.llm.edit_embedding import substring_distance
from clickwarden.llm.item_index import ItemIndex, MatchConfig
from tests.llm.texts import (
    collect_sorted_by_id,
    documents,
    apply_random_edits,
    generate_edge_case_corpus,
    generate_prose,
)


def plain_words(text):
    return re.findall(r"\w+", (text or "").casefold())


def brute_force_edit_distance(pattern, text):
    column = list(range(len(pattern) + 1))
    min_distance = column[-1]
    for token in text:
        previous, column = column, [0]
        for i, pattern_token in enumerate(pattern):
            column.append(
                min(
                    previous[i] + (token != pattern_token),
                    previous[i + 1] + 1,
                    column[i] + 1,
                )
            )
        min_distance = min(min_distance, column[-1])
    return min_distance


def benchmark(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")


@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=80), st.lists(st.integers(0, 3))
)
def test_bit_parallel_distance_matches_brute_force(pattern, text):
    assert substring_distance(pattern, text) == brute_force_edit_distance(pattern, text)


@pytest.mark.parametrize("size", [5, 14, 35, 64, 150])
def test_meets_target_recall_at_max_edit_distance(size):
    rng, config = random.Random(size), MatchConfig()
    items = [generate_prose(rng, size) for _ in range(100)]
    edited_items = [
        apply_random_edits(rng, item, config.edits(size)) for item in items * 3
    ]
    texts = [
        f"{generate_prose(rng, rng.randrange(9))} {item} {generate_prose(rng, rng.randrange(9))}"
        for item in edited_items
    ]
    matches_per_text = ItemIndex(pa.array(items), config).leaks(pa.array(texts))
    detected = [
        i % len(items) in dict(matches) for i, matches in enumerate(matches_per_text)
    ]
    assert sum(detected) / len(detected) >= config.recall - 0.01
    for text, matches in zip(texts[:100], matches_per_text):
        for item_idx, distance in matches:
            assert distance == brute_force_edit_distance(
                plain_words(items[item_idx]), plain_words(text)
            )


@pytest.mark.parametrize("block_chars", [200, 1_000_000])
def test_flags_only_matches_within_edit_threshold(spark, block_chars):
    rng = random.Random(1)
    words = [f"straße{number}" for number in range(20)]
    items = [
        " ".join(words),
        generate_prose(rng, 40),
        "again again",
        "",
        None,
        "これは試験のために作った文です",
    ]

    def replace_words(count):
        return " ".join(words[:5] + ["other"] * count + words[5 + count :])

    texts = ["!!\n".join(words).upper(), replace_words(4)]
    texts += [f"{generate_prose(rng, 70_000)} {items[1]} {items[0]}"]
    texts += [
        f"前置き{items[5]}後書き",
        replace_words(5),
        " ".join(words[:10]),
        " ".join(words[10:]),
    ]
    texts += generate_edge_case_corpus()
    flagged_df = flag_contamination(
        documents(spark, texts), benchmark(spark, items), block_chars=block_chars
    )
    expected_contaminated = [
        (True, [0], 0),
        (True, [0], 4),
        (True, [0, 1], 0),
        (True, [5], 0),
    ]
    expected = expected_contaminated + [(False, [], None)] * (len(texts) - 4)
    short_item_ids = [
        [2] if "again again" in " ".join(plain_words(text)) else [] for text in texts
    ]
    assert [row[1:] for row in collect_sorted_by_id(flagged_df)] == [
        (*values, ids) for values, ids in zip(expected, short_item_ids)
    ]


@pytest.mark.parametrize("block_chars", [20, 1_000_000])
def test_short_items_are_matched_verbatim(spark, block_chars):
    # These benchmark items are synthetic test data.
    benchmark_df = benchmark(
        spark, ["Who wrote it?", "x += y", "<=>", "x+=y", " ", "", None]
    )
    expected = {
        "who  WROTE it?\n": (True, [0], 0, []),
        "x+= y": (True, [1, 3], 0, []),
        "<=>": (True, [2], 0, []),
        "Who wrote it? Who wrote it? f(x += y) (<=>)": (False, [], None, [0, 1, 2, 3]),
        "x -= y": (False, [], None, []),
        "max += yes": (False, [], None, []),
        "Who wrote": (False, [], None, []),
        "it?": (False, [], None, []),
        "": (False, [], None, []),
        None: (False, [], None, []),
    }
    docs = documents(spark, list(expected))
    flagged_df = flag_contamination(docs, benchmark_df, block_chars=block_chars)
    assert [row[1:] for row in collect_sorted_by_id(flagged_df)] == list(
        expected.values()
    )
    assert [
        row.text for row in collect_sorted_by_id(drop_contaminated(docs, benchmark_df))
    ] == list(expected)[3:]


def test_keeps_clean_rows_with_duplicate_or_null_ids(spark):
    item = generate_prose(random.Random(2), 30)
    docs = documents(spark, [item, "clean", "clean", item, None], [1, 1, 1, None, None])
    clean_df = drop_contaminated(docs, benchmark(spark, [item, item]))
    assert clean_df.columns == docs.columns
    assert Counter(row[:2] for row in clean_df.collect()) == {
        (1, "clean"): 2,
        (None, None): 1,
    }
    assert drop_contaminated(docs, benchmark(spark, [])).count() == 5
    assert (
        drop_contaminated(documents(spark, []), benchmark(spark, [item])).collect()
        == []
    )


def test_detects_contamination_in_sample_data(spark, sample_dir, sample_texts):
    items = pq.read_table(f"{sample_dir}/benchmark.parquet").to_pydict()
    items = dict(zip(items["item_id"], map(plain_words, items["text"])))
    rows = collect_sorted_by_id(benchmark_contamination(spark, sample_dir))
    assert any(row.contaminated for row in rows)
    for row, words in zip(rows, map(plain_words, sample_texts), strict=True):
        text = f" {' '.join(words)} "
        exact_match_ids = {
            item_id for item_id, item in items.items() if f" {' '.join(item)} " in text
        }
        assert exact_match_ids <= set(row.item_ids)
        assert all(
            5 * brute_force_edit_distance(items[item_id], words) <= len(items[item_id])
            for item_id in row.item_ids
        )
