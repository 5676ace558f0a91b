import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from clickwarden.llm import sketch_join
from clickwarden.llm.near_duplicates import (
    drop_near_duplicates,
    near_duplicate_components,
    near_duplicate_groups,
)
from clickwarden.llm.parity_sketches import (
    SimilarityConfig,
    folded_sketches,
    shingle_sets,
)
from tests.llm.texts import (
    split_on_ascii_whitespace,
    collect_sorted_by_id,
    documents,
    apply_random_edits,
    generate_edge_case_corpus,
    generate_prose,
)


def hash_shingles(text, shingle_size=5):
    words = split_on_ascii_whitespace((text or "").encode().lower().decode())
    starts = range(max(len(words) - shingle_size + 1, 1 if words else 0))
    return {hash(tuple(words[start : start + shingle_size])) for start in starts}


def brute_force_clusters(texts, threshold_pct=75, shingle_size=5):
    shingles, labels = [hash_shingles(text, shingle_size) for text in texts], list(
        range(len(texts))
    )
    for (i, left), (j, right) in combinations(enumerate(shingles), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= threshold_pct * (
            len(left) + len(right) - overlap
        ):
            min_label, max_label = sorted((labels[i], labels[j]))
            labels = [min_label if label == max_label else label for label in labels]
    return list(zip(range(len(texts)), map(len, shingles), labels))


def make_numbered_text(prefix, shingle_count):
    return " ".join(f"{prefix}_{i}" for i in range(shingle_count + 4))


def test_sketch_distance_is_lower_bound_on_symmetric_difference():
    rng = random.Random(1)
    original = generate_prose(rng, 100)
    texts = [apply_random_edits(rng, original, num_edits) for num_edits in range(20)]
    shingles = shingle_sets(pa.array(texts), SimilarityConfig())
    sketches = folded_sketches(shingles, np.zeros(len(texts), int), SimilarityConfig())
    for i, j in combinations(range(len(texts)), 2):
        difference = len(hash_shingles(texts[i]) ^ hash_shingles(texts[j]))
        assert (
            difference / 2
            <= np.bitwise_count(sketches[i] ^ sketches[j]).sum()
            <= difference
        )


def test_clusters_match_brute_force_at_threshold_across_bands_and_edge_cases(spark):
    texts = [
        "A  b\tC",
        "a b c",
        "a b c d",
        "É",
        "é",
        *generate_edge_case_corpus(),
        None,
        " ",
    ]
    for scale in [*range(1, 50), 85, 86, 170, 171, 700]:
        texts += [
            make_numbered_text(f"in{scale}", 3 * scale),
            make_numbered_text(f"in{scale}", 4 * scale),
        ]
        texts += [
            make_numbered_text(f"out{scale}", 3 * scale),
            make_numbered_text(f"out{scale}", 4 * scale + 1),
        ]
    texts += [make_numbered_text("chain", round(20 * 1.3**step)) for step in range(12)]
    assert collect_sorted_by_id(
        near_duplicate_components(documents(spark, texts))
    ) == brute_force_clusters(texts)


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(), SimilarityConfig(shingle_words=3, percent=60)]
)
def test_clusters_spanning_batches_and_tiles_match_brute_force(
    spark, monkeypatch, similarity
):
    monkeypatch.setattr(sketch_join, "_LOT_BYTES", 5_000)
    rng = random.Random(2)
    texts = [generate_prose(rng, 120), generate_prose(rng, 60)]
    for _ in range(150):
        texts.append(
            apply_random_edits(
                rng, rng.choice(texts[:20]), rng.choice([0, 1, 2, 3, 4, 9])
            )
        )
    texts += [
        f"{texts[1]} {generate_prose(rng, rng.randint(1, 40))}" for _ in range(50)
    ]
    rng.shuffle(texts)
    actual = collect_sorted_by_id(
        near_duplicate_components(documents(spark, texts), similarity, tile_texts=7)
    )
    assert actual == brute_force_clusters(
        texts, similarity.percent, similarity.shingle_words
    )


def test_deduplication_keeps_one_row_per_cluster(spark):
    text_a = make_numbered_text("one", 40)
    text_b = make_numbered_text("other", 40)
    rows = [
        (2, text_a),
        (2, text_a),
        (5, text_a + " x"),
        (None, text_a),
        (2, text_b),
        (None, "alone"),
    ]
    rows += [(7, None), (8, ""), (9, "")]
    docs = documents(spark, [text for _, text in rows], [doc_id for doc_id, _ in rows])
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(row[:2] for row in deduplicated_df.collect()) == Counter(
        [rows[0], *rows[4:]]
    )


def test_empty_input_returns_no_clusters(spark):
    assert near_duplicate_components(documents(spark, [])).collect() == []


def test_clusters_match_brute_force_on_sample_data(spark, sample_dir, sample_texts):
    assert collect_sorted_by_id(
        near_duplicate_groups(spark, sample_dir)
    ) == brute_force_clusters(sample_texts)
