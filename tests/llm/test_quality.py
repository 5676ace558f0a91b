import random
import zlib

import numpy as np
import pytest

from clickwarden.llm.corpus import read_table
from clickwarden.llm.network import fit_temperature, train_network
from clickwarden.llm.quality import (
    fit_quality_classifier,
    quality_scores,
    training_labels,
)
from clickwarden.llm.word_vectors import learn_word_vectors
from tests.llm.texts import (
    evaluate_expression,
    documents,
    generate_edge_case_corpus,
    generate_prose,
    words,
)


def labels(spark, pairs):
    return spark.createDataFrame(list(pairs), "doc_id long, quality int")


def generate_corrupted_text(rng):
    """Generate synthetic, deliberately corrupted text."""
    tokens = words(rng, 80)
    return rng.choice(
        [
            " | ".join(tokens),
            "### ".join(tokens),
            " ".join(tokens[:1] * 60 + tokens[:5]),
        ]
    )


def test_classifies_held_out_texts_and_scores_edge_cases(spark):
    rng = random.Random(1)
    true_labels = [int(rng.random() < 0.7) for _ in range(400)]
    texts = [
        generate_prose(rng, 80) if is_clean else generate_corrupted_text(rng)
        for is_clean in true_labels
    ] + generate_edge_case_corpus()
    label_rows = [
        *enumerate(true_labels[:300]),
        (0, true_labels[0]),
        (1, None),
        (None, 1),
        (2, 7),
        (10**6, 0),
    ]
    classifier = fit_quality_classifier(
        documents(spark, texts), labels(spark, label_rows), 250
    )
    scores = evaluate_expression(spark, texts, classifier.score("text"))
    assert np.mean((np.array(scores[300:400]) >= 0.3) == true_labels[300:]) >= 0.97
    assert all(0 <= score <= 1 for score in scores)
    assert scores[texts.index(None)] == scores[texts.index("")]


@pytest.mark.parametrize(
    "texts, known, score", [([], [], 0.5), (["a", None], [(0, 1), (1, 1)], 0.75)]
)
def test_falls_back_to_prior_with_insufficient_training_data(
    spark, texts, known, score
):
    classifier = fit_quality_classifier(documents(spark, texts), labels(spark, known))
    assert evaluate_expression(spark, ["any", None], classifier.score("text")) == [
        score,
        score,
    ]


def test_word_vectors_do_not_depend_on_partitioning(spark):
    docs_df = documents(spark, generate_edge_case_corpus())
    expected, actual = (
        learn_word_vectors(docs_df.repartition(num_partitions)).table
        for num_partitions in (1, 5)
    )
    assert np.array_equal(expected, actual) and expected.any()


def test_network_learns_nonlinear_boundary_and_is_calibrated():
    rng = np.random.default_rng(1)
    features = rng.uniform(-1, 1, (6_000, 2))
    true_probs = 1 / (1 + np.exp(-8 * features[:, 0] * features[:, 1]))
    targets = (rng.random(len(features)) < true_probs).astype(float)
    network = train_network(features[:4_000], targets[:4_000])
    assert (
        np.abs(network.probabilities(features[4_000:]) - true_probs[4_000:]).mean()
        < 0.05
    )
    overconfident_logits = 3 * np.log(true_probs / (1 - true_probs))
    assert fit_temperature(overconfident_logits, targets) == pytest.approx(3, rel=0.1)


def test_sample_held_out_accuracy(spark, sample_dir):
    scores = quality_scores(spark, sample_dir).toPandas()
    is_held_out = scores.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0
    )
    assert scores.held_out.equals(is_held_out)
    held_out = scores[is_held_out].merge(
        read_table(spark, sample_dir, "labels").toPandas()
    )
    assert not held_out.doc_id.isin(
        training_labels(spark, sample_dir).toPandas().doc_id
    ).any()
    assert (held_out.predicted == held_out.quality).mean() >= 0.97
