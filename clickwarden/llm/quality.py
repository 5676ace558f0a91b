"""A quality classifier that feeds pooled random-indexing word vectors to a small calibrated MLP."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwarden.llm.batches import to_list_array, make_text_udf
from clickwarden.llm.corpus import in_fold, read_documents, read_table, share
from clickwarden.llm.network import Network, TrainingConfig, train_network
from clickwarden.llm.word_vectors import RandomIndexingConfig, learn_word_vectors

MAX_EXAMPLES = 20_000
MIN_QUALITY_SCORE = 0.3

# Hold out the labels of one in five documents for evaluation.
HELD_OUT_FOLD = {"fold": 0, "of": 5}


@dataclass(frozen=True)
class QualityClassifier:
    """Broadcast word vectors and a trained network, both of fixed size."""

    vectors: Broadcast
    network: Network

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is high quality. Null is scored as empty."""

        def score_batch(texts: pa.Array) -> pa.Array:
            probabilities = self.network.probabilities(self.vectors.value.pooled(texts))
            # Round because the low-order bits of a matrix product depend on the slice's other rows.
            return pa.array(probabilities.round(9))

        return make_text_udf(score_batch, "double")(text)


def _collect_training_examples(
    docs: DataFrame, labels: DataFrame, vectors: Broadcast, max_examples: int
) -> pa.Table:
    def extract_features(texts: pa.Array) -> pa.Array:
        features = vectors.value.pooled(texts)
        return to_list_array(
            features.ravel(), np.arange(len(texts) + 1) * features.shape[1]
        )

    targets = (
        labels.filter(F.col("quality").isin(0, 1))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("target"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    return (
        docs.select("doc_id", "text")
        .join(F.broadcast(targets), "doc_id")
        .select(
            F.xxhash64("doc_id", "text").alias("draw"),
            "target",
            make_text_udf(extract_features, "array<double>")("text").alias("features"),
        )
        .distinct()
        .orderBy("draw")
        .limit(max_examples)
        .toArrow()
    )


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    indexing_config: RandomIndexingConfig = RandomIndexingConfig(),
    training_config: TrainingConfig = TrainingConfig(),
) -> QualityClassifier:
    """Learn word vectors from all of ``docs``, and train the network on the labelled ones.

    The network is fitted on at most ``max_examples`` labelled documents, sampled by a hash of their
    id. Labels whose ``quality`` is not 0 or 1, or whose ``doc_id`` has no document, are ignored.
    Multiple labels for a document are averaged, and duplicate documents count as one example.
    """
    vectors = learn_word_vectors(docs, indexing_config)
    broadcast_vectors = share(docs.sparkSession, vectors)
    examples = _collect_training_examples(docs, labels, broadcast_vectors, max_examples)
    features = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, vectors.width)
    )
    network = train_network(features, examples["target"].to_numpy(), training_config)
    return QualityClassifier(broadcast_vectors, network)


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the held-out fold."""
    return read_table(spark, data_dir, "labels").filter(~in_fold(**HELD_OUT_FOLD))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, and flag whether its label was held out from training."""
    docs = read_documents(spark, data_dir)
    classifier = fit_quality_classifier(docs, training_labels(spark, data_dir))
    return docs.select(
        "doc_id",
        in_fold(**HELD_OUT_FOLD).alias("held_out"),
        classifier.score("text").alias("score"),
    ).withColumn("predicted", (F.col("score") >= MIN_QUALITY_SCORE).cast("int"))
