"""Convert raw documents to token ids: filter, deduplicate, decontaminate, mask secrets, tokenize.

Each stage takes the session, the previous stage's output and the corpus directory, which also
contains ``labels`` and ``benchmark``. All stages but the last preserve their input columns. Every
stage handles null, empty and duplicate rows, and returns an empty table for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwarden.llm.corpus import read_table, resolve_tokenizer_path
from clickwarden.llm.decontamination import drop_contaminated
from clickwarden.llm.near_duplicates import drop_near_duplicates
from clickwarden.llm.pieces import DEFAULT_MODEL, PieceTokenizer
from clickwarden.llm.quality import (
    MIN_QUALITY_SCORE,
    fit_quality_classifier,
    training_labels,
)
from clickwarden.llm.secrets import mask_secrets
from clickwarden.session import build_session, get_job_folder, repartition_small_scan
from clickwarden.sources.files import AtomicFolder


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit the quality classifier and drop low-scoring documents. Without labels, keep all rows."""
    docs = repartition_small_scan(docs, by="doc_id")
    classifier = fit_quality_classifier(docs, training_labels(spark, sf_dir))
    return docs.filter(classifier.score("text") >= MIN_QUALITY_SCORE)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest id. Texts without words are kept."""
    return drop_near_duplicates(repartition_small_scan(docs, by="doc_id"))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(
        repartition_small_scan(docs, by="doc_id"),
        read_table(spark, sf_dir, "benchmark"),
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets in ``text`` and recompute ``n_chars``. Both are null for a null text."""
    masked_df = repartition_small_scan(docs, by="doc_id").withColumn(
        "text", mask_secrets("text")
    )
    return masked_df.withColumn("n_chars", F.length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode documents as token ids and flag lossless round trips. A null text yields no ids."""
    round_trip = PieceTokenizer(
        spark, resolve_tokenizer_path(DEFAULT_MODEL)
    ).round_trip("text")
    encoded_df = repartition_small_scan(docs, by="doc_id").select(
        "doc_id", "text", round_trip.alias("trip")
    )
    return encoded_df.select(
        "doc_id",
        F.col("trip.ids").alias("ids"),
        F.size("trip.ids").cast("long").alias("n_tokens"),
        (F.col("trip.decoded") == F.coalesce("text", F.lit(""))).alias("lossless"),
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("secret_scan", redact_secrets),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, each reading the previous stage's Parquet output.

    Tables are written under ``output_dir``, or a new subdirectory of the shared directory. Each is
    published atomically and never overwritten, so a rerun with the same ``output_dir`` resumes
    after the last completed stage.
    """
    job_dir = AtomicFolder(spark, get_job_folder(spark, output_dir))
    docs = read_table(spark, sf_dir, "documents")
    for stage_name, stage_fn in STAGES:
        if not job_dir.has(stage_name):
            job_dir.publish(stage_name, stage_fn(spark, docs, sf_dir).write.parquet)
        docs = spark.read.parquet(f"{job_dir.path}/{stage_name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("--data", required=True, help="folder with the corpus's tables")
    parser.add_argument(
        "--out", required=True, help="folder for the table of each stage"
    )
    args = parser.parse_args()
    with build_session() as session:
        run(session, args.data, args.out)
