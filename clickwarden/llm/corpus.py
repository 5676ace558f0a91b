"""Corpus table readers and Spark utilities shared by the corpus operators."""

from __future__ import annotations

import os
import pickle
from typing import Any

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwarden.session import repartition_small_scan

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Join key for matching results back to documents, even when IDs are null or duplicated.
ROW_KEY = ["id_hash", "text_hash"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table stored as a single Parquet file or a directory of Parquet files."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``documents`` for text processing, repartitioning small inputs by ``doc_id``."""
    return repartition_small_scan(read_table(spark, data_dir, "documents"), by="doc_id")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a vocabulary's path. Executors never open it because its tables are broadcast."""
    return os.path.join(tokenizer_dir or os.environ[TOKENIZER_DIR_ENV_VAR], name)


def in_fold(fold: int, of: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``of``, equals ``fold``.

    Null IDs belong to no fold.
    """
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def with_row_key(docs_df: DataFrame) -> DataFrame:
    """Add ``ROW_KEY`` and nest the original columns in a ``doc`` struct to avoid name conflicts."""
    return docs_df.select(
        F.xxhash64("doc_id").alias("id_hash"),
        F.xxhash64("text").alias("text_hash"),
        F.struct("*").alias("doc"),
    )


class _PickleByValue:
    """Wrapper that pickles an object with its class definition and unpickles as that object."""

    def __init__(self, value: Any):
        self._value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._value),)


def share(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast a model of bounded size. Executors do not need this package installed."""
    return spark.sparkContext.broadcast(_PickleByValue(model))
