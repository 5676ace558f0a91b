"""Detect and remove documents that contain an exact or near-duplicate copy of a benchmark item.

Item-sized sliding windows of each text are embedded with random walks and hashed on sampled steps.
Windows that share an LSH key with an item are verified by exact edit distance. The item index is
broadcast, so windows are never shuffled and an item can match any number of documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwarden.llm.batches import make_text_udf
from clickwarden.llm.corpus import (
    ROW_KEY,
    with_row_key,
    read_documents,
    read_table,
    share,
)
from clickwarden.llm.item_index import ItemIndex, MatchConfig
from clickwarden.operators.salting import reset_output_partitioning

# Characters of item text per block. The index for one block takes about 100 MB.
BLOCK_CHARS = 1_000_000

# Larger than usual to amortize the fixed per-slice cost of each random walk.
_SLICE_BYTES = 1 << 21

_LEAKS_TYPE = pa.list_(pa.struct([("item_id", pa.int64()), ("edits", pa.int32())]))


def _iter_item_blocks(items: DataFrame, block_chars: int) -> Iterator[pa.Table]:
    """Compute the total text length, then yield the items in blocks of about ``block_chars``."""
    items = items.filter(F.col("text").isNotNull()).select("item_id", "text").distinct()
    num_blocks = math.ceil(
        (items.agg(F.sum(F.length("text"))).first()[0] or 1) / block_chars
    )
    for i in range(num_blocks):
        yield items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == i
        ).toArrow()


def _build_leaks_column(
    spark: SparkSession, items: pa.Table, config: MatchConfig
) -> Column:
    index = ItemIndex(items["text"].combine_chunks(), config)
    broadcast_index = share(spark, (index, items["item_id"].to_pylist()))

    def search_index(texts: pa.Array) -> pa.Array:
        index, ids = broadcast_index.value
        matches = [
            [(ids[item], edits) for item, edits in leaks]
            for leaks in index.leaks(texts)
        ]
        return pa.array(matches, _LEAKS_TYPE)

    leaks_udf = make_text_udf(
        search_index, "array<struct<item_id: long, edits: int>>", _SLICE_BYTES
    )
    return leaks_udf("doc.text")


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    config: MatchConfig = MatchConfig(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Return each row as a ``doc`` struct with a ``leaks`` array of ``item_id`` and ``edits``.

    ``short_hits`` lists the items under ``min_words`` that appear verbatim within a longer text.

    Null and empty texts have no leaks, null items are ignored and items are deduplicated. A
    benchmark of up to ``block_chars`` needs one pass and no shuffle. A larger one is indexed in
    blocks, with a separate pass per block so that each task holds only one index.
    """
    keyed_df, blocks = with_row_key(docs), _iter_item_blocks(items, block_chars)
    leaks, *extra_cols = (
        _build_leaks_column(docs.sparkSession, block, config) for block in blocks
    )
    if extra_cols:
        block_dfs = (
            keyed_df.select(*ROW_KEY, F.explode(col).alias("leak"))
            for col in extra_cols
        )
        matches = reduce(DataFrame.union, block_dfs).groupBy(ROW_KEY)
        matches = reset_output_partitioning(
            matches.agg(F.collect_set("leak").alias("further"))
        )
        keyed_df = keyed_df.join(matches, ROW_KEY, "left")
        leaks = F.concat(leaks, F.coalesce("further", F.array()))
    return keyed_df.select("doc", leaks.alias("hits")).select(
        "doc",
        F.filter("hits", lambda hit: hit["edits"].isNotNull()).alias("leaks"),
        F.filter("hits", lambda hit: hit["edits"].isNull()).alias("short_hits"),
    )


def _distinct_item_ids(hits_col: str) -> Column:
    return F.array_sort(F.array_distinct(F.array_compact(f"{hits_col}.item_id")))


def flag_contamination(
    docs: DataFrame,
    items: DataFrame,
    config: MatchConfig = MatchConfig(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Return a ``contaminated`` flag and the matching item IDs for each row of ``docs``.

    ``fewest_edits`` is the edit distance of the closest match, or null for a clean document.
    ``short_item_ids`` lists short hits, which may be coincidental and so do not set the flag.
    """
    return find_leaks(docs, items, config, block_chars).select(
        "doc.doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        _distinct_item_ids("leaks").alias("item_ids"),
        F.array_min("leaks.edits").alias("fewest_edits"),
        _distinct_item_ids("short_hits").alias("short_item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the uncontaminated rows of ``docs`` unchanged, keeping those with only short hits."""
    return find_leaks(docs, items, config).filter(F.size("leaks") == 0).select("doc.*")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which benchmark items each document contains."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return flag_contamination(docs, read_table(spark, data_dir, "benchmark"))
