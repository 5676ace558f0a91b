"""Exact substring deduplication: remove long repeated strings from a corpus using suffix arrays.

Sharding by document would require searching every shard against every other, so the data is
sharded by content instead. Texts are split into chunks keyed by an anchor hash, which co-locates
identical windows. A chunk whose anchor occurs only once cannot contain a duplicate and is filtered
out. The remaining chunks are sorted by anchor and split into shards, each with its own suffix
array. Hashes are used only for partitioning; duplicates are always confirmed by comparing bytes.

A group of chunks that is too large for one task is salted across several. Each task finds the
duplicates in its subgroup and forwards one copy of every distinct window to the next round, where
longer anchors split the group further.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwarden.llm.arrays import interval_mask, sizes_to_offsets, concat_ranges
from clickwarden.llm.batches import (
    to_binary_array,
    flatten_bytes,
    to_list_array,
    to_struct_array,
    make_text_udf,
    rebatch_by_key,
)
from clickwarden.llm.corpus import ROW_KEY, with_row_key, read_documents
from clickwarden.llm.stretches import split_into_chunks, find_repeated_windows
from clickwarden.operators.salting import reset_output_partitioning
from clickwarden.session import materialize, get_shuffle_partitions

# Rows with null `bytes` are repeated spans; all other rows are chunks for the next round.
_SEARCH_RESULT_SCHEMA = (
    "id_hash long, text_hash long, start int, size int, anchor long, bytes binary"
)


@dataclass(frozen=True)
class RepeatSearchConfig:
    """Settings for finding repeats of ``length`` bytes. Other fields only affect performance."""

    length: int = 400
    shard_bytes: int = 1 << 17
    group_stretches: int = 2_000

    def anchor_length(self, round_index: int) -> int:
        """Return the anchor length for a round.

        Anchors start short to limit the number of chunks and grow to the full window length, at
        which point each group contains copies of a single window.
        """
        percent = (16, 92, 100)[min(round_index, 2)]
        return max(self.length * percent // 100, 1)


def _filter_shared_anchors(chunks: DataFrame, config: RepeatSearchConfig) -> DataFrame:
    """Keep chunks with a non-unique anchor and add ``shares``, the salt count for their group."""
    shared_anchors = (
        chunks.groupBy("anchor")
        .agg(F.count("*").alias("count"), F.bool_or("recurs").alias("recurs"))
        .filter("count > 1 OR recurs")
        .select(
            "anchor", F.ceil(F.col("count") / config.group_stretches).alias("shares")
        )
    )
    return chunks.join(reset_output_partitioning(shared_anchors), "anchor")


def _build_initial_chunks(texts: DataFrame, config: RepeatSearchConfig) -> DataFrame:
    def split_batch(batch: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(batch)
        chunks = split_into_chunks(
            data, offsets, config.length, config.anchor_length(0)
        )
        list_offsets = np.searchsorted(chunks.starts, offsets)
        starts = chunks.starts - np.repeat(offsets[:-1], np.diff(list_offsets))
        span_fields = {
            "start": starts.astype(np.int32),
            "size": chunks.sizes.astype(np.int32),
        }
        return to_list_array(
            to_struct_array(**span_fields, anchor=chunks.anchors, recurs=chunks.recurs),
            list_offsets,
        )

    split_udf = make_text_udf(
        split_batch,
        "array<struct<start: int, size: int, anchor: long, recurs: boolean>>",
    )
    chunk_metadata = materialize(
        texts.select(*ROW_KEY, split_udf("text").alias("stretches"))
    )
    candidates = (
        _filter_shared_anchors(
            chunk_metadata.select(*ROW_KEY, F.inline("stretches")), config
        )
        .groupBy(ROW_KEY)
        .agg(
            F.collect_set(F.struct("start", "size", "anchor", "shares")).alias(
                "stretches"
            )
        )
    )
    # Salting cannot separate rows with the same id and text, but two copies suffice to find repeats.
    copy_number = F.row_number().over(Window.partitionBy(ROW_KEY).orderBy("id_hash"))
    chunks_with_bytes = F.transform(
        "stretches",
        lambda chunk: chunk.withField(
            "bytes", F.substring("bytes", chunk["start"] + 1, chunk["size"])
        ),
    )
    return (
        texts.select(
            *ROW_KEY,
            F.col("text").cast("binary").alias("bytes"),
            copy_number.alias("copy"),
        )
        .filter("copy <= 2")
        .join(candidates, ROW_KEY)
        .select(*ROW_KEY, F.inline(chunks_with_bytes))
    )


def _search_groups(
    batch: pa.RecordBatch, config: RepeatSearchConfig, next_anchor_length: int
) -> Iterator[pa.RecordBatch]:
    data, offsets = flatten_bytes(batch["bytes"])
    is_duplicate, is_first = find_repeated_windows(
        data, offsets, batch["group"].to_numpy(), config.length, config.shard_bytes
    )

    def build_result_batch(
        starts: np.ndarray, sizes: np.ndarray, **extra_columns: pa.Array
    ) -> pa.RecordBatch:
        row_indices = np.searchsorted(offsets, starts, side="right") - 1
        starts_in_text = (
            starts - offsets[row_indices] + batch["start"].to_numpy()[row_indices]
        )
        span_columns = {
            "start": starts_in_text.astype(np.int32),
            "size": sizes.astype(np.int32),
        }
        return pa.record_batch(
            {name: batch[name].take(row_indices) for name in ROW_KEY}
            | span_columns
            | extra_columns
        )

    starts, ends = (
        np.flatnonzero(np.diff(is_duplicate, prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    null_columns = {
        "anchor": pa.nulls(len(ends), pa.int64()),
        "bytes": pa.nulls(len(ends), pa.binary()),
    }
    yield build_result_batch(starts, ends - starts + config.length - 1, **null_columns)

    is_salted = batch["shares"].to_numpy() > 1
    if is_salted.any():
        pending_prefix_sums = sizes_to_offsets(
            is_first & np.repeat(is_salted, np.diff(offsets))
        )
        starts, sizes, anchors, _ = split_into_chunks(
            data, offsets, config.length, next_anchor_length
        )
        needs_next_round = (
            pending_prefix_sums[starts + sizes - config.length + 1]
            > pending_prefix_sums[starts]
        )
        starts, sizes = starts[needs_next_round], sizes[needs_next_round]
        chunk_bytes = to_binary_array(
            data[concat_ranges(starts, sizes)], sizes_to_offsets(sizes)
        ).cast(pa.binary())
        yield build_result_batch(
            starts, sizes, anchor=pa.array(anchors[needs_next_round]), bytes=chunk_bytes
        )


def _search_round(
    chunks: DataFrame, config: RepeatSearchConfig, round_index: int
) -> DataFrame:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "group", "bytes", 4 * config.shard_bytes):
            yield from _search_groups(
                batch, config, config.anchor_length(round_index + 1)
            )

    salt = F.pmod(F.xxhash64(*ROW_KEY, "start", F.lit(round_index)), "shares")
    return (
        chunks.withColumn("group", F.xxhash64("anchor", salt))
        .select(*ROW_KEY, "start", "shares", "group", "bytes")
        .repartition(get_shuffle_partitions(chunks.sparkSession), "group")
        .sortWithinPartitions("group")
        .mapInArrow(search_partition, _SEARCH_RESULT_SCHEMA)
    )


def repeated_spans(
    docs: DataFrame, config: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Return byte spans (``ROW_KEY``, ``start``, ``size``) covering exactly the repeated strings.

    Spans within a text may overlap.
    """
    if config.length < 2 or config.group_stretches < 2:
        raise ValueError("length and group_stretches must be at least 2")
    eligible_docs = docs.filter(F.octet_length("text") >= config.length)
    chunks = _build_initial_chunks(
        with_row_key(eligible_docs).select(*ROW_KEY, "doc.text"), config
    )
    span_dfs = []
    for round_index in count():
        results = materialize(_search_round(chunks, config, round_index))
        span_dfs.append(
            results.filter(F.col("bytes").isNull()).select(*ROW_KEY, "start", "size")
        )
        pending_chunks = results.filter(F.col("bytes").isNotNull())
        if pending_chunks.isEmpty():
            return reduce(lambda acc, df: acc.union(df), span_dfs)
        # These chunks have already been checked for internal repeats.
        chunks = _filter_shared_anchors(
            pending_chunks.withColumn("recurs", F.lit(False)), config
        )


def _remove_spans(text: Column | str, spans: Column | str) -> Column:
    """Remove spans from a text and return a struct of merged ``removed`` ranges and ``kept`` bytes."""

    def remove_from_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(texts)
        starts, sizes = (field.to_numpy() for field in spans.flatten().flatten())
        starts = starts + np.repeat(
            offsets[:-1], spans.value_lengths().fill_null(0).to_numpy()
        )
        is_removed = interval_mask(starts, starts + sizes, len(data))
        bounds = np.union1d(np.flatnonzero(np.diff(is_removed)) + 1, offsets)
        removed_runs = np.flatnonzero(is_removed[bounds[:-1]])
        list_offsets = np.searchsorted(bounds[removed_runs], offsets)
        text_starts = np.repeat(offsets[:-1], np.diff(list_offsets))
        removed = to_struct_array(
            start=bounds[removed_runs] - text_starts,
            end=bounds[removed_runs + 1] - text_starts,
        )
        kept_bytes = to_binary_array(
            data[~is_removed],
            offsets - sizes_to_offsets(np.diff(bounds)[removed_runs])[list_offsets],
        )
        return to_struct_array(
            removed=to_list_array(removed, list_offsets),
            kept=kept_bytes.cast(pa.binary()),
        )

    return_type = "removed array<struct<start: long, end: long>>, kept binary"
    return make_text_udf(remove_from_batch, return_type)(text, spans)


def remove_repeats(
    docs: DataFrame, config: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the ``removed`` ranges and the ``kept`` bytes for each row.

    A UTF-8 byte is removed if it is part of a substring of ``config.length`` bytes that also occurs
    at any other position in the input, including in the same text or a duplicate row. All
    occurrences are removed, and matches never cross text boundaries. Null text is treated as empty.
    ``kept`` is binary because a removal can split a multi-byte character.
    """
    spans = (
        repeated_spans(docs, config)
        .groupBy(ROW_KEY)
        .agg(F.collect_set(F.struct("start", "size")).alias("spans"))
    )
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return (
        with_row_key(docs)
        .select(*ROW_KEY, "doc.doc_id", "doc.text")
        .join(spans, ROW_KEY, "left")
        .select(
            "doc_id",
            n_bytes.alias("n_bytes"),
            _remove_spans("text", "spans").alias("cut"),
        )
        .select("doc_id", "n_bytes", "cut.*")
    )


def repeat_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's repeated byte and span counts, with a hash of the remaining bytes."""
    return remove_repeats(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
