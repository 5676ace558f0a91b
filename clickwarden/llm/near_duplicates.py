"""Group near-duplicate documents by the exact Jaccard similarity of their word shingles.

The parity sketch join generates candidate groups with no false negatives. Each group is split into
tiles of bounded size, where tasks verify pairs and emit only the edges needed for connectivity. If
a group spans several tiles, its most typical text (the hub) is replicated to each, which connects a
cluster of any size in linear time. Only the texts left unmatched are compared across tiles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwarden.llm.arrays import sizes_to_offsets
from clickwarden.llm.batches import rebatch_by_key
from clickwarden.llm.corpus import ROW_KEY, with_row_key, read_documents
from clickwarden.llm.parity_sketches import (
    PackedSets,
    SimilarityConfig,
    size_band,
    merge_components,
    shingle_sets,
)
from clickwarden.llm.sketch_join import find_candidate_groups, build_sketch_nodes
from clickwarden.operators.graphs import connected_components
from clickwarden.operators.salting import reset_output_partitioning
from clickwarden.session import (
    prepare_lookup_table,
    materialize,
    get_shuffle_partitions,
)

# Target number of texts per tile. A long text counts as one extra text for every
# ``_BLOCKS_PER_TEXT`` blocks it must share with a match, or roughly every 10 KB.
TEXTS_PER_TILE = 400
_BLOCKS_PER_TEXT = 300

_VERIFY_BATCH_BYTES = 1 << 19


def _tile_count(df: DataFrame, tile_texts: int) -> Column:
    return F.ceil(
        F.sum(df["needed"] + _BLOCKS_PER_TEXT) / (tile_texts * _BLOCKS_PER_TEXT)
    )


def _verify_candidates(
    tiles: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return cliques of the ``known`` components connected by verified matches in each ``tile``."""

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "tile", "text", _VERIFY_BATCH_BYTES):
            sets = shingle_sets(batch["text"], similarity)
            bands = size_band(sets.sizes) - (batch["node"].to_numpy() & 1)
            counts = batch["buckets"].value_lengths().to_numpy()
            buckets = PackedSets(
                batch["buckets"].flatten().to_numpy(), sizes_to_offsets(counts)
            )
            known_components = batch["known"].dictionary_encode()
            before = known_components.indices.to_numpy()
            after = merge_components(sets, bands, buckets, before, similarity)
            nodes, cliques = np.unique(
                np.stack([before, after])[:, before != after], axis=1
            )
            edges = {
                "node": np.append(nodes, cliques),
                "clique": np.append(cliques, cliques),
            }
            yield pa.record_batch(
                {name: known_components.dictionary.take(edges[name]) for name in edges}
            )

    return materialize(
        tiles.select("tile", "node", "text_key", "known", "buckets", "typicality")
        .join(texts.select("text_key", "text"), "text_key")
        .repartition(get_shuffle_partitions(tiles.sparkSession), "tile")
        .sortWithinPartitions("tile", F.desc("typicality"))
        .mapInArrow(verify_batches, "node string, clique string")
    )


def _assign_primary_tiles(members: DataFrame) -> DataFrame:
    """Assign each member to one tile of its group, and replicate the hub to all of them."""
    own_tile = F.array(F.pmod(F.xxhash64("node"), "tiles"))
    tile_numbers = F.when(
        F.col("is_hub"), F.sequence(F.lit(0), F.col("tiles") - 1)
    ).otherwise(own_tile)
    assigned = members.withColumn("number", F.explode(tile_numbers))
    return assigned.withColumn("tile", F.xxhash64("group", "number"))


def _assign_unmatched_tiles(
    members: DataFrame, components: DataFrame, tile_texts: int
) -> DataFrame:
    """Build tiles that pair each member outside its group's largest component with all others."""
    members = materialize(
        members.join(
            components.withColumnRenamed("node", "known"), "known", "left"
        ).withColumn("known", F.coalesce("component", "known"))
    )
    largest = (
        members.groupBy("group", "known")
        .count()
        .groupBy("group")
        .agg(F.max(F.struct("count", "known"))["known"].alias("largest"))
    )
    is_unmatched = F.col("known") != F.col("largest")
    unmatched = members.join(reset_output_partitioning(largest), "group").filter(
        is_unmatched
    )
    layouts = unmatched.groupBy("group", "largest").agg(
        _tile_count(unmatched, tile_texts).alias("lots")
    )

    # Hash unmatched members into the first ``lots`` shards and the rest into ``tiles`` additional
    # shards. Each tile is a pair of shards.
    node_hash = F.xxhash64("node")
    num_unmatched_shards = F.col("lots")
    shard = F.when(is_unmatched, F.pmod(node_hash, num_unmatched_shards)).otherwise(
        num_unmatched_shards + F.pmod(node_hash, "tiles")
    )
    partner_shards = F.sequence(
        F.lit(0),
        num_unmatched_shards + F.when(is_unmatched, F.col("tiles")).otherwise(0) - 1,
    )
    shard_pair = F.least(shard, "partner"), F.greatest(shard, "partner")
    return (
        members.join(reset_output_partitioning(layouts), "group")
        .withColumn("partner", F.explode(partner_shards))
        .filter(shard != F.col("partner"))
        .withColumn("tile", F.xxhash64("group", *shard_pair))
    )


def _find_text_components(
    docs: DataFrame, nodes: DataFrame, similarity: SimilarityConfig, tile_texts: int
) -> DataFrame:
    """Return the digest (``node``) and ``component`` of each text that matches another."""
    text_key = F.shiftright("node", 1)
    candidates = materialize(
        find_candidate_groups(nodes).withColumn("text_key", text_key)
    )
    texts = materialize(
        docs.select(F.shiftright(F.xxhash64("text"), 1).alias("text_key"), "text")
        .join(
            prepare_lookup_table(candidates.select("text_key").distinct()),
            "text_key",
            "left_semi",
        )
        .distinct()
    )
    groups = candidates.groupBy("group").agg(
        _tile_count(candidates, tile_texts).alias("tiles"),
        F.max(F.struct("typicality", "node"))["node"].alias("hub"),
    )
    members = materialize(
        candidates.join(reset_output_partitioning(groups), "group")
        .join(texts.select("text_key", F.md5("text").alias("known")), "text_key")
        .withColumn("is_hub", F.col("node") == F.col("hub"))
    )
    components = connected_components(
        _verify_candidates(_assign_primary_tiles(members), texts, similarity)
    )

    multi_tile_members = members.filter("tiles > 1")
    if multi_tile_members.isEmpty():
        return components
    cross_tile_cliques = _verify_candidates(
        _assign_unmatched_tiles(multi_tile_members, components, tile_texts),
        texts,
        similarity,
    )
    if cross_tile_cliques.isEmpty():
        return components
    return connected_components(cross_tile_cliques.union(components))


def _assign_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig, tile_texts: int
) -> DataFrame:
    """Return each row's key, ``doc_id``, ``n_shingles`` and its group's canonical row, ``first``."""
    digest = F.md5("doc.text").alias("node")
    size = F.octet_length("doc.text").alias("size")
    rows = materialize(with_row_key(docs).select(*ROW_KEY, "doc.doc_id", digest, size))
    nodes = materialize(
        build_sketch_nodes(docs, similarity, rows.agg(F.sum("size")).first()[0] or 0)
    )
    texts = (
        nodes.filter("node & 1 = 0")
        .select(F.col("digest").alias("node"), "n_shingles")
        .dropDuplicates(["node"])
        .join(
            _find_text_components(docs, nodes, similarity, tile_texts), "node", "left"
        )
        .withColumn("group", F.coalesce("component", "node"))
    )
    sort_key = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", *ROW_KEY)
    rows = rows.join(reset_output_partitioning(texts), "node", "left").withColumns(
        {"n_shingles": F.zeroifnull("n_shingles"), "itself": sort_key}
    )
    canonical_rows = rows.groupBy("group").agg(F.min("itself").alias("first"))
    return rows.join(
        reset_output_partitioning(canonical_rows), "group", "left"
    ).withColumn("first", F.coalesce("first", "itself"))


def near_duplicate_components(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_texts: int = TEXTS_PER_TILE,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each row of ``docs``.

    Texts are split on ASCII whitespace and ASCII-lowercased. ``component_id`` is the smallest id in
    the connected component, and is null only if all its ids are null. A text that is null or has no
    words matches nothing. ``tile_texts`` affects performance only.
    """
    rows = _assign_duplicate_groups(docs, similarity, tile_texts)
    return rows.select(
        "doc_id", "n_shingles", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate each group to one row with the smallest id. All rows without words are kept."""
    duplicate_flags = (
        _assign_duplicate_groups(docs, similarity, TEXTS_PER_TILE)
        .filter("n_shingles > 0")
        .groupBy(*ROW_KEY, (F.col("itself") == F.col("first")).alias("is_first"))
        .count()
        .filter("NOT is_first OR count > 1")
    )
    flagged = with_row_key(docs).join(
        prepare_lookup_table(duplicate_flags), ROW_KEY, "left"
    )
    deduplicated_canonical = flagged.filter("is_first").dropDuplicates(ROW_KEY)
    return (
        flagged.filter(F.col("is_first").isNull())
        .union(deduplicated_canonical)
        .select("doc.*")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document the id of its group of exact and near duplicates."""
    return near_duplicate_components(read_documents(spark, data_dir))
