"""Candidate generation for near-duplicate detection, using a pigeonhole join on parity sketches.

A *node* represents a text in one size band. Its id is the text hash, with the lowest bit set if the
node probes the band below the text's own. A *bucket* is a block signature reduced to a target
partition (``home``) and a 32-bit key.

Nearly all buckets are singletons, and one row per bucket would take several times the space of the
texts. Instead, texts are sketched in batches (identified by ``lot``), and each batch sends every
target partition one packed request row listing its distinct buckets there. Partitions respond only
for shared buckets. A partition therefore receives each signature at most once per batch, regardless
of how many texts have it.
"""

from __future__ import annotations

import io
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from clickwarden.llm.arrays import (
    distinct_per_segment,
    splitmix64,
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    run_start_mask,
    run_offsets,
    segment_sums,
)
from clickwarden.llm.batches import (
    to_binary_array,
    flatten_bytes,
    to_list_array,
    iter_text_slices,
)
from clickwarden.llm.parity_sketches import (
    SimilarityConfig,
    size_band,
    block_signatures,
    shingle_sets,
    can_match_lower_band,
)
from clickwarden.operators.salting import reset_output_partitioning
from clickwarden.session import get_shuffle_partitions

# There are fewer signatures than bytes of text, so this bounds the size of each target partition.
TEXT_BYTES_PER_PARTITION = 12 << 20

# Small enough that node indices within a batch fit in 16 bits.
_LOT_BYTES = 1 << 22

# Requests populate ``counts``; responses populate ``levels`` and ``least``. Each batch's metadata
# (``notes``) is passed through the shuffle in a separate row.
_PACKED_DTYPES = {
    "keys": "u4",
    "owners": "u2",
    "counts": "u2",
    "levels": "u1",
    "least": "i8",
}
_PACKET_SCHEMA = "lot long, home int, " + ", ".join(
    f"{name} binary" for name in (*_PACKED_DTYPES, "notes")
)
_NODE_SCHEMA = (
    "node long, digest string, n_shingles long, needed long, buckets array<long>, neighbour long,"
    " typicality double"
)

# A bucket's level is the logarithm of its size to this base.
_LEVEL_BASE = 1.25

Arrays = dict[str, np.ndarray]


def _pack(
    batch_ids: np.ndarray, partition_ids: np.ndarray, notes: bytes = b"", **columns
) -> pa.RecordBatch:
    """Pack consecutive entries with the same batch id and target partition into one row."""
    offsets = run_offsets(run_start_mask(batch_ids) | run_start_mask(partition_ids))
    packed = {
        "lot": batch_ids[offsets[:-1]],
        "home": partition_ids[offsets[:-1]].astype(np.int32),
    }
    packed |= dict.fromkeys(_PACKED_DTYPES, pa.repeat(b"", len(offsets) - 1))
    for name, values in columns.items():
        packed[name] = to_binary_array(
            values.astype(_PACKED_DTYPES[name]), offsets
        ).cast(pa.binary())
    return pa.record_batch(packed | {"notes": pa.repeat(notes, len(offsets) - 1)})


def _unpack(packets: pa.Table) -> Arrays:
    """Unpack rows into flat arrays, repeating ``lot`` and ``home`` for each entry."""
    buffers = {
        name: flatten_bytes(packets[name].combine_chunks()) for name in _PACKED_DTYPES
    }
    sizes = np.diff(buffers["keys"][1]) // 4
    routing_columns = {
        name: np.repeat(packets[name].to_numpy(), sizes) for name in ("lot", "home")
    }
    return routing_columns | {
        name: data.view(_PACKED_DTYPES[name]) for name, (data, _) in buffers.items()
    }


def _sketch_texts(
    texts: pa.Array, row_offset: int, config: SimilarityConfig, num_partitions: int
) -> Arrays:
    """Return the nodes for the given texts, with their ``buckets`` concatenated into one array.

    A node shares at least ``needed`` of its buckets with any similar node.
    """
    shingles = shingle_sets(texts, config)
    own_band_rows = np.flatnonzero(shingles.sizes)
    rows = np.append(
        own_band_rows, np.flatnonzero(can_match_lower_band(shingles.sizes, config))
    )
    is_lower_band = np.arange(len(rows)) >= len(own_band_rows)
    bands = size_band(shingles.sizes[rows]) - is_lower_band
    bucket_count = np.uint64(num_partitions << 32)
    signatures, max_mismatches = block_signatures(shingles.take(rows), bands, config)
    buckets, offsets = distinct_per_segment(
        signatures.values % bucket_count, signatures.offsets
    )

    # Similar sets with no non-empty block in common must both be sparse, so sparse sets also get
    # their band's empty-block bucket.
    nonempty_counts = np.diff(offsets)
    is_sparse = nonempty_counts <= max_mismatches
    return {
        "row": rows + row_offset,
        "visiting": is_lower_band,
        "n_shingles": shingles.sizes[rows],
        "needed": np.maximum(nonempty_counts - max_mismatches, 1),
        "n_buckets": nonempty_counts + is_sparse,
        "buckets": np.insert(
            buckets, offsets[1:][is_sparse], splitmix64(bands[is_sparse]) % bucket_count
        ),
    }


def _build_bucket_requests(
    texts: pa.RecordBatch, config: SimilarityConfig, num_partitions: int
) -> Iterator[pa.RecordBatch]:
    """Yield the bucket requests and the metadata row for one batch.

    Each bucket's first member sends the request. The others are stored in the metadata as ``twins``.
    """
    slices = iter_text_slices(texts["text"])
    sketches = [
        _sketch_texts(text_slice, rows.start, config, num_partitions)
        for rows, text_slice in slices
    ]
    nodes = {
        name: np.concatenate([sketch[name] for sketch in sketches])
        for name in sketches[0]
    }
    order = np.argsort(nodes["buckets"])
    buckets = nodes["buckets"].view(np.int64)[order]
    node_indices = offsets_to_segment_ids(sizes_to_offsets(nodes["n_buckets"])).astype(
        np.uint16
    )[order]
    bucket_offsets = run_offsets(run_start_mask(buckets))
    distinct_buckets = buckets[bucket_offsets[:-1]]
    counts = np.diff(bucket_offsets)
    requesters = np.minimum.reduceat(node_indices, bucket_offsets[:-1])
    is_other_member = node_indices != np.repeat(requesters, counts)

    hashes = texts["hash"].to_numpy()
    metadata = io.BytesIO()
    np.savez(
        metadata,
        node=(hashes[nodes["row"]] & ~1) | nodes["visiting"],
        digest=np.array(texts["digest"].to_pylist(), "S")[nodes["row"]],
        n_shingles=nodes["n_shingles"],
        needed=nodes["needed"],
        twins=node_indices[is_other_member],
        twin_buckets=buckets[is_other_member],
    )
    batch_id = (
        xxh3_64_intdigest(hashes.tobytes(), seed=TaskContext.get().partitionId()) >> 1
    )
    yield _pack(
        np.full(len(distinct_buckets), batch_id),
        distinct_buckets >> 32,
        keys=distinct_buckets,
        owners=requesters,
        counts=counts,
    )
    yield _pack(
        np.array([batch_id]), np.array([batch_id % num_partitions]), metadata.getvalue()
    )


def _build_bucket_responses(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Respond to requests for shared buckets with the level and minimum requester hash (``least``)."""
    requests = []
    for batch in batches:
        is_metadata = np.diff(flatten_bytes(batch["notes"])[1]) > 0
        requests.append(batch.filter(~is_metadata))
        yield batch.filter(is_metadata)
    if not requests:
        return
    entries = _unpack(pa.Table.from_batches(requests))
    order = np.argsort(entries["keys"])
    bucket_offsets = run_offsets(run_start_mask(entries["keys"][order]))
    bucket_sizes = segment_sums(entries["counts"][order], bucket_offsets)
    request_counts, bucket_sizes = (
        np.diff(bucket_offsets)[is_shared := bucket_sizes > 1],
        bucket_sizes[is_shared],
    )
    rows = order[concat_ranges(bucket_offsets[:-1][is_shared], request_counts)]
    batch_ids, partition_ids, keys, node_indices = (
        entries[name][rows] for name in ("lot", "home", "keys", "owners")
    )
    min_hashes = np.minimum.reduceat(
        splitmix64(batch_ids ^ node_indices).view(np.int64),
        sizes_to_offsets(request_counts)[:-1],
    )
    levels = np.log(bucket_sizes) // math.log(_LEVEL_BASE)

    responses = {"keys": keys, "owners": node_indices}
    responses |= {
        "levels": np.repeat(levels, request_counts),
        "least": np.repeat(min_hashes, request_counts),
    }
    batch_order = np.argsort(batch_ids)
    yield _pack(
        batch_ids[batch_order],
        partition_ids,
        **{name: values[batch_order] for name, values in responses.items()},
    )


def _select_rarest_buckets(packets: pa.Table) -> pa.Table:
    """Build one batch's nodes from its metadata and responses, applying prefix filtering.

    Two similar nodes share ``needed`` buckets, so they still share one after each drops its
    ``needed - 1`` largest. This avoids pairing texts that only have a passage in common. Buckets
    with the same level and minimum member hash usually have the same members, so they get one id.
    """
    metadata = np.load(io.BytesIO(max(packets["notes"].to_pylist())))
    responses = _unpack(packets)
    response_buckets = responses["home"].astype(np.int64) << 32 | responses["keys"]
    bucket_order = np.argsort(response_buckets)
    other_member_rows = bucket_order[
        np.searchsorted(response_buckets[bucket_order], metadata["twin_buckets"])
    ]
    node_indices = np.append(responses["owners"], metadata["twins"])
    num_nodes = len(metadata["node"])
    levels, min_hashes = (
        np.append(responses[name], responses[name][other_member_rows])
        for name in ("levels", "least")
    )

    shared_counts = np.bincount(node_indices, minlength=num_nodes)
    prefix_lengths = np.maximum(shared_counts - metadata["needed"] + 1, 0)
    rarest = np.lexsort((min_hashes, levels, node_indices))[
        concat_ranges(sizes_to_offsets(shared_counts)[:-1], prefix_lengths)
    ]
    neighbours = np.full(num_nodes, np.iinfo(np.int64).max)
    np.minimum.at(neighbours, node_indices[rarest], min_hashes[rarest])
    return pa.table(
        {name: metadata[name] for name in ("node", "n_shingles", "needed")}
        | {
            "digest": pa.array(metadata["digest"], pa.binary()).cast(pa.string()),
            "buckets": to_list_array(
                *distinct_per_segment(
                    min_hashes[rarest] ^ levels[rarest],
                    sizes_to_offsets(prefix_lengths),
                )
            ),
            "neighbour": neighbours,
            "typicality": np.bincount(
                node_indices, np.round(_LEVEL_BASE**levels), num_nodes
            ).astype(float),
        }
    )


def build_sketch_nodes(
    docs: DataFrame, config: SimilarityConfig, text_bytes: int
) -> DataFrame:
    """Return each ``node`` with its text's ``digest`` and ``n_shingles``, and its rarest ``buckets``.

    Any two similar texts have nodes that share one of these buckets. ``neighbour`` is the minimum
    member hash across them, and ``typicality`` is the total size of all the node's shared buckets.
    """
    num_partitions = max(
        get_shuffle_partitions(docs.sparkSession),
        math.ceil(text_bytes / TEXT_BYTES_PER_PARTITION),
    )

    def generate_requests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(
                run_start_mask(batch["digest"].to_numpy(zero_copy_only=False))
            )
            for rows, _ in iter_text_slices(batch["text"], _LOT_BYTES):
                yield from _build_bucket_requests(batch[rows], config, num_partitions)

    # Sorting makes duplicates adjacent and ensures that a retried task produces identical batches.
    return (
        docs.filter(F.col("text").isNotNull())
        .select(F.xxhash64("text").alias("hash"), F.md5("text").alias("digest"), "text")
        .sortWithinPartitions("hash", "digest")
        .mapInArrow(generate_requests, _PACKET_SCHEMA)
        .repartitionById(num_partitions, "home")
        .mapInArrow(_build_bucket_responses, _PACKET_SCHEMA)
        .groupBy("lot")
        .applyInArrow(_select_rarest_buckets, _NODE_SCHEMA)
        .distinct()
    )


def find_candidate_groups(nodes: DataFrame) -> DataFrame:
    """Return candidates as rows of ``group``, ``node``, ``buckets``, ``needed`` and ``typicality``.

    Any two similar texts share a bucket within at least one group. Buckets with overlapping members
    are grouped together so that each text is fetched once for all of them.
    """
    member_columns = ["node", "needed", "typicality"]
    memberships = nodes.select(
        *member_columns, "neighbour", F.explode("buckets").alias("bucket")
    )
    shared_buckets = (
        memberships.groupBy("bucket")
        .agg(F.count("*").alias("members"), F.min("neighbour").alias("group"))
        .filter("members > 1")
    )
    return (
        memberships.join(reset_output_partitioning(shared_buckets), "bucket")
        .groupBy("group", *member_columns)
        .agg(F.collect_list("bucket").alias("buckets"))
    )
