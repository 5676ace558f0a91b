"""SentencePiece BPE encoding and decoding, vectorized across all words in a slice of texts.

The symbols of all distinct words are stored in one flat array. Each iteration finds the best-ranked
pair of every word with a segmented minimum, merges the leftmost one in all words simultaneously,
and compacts the array, dropping words with no merges left. Token ids match those of the
sentencepiece library, which is only used to read the model file.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwarden.llm.arrays import sizes_to_offsets, concat_ranges
from clickwarden.llm.batches import (
    SLICE_BYTES,
    to_binary_array,
    flatten_bytes,
    to_list_array,
    slices,
    to_struct_array,
    make_text_udf,
)
from clickwarden.llm.corpus import read_documents, share, resolve_tokenizer_path
from clickwarden.llm.piece_model import (
    NO_PAIR,
    SPACE_MARK,
    PieceModel,
    load_piece_model,
)
from clickwarden.llm.words import code_points

DEFAULT_MODEL = "piece_bpe_32k.model"

# Vectorized merging takes one iteration per merge, so its cost is quadratic in word length. Rare
# longer words, such as a line of dashes, use a heap that applies the same merges in the same order.
MAX_VECTORIZED_WORD_LENGTH = 256

_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "\ufffd")


def _merge_words_vectorized(
    model: PieceModel, symbols: np.ndarray, positions: np.ndarray, sizes: np.ndarray
):
    """Apply BPE merges in place to words of the given sizes, whose symbols are at ``positions``.

    The right symbol of each merged pair is overwritten with -1.
    """
    ranks, merged_ids = model.pairs(symbols[positions], np.roll(symbols[positions], -1))
    while len(sizes):
        offsets = sizes_to_offsets(sizes)
        ranks[offsets[1:] - 1] = NO_PAIR
        best_pairs = np.minimum.reduceat(
            (ranks << 32) | np.arange(len(positions)), offsets[:-1]
        )
        has_merge = (best_pairs >> 32) != NO_PAIR
        left = best_pairs[has_merge] & 0xFFFFFFFF
        symbols[positions[left]], symbols[positions[left + 1]] = merged_ids[left], -1

        active = np.repeat(has_merge, sizes)
        changed = np.zeros(len(positions), bool)
        active[left + 1] = False
        changed[left] = changed[left - 1] = True
        active = np.flatnonzero(active)
        positions = positions[active]
        ranks = ranks[active]
        merged_ids = merged_ids[active]
        sizes = sizes[has_merge] - 1
        changed = np.flatnonzero(changed[active[:-1]])
        ranks[changed], merged_ids[changed] = model.pairs(
            symbols[positions[changed]], symbols[positions[changed + 1]]
        )


def _merge_long_word(model: PieceModel, word: np.ndarray) -> None:
    symbols, size = word.tolist(), len(word)
    prev_index = list(range(-1, size))
    next_index = list(range(1, size + 1))
    heap = []

    def push_pair(left: int) -> None:
        if left >= 0 and next_index[left] < size:
            pair = symbols[left], symbols[next_index[left]]
            if pair in model.merges:
                heapq.heappush(
                    heap, (model.merges[pair][0], left, next_index[left], pair)
                )

    for left in range(size):
        push_pair(left)
    while heap:
        _, left, right, pair = heapq.heappop(heap)
        if (symbols[left], symbols[right]) == pair:
            symbols[left], symbols[right] = model.merges[pair][1], -1
            next_index[left], prev_index[next_index[right]] = next_index[right], left
            push_pair(prev_index[left])
            push_pair(left)
    word[:] = symbols


def _encode_words(model: PieceModel, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Encode UTF-32 words, returning a flat array of token ids and per-word offsets."""
    data, offsets = flatten_bytes(words)
    points = data.view(np.uint32)
    offsets = offsets // 4
    symbols = model.character_ids(points)
    sizes = np.diff(offsets)
    is_short = sizes <= MAX_VECTORIZED_WORD_LENGTH
    _merge_words_vectorized(
        model,
        symbols,
        concat_ranges(offsets[:-1][is_short], sizes[is_short]),
        sizes[is_short],
    )
    for word_index in np.flatnonzero(~is_short):
        _merge_long_word(model, symbols[offsets[word_index] : offsets[word_index + 1]])

    is_unknown = symbols == model.unknown_id
    counts = (symbols >= 0).astype(np.int64)
    counts[is_unknown] = 1 + np.searchsorted(
        [0x80, 0x800, 0x10000], points[is_unknown], side="right"
    )
    ids = np.repeat(symbols, counts)
    fallback_bytes = points[is_unknown].tobytes().decode("utf-32-le").encode()
    ids[ids == model.unknown_id] = model.byte_ids[
        np.frombuffer(fallback_bytes, np.uint8)
    ]
    return ids, sizes_to_offsets(counts)[offsets]


def encode_texts(model: PieceModel, texts: pa.Array) -> pa.Array:
    """Encode each text in a slice as a list of token ids."""
    if model.adds_space:
        texts = pc.if_else(
            pc.equal(texts, ""), texts, pc.utf8_replace_slice(texts, 0, 0, " ")
        )
    points, text_offsets = code_points(texts)
    points = np.where(points == ord(" "), np.uint32(ord(SPACE_MARK)), points)
    is_boundary = np.ones(len(points) + 1, bool)
    is_boundary[1:-1] = ~model.may_join(points)
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)

    words = to_binary_array(points, word_offsets).dictionary_encode()
    ids, offsets = _encode_words(model, words.dictionary)
    word_indices = words.indices.to_numpy()
    counts = np.diff(offsets)[word_indices]
    id_offsets = sizes_to_offsets(counts)[np.searchsorted(word_offsets, text_offsets)]
    return to_list_array(ids[concat_ranges(offsets[word_indices], counts)], id_offsets)


def decode_ids(model: PieceModel, id_lists: pa.Array) -> pa.Array:
    """Decode each list of token ids in a slice to text."""
    offsets = sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
    ids = id_lists.flatten().fill_null(model.unknown_id).to_numpy()
    ids = np.where((ids >= 0) & (ids < len(model.is_control)), ids, model.unknown_id)
    starts = model.surface_offsets[ids]
    sizes = np.diff(model.surface_offsets)[ids]
    if model.adds_space:
        non_control = np.append(np.flatnonzero(~model.is_control[ids]), len(ids))
        first = non_control[np.searchsorted(non_control, offsets[:-1])]
        first = first[first < offsets[1:]]
        first = first[model.starts_word[ids[first]]]
        starts[first] += 1
        sizes[first] -= 1

    # A multi-byte character never spans a control token.
    boundaries = np.union1d(offsets, np.flatnonzero(model.is_control[ids]))
    runs = to_binary_array(
        model.surfaces[concat_ranges(starts, sizes)],
        sizes_to_offsets(sizes)[boundaries],
    )
    try:
        runs = runs.cast(pa.string())
    except pa.ArrowInvalid:
        escaped = (run.decode(errors="surrogateescape") for run in runs.to_pylist())
        runs = pa.array(
            [run.translate(_INVALID_BYTE_REPLACEMENTS) for run in escaped], pa.string()
        )
    return pc.binary_join(to_list_array(runs, np.searchsorted(boundaries, offsets)), "")


class PieceTokenizer:
    """Tokenizer column functions backed by a model's fixed-size, broadcast lookup tables."""

    def __init__(self, spark: SparkSession, model_path: str):
        self._model = share(spark, load_piece_model(model_path))

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as token ids, without BOS or EOS. Null or empty text yields none."""
        model = self._model
        return make_text_udf(
            lambda texts: encode_texts(model.value, texts), "array<int>"
        )(text)

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids to text. A null array yields an empty string.

        Control ids are skipped, null and out-of-range ids are treated as unknown, and each invalid
        UTF-8 byte is replaced with U+FFFD.
        """
        model = self._model

        def decode_batch(id_lists: pa.Array) -> pa.Array:
            sizes = id_lists.value_lengths().fill_null(0).to_numpy() + 1
            row_slices = slices(sizes, SLICE_BYTES)
            return pa.concat_arrays(
                [decode_ids(model.value, id_lists[rows]) for rows in row_slices]
            )

        return F.arrow_udf(decode_batch, "string")(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode in one pass, returning a struct of ``ids`` and ``decoded`` text."""
        model = self._model

        def round_trip_batch(texts: pa.Array) -> pa.Array:
            ids = encode_texts(model.value, texts)
            return to_struct_array(ids=ids, decoded=decode_ids(model.value, ids))

        return make_text_udf(round_trip_batch, "ids array<int>, decoded string")(text)


def piece_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning SHA-256 digests of both results for auditing."""
    tokenizer = PieceTokenizer(
        spark, resolve_tokenizer_path(DEFAULT_MODEL, tokenizer_dir)
    )
    round_trips = read_documents(spark, data_dir).select(
        "doc_id", tokenizer.round_trip("text").alias("trip")
    )
    return round_trips.select(
        "doc_id",
        F.size("trip.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("trip.ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("trip.decoded", 256).alias("decoded_sha256"),
    )
