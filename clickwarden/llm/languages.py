"""Language identification with a string kernel.

The kernel counts the character n-grams shared by two texts, summed over all lengths up to a limit
and normalized. The Nyström method represents each text by its kernel values against a small set of
landmark texts. One ridge regression per language is fitted on these features, using sufficient
statistics aggregated on the executors.

Each text is stored as a sparse set of 64-bit n-gram hashes, which does not saturate on long texts.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwarden.llm.arrays import (
    distinct_per_segment,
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
    slices,
    to_struct_array,
    make_text_udf,
    iter_text_slices,
)
from clickwarden.llm.corpus import in_fold, read_documents, share
from clickwarden.llm.words import code_points, translate

UNDETERMINED = "und"

# Hold out one third of the documents for evaluation.
HELD_OUT_FOLD = {"fold": 1, "of": 3}

# Number of most frequent landmark n-grams stored in a dense matrix. Affects performance only.
_DENSE_GRAMS = 1 << 15

# Keep slices small, since each text needs a dense row of up to _DENSE_GRAMS columns.
_SLICE_BYTES = 1 << 15


@dataclass(frozen=True)
class KernelConfig:
    """Settings for a kernel over n-grams of 1 to ``longest_gram`` characters.

    The regression is fitted on about ``max_examples`` labelled texts, sampled by hash with an equal
    quota per language. At most ``landmarks`` of them become landmarks, subject to a minimum of one
    per language.
    """

    longest_gram: int = 4
    landmarks: int = 256
    max_examples: int = 20_000
    max_languages: int = 500
    ridge: float = 1e-5


def _letter_or_space(character: str) -> int:
    return ord(character.lower()[0] if character.isalpha() else " ")


class NgramSets(NamedTuple):
    """The distinct n-gram hashes of each text, stored as a flat array with per-text offsets."""

    grams: np.ndarray
    offsets: np.ndarray

    def sizes(self) -> np.ndarray:
        """Return the number of distinct n-grams in each text."""
        return np.diff(self.offsets)

    def part(self, rows: slice) -> NgramSets:
        """Return the n-gram sets for a contiguous range of texts."""
        offsets = self.offsets[rows.start : rows.stop + 1]
        return NgramSets(self.grams[offsets[0] : offsets[-1]], offsets - offsets[0])


def extract_ngram_sets(texts: pa.Array, config: KernelConfig) -> NgramSets:
    """Extract each text's distinct n-grams, ignoring case. Texts without letters have none."""
    points, offsets = code_points(texts)
    letters = translate(points, _letter_or_space, np.uint32)
    sizes = np.diff(offsets)
    has_letter = segment_sums(letters != ord(" "), offsets) > 0
    letters = letters[np.repeat(has_letter, sizes)]
    offsets = sizes_to_offsets(sizes * has_letter)
    ngrams = np.empty((len(letters), config.longest_gram), np.uint64)
    hashes = np.zeros(len(letters), np.uint64)
    for lookback in range(config.longest_gram):
        # Near the start of a text, repeat a shorter n-gram to avoid crossing the text boundary.
        hashes = np.roll(hashes, 1)
        hashes[offsets[:-1][has_letter]] = 0
        hashes = ((hashes ^ (hashes >> 32)) + letters) * np.uint64(0x9E3779B97F4A7C15)
        ngrams[:, lookback] = hashes
    return NgramSets(
        *distinct_per_segment(ngrams.ravel(), offsets * config.longest_gram)
    )


def _l2_scale_factors(ngram_sets: NgramSets) -> np.ndarray:
    """Return the factors that scale each text's feature vector to unit L2 norm."""
    return 1 / np.sqrt(np.maximum(ngram_sets.sizes(), 1))[:, None]


class LandmarkKernel:
    """Compute kernel values against the landmarks, optionally multiplied by ``coefficients``.

    Shared n-grams are counted with a dense matrix product if they are frequent among the landmarks,
    and with an inverted index otherwise.
    """

    def __init__(self, landmarks: NgramSets, coefficients: np.ndarray | None = None):
        num_landmarks = len(landmarks.sizes())
        order = np.argsort(landmarks.grams)
        coefficients = np.eye(num_landmarks) if coefficients is None else coefficients
        self._coefficients = (coefficients * _l2_scale_factors(landmarks)).astype(
            np.float32
        )
        self._holders = offsets_to_segment_ids(landmarks.offsets).astype(np.int32)[
            order
        ]
        self._lists = run_offsets(run_start_mask(landmarks.grams[order]))
        self._grams = landmarks.grams[order[self._lists[:-1]]]

        bits = len(self._grams).bit_length() + 1
        self._shift = np.uint64(64 - bits)
        buckets = np.bincount(
            (self._grams >> self._shift).view(np.int64), minlength=1 << bits
        )
        self._bucket_starts = sizes_to_offsets(buckets).astype(np.int32)

        frequent_ids = np.argsort(-np.diff(self._lists), kind="stable")[:_DENSE_GRAMS]
        self._columns = np.full(len(self._grams), -1, np.int32)
        self._columns[frequent_ids] = np.arange(len(frequent_ids))
        incidence = np.zeros((len(frequent_ids), num_landmarks), np.float32)
        incidence[self._with_holders(np.arange(len(frequent_ids)), frequent_ids)] = 1
        self._weights = incidence @ self._coefficients

    def __len__(self) -> int:
        return len(self._coefficients)

    def _with_holders(
        self, rows: np.ndarray, vocab_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pair each row with every landmark that contains the corresponding n-gram."""
        starts = self._lists[vocab_ids]
        counts = self._lists[vocab_ids + 1] - starts
        return np.repeat(rows, counts), self._holders[concat_ranges(starts, counts)]

    def _known(self, ngram_sets: NgramSets) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and vocabulary ID of each n-gram that also occurs in a landmark."""
        ngrams = ngram_sets.grams
        vocab_ids = self._bucket_starts.take(
            (ngrams >> self._shift).view(np.int64)
        ).astype(np.int64)
        unresolved = np.flatnonzero(self._grams.take(vocab_ids, mode="clip") < ngrams)
        vocab_ids[unresolved] = np.searchsorted(self._grams, ngrams[unresolved])
        matched = np.flatnonzero(self._grams.take(vocab_ids, mode="clip") == ngrams)
        return offsets_to_segment_ids(ngram_sets.offsets)[matched], vocab_ids[matched]

    def __call__(self, ngram_sets: NgramSets) -> np.ndarray:
        num_texts = len(ngram_sets.sizes())
        num_landmarks = len(self)
        if not len(self._grams):
            return np.zeros((num_texts, self._coefficients.shape[1]))
        text_indices, vocab_ids = self._known(ngram_sets)
        columns = self._columns[vocab_ids]
        is_frequent = columns >= 0
        frequent = np.zeros((num_texts, len(self._weights)), np.float32)
        frequent.ravel()[(text_indices * len(self._weights) + columns)[is_frequent]] = 1
        rows, landmark_ids = self._with_holders(
            text_indices[~is_frequent], vocab_ids[~is_frequent]
        )
        rare = np.bincount(
            rows * num_landmarks + landmark_ids, minlength=num_texts * num_landmarks
        ).reshape(num_texts, num_landmarks)
        return (
            frequent @ self._weights + rare @ self._coefficients
        ) * _l2_scale_factors(ngram_sets)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. ``regressions`` is a :class:`LandmarkKernel` with one output per language."""

    settings: KernelConfig
    languages: Sequence[str]
    regressions: Broadcast

    def predict(self, text: Column | str) -> Column:
        """Return a struct of ``lang_pred`` and a ``score`` from 0 to 1 for the whole text.

        The score is the highest regression output, with ties broken by language name. Null texts
        and texts without letters get ``und`` with score 0, as do all texts if the training set was
        empty.
        """
        labels = np.array([*self.languages, UNDETERMINED])

        def predict_batch(texts: pa.Array) -> pa.Array:
            ngram_sets = extract_ngram_sets(texts, self.settings)
            outputs = np.full((len(texts), len(labels)), -np.inf)
            outputs[:, :-1] = self.regressions.value(ngram_sets)
            best = np.where(
                ngram_sets.sizes() > 0, outputs.argmax(axis=1), len(self.languages)
            )
            scores = outputs[np.arange(len(texts)), best].clip(0, 1).round(4)
            return to_struct_array(lang_pred=labels[best], score=scores)

        return make_text_udf(
            predict_batch, "lang_pred string, score double", _SLICE_BYTES
        )(text)


def _stratified_sample(
    labelled: DataFrame, counts: Mapping[str, int], quota: float
) -> DataFrame:
    """Sample about ``quota`` rows per language, keeping all rows of languages with fewer."""
    rates = F.create_map(
        *(F.lit(x) for lang, n in counts.items() for x in (lang, quota / n))
    )
    return labelled.filter(F.col("draw") < rates[F.col("lang")])


def _select_landmarks(
    examples: DataFrame, quota: int, config: KernelConfig
) -> NgramSets:
    """Select up to ``quota`` landmark texts per language and return their n-gram sets."""

    def serialize_ngrams(texts: pa.Array) -> pa.Array:
        return to_binary_array(*extract_ngram_sets(texts, config)).cast(pa.binary())

    row_number = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    selected = examples.withColumn("place", row_number).filter(F.col("place") <= quota)
    ngrams_df = selected.select(
        make_text_udf(serialize_ngrams, "binary", _SLICE_BYTES)("text").alias("row")
    )
    serialized = ngrams_df.toArrow()["row"].unique().sort()
    data, offsets = flatten_bytes(serialized)
    return NgramSets(data.view(np.uint64), offsets // 8)


def _kernel_sums(
    examples: DataFrame,
    languages: Sequence[str],
    kernel: LandmarkKernel,
    config: KernelConfig,
) -> np.ndarray:
    """Compute ``[K'K | K'Y]`` from the examples' kernel values ``K`` and one-hot targets ``Y``."""
    shape = len(kernel), len(kernel) + len(languages)
    broadcast_kernel = share(examples.sparkSession, kernel)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = np.zeros(shape)
            targets = batch["lang"].to_numpy(zero_copy_only=False)[:, None] == np.array(
                languages
            )
            for rows, texts in iter_text_slices(batch["text"], _SLICE_BYTES):
                features = broadcast_kernel.value(extract_ngram_sets(texts, config))
                sums += features.T @ np.hstack([features, targets[rows]])
            yield pa.record_batch(
                {"sums": to_list_array(sums.ravel(), np.array([0, sums.size]))}
            )

    totals = (
        examples.select("lang", "text")
        .mapInArrow(compute_partial_sums, "sums array<double>")
        .select(F.posexplode("sums").alias("cell", "part"))
        .groupBy("cell")
        .agg(F.sum("part").alias("total"))
        .toArrow()
    )
    return totals.sort_by("cell")["total"].to_numpy().reshape(shape)


def _ridge_coefficients(
    landmark_gram: np.ndarray, sums: np.ndarray, penalty: float
) -> np.ndarray:
    """Solve the ridge regressions in Nyström feature space by whitening the landmark kernel."""
    eigenvalues, eigenvectors = np.linalg.eigh(landmark_gram)
    whitening = eigenvectors[:, eigenvalues > 1e-4] / np.sqrt(
        eigenvalues[eigenvalues > 1e-4]
    )
    gram, moments = np.hsplit(sums, [len(landmark_gram)])
    regularized_gram = whitening.T @ gram @ whitening + penalty * np.eye(
        whitening.shape[1]
    )
    return whitening @ np.linalg.solve(regularized_gram, whitening.T @ moments)


def fit_language_model(
    docs: DataFrame, config: KernelConfig = KernelConfig()
) -> LanguageModel:
    """Fit a model on the rows of ``docs`` with a non-null ``lang`` and a letter in ``text``.

    ``doc_id`` is used only for sampling. Raises ``ValueError`` if ``max_languages`` is exceeded.
    """
    sample_key = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 52)) / (1 << 52)
    labelled = docs.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    ).select("lang", "text", sample_key.alias("draw"))
    counts = dict(labelled.groupBy("lang").count().take(config.max_languages + 1))
    if len(counts) > config.max_languages:
        raise ValueError(f"there are more than {config.max_languages} languages")

    languages = sorted(counts)
    coefficients = np.zeros((0, 0))
    landmarks = NgramSets(np.zeros(0, np.uint64), np.zeros(1, np.int64))
    if languages:
        quota = config.max_examples / len(languages)
        examples = _stratified_sample(labelled, counts, quota)
        landmarks = _select_landmarks(
            examples, max(config.landmarks // len(languages), 1), config
        )
        kernel = LandmarkKernel(landmarks)
        row_slices = slices(landmarks.sizes(), _SLICE_BYTES)
        coefficients = _ridge_coefficients(
            np.vstack([kernel(landmarks.part(rows)) for rows in row_slices]),
            _kernel_sums(examples, languages, kernel, config),
            config.ridge * sum(min(count, quota) for count in counts.values()),
        )
    regressions = LandmarkKernel(landmarks, coefficients)
    return LanguageModel(config, languages, share(docs.sparkSession, regressions))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag the documents held out from training."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(**HELD_OUT_FOLD)
    model = fit_language_model(docs.filter(~held_out))
    predicted = docs.select(
        "doc_id", held_out.alias("held_out"), model.predict("text").alias("p")
    )
    return predicted.select("doc_id", "held_out", "p.*")
