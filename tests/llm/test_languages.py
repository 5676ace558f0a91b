import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from clickwarden.llm.corpus import read_table
from clickwarden.llm.languages import (
    KernelConfig,
    LandmarkKernel,
    fit_language_model,
    language_predictions,
    extract_ngram_sets,
)
from tests.llm.texts import (
    SYLLABLES,
    evaluate_expression,
    generate_edge_case_corpus,
    generate_prose,
)

# Synthetic languages. The first two have identical letter frequencies.
LANGUAGES = {
    "aa": SYLLABLES,
    "bb": [s[::-1] for s in SYLLABLES],
    "cc": "да не по ру ки".split(),
}


def create_labelled_df(spark, rows):
    rows = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string"
    ).coalesce(2)


def test_kernel_computes_ngram_cosine_similarity():
    texts = ["banana", "Bandana", "nab", "42"]
    lowercased = map(str.lower, texts)
    ngrams = [
        {t[i : i + n] for n in (1, 2, 3) for i in range(len(t))} for t in lowercased
    ]
    expected = [
        [len(a & b) / (len(a) * len(b)) ** 0.5 for b in ngrams[:3]] for a in ngrams[:3]
    ]
    ngram_sets = extract_ngram_sets(pa.array(texts), KernelConfig(longest_gram=3))
    kernel = LandmarkKernel(ngram_sets)(ngram_sets)
    assert (
        np.allclose(kernel[:3, :3], expected)
        and not kernel[3].any()
        and not ngram_sets.sizes()[3]
    )


def generate_ideograph_text(rng, alphabet_idx, length):
    """Generate synthetic text from one of several 300-character alphabets."""
    return "".join(
        chr(0x4E00 + 300 * alphabet_idx + rng.randrange(300)) for _ in range(length)
    )


def test_kernel_computes_ngram_cosine_similarity_for_long_texts():
    rng = random.Random(1)
    texts = [
        generate_ideograph_text(rng, alphabet_idx, 50_000) for alphabet_idx in (0, 0, 1)
    ]
    ngrams = [
        {t[i : i + n] for n in (1, 2, 3, 4) for i in range(len(t))} for t in texts
    ]
    expected = [[len(a & b) / (len(a) * len(b)) ** 0.5 for b in ngrams] for a in ngrams]
    ngram_sets = extract_ngram_sets(pa.array(texts), KernelConfig())
    assert np.allclose(LandmarkKernel(ngram_sets)(ngram_sets), expected)


@pytest.mark.parametrize("example_size", [500, 100_000])
def test_classifies_long_texts_with_large_alphabets(spark, example_size):
    rng = random.Random(1)
    rows = [
        (generate_ideograph_text(rng, n, example_size), lang)
        for n, lang in [*enumerate("abc")] * 2
    ]
    model = fit_language_model(create_labelled_df(spark, rows))
    predictions = evaluate_expression(
        spark,
        [generate_ideograph_text(rng, n, 200_000) for n in range(3)],
        model.predict("text"),
    )
    assert [row.lang_pred for row in predictions] == list("abc")


def test_classifies_unseen_texts_in_common_and_rare_languages(spark):
    rng = random.Random(1)
    rows = [
        (generate_prose(rng, 60, LANGUAGES[lang]), lang)
        for lang in ["aa"] * 300 + ["bb", "cc"] * 20
    ]
    rows += [rows[0]] * 50 + [(None, "xx"), ("123", "xx"), ("unlabelled", None)]
    config = KernelConfig(landmarks=30, max_examples=150)
    model = fit_language_model(create_labelled_df(spark, rows), config)
    expected_langs = list(LANGUAGES) * 20
    texts = [generate_prose(rng, 25, LANGUAGES[lang]) for lang in expected_langs] + [
        "12 + ½ = ?",
        *generate_edge_case_corpus(),
    ]
    predictions = evaluate_expression(spark, texts, model.predict("text"))
    assert [
        row.lang_pred for row in predictions[: len(expected_langs)]
    ] == expected_langs
    for text, (lang, score) in zip(texts, predictions):
        has_letter = any(character.isalpha() for character in text or "")
        assert (
            lang in LANGUAGES and 0 <= score <= 1
            if has_letter
            else (lang, score) == ("und", 0)
        )


@pytest.mark.parametrize("rows, lang", [([], "und"), ([("only", "xx")], "xx")])
def test_handles_zero_or_one_training_language(spark, rows, lang):
    model = fit_language_model(create_labelled_df(spark, rows))
    assert (
        evaluate_expression(spark, ["some text"], model.predict("text"))[0].lang_pred
        == lang
    )


def test_raises_when_max_languages_exceeded(spark):
    with pytest.raises(ValueError, match="more than 1"):
        fit_language_model(
            create_labelled_df(spark, ["ax", "by"]), KernelConfig(max_languages=1)
        )


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    predictions = language_predictions(spark, sample_dir).toPandas()
    assert predictions.held_out.equals(
        predictions.doc_id.map(lambda doc_id: zlib.crc32(str(doc_id).encode()) % 3 == 1)
    )
    held_out = predictions[predictions.held_out].merge(
        read_table(spark, sample_dir, "documents").toPandas()
    )
    assert (held_out.lang_pred == held_out.lang).mean() >= 0.99
