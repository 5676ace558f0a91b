import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from clickwarden.llm.piece_model import load_piece_model
from clickwarden.llm.pieces import (
    DEFAULT_MODEL,
    PieceTokenizer,
    decode_ids,
    encode_texts,
    piece_round_trips,
)
from tests.llm.texts import (
    collect_sorted_by_id,
    evaluate_expression,
    generate_edge_case_corpus,
    sha256,
)


@pytest.fixture(scope="module")
def path(tokenizer_dir):
    return f"{tokenizer_dir}/{DEFAULT_MODEL}"


@pytest.fixture(scope="module")
def library(path):
    return SentencePieceProcessor(model_file=path)


@pytest.fixture(scope="module")
def model(path):
    return load_piece_model(path)


@settings(max_examples=300, deadline=None)
@given(texts=st.lists(st.text() | st.text(" ▁\nthe-=aé"), min_size=1, max_size=5))
def test_encode_matches_sentencepiece(model, library, texts):
    assert encode_texts(model, pa.array(texts)).to_pylist() == library.encode(
        texts, num_threads=1
    )


@settings(max_examples=300, deadline=None)
@given(
    ids=st.lists(
        st.lists(st.integers(0, 300) | st.integers(0, 31_999)), min_size=1, max_size=4
    )
)
def test_decode_matches_sentencepiece(model, library, ids):
    decoded = decode_ids(model, pa.array(ids, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library.decode(token_ids) for token_ids in ids]


def test_merges_match_sentencepiece_across_word_lengths(model, library):
    rng = random.Random(1)
    sizes = 15, 85, 255, 256, 257, 999
    texts = [unit * size for unit in (" ", "-", "ab", "the") for size in sizes]
    texts += ["".join(rng.choices("etaoin", k=size)) for size in (200, 300, 20_000)]
    assert encode_texts(model, pa.array(texts)).to_pylist() == library.encode(texts)


def test_spark_round_trip_handles_edge_case_texts(spark, path, library):
    texts = generate_edge_case_corpus()
    tokenizer = PieceTokenizer(spark, path)
    ids = library.encode([text or "" for text in texts])
    decoded = [library.decode(token_ids) for token_ids in ids]
    assert evaluate_expression(spark, texts, tokenizer.round_trip("text")) == list(
        zip(ids, decoded)
    )
    assert (
        evaluate_expression(spark, texts, tokenizer.decode(tokenizer.encode("text")))
        == decoded
    )
    assert evaluate_expression(spark, [], tokenizer.round_trip("text")) == []


def test_null_and_out_of_range_ids_decode_as_unknown(model, library):
    decoded = decode_ids(
        model, pa.array([None, [None, -1, 32_000]], pa.list_(pa.int32()))
    )
    assert decoded.to_pylist() == ["", library.decode([0, 0, 0])]


def test_rejects_model_with_whitespace_normalisation(path, tmp_path):
    with open(path, "rb") as file:
        model_proto = ModelProto.FromString(file.read())
    model_proto.normalizer_spec.remove_extra_whitespaces = True
    (tmp_path / "model").write_bytes(model_proto.SerializeToString())
    with pytest.raises(ValueError, match="white space kept"):
        load_piece_model(str(tmp_path / "model"))


def test_sample_digests_match_sentencepiece(spark, sample_dir, sample_texts, library):
    expected = [
        (len(ids), sha256(",".join(map(str, ids))), sha256(library.decode(ids)))
        for ids in library.encode(sample_texts)
    ]
    assert [
        row[1:] for row in collect_sorted_by_id(piece_round_trips(spark, sample_dir))
    ] == expected
