"""Tests for encoding and decoding against the SentencePiece library."""

from __future__ import annotations

import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from sunsieve.llm.piece_codec import decode_tokens, encode_texts, load_piece_model
from sunsieve.llm.queries import default_piece_model_path
from sunsieve.llm.suffix_array import SuffixArray
from tests.llm.corpora import (
    LANGUAGES,
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
)
from tests.support import records


@pytest.fixture(scope="module")
def model():
    return load_piece_model(default_piece_model_path())


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=default_piece_model_path())


def test_token_ids_match_sentencepiece_and_round_trip(spark, model, library):
    rng = random.Random(10)
    texts = [generate_text(rng, 40_000, language) for language in LANGUAGES]
    texts += [
        Path(__file__).read_text(),
        " " * 70,
        "<s> </s> <unk> <0x41>",
        "marked▁space",
    ]
    rows = list(enumerate(texts)) + EDGE_CASE_ROWS
    encoded = encode_texts(create_documents_df(spark, rows), model, verify=True)
    result = records(
        decode_tokens(encoded.withColumnRenamed("text", "original"), model)
    )
    assert len(result) == len(rows)
    for row in result:
        original = row["original"] or ""
        assert row["token_ids"] == library.encode(original)
        assert row["n_tokens"] == len(row["token_ids"])
        assert row["text"] == original.replace("▁", " ")
        assert row["round_trip"] == (row["text"] == original)


@settings(max_examples=40, deadline=None, database=None)
@given(st.lists(st.text() | st.text("aeinst -=*\n", max_size=200), max_size=30))
def test_encoding_matches_sentencepiece_for_arbitrary_texts(model, library, texts):
    actual = model.encode(pa.array(texts, pa.string())).to_pylist()
    assert actual == [library.encode(text) for text in texts]


def test_decodes_special_invalid_and_null_ids(spark, model, library):
    word_id, space_byte, lead_byte = map(
        library.piece_to_id, ("▁the", "<0x20>", "<0xE2>")
    )
    sequences = [
        [1, word_id, word_id, 2],
        [0, word_id],
        [space_byte, word_id],
        [lead_byte, word_id],
        [],
    ]
    cases = [(ids, library.decode(ids) or "") for ids in sequences]
    cases += [(None, ""), ([None, -1, 10**6], library.decode([0, 0, 0]))]
    df = spark.createDataFrame(cases, "token_ids array<int>, expected string")
    assert all(
        row["text"] == row["expected"] for row in records(decode_tokens(df, model))
    )


@pytest.mark.parametrize("squeeze_spaces", [False, True])
def test_unigram_model_selects_highest_scoring_segmentation(tmp_path, squeeze_spaces):
    rng = random.Random(11)
    # The pieces and their scores are synthetic.
    proto = sentencepiece_model_pb2.ModelProto()
    proto.normalizer_spec.remove_extra_whitespaces = squeeze_spaces
    proto.pieces.add(piece="<unk>", type=proto.SentencePiece.UNKNOWN)
    for piece in "▁ a b c ab bc ca abc cab ▁a ▁b ▁ab ▁bca acb".split():
        proto.pieces.add(piece=piece, score=-rng.randrange(1000, 9000) / 1024)
    (tmp_path / "unigram.model").write_bytes(proto.SerializeToString())
    texts = ["".join(rng.choices("aabbcc xy", k=rng.randrange(30))) for _ in range(500)]
    expected = SentencePieceProcessor(model_proto=proto.SerializeToString()).encode(
        texts
    )
    assert (
        load_piece_model(tmp_path / "unigram.model").encode(pa.array(texts)).tolist()
        == expected
    )


@pytest.mark.parametrize("largest", [2, 1 << 20])
def test_suffix_array_finds_all_occurrences(largest):
    rng = np.random.default_rng(12)
    text = rng.choice([0, 1, largest], 2000, p=[0.02, 0.7, 0.28])
    patterns = [rng.choice([1, 1, largest], rng.integers(1, 11)) for _ in range(60)]
    padded_patterns = np.array(
        [np.pad(pattern, (0, 10 - len(pattern))) for pattern in patterns]
    )
    assert sorted(zip(*SuffixArray(text, 10).occurrences(padded_patterns))) == [
        (index, start)
        for index, pattern in enumerate(patterns)
        for start in range(len(text))
        if np.array_equal(text[start : start + len(pattern)], pattern)
    ]
