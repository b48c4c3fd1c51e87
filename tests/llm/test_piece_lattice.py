"""Tests for SentencePiece encoding, checked against the reference library and by round trips."""

from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from luxfield.llm import queries
from luxfield.llm.piece_lattice import decode, encode
from luxfield.llm.piece_model import PieceModel
from luxfield.llm.vocabularies import vocabulary_path
from tests.llm.corpora import EDGE_CASE_TEXTS, table


@pytest.fixture(scope="module")
def model():
    return PieceModel.load(vocabulary_path(queries.PIECE_MODEL_FILE))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=vocabulary_path(queries.PIECE_MODEL_FILE))


def encode_and_decode(docs_df, model):
    return (
        encode(docs_df, model, keep=["doc_id", "text"])
        .withColumn("decoded", decode("token_ids", model))
        .collect()
    )


def test_token_ids_match_sentencepiece_and_round_trip(spark, model, library):
    rng, pieces = random.Random(7), list(model.pieces)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            "".join(rng.choices(pieces[: rng.choice([300, 32_000])], k=8))
            for _ in range(1500)
        ),
        *(f"a{character * count}b" for character in " -=.a" for count in range(40)),
        *[
            "<s> </s> <unk> <0x41>",
            "tab\tand\r\nbreak",
            "ab" * 20_000,
            "ꙮ" * 200,
            "many words. " * 200_000,
        ],
    ]
    rows = [*enumerate(texts), (None, "no id"), (0, "twice"), (0, "twice")]
    actual = encode_and_decode(table(spark, rows), model)
    assert sorted(map(repr, ((row.doc_id, row.text) for row in actual))) == sorted(
        map(repr, rows)
    )
    for row in actual:
        assert (row.token_ids, row.decoded) == (
            library.encode(row.text or ""),
            row.text or "",
        )


@settings(max_examples=500, deadline=None)
@given(text=st.text("aeinst  .-é\n梦ꙮ", min_size=1, max_size=60))
def test_long_word_encoding_matches_sentencepiece(model, library, text):
    assert model.best_path(f" {text}", 16) == library.encode(text)


def test_unigram_model_selects_most_likely_segmentation(spark):
    rng = random.Random(8)
    pieces = [" ", "a", "b", " a", "ab", "ba", "aa", "bab", "abba", " ab", "bb"]
    scores = {piece: -rng.uniform(1, 5) for piece in pieces}
    unigram_model = PieceModel.of(
        {piece: (256 + i, scores[piece]) for i, piece in enumerate(pieces)},
        range(256),
        False,
    )

    def list_segmentations(text):
        prefixes = [piece for piece in pieces if text.startswith(piece)]
        return (
            [
                [prefix, *rest]
                for prefix in prefixes
                for rest in list_segmentations(text[len(prefix) :])
            ]
            if text
            else [[]]
        )

    texts = ["".join(rng.choices("aab ", k=11)) for _ in range(60)]
    for row in encode_and_decode(table(spark, list(enumerate(texts))), unigram_model):
        best_score = max(
            sum(map(scores.get, segmentation))
            for segmentation in list_segmentations(f" {row.text}")
        )
        assert sum(
            scores[pieces[token_id - 256]] for token_id in row.token_ids
        ) == pytest.approx(best_score)
        assert row.decoded == row.text


def test_literal_whitespace_marker_round_trips(spark, model):
    assert [
        row.decoded for row in encode_and_decode(table(spark, [(1, "▁a ▁")]), model)
    ] == ["▁a ▁"]


def test_decode_handles_null_special_and_invalid_ids(spark, model, library):
    sequences = [
        None,
        [],
        [1, *library.encode("hi"), None, -1, 10**6, 2],
        [model.byte_ids[0xFF]],
    ]
    rows = (
        spark.createDataFrame([(ids,) for ids in sequences], "ids array<int>")
        .select(decode("ids", model))
        .collect()
    )
    assert [text for (text,) in rows] == ["", "", "hi", "�"]


def test_empty_table(spark, model):
    assert encode_and_decode(table(spark, []), model) == []


def test_query_on_sample_data(spark, sample_dir, library):
    texts = dict(
        queries.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    actual = queries.sentencepiece_encoding(spark, sample_dir).collect()
    expected = {doc_id: library.encode(text) for doc_id, text in texts.items()}
    assert {row.doc_id: row.token_ids for row in actual} == expected
    assert all(row.round_trip and row.n_tokens == len(row.token_ids) for row in actual)
